-- Adds each row's delivery_day, and the latest event time of all earlier days as its front.
WITH dated AS (SELECT *, timezone('UTC', received_at)::DATE AS delivery_day FROM {input}),
fronts AS (
    SELECT delivery_day, max(max(event_time)) OVER (
        ORDER BY delivery_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS front
    FROM dated
    GROUP BY delivery_day
)
SELECT * FROM dated JOIN fronts USING (delivery_day)
