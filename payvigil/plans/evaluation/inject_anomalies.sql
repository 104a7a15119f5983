WITH drawn AS (
    SELECT *, md5('42:anomaly:' || transaction_id) AS digest,
        [('0x' || digest[8 * n + 1:8 * n + 8])::BIGINT / 2 ^ 32 FOR n IN range(4)] AS draws,
        [code FOR code IN ['GB', 'FR', 'DE', 'ES', 'US']
            IF code IS DISTINCT FROM upper(trim(country, ' '))] AS elsewhere,
        amount * (5 + 5 * draws[3]) AS inflated
    FROM payments
)
SELECT transaction_id, user_id, event_time, amount AS original_amount, country AS original_country,
    CASE WHEN draws[1] < 0.05
        THEN ['large_amount', 'geo_jump', 'burst'][1 + floor(3 * draws[2])::INT]
        END AS anomaly_kind,
    if(anomaly_kind = 'large_amount', round(inflated, 2), amount) AS amount,
    if(anomaly_kind = 'geo_jump', elsewhere[1 + floor(len(elsewhere) * draws[4])::INT], country)
        AS country,
    if(anomaly_kind IS NULL, is_fraud_simulated, true) AS is_fraud_simulated
FROM drawn
