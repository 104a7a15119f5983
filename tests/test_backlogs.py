"""Test that windows per task stay bounded as a backlog grows, even within a single row group."""

from __future__ import annotations

import pytest

from payvigil.plans.live.jobs import stream_sliding_velocity
from payvigil.plans.workbench import JobContext
from payvigil.session import conf_set
from payvigil.sources.datasets import write_table
from payvigil.streaming.runner import TASK_ENTRIES_SETTING, to_parquet


def nodes(plan):
    yield plan
    for child_index in range(plan.children().size()):
        yield from nodes(plan.children().apply(child_index))


@pytest.mark.parametrize(("rows", "tasks"), [(1_200, 4), (2_400, 8)])
def test_sliding_window_expansion_and_state_partitions_scale_with_backlog(
    spark, tmp_path, monkeypatch, rows, tasks
):
    plan_steps = []

    def drain_and_record_plan(ctx, stream):
        # Capture the plan in a separate run without the final no-data batch, which would hide it.
        with conf_set(
            spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        ):
            query = to_parquet(
                stream, ctx.folder / "trial", ctx.folder / "trial-checkpoint"
            )
            query.awaitTermination()
        to_parquet(stream, ctx.output, ctx.checkpoint).awaitTermination()
        for node in nodes(query._jsq.streamingQuery().lastExecution().executedPlan()):
            if node.nodeName() == "Exchange":
                plan_steps.append(node.numPartitions())
            elif node.nodeName() == "Expand":
                plan_steps.append("windows")

    # Each user makes six payments within six seconds, one minute after the previous user.
    payments = spark.range(0, rows, 1, 1).selectExpr(
        "id DIV 6 AS user_id",
        "timestamp_seconds(id DIV 6 * 60 + id % 6) AS event_time",
        "1D AS amount",
    )
    write_table(payments, str(tmp_path), "payments")
    monkeypatch.setattr(JobContext, "drain", drain_and_record_plan)
    with conf_set(spark, {TASK_ENTRIES_SETTING: "1200"}):
        bursts = stream_sliding_velocity(spark, str(tmp_path))
    assert plan_steps == [tasks, "windows", tasks]
    assert bursts.where("tx_count = 6").count() == bursts.count() == 4 * (rows // 6 - 3)
