"""Test that micro-batch cost scales with the batch, not with table size or age."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, sequence

from payvigil.functions.clock import DAY
from payvigil.plans import workbench
from payvigil.plans.live import jobs as live
from payvigil.schemas import RECEIVED_PAYMENT_SCHEMA, WINDOW_COLUMNS
from payvigil.session import conf_set
from payvigil.sources.datasets import write_table
from payvigil.sources.inbox import Inbox
from payvigil.sources.parquet_table import Batch, ParquetTable
from payvigil.sources.stores import ProfileTable, ScoreTable
from payvigil.sources.user_table import BUCKETS_SETTING
from payvigil.streaming.alerts import NewCountryAlerts
from payvigil.streaming.runner import to_parquet
from tests.builders import (
    NO_BROADCAST_CONF,
    at,
    payment,
    payments,
    profile,
    profiles,
    score,
    scores,
    values,
)

# With more shuffle partitions than buckets, Spark may shuffle a table to match the batch.
LARGE_INPUT_CONF = NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "9"}


def replicate_for_users(num_users, df):
    return df.withColumn(
        "user_id", explode(sequence(lit(1), lit(num_users).cast("long")))
    )


@pytest.fixture
def store(spark, tmp_path):
    table = ProfileTable(spark, f"{tmp_path}/the user's profiles", max_layers=4)
    with conf_set(spark, {BUCKETS_SETTING: "5"}):
        table.replace(replicate_for_users(5_000, profiles(spark, profile(0, 1, 10.0))))
    return table


@pytest.mark.parametrize(
    ("users", "pruning"), [(1, "BucketsCount: 1 out of 5"), (6_000, "")]
)
def test_baseline_lookup_uses_one_join_and_shuffles_only_batch(
    spark, store, capsys, users, pruning
):
    store.merge(profiles(spark, profile(1, 1, 30.0)), Batch("stream", 0))
    windows = replicate_for_users(users, scores(spark, score(0, 0))).select(
        WINDOW_COLUMNS
    )
    with conf_set(spark, LARGE_INPUT_CONF), store.baselines_for(
        windows
    ) as with_baselines:
        with_baselines.explain()
        actual = values(with_baselines, "user_id", "baseline_amount")
    plan = capsys.readouterr().out
    assert re.findall("Join|Exchange|LocalTableScan|FileScan", plan) == [
        *("Join", "Exchange", "LocalTableScan", "FileScan")
    ]
    assert pruning in plan
    assert [mean for _, mean in actual] == ([20.0] + [10.0] * 4_999 + [None] * 1_000)[
        :users
    ]
    assert not spark.catalog.listTables()


def test_batch_join_does_not_shuffle_known_countries(
    spark, tmp_path, capsys, monkeypatch
):
    inbox = Inbox(spark, f"{tmp_path}/feed", RECEIVED_PAYMENT_SCHEMA)
    alerts = NewCountryAlerts(spark, f"{tmp_path}/countries")
    for country in ("GB", "FR"):
        inbox.deliver(payments(spark, [payment(1, 0, country=country)]))
        with conf_set(spark, LARGE_INPUT_CONF):
            alerts.start(inbox.stream(), f"{tmp_path}/checkpoint").awaitTermination()
        monkeypatch.setattr(alerts.sightings, "append", lambda df, _: df.explain())
    after_join = capsys.readouterr().out.partition("LeftSemi")[2]
    assert re.search("Exchange|Bucketed: true", after_join)[0] == "Bucketed: true"


def test_small_merges_respect_layer_limit_without_rewriting_base_layer(spark, store):
    [base_layer] = store.files.version().folders
    for batch_id in range(50):
        store.merge(
            profiles(spark, profile(1 + batch_id % 20, 1, 10.0)),
            Batch("stream", batch_id),
        )
        assert base_layer in store.files.version().folders
        assert len(store.files.version().folders) <= 4
    assert store.read().agg(count("*"), F.sum("total_transactions")).first() == (
        5_000,
        5_050,
    )


def test_appends_compact_folders_and_leave_one_per_completed_day(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), "window_end timestamp", "window_end", max_pieces=3
    )
    for second in [*range(0, 420, 60), DAY]:
        table.append(scores(spark, score(1, second)))
        assert len(table.version().folders) <= 3
    assert len(table.version().folders_of([at(0).date()])) == 1
    assert table.read().distinct().count() == table.read().count() == 8


def test_replayed_batch_scans_only_its_date_partitions(spark, tmp_path, monkeypatch):
    store = ScoreTable(spark, str(tmp_path))
    scanned = []
    store.append(scores(spark, score(1, 0), score(1, DAY)))
    scan = store.files.scan
    monkeypatch.setattr(
        store.files, "scan", lambda names: scanned.extend(names) or scan(names)
    )
    assert not store.append(scores(spark, score(1, DAY)))
    assert {name.rpartition("=")[2] for name in scanned} == {str(at(DAY).date())}


def test_high_water_mark_is_tracked_without_rereading_scores(
    spark, tmp_path, monkeypatch
):
    store = ScoreTable(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(
            store.files, "scan", lambda names: pytest.fail(f"{names} was read back")
        )
        store.replace(scores(spark))
        store.replace(scores(spark, score(None, 0), score(1, 60), score(1, 60)))
        assert not store.append(scores(spark, score(1, DAY)).where("user_id = 2"))
        assert store.append(scores(spark, score(1, 120), score(1, 180)))
    assert store.files.version().marks["last_start"] == at(180).timestamp() * 1_000_000
    assert not store.append(scores(spark, score(1, 60), score(1, 180)))
    assert store.read().count() == 5


def test_committed_batch_ids_are_stored_as_ranges(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "batch_id bigint")
    for start, end in [(0, 500), (700, 701), (400, 699)]:
        table.append_batches(spark.range(start, end).toDF("batch_id"))
    assert table.version().marks["batch_ranges"] == [[0, 698], [700, 700]]
    assert table.read().count() == 700


@pytest.mark.parametrize(("users", "tasks"), [(10, 5), (20, 9)])
def test_shuffle_partitions_scale_with_window_backlog(
    spark, tmp_path, monkeypatch, users, tasks
):
    rows = [payment(user, 0) for user in range(users) for _ in range(6)] + [
        payment(0, DAY)
    ]
    write_table(payments(spark, rows), str(tmp_path), "payments")
    queries = []
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def record_query(*args):
        queries.append(to_parquet(*args))
        return queries[-1]

    monkeypatch.setattr(workbench, "to_parquet", record_query)
    with conf_set(spark, {"spark.payvigil.streamTaskEntries": "60"}):
        bursts = live.stream_sliding_velocity(spark, str(tmp_path))
    expected = [
        (user, at(start), 6) for user in range(users) for start in (-45, -30, -15, 0)
    ]
    assert values(bursts, "user_id", "window_start", "tx_count") == expected
    assert queries[0].lastProgress.stateOperators[0].numShufflePartitions == tasks
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
