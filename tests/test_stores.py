"""Tests that the Parquet and database stores behave the same, including on replayed writes."""

from __future__ import annotations

import json
import math
import sys
from dataclasses import replace
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    raise_error,
    spark_partition_id,
    timestamp_seconds,
)

from payvigil.functions.clock import DAY
from payvigil.operators.profiles import build_profiles
from payvigil.schemas import PROFILES, SCORES
from payvigil.sources.database import Database, DatabaseTable, embedded_database
from payvigil.sources.database_stores import DatabaseProfiles, DatabaseScores
from payvigil.sources.parquet_table import Batch, ParquetTable
from payvigil.sources.stores import ProfileTable, ScoreTable
from tests.builders import (
    at,
    list_files,
    payment,
    payments,
    profile,
    profiles,
    score,
    scores,
    values,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


@pytest.fixture(params=["parquet", "database"])
def score_store(request, spark, tmp_path):
    if request.param == "parquet":
        return ScoreTable(spark, str(tmp_path))
    return DatabaseScores(request.getfixturevalue("database"))


@pytest.fixture(params=["parquet", "database"])
def profile_store(request, spark, tmp_path):
    if request.param == "parquet":
        return ProfileTable(spark, str(tmp_path), max_layers=2)
    return DatabaseProfiles(request.getfixturevalue("database"))


def test_append_skips_existing_keys_and_is_idempotent(spark, score_store):
    assert score_store.read().isEmpty()
    first = score(1, 0, sum_amount=math.nan)
    second = score(1, DAY, amount_deviation_ratio=None)
    overlapping_df = scores(spark, score(1, 0, risk_level="HIGH"), second)
    assert score_store.append(scores(spark, first))
    assert score_store.append(overlapping_df)
    assert not score_store.append(overlapping_df)
    assert_same_rows(score_store.read(), scores(spark, first, second))
    assert values(score_store.ended_between(at(60), at(DAY + 60)), "window_start") == [
        (at(0),)
    ]
    score_store.reset()
    assert score_store.read().isEmpty()


def test_failed_replace_preserves_existing_rows(spark, score_store):
    score_store.replace(scores(spark, score(1, 0)))
    failing_col = raise_error("made to fail").cast("bigint")
    with pytest.raises(Exception, match="made to fail"):
        score_store.replace(score_store.read().withColumn("tx_count", failing_col))
    assert values(score_store.read(), "user_id", "tx_count") == [(1, 6)]


def test_merge_accumulates_totals_and_leaves_other_users_unchanged(
    spark, profile_store
):
    inactive = profile(2, 1, 40.0, avg_transaction_amount=39.0)
    empty = profile(5, 0, 0.0)
    stored_df = profiles(
        spark, profile(1, 2, 100.0, max_transaction_amount=70.0), inactive, empty
    )
    deltas_df = profiles(
        spark, profile(1, 3, 60.0, last_updated=at(9)), profile(4, 1, -5.0)
    )
    profile_store.replace(stored_df)
    assert profile_store.merge(deltas_df, Batch("stream", 0))
    assert not profile_store.merge(deltas_df, Batch("stream", 0))
    assert not profile_store.merge(profiles(spark), Batch("stream", 1))
    assert values(profile_store.read(), *PROFILES.columns) == [
        (1, 5, 160.0, 32.0, 70.0, 1, at(9)),
        tuple(inactive.values()),
        (4, 1, -5.0, -5.0, -5.0, 1, at(0)),
        tuple(empty.values()),
    ]


def test_merge_counts_distinct_countries_across_batches_and_streams(
    spark, profile_store
):
    for country, batch in [
        ("GB", Batch("a", 0)),
        ("FR", Batch("a", 1)),
        ("GB", Batch("b's", 0)),
    ]:
        payments_df = payments(spark, [payment(1, 0, country=country)])
        assert profile_store.merge(build_profiles(payments_df), batch)
    assert values(profile_store.read(), "total_transactions", "distinct_locations") == [
        (3, 2)
    ]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    store = ProfileTable(spark, str(tmp_path))
    store.replace(profiles(spark, profile(1, 1, 1.0)))
    snapshot_df = store.read()
    store.replace(profiles(spark, profile(2, 1, 1.0)))
    assert (values(snapshot_df, "user_id"), values(store.read(), "user_id")) == (
        [(1,)],
        [(2,)],
    )


def test_corrupt_version_file_raises_instead_of_resetting_table(spark, tmp_path):
    store = ProfileTable(spark, str(tmp_path))
    profiles_df = profiles(spark, profile(1, 1, 1.0))
    store.replace(profiles_df)
    # Simulate a corrupt version file.
    (tmp_path / "versions" / "000000000002.json").write_text("{")
    with pytest.raises(json.JSONDecodeError):
        store.merge(profiles_df, Batch("stream", 0))


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "id bigint")
    base_version = table.version()
    table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(base_version, [])


def test_cleanup_removes_only_replaced_files_from_current_run(spark, tmp_path):
    ParquetTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    previous_run_files = list_files(tmp_path)
    table = ParquetTable(spark, str(tmp_path), "id bigint", keep_seconds=0)
    for num_rows in (2, 3):
        table.replace(spark.range(num_rows))
    assert previous_run_files <= list_files(tmp_path)
    assert len(list((tmp_path / "data").iterdir())) == 2
    assert table.read().count() == 3


def test_compaction_writes_one_file_per_day_and_range_reads_prune_partitions(
    spark, tmp_path
):
    store = ScoreTable(spark, str(tmp_path))
    rows = [score(1, 0), score(1, 60), score(1, 5 * DAY)]
    for row in rows:
        store.append(scores(spark, row))
    store.files.compact()
    assert_same_rows(store.read(), scores(spark, *rows))
    assert len(store.read().inputFiles()) == 2
    assert len(store.ended_between(at(0), at(DAY)).inputFiles()) == 1


def test_out_of_range_timestamps_do_not_break_lookups(spark, tmp_path):
    store = ScoreTable(spark, str(tmp_path))
    end = col("window_end")
    extremes = explode(array(end, *(timestamp_seconds(lit(s)) for s in (-1e11, 1e12))))
    store.replace(scores(spark, score(1, 0)).withColumn("window_end", extremes))
    assert len(store.files.days_of(store.read())) == 3
    assert store.ended_between(at(0), at(DAY)).count() == 1


def test_database_replace_preserves_primary_key_and_not_null_constraints(
    spark, database
):
    DatabaseProfiles(database).replace(profiles(spark, profile(1, 1, 1.0)))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute("INSERT INTO profiles SELECT * FROM profiles")
    with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
        database.execute("UPDATE profiles SET total_amount = NULL")


def test_insert_deduplicates_rows_staged_by_retried_task(spark, database):
    table = DatabaseTable(database, SCORES, "scores")
    with table.staged(
        scores(spark, *(score(1, 60 * minute) for minute in range(7)))
    ) as staging:
        database.execute(f"INSERT INTO {staging} SELECT * FROM {staging}")
        assert table.insert_new(staging, "window_start", transaction_rows=5) == 7
    assert not database.has_table(staging)


def test_extreme_and_non_finite_doubles_round_trip(spark, profile_store):
    max_double = sys.float_info.max
    extremes = [max_double, -max_double, math.nextafter(max_double, 0), 5e-324]
    extremes += [math.inf, -math.inf, math.nan]
    pairs = enumerate(product(extremes, repeat=2))
    df = profiles(
        spark, *(profile(n, 1, a, max_transaction_amount=b) for n, (a, b) in pairs)
    )
    profile_store.replace(df)
    assert repr(values(profile_store.read(), *df.columns)) == repr(
        values(df, *df.columns)
    )


def test_sparse_key_scan_is_balanced_and_lookup_fetches_only_matching_rows(
    spark, database
):
    users = [-(2**63), *range(400), 2**62, 2**63 - 1]
    DatabaseProfiles(database).replace(
        profiles(spark, *(profile(user, 1, 1.0) for user in users))
    )
    table = DatabaseTable(replace(database, connections=8), PROFILES, "profiles")
    sizes = dict(
        table.read(split_by="user_id").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(sizes.values()) == len(users)
    assert max(sizes.values()) <= 1.2 * len(users) / 8
    with table.matching(spark.range(-2, 10).toDF("user_id")) as matched_df:
        assert values(matched_df, "user_id") == [(user,) for user in range(10)]


def test_database_hides_password_and_rejects_invalid_table_names_and_urls(spark):
    # Dummy URL and credentials, used only in this test.
    database = Database(
        spark, "jdbc:postgresql://db.invalid/risk", "someone", "not-a-secret"
    )
    assert "not-a-secret" not in repr(database)
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseScores(database, "scores; DROP TABLE profiles")
    with pytest.raises(ValueError, match="postgresql"):
        Database(spark, "jdbc:unknown:risk")
