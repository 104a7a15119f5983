"""Test that tiling, bucketing and sampling stay bounded and correct under data skew."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import collect_set, explode, lit

from payvigil.llm.fingerprints import assign_pigeonhole_buckets
from payvigil.llm.frames import bounded_sample, assign_tiles
from payvigil.llm.tasks import map_groups
from payvigil.session import conf_set


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    df = spark.range(300).selectExpr(
        "id AS node", "IF(id < 200, 0, id % 20) AS bucket", "id % 3 > 0 AS is_member"
    )
    rows_by_tile = defaultdict(list)
    for row in assign_tiles(df, ["bucket"], 20).collect():
        rows_by_tile[row.bucket, row.tile].append(row)
    pair_counts = Counter(
        (left.node, right.node)
        for tile in rows_by_tile.values()
        for left in tile
        for right in tile
        if left.is_probe and right.is_member
    )
    rows = df.collect()
    expected = [
        (a.node, b.node)
        for a in rows
        for b in rows
        if a.bucket == b.bucket and b.is_member
    ]
    assert pair_counts == Counter(expected)
    assert max(map(len, rows_by_tile.values())) <= 3 * 20


def test_splits_oversized_buckets_without_losing_close_pairs(spark):
    bit_flips = [0, *(1 << bit for bit in range(0, 63, 3))]
    fingerprints = sorted({-1 ^ a ^ b for a in bit_flips for b in bit_flips})
    nodes_df = spark.range(1).select(
        explode(lit(fingerprints).cast("array<long>")).alias("fingerprint")
    )
    buckets = assign_pigeonhole_buckets(nodes_df, 2, 40).groupBy("mask", "masked")
    members = [
        sorted(row[-1]) for row in buckets.agg(collect_set("fingerprint")).collect()
    ]
    close_pairs = {
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2
    }
    assert close_pairs <= {
        pair for bucket in members for pair in combinations(bucket, 2)
    }
    assert max(map(len, members)) <= 40


def test_map_groups_keeps_groups_intact_across_batches(spark):
    def count_group_rows(batch, offsets):
        yield batch["key"].take(offsets[:-1]), offsets[1:] - offsets[:-1]

    df = spark.range(100).selectExpr("id AS node", "floor(sqrt(id)) AS key")
    with conf_set(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        group_sizes = map_groups(
            df, ["key"], count_group_rows, "key long, size long"
        ).collect()
    assert sorted(group_sizes) == [(key, 2 * key + 1) for key in range(10)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(0, 5_000, 1, n), 50).collect() for n in (1, 7)
    )
    assert sample_a == sample_b
    assert len(sample_a) == 50
