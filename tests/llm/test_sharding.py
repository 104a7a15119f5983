"""Test shard assignment against a reference that uses a running sum over all rows."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from payvigil.llm import jobs
from payvigil.llm.sharding import assign_shards, write_shards
from payvigil.session import conf_set
from payvigil.sources.datasets import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    collect_tuples,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "11",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def brute_force(sizes: list[int], num_shards: int) -> list[tuple[int, int]]:
    assignments = []
    row_counts = Counter()
    offset = 0
    total = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        assignments.append((shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


def test_shards_are_contiguous_and_balanced_by_size(spark):
    rows = (
        [(n, generate_text(n, 7 * n % 400)) for n in range(300)]
        + [(77, generate_text("hot"))] * 150
        + EDGE_CASE_ROWS
    )
    with conf_set(spark, MANY_PARTITIONS_CONF):
        result = assign_shards(
            documents(spark, rows).withColumn("shard", lit("old")), 5
        )
    sharded_rows = result.orderBy("shard", "slot").collect()
    assert sort_rows((row.doc_id, row.text) for row in sharded_rows) == sort_rows(rows)
    assert [row.doc_id for row in sharded_rows[2:]] == sorted(
        i for i, _ in rows if i is not None
    )
    sizes = [len((row.text or "").encode()) + 1 for row in sharded_rows]
    assert [(row.shard, row.slot) for row in sharded_rows] == brute_force(sizes, 5)
    assert_extra_columns_preserved(result)


def test_written_shards_read_back_in_order(spark, tmp_path):
    rows = [(n, generate_text(n)) for n in range(200)]
    with conf_set(spark, MANY_PARTITIONS_CONF):
        write_shards(assign_shards(documents(spark, rows), 4), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()] == [
        *range(200)
    ]


def test_manifest_lists_every_document(spark, medium_dir):
    input_rows = sorted(
        collect_tuples(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    )
    doc_stats = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in input_rows
    ]
    assignments = brute_force([row[1] for row in doc_stats], 8)
    expected = [
        (*row, "bytes", *assignment, None)
        for row, assignment in zip(doc_stats, assignments)
    ]
    assert collect_tuples(jobs.shard_manifest(spark, medium_dir), "*") == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
