"""Test LSH candidate generation from line sketches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lpad

from payvigil import workspace
from payvigil.llm.arrays import iter_tile_pairs
from payvigil.llm.line_candidates import group_by_lsh_bands, sketches
from payvigil.llm.tasks import map_partitions, limit_arrow_batch_size
from tests.llm.corpora import replace_random_words, connected_components, generate_text


def near_duplicate_lines(spark):
    """Sketch 20 edited copies of each of three synthetic lines, using the row index as digest."""
    lines = [
        replace_random_words(generate_text(group, 60), seed)
        for group in range(3)
        for seed in range(20)
    ]
    rows = enumerate(sketches(lines, 0.8))
    return spark.createDataFrame(rows, "digest long, sketches array<binary>")


@pytest.mark.parametrize("tile_rows", [512, 4])
def test_small_and_oversized_buckets_yield_same_candidate_groups(spark, tile_rows):
    edges_df = group_by_lsh_bands(near_duplicate_lines(spark), tile_rows).where(
        col("hub") != col("digest")
    )
    assert connected_components(60, edges_df.collect()) == [
        n - n % 20 for n in range(60)
    ]


def test_small_bucket_sketches_are_written_once(spark, monkeypatch):
    written_columns = []
    original_write = workspace.write_parquet

    def write_spy(df, path):
        written_columns.append(df.columns)
        original_write(df, path)

    monkeypatch.setattr(workspace, "write_parquet", write_spy)
    assert (
        group_by_lsh_bands(near_duplicate_lines(spark), 512)
        .select("digest")
        .distinct()
        .count()
        == 60
    )
    assert sum("sketch" in columns for columns in written_columns) == 1


def test_iter_tile_pairs_yields_all_pairs_in_bounded_batches():
    mask = np.ones(20, bool)
    batches = [
        [*zip(*batch)] for batch in iter_tile_pairs(np.array([0, 20]), mask, mask, 40)
    ]
    assert max(map(len, batches)) == 40
    assert sorted(pair for batch in batches for pair in batch) == [
        divmod(n, 20) for n in range(400)
    ]


def test_limits_arrow_batch_size_for_wide_rows(spark):
    wide_df = spark.range(0, 24, 1, 1).select(
        lpad(col("id").cast("string"), 1 << 20, "0")
    )
    sizes_df = map_partitions(
        wide_df, lambda batches: ([[len(b)]] for b in batches), "rows long"
    )
    with limit_arrow_batch_size(spark):
        batch_sizes = [row.rows for row in sizes_df.collect()]
    assert sum(batch_sizes) == 24
    assert max(batch_sizes) <= 5
