"""Test that line deduplication avoids redundant computation, writes and shuffles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import size, struct

from payvigil import workspace
from payvigil.llm import edit_distance, line_dedup, line_groups, tasks, text_pairs
from payvigil.llm.text_pairs import TextPairComparator
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    collect_tuples,
)


def record_calls(monkeypatch, module, name: str) -> list:
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(name) or original(*args)
    )
    return calls


def test_repeated_line_is_sketched_once_per_task(spark):
    text = "\n".join([generate_text("footer", 60)] * 50)
    occurrences_df = line_dedup._extract_line_occurrences(
        documents(spark, [(1, text)]), 0.8
    )
    assert tuple(occurrences_df.agg(F.count("*"), F.sum(size("sketches"))).first()) == (
        50,
        1,
    )


def test_positions_of_lines_without_candidates_are_written_once(spark, monkeypatch):
    row_counts = []
    original_write = workspace.write_parquet

    def write_spy(df, path):
        original_write(df, path)
        if "place" in df.columns:
            row_counts.append(spark.read.parquet(str(path)).count())

    monkeypatch.setattr(workspace, "write_parquet", write_spy)
    lines = [generate_text(seed, 40) for seed in range(100)]
    result_df = line_dedup.dedup_lines(
        documents(spark, [(1, "\n".join(lines)), (2, lines[7])])
    )
    assert collect_tuples(result_df, "doc_id", "lines_removed") == [(1, 0), (2, 1)]
    assert [count for count in row_counts if count > 20] == [101]


def test_comparison_skips_common_prefix_and_suffix(monkeypatch):
    # Synthetic texts that differ only in the middle nine characters.
    texts = [
        f"{generate_text('head', 50)}{chr(0x4E00 + n) * 9}{generate_text('tail', 50)}"
        for n in range(500)
    ]
    column_calls = record_calls(monkeypatch, text_pairs, "_next_column")
    indices = np.arange(1, 500)
    assert (
        TextPairComparator(texts, 0.8).edits_if_similar(indices - 1, indices).tolist()
        == [9] * 499
    )
    assert len(column_calls) <= 16


def test_long_line_with_shifted_words_skips_dp_table(monkeypatch):
    # Synthetic edits: a few replaced words and a prefix that shifts the rest.
    line = generate_text("long", 600)
    distance_calls = record_calls(monkeypatch, edit_distance, "edit_distance")
    assert edit_distance.are_similar(
        line, f"So {replace_random_words(line, 0, 10)}!", 0.8
    )
    assert not distance_calls


def test_edit_distance_is_exact_within_limit_and_exits_early_beyond_it():
    left = generate_text("one", 200)
    right = generate_text("other", 200)
    distance = edit_distance.edit_distance(left, right)
    assert edit_distance.edit_distance(left, right, distance) == distance
    assert (
        distance // 2
        < edit_distance.edit_distance(left, right, distance // 2)
        < distance
    )


def test_lines_with_too_many_unshared_characters_skip_dp_table(monkeypatch):
    # Synthetic texts, each with 100 characters that appear in none of the others.
    texts = [
        f"{chr(0x4E00 + n) * 99}{generate_text('middle', 30)}{chr(0x5E00 + n)}"
        for n in range(100)
    ]
    column_calls = record_calls(monkeypatch, text_pairs, "_next_column")
    indices = np.arange(1, 100)
    distance_calls = record_calls(monkeypatch, edit_distance, "edit_distance")
    assert (
        TextPairComparator(texts, 0.8).edits_if_similar(indices - 1, indices).tolist()
        == [-1] * 99
    )
    assert not column_calls and not distance_calls


def test_edit_distance_finds_alignment_on_band_boundary():
    # Synthetic texts with a shared substring offset by 300 characters.
    shared = "".join(chr(0x4E00 + n) for n in range(2_000))
    left = "a" * 300 + shared
    right = shared + "b" * 310
    for pair in (left, right), (left[::-1], right[::-1]):
        assert edit_distance.edit_distance(*pair, 610) == 610
        assert edit_distance.edit_distance(*pair, 609) > 609


def test_leaders_sharing_multiple_candidate_groups_are_compared_once(spark):
    # Two synthetic lines that share three hubs.
    rows = [(n, n, f"{'a' * 40} {n}", [9, 7, 8], n, 42, 0) for n in range(2)]
    schema = "first long, fingerprint long, text string, hubs array<long>, head long"
    lines_df = spark.createDataFrame(rows, f"{schema}, longest long, spread long")
    hub_members_df = spark.createDataFrame([], "hub long, fingerprint long")
    comparisons_df = line_groups.compare_leaders(lines_df, hub_members_df, 3, 0.8, 16)
    assert collect_tuples(comparisons_df, "one", "other", "linked") == [(0, 1, True)]


def test_prefilter_drops_most_irrelevant_documents_before_shuffle(spark):
    df = documents(spark, [(None, "Title"), *((n, "Title") for n in range(2_000))])
    keyed_df = df.select(line_dedup.document_key().alias("document"))
    required_df = keyed_df.where("document.id IS NULL OR document.id % 100 = 0")
    filtered_df = line_dedup._prefilter_documents(
        keyed_df, required_df.select(struct("document").alias("place"))
    )
    assert required_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 500


def test_partitions_scale_with_record_count_and_keys_are_not_split(spark, monkeypatch):
    def extract_keyed_records(batch):
        return batch["key"].to_numpy(), batch["key"].to_numpy()

    def count_by_key(keys):
        yield np.unique(keys, return_counts=True)

    monkeypatch.setattr(tasks, "_LANE_BYTES", 4_800)
    df = spark.range(6_000).selectExpr("id % 200 - 100 AS key")
    result_df = tasks.map_keyed_records(
        df,
        extract_keyed_records,
        np.dtype("<i8"),
        6_000,
        count_by_key,
        "key long, size long",
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (key, 30) for key in range(-100, 100)
    ]
    assert result_df.rdd.getNumPartitions() == 10


def test_word_hashes_differing_only_in_low_bits_each_count_once():
    rows = np.array([0, 0, 0, 1, 1])
    hashes = np.array([8, 9, 8, 8, 8], np.uint64)
    indices = line_dedup._distinct_hash_indices(rows, hashes)
    assert [*zip(rows[indices], hashes[indices])] == [(0, 8), (0, 9), (1, 8)]
