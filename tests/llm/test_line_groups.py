"""Test grouping of lines that share a fingerprint against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr, xxhash64

from payvigil.llm import tasks
from payvigil.llm.edit_distance import edit_distance, may_be_similar
from payvigil.llm.line_groups import (
    compare_leaders,
    find_near_duplicate_lines,
    assign_leaders,
)
from payvigil.llm.text_pairs import TextPairComparator
from tests.llm.corpora import connected_components, sort_rows, collect_tuples


def build_single_candidate_group(spark, texts: list[str]):
    rows = [(index, 0, text) for index, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "first long, fingerprint long, text string")
    return lines, spark.createDataFrame([(0, 0)], "hub long, fingerprint long")


def generate_mutated_lines(count: int) -> list[str]:
    """Generate lines by lightly editing earlier ones, so many are near the similarity threshold."""
    rng, letters = random.Random(3), "abcdefgh"
    texts = ["".join(rng.choices(letters, k=20)) for _ in range(3)]
    while len(texts) < count:
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(text))
            inserted = rng.choices(letters, k=rng.randint(0, 2))
            text = "".join([text[:pos], *inserted, text[pos + 1 :]])
        if text not in texts:
            texts.append(text)
    return rng.sample(texts, count)


@pytest.mark.parametrize("tile_rows", [512, 4])
def test_near_duplicate_lines_match_brute_force(spark, tile_rows):
    texts = generate_mutated_lines(150)
    edges = (
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(texts), 2)
        if 5 * edit_distance(left, right) <= max(len(left), len(right))
    )
    expected = sort_rows(
        (n,)
        for n, root in enumerate(connected_components(len(texts), edges))
        if n != root
    )
    assert (
        collect_tuples(
            find_near_duplicate_lines(
                *build_single_candidate_group(spark, texts), 3, 0.8, tile_rows
            ),
            "first",
        )
        == expected
    )


def test_similarity_prefilter_prunes_without_false_negatives():
    texts = [*generate_mutated_lines(150), "", "é日本語🙂", "é日本語x"]
    for query in texts:
        candidates = {
            text
            for text, is_candidate in zip(texts, may_be_similar(query, texts, 0.8))
            if is_candidate
        }
        similar = {
            t for t in texts if 5 * edit_distance(query, t) <= max(len(query), len(t))
        }
        assert similar <= candidates and len(candidates) < len(texts) / 2


def test_distant_clusters_are_resolved_by_leaders_alone(spark):
    texts = [f"{letter * 40} {n}" for n in range(100) for letter in "abc"]
    lines, candidate_groups = build_single_candidate_group(spark, texts)
    with_leaders = assign_leaders(lines, 0.8, 16)
    assert collect_tuples(with_leaders.groupBy("head").count(), "head", "count") == [
        (n, 100) for n in range(3)
    ]
    assert compare_leaders(with_leaders, candidate_groups, 3, 0.8, 16).isEmpty()


def test_cluster_in_many_candidate_groups_is_resolved_once(spark):
    lines, candidate_groups = build_single_candidate_group(
        spark, [f"{'a' * 40} {n}" for n in range(200)]
    )
    lines = lines.withColumns(
        {"fingerprint": xxhash64("first"), "hubs": expr("sequence(0, first % 30)")}
    )
    with_leaders = assign_leaders(lines, 0.8, 16)
    assert collect_tuples(with_leaders, "first", "head") == sort_rows(
        (n, 0) for n in range(200)
    )
    assert compare_leaders(with_leaders, candidate_groups, 3, 0.8, 16).isEmpty()


def test_followers_link_clusters_whose_leaders_share_no_candidate_group(spark):
    texts = [
        "a" * (20 - num_edits) + "b" * num_edits for num_edits in (0, 12, 4, 8, 20)
    ]
    rows = zip(range(5), range(5), texts, [[1], [2], [1, 3], [2, 3], [3]])
    schema = "first long, fingerprint long, text string, hubs array<long>"
    lines = spark.createDataFrame(rows, schema)
    candidate_groups = spark.createDataFrame([], "hub long, fingerprint long")
    assert collect_tuples(
        find_near_duplicate_lines(lines, candidate_groups, 3, 0.8, 16), "first"
    ) == [(1,), (2,), (3,)]


def test_map_groups_in_passes_processes_each_complete_group_once(spark, monkeypatch):
    def count_group_rows(batch, offsets):
        yield batch["hub"].take(offsets[:-1]), np.diff(offsets)

    monkeypatch.setattr(tasks, "_LEAST_TURN_ROWS", 1)
    df = spark.range(600).selectExpr("id AS node", "id % 20 AS hub")
    result = tasks.map_groups_in_passes(
        df, ["hub"], count_group_rows, "hub long, size long", 200
    )
    assert collect_tuples(result, "hub", "size") == sort_rows(
        (hub, 30) for hub in range(20)
    )
    assert len({path.rsplit("/", 1)[0] for path in result.inputFiles()}) == 3


@pytest.mark.parametrize(("letters", "length"), [(2, 30), (4, 400), (5_000, 300)])
def test_vectorized_edit_bounds_agree_with_scalar_edit_distance(letters, length):
    # The texts and their edits are synthetic.
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + n) for n in range(letters)]
    texts = []
    for _ in range(400):
        text = rng.choices(alphabet, k=rng.randint(0, length))
        texts.append("".join(text))
        for _ in range(rng.randint(0, 12)):
            pos, (num_deleted, num_inserted) = rng.randint(0, len(text)), rng.choices(
                range(length // 10), k=2
            )
            text[pos : pos + num_deleted] = rng.choices(alphabet, k=num_inserted)
        texts.append("".join(text))
    left_indices = np.arange(0, len(texts), 2)
    distances = np.array([edit_distance(texts[n], texts[n + 1]) for n in left_indices])
    for slack in (-1, 0, 1, 70):
        max_edits = (distances + slack).clip(0)
        edits = TextPairComparator(texts, 0.8).edits_within(
            left_indices, left_indices + 1, max_edits
        )
        within_bounds = (distances <= edits) & (edits <= max_edits)
        assert np.where(distances > max_edits, edits == -1, within_bounds).all()
