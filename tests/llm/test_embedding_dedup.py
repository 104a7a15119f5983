"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from payvigil.llm.embedding_dedup import IndexSettings, group_similar_embeddings
from payvigil.llm.quantiser import Quantiser
from tests.llm.corpora import (
    connected_components,
    sort_rows,
    min_ids_by_group,
    collect_tuples,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).selectExpr(
        "*", "1 AS node", "2 AS digest", "3 AS n_links"
    )


def brute_force(rows) -> list[tuple]:
    unit_vectors = np.zeros((len(rows), 64))
    block_keys = np.zeros(len(rows))
    for idx, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and any(vector or [])
            and np.isfinite(np.array(vector, float)).all()
        ):
            unit_vectors[idx, : len(vector)] = np.divide(vector, math.hypot(*vector))
            block_keys[idx] = 100 * label + len(vector)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (block_keys[:, None] == block_keys)
        & ~np.eye(len(rows), dtype=bool)
    )
    ids = [row[0] for row in rows]
    group_ids = min_ids_by_group(
        ids, connected_components(len(rows), zip(*np.nonzero(adjacency)))
    )
    return sort_rows(
        (i, n, g, i == g)
        for i, n, g in zip(ids, adjacency.sum(axis=1).tolist(), group_ids)
    )


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(250, 32))
    # At this noise level, about half of the pairs in each cluster meet the similarity threshold.
    clustered = np.repeat(centroids, 3, axis=0) + rng.normal(scale=0.14, size=(750, 32))
    large_cluster = centroids[0] + rng.normal(scale=0.13, size=(250, 32))
    vectors = [
        *clustered.tolist(),
        *large_cluster.tolist(),
        *[clustered[7].tolist()] * 200,
    ]
    ones = [1.0] * 32
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [math.nan] + ones[1:],
        [math.inf] + ones[1:],
        [None] + ones[1:],
    ]
    edge_cases += [
        ones,
        [1e200] * 32,
        [1e-200] * 32,
        ones[:5],
        ones * 2,
        [0.0] * 40 + [1.0],
    ]
    return [
        *((5_000 - n, vector, n // 300 % 2) for n, vector in enumerate(vectors)),
        *((n, vector, 0) for n, vector in enumerate(edge_cases * 2)),
        *[(30, ones, None), (31, ones, None), (32, ones, 1), (32, ones, 1)],
        *[(None, ones, 0), (None, ones, 7), (None, None, None)],
    ]


@pytest.mark.parametrize(
    "settings",
    [IndexSettings(), IndexSettings(max_sample=400, list_rows=20, tile_rows=30)],
)
def test_counts_each_similar_pair_exactly_once(spark, rows, settings):
    result_df = group_similar_embeddings(embeddings(spark, rows), settings=settings)
    assert collect_tuples(result_df, "*") == brute_force(rows)


def test_half_probe_share_achieves_90_percent_recall(spark, rows):
    clustered_rows = rows[:750]
    settings = IndexSettings(list_rows=20, probe_share=0.5)
    link_counts = collect_tuples(
        group_similar_embeddings(embeddings(spark, clustered_rows), settings=settings),
        "n_links",
    )
    assert (
        0.9
        <= sum(n for (n,) in link_counts)
        / sum(row[1] for row in brute_force(clustered_rows))
        <= 1
    )


def test_distance_lower_bounds_hold_and_prune_most_pairs():
    points = np.random.default_rng(1).normal(size=(2_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = Quantiser.fit(points[:1_000], lists=8, subspace_width=8)
    list_ids, codes, errors = index.encode(points)
    bounds = index.least_distances(
        points[:200], 0, codes[list_ids == 0], errors[list_ids == 0]
    )
    assert (
        bounds <= np.linalg.norm(points[:200, None] - points[list_ids == 0], axis=2)
    ).all()
    assert (bounds <= 0.2).mean() < 0.02


@pytest.mark.parametrize("few", [[], [(1, None, 0)], [(1, [0.5], 0)]])
def test_handles_empty_and_single_row_inputs(spark, few):
    assert collect_tuples(group_similar_embeddings(embeddings(spark, few)), "*") == [
        (1, 0, 1, True)
    ] * len(few)
