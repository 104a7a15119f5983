"""Near-duplicate embedding detection, using product quantisation and exact cosine verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from payvigil.llm.arrays import counts_to_offsets, parent_indices, union_sets
from payvigil.llm.frames import bounded_sample, ordering_key, assign_tiles
from payvigil.llm.quantiser import Quantiser
from payvigil.llm.tasks import Columns, map_groups, map_partitions
from payvigil.operators.components import connected_components
from payvigil.operators.joins import lookup_join
from payvigil.workspace import materialize

_MIN_LISTS = 8
_MIN_SAMPLE = 4_096
_SAMPLE_PER_LIST = 16
_BUCKET_KEYS = ["label", "dimension", "list"]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the IVF-PQ index. Only ``probe_share`` affects which pairs are found.

    The quantiser is fitted on at most ``max_sample`` vectors, with about one inverted list per
    ``list_rows`` vectors of the largest label. If two neighbours are in different lists, one lies
    within half their distance of the boundary between the lists. Probing that radius gives full
    recall; a ``probe_share`` below 1 shrinks it, which is worthwhile in hundreds of dimensions.
    """

    max_sample: int = 262_144
    list_rows: int = 512
    subspace_width: int = 8
    tile_rows: int = 1_024
    probe_share: float = 1.0


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` similarity of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of directly linked rows;
    ``component_id``, the smallest id in its connected component; and ``kept``, true if that is its id.

    Rows with a null label, and vectors that are null, empty, zero or contain a null or non-finite
    element, are never linked. Vectors of different dimensions are not linked to each other, while
    exact duplicates are. Rows with a null id are linked as usual, but ``component_id`` is null only
    if the component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    digest = when(_is_valid_embedding(), _digest("label", "embedding")).alias("digest")
    hashed_df = embeddings.select("vec_id", "label", "embedding", digest)
    # Deduplicate identical vectors first, so that duplicates add no comparisons.
    vectors_df = materialize(
        hashed_df.where("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(
            ordering_key(F.min("vec_id"), col("digest")).alias("node"),
            count("*").alias("copies"),
        )
        .drop("digest")
    )
    node_stats_df = vectors_df.where("copies > 1").selectExpr(
        "node", "node.id", "copies - 1 AS n_links"
    )
    if not vectors_df.isEmpty():
        edges_df = materialize(_search_neighbours(vectors_df, min_cosine, settings))
        components_df = connected_components(edges_df.select("node", "hub"))
        node_stats_df = node_stats_df.union(
            edges_df.select("node", "node.id", "n_links")
        )
        node_stats_df = node_stats_df.union(
            components_df.select("node", "component.id", lit(0))
        )
    totals_df = node_stats_df.groupBy("node.digest").agg(
        F.min("id").alias("id"), F.sum("n_links").alias("n")
    )
    component_id = coalesce("id", "vec_id")
    return lookup_join(hashed_df, totals_df, ["digest"]).select(
        "vec_id",
        zeroifnull("n").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _digest(*columns: str) -> Column:
    """Hash the columns to 128 bits, enough to avoid collisions among billions of vectors."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def _search_neighbours(
    vectors_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return the ``n_links`` and component root (``hub``) of each linked ``node``, per tile."""
    radius = sqrt(2 - 2 * min_cosine)
    quantiser = vectors_df.sparkSession.sparkContext.broadcast(
        _fit_quantiser(vectors_df, settings)
    )
    encoded_df = materialize(
        _encode_vectors(vectors_df, quantiser, settings.probe_share * radius / 2)
    )
    probes_df = encoded_df.select(
        "*", size("embedding").alias("dimension"), explode("probed").alias("list")
    ).withColumn("is_member", col("list") == col("home"))

    def link_neighbours(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(offsets):
            tile = batch.slice(start, end - start)
            left, right = _find_similar_pairs(tile, quantiser.value, radius, min_cosine)
            roots = np.arange(len(tile))
            n_links = np.zeros(len(tile), np.int64)
            union_sets(roots, left, right)
            np.add.at(
                n_links,
                np.r_[left, right],
                tile["copies"].to_numpy()[np.r_[right, left]],
            )
            linked = np.flatnonzero(n_links)
            yield tile["node"].take(linked), tile["node"].take(roots[linked]), n_links[
                linked
            ]

    node_type = vectors_df.schema["node"].dataType.simpleString()
    tiled_df = assign_tiles(probes_df, _BUCKET_KEYS, settings.tile_rows)
    return map_groups(
        tiled_df,
        [*_BUCKET_KEYS, "tile"],
        link_neighbours,
        f"node {node_type}, hub {node_type}, n_links long",
    )


def _fit_quantiser(vectors_df: DataFrame, settings: IndexSettings) -> Quantiser:
    max_label_count = vectors_df.groupBy("label").count().agg(F.max("count")).first()[0]
    n_lists = max(max_label_count // settings.list_rows, _MIN_LISTS)
    sample_size = min(max(n_lists * _SAMPLE_PER_LIST, _MIN_SAMPLE), settings.max_sample)
    sample = bounded_sample(vectors_df.select("node.digest", "embedding"), sample_size)
    sample = sample.toArrow()["embedding"].combine_chunks()
    n_subspaces = ceil(np.median(sample.value_lengths()) / settings.subspace_width)
    points = _normalise_vectors(sample, n_subspaces * settings.subspace_width)
    return Quantiser.fit(
        points,
        min(n_lists, ceil(sample_size / _SAMPLE_PER_LIST)),
        settings.subspace_width,
    )


def _encode_vectors(
    vectors_df: DataFrame, quantiser: Broadcast[Quantiser], probe_radius: float
) -> DataFrame:
    """Add each vector's assigned list (``home``), PQ ``codes``, ``error`` and ``probed`` lists."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = quantiser.value
        for batch in batches:
            for start in range(0, len(batch), index.rows_at_once):
                chunk = batch.slice(start, index.rows_at_once)
                points = _normalise_vectors(chunk["embedding"], index.width)
                list_ids, codes, errors = index.encode(points)
                probe_mask = index.probes(points, list_ids, probe_radius)
                probed_lists = pa.ListArray.from_arrays(
                    counts_to_offsets(probe_mask.sum(1)), probe_mask.nonzero()[1]
                )
                yield *chunk.columns, list_ids, [
                    *map(bytes, codes)
                ], errors, probed_lists

    encoding_schema = "home int, codes binary, error double, probed array<int>"
    return map_partitions(
        vectors_df, encode, f"{vectors_df.schema.toDDL()}, {encoding_schema}"
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, index: Quantiser, radius: float, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar probe-member pairs, excluding those another tile emits."""
    probes = np.flatnonzero(tile["is_probe"])
    members = np.flatnonzero(tile["is_member"])
    if not len(probes) or not len(members):
        return probes[:0], members[:0]
    member_batch = tile.take(members)
    vectors = tile["embedding"]
    codes = np.frombuffer(
        b"".join(member_batch["codes"].to_pylist()), np.uint8
    ).reshape(len(members), -1)
    points = _normalise_vectors(vectors.take(probes), index.width)
    list_id = tile["list"][0].as_py()
    is_candidate = (
        index.least_distances(points, list_id, codes, member_batch["error"].to_numpy())
        <= radius
    )

    # Vectors that probe each other's lists are paired twice. Keep only the earlier vector's probe.
    probe_mask = np.zeros((len(index.centres), len(members)), bool)
    probe_mask[
        member_batch["probed"].flatten(), member_batch["probed"].value_parent_indices()
    ] = True
    is_candidate &= ~probe_mask[tile["home"].to_numpy()[probes]] | (
        probes[:, None] < members
    )

    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    dimension = tile["dimension"][0].as_py()
    probes = probes[row_mask]
    members = members[column_mask]
    cosines = (
        _normalise_vectors(vectors.take(probes), dimension)
        @ _normalise_vectors(vectors.take(members), dimension).T
    )
    left, right = np.nonzero(
        is_candidate[np.ix_(row_mask, column_mask)] & (cosines >= min_cosine)
    )
    return probes[left], members[right]


def _normalise_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """L2-normalise vectors, then zero-pad or truncate them. Resizing never increases a distance."""
    values = vectors.flatten().to_numpy().astype(float)
    sizes = vectors.value_lengths().to_numpy()
    rows = parent_indices(sizes)
    starts = counts_to_offsets(sizes)[:-1]
    values /= np.maximum.reduceat(np.abs(values), starts)[rows]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    matrix = np.zeros((len(sizes), dimension))
    in_bounds = np.arange(len(values)) - starts[rows] < dimension
    matrix[np.arange(dimension) < sizes[:, None]] = values[in_bounds]
    return matrix
