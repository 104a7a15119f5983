"""Verify candidate lines by edit similarity and group them into connected components.

A candidate bucket can hold any number of lines. Lines similar to an earlier line become *followers*
of that leader (``head``), so each variant costs one comparison however many buckets it appears in.
Only leaders are compared pairwise. Followers are rechecked only if their leaders are unconnected
but close enough that the triangle inequality cannot rule out a match. None of these steps
introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from payvigil.llm.arrays import (
    parent_indices,
    find_run_starts,
    iter_tile_pairs,
    union_sets,
)
from payvigil.llm.frames import assign_tiles
from payvigil.llm.tasks import Columns, map_groups, map_groups_in_passes
from payvigil.llm.text_pairs import TextPairComparator
from payvigil.operators.components import connected_components
from payvigil.operators.joins import lookup_join
from payvigil.workspace import materialize, working_tables

# When sizing salted groups and tiles, a line counts as one row per this many bytes.
_LINE_BYTES = 4_096
# Minimum target group size when salting a large bucket. Each salted group picks its own leaders.
_ROWS_PER_SALT = 1_024
# Maximum extra rounds of leader selection for unmatched lines. The rest are compared in tiles.
_MAX_EXTRA_LEADERS = 8
# Each leader carries this many of its smallest bucket IDs, to detect pairs that also share one.
_KNOWN_HUBS, _NO_HUB = 4, (1 << 63) - 1


def find_near_duplicate_lines(
    lines: DataFrame,
    buckets: DataFrame,
    radius: int,
    min_similarity: float,
    tile_rows: int,
) -> DataFrame:
    """Return the position of each distinct line that transitively matches an earlier line.

    ``lines`` holds each line's ``first`` position, ``fingerprint`` and normalised ``text``.
    ``buckets`` maps any two fingerprints within Hamming distance ``radius`` to a common bucket ID
    (``hub``). Lines may also list their own bucket IDs in ``hubs``; lines that share one are
    compared regardless of distance.
    """
    with working_tables(lines.sparkSession) as store:
        lines = store(assign_leaders(lines, min_similarity, tile_rows))
        leader_pairs = compare_leaders(
            lines, buckets, radius, min_similarity, tile_rows
        )
        edges, uncertain = (
            leader_pairs.where(cond).drop("linked") for cond in ("linked", "NOT linked")
        )
        groups = connected_components(store(edges.distinct()))
        uncertain = store(
            _with_groups(uncertain.distinct(), groups).where("one_group != other_group")
        )
        if not uncertain.isEmpty():
            group_edges = store(
                _resolve_uncertain_pairs(uncertain, lines, min_similarity, tile_rows)
            )
            groups = groups.union(connected_components(group_edges))
        followers = lines.where("first != head").select("first")
        return materialize(
            followers.union(groups.where("node != component").select("node"))
        )


def assign_leaders(
    lines: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Add each line's leader (``head``), which is either itself or a similar earlier line.

    Each leader also gets its cluster's ``size`` (including itself), ``longest`` line length, and
    ``spread``, an upper bound on the edit distance to any of its followers.
    """

    def cluster_lines(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        comparator = TextPairComparator(batch["text"], min_similarity)
        group_ids = parent_indices(np.diff(offsets))
        leaders = np.arange(len(batch))
        unmatched = np.arange(len(batch))
        spreads = np.zeros(len(batch), np.int64)
        max_lengths = comparator.lengths.copy()
        for _ in range(1 + _MAX_EXTRA_LEADERS):
            starts = find_run_starts(group_ids[unmatched])
            candidates = np.repeat(
                unmatched[starts], np.diff(starts, append=len(unmatched))
            )
            candidates = np.delete(candidates, starts)
            unmatched = np.delete(unmatched, starts)
            edits = comparator.edits_if_similar(candidates, unmatched)
            leaders[unmatched[edits >= 0]] = candidates[edits >= 0]
            np.maximum.at(spreads, candidates, edits)
            unmatched = unmatched[edits < 0]
            unmatched = unmatched[
                np.bincount(group_ids[unmatched])[group_ids[unmatched]]
                > _MAX_EXTRA_LEADERS
            ]
        np.maximum.at(max_lengths, leaders, comparator.lengths)
        leader_columns = batch["node"].take(leaders), np.bincount(
            leaders, minlength=len(batch)
        )
        yield *batch.select(columns).columns, *leader_columns, max_lengths, spreads

    columns = lines.columns
    node_type = lines.schema["first"].dataType.simpleString()
    leader_schema = StructType.fromDDL(
        f"head {node_type}, size long, longest long, spread long"
    )
    # A bucket ID is the minimum hash of its lines, so a line's smallest ID is usually its largest bucket.
    primary_bucket = coalesce(array_min(_hubs_or_empty(lines)), "fingerprint")
    bucketed = lines.withColumns({"home": primary_bucket, "node": col("first")})
    num_salts = ceil(F.sum(_line_weight()) / max(tile_rows, _ROWS_PER_SALT)).alias(
        "lanes"
    )
    skewed_buckets = materialize(
        bucketed.groupBy("home").agg(num_salts).where("lanes > 1")
    )
    salt = pmod(xxhash64("node"), coalesce("lanes", lit(1)))
    salted = lookup_join(bucketed, skewed_buckets, ["home"]).withColumn("lane", salt)
    return map_groups(
        salted,
        ["home", "lane"],
        cluster_lines,
        StructType([*lines.schema, *leader_schema]),
    )


def compare_leaders(
    lines: DataFrame,
    buckets: DataFrame,
    radius: int,
    min_similarity: float,
    tile_rows: int,
) -> DataFrame:
    """Return leader pairs that are ``linked`` or could still be linked through their followers.

    A leader represents its followers in all of their buckets. Two leaders that list the same
    bucket are compared there and skipped in any shared bucket with a larger ID.
    """

    def compare_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        columns = "fingerprint", "is_probe", "is_member", "spread", "longest"
        fingerprints, is_probe, is_member, spreads, max_lengths = (
            np.asarray(batch[c]) for c in columns
        )
        comparator = TextPairComparator(batch["text"], min_similarity)
        roots = np.arange(len(batch))
        known_buckets = batch["known"].flatten().to_numpy().reshape(-1, _KNOWN_HUBS)
        lower_buckets = np.where(
            known_buckets < batch["hub"].to_numpy()[:, None], known_buckets, _NO_HUB
        ).T.copy()
        uncertain = np.empty((2, 0), np.int64)
        for left, right in iter_tile_pairs(offsets, is_probe, is_member):
            in_radius = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= radius
            )
            is_candidate = in_radius & (left < right) & (roots[left] != roots[right])
            pairs = np.stack([left[is_candidate], right[is_candidate]])
            pairs = pairs[:, ~_have_common_hub(lower_buckets, *pairs)]
            max_edits = comparator.allowed(*max_lengths[pairs]) + spreads[pairs].sum(
                axis=0
            )
            edits = comparator.edits_within(*pairs, max_edits)
            pairs = pairs[:, edits >= 0]
            edits = edits[edits >= 0]
            is_similar = edits <= comparator.allowed(*comparator.lengths[pairs])
            is_similar[~is_similar] = (
                comparator.edits_if_similar(*pairs[:, ~is_similar]) >= 0
            )
            union_sets(roots, *pairs[:, is_similar])
            uncertain = np.hstack([uncertain, pairs[:, ~is_similar]])
            uncertain = uncertain[:, np.not_equal(*roots[uncertain])]
        merged = np.flatnonzero(roots != np.arange(len(batch)))
        left, right = np.hstack([[roots[merged], merged], uncertain])
        yield batch["node"].take(left), batch["node"].take(right), roots[left] == roots[
            right
        ]

    fingerprint_buckets = lookup_join(
        lines.select("fingerprint", "head"), buckets, ["fingerprint"], "inner"
    )
    explicit_buckets = lines.select("head", explode(_hubs_or_empty(lines)).alias("hub"))
    memberships = fingerprint_buckets.unionByName(
        explicit_buckets.withColumn("fingerprint", col("hub"))
    )
    known_buckets = sort_array(_hubs_or_empty(lines))
    known_buckets = array(
        *(coalesce(get(known_buckets, i), lit(_NO_HUB)) for i in range(_KNOWN_HUBS))
    )
    leaders = lines.where("first = head").withColumn("known", known_buckets)
    leaders = leaders.select("head", "text", "spread", "longest", "known")
    node_type = lines.schema["head"].dataType.simpleString()
    with working_tables(lines.sparkSession) as store:
        memberships = store(memberships.distinct())
        bucket_flags = memberships.groupBy("hub").agg(
            (F.min("head") != F.max("head")).alias("is_mixed")
        )
        memberships = lookup_join(
            memberships, bucket_flags.where("is_mixed"), ["hub"], "left_semi"
        )
        candidates = lookup_join(
            memberships, leaders, ["head"], "inner"
        ).withColumnRenamed("head", "node")
        schema = f"one {node_type}, other {node_type}, linked boolean"
        return _map_tiles(
            candidates.withColumn("is_member", lit(True)),
            tile_rows,
            compare_tiles,
            schema,
        )


def _have_common_hub(
    bucket_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose columns in ``bucket_ids`` share a value."""
    shared = np.zeros(len(left), bool)
    right_ids = bucket_ids.take(right, 1)
    for left_ids in bucket_ids.take(left, 1):
        shared |= (left_ids != _NO_HUB) & (left_ids == right_ids).any(axis=0)
    return shared


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``one_group`` and ``other_group``, the earliest leader in each side's component."""
    for side in ("one", "other"):
        pairs = lookup_join(
            pairs, groups.where("node != component").toDF(side, "component"), [side]
        )
        pairs = pairs.withColumn(f"{side}_group", coalesce("component", side)).drop(
            "component"
        )
    return pairs


def _resolve_uncertain_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Compare the clusters of each uncertain leader pair and return the group pairs that match.

    The larger cluster's lines are tiled once for all the clusters it is paired with. One match is
    enough, so within a batch the search for a group pair stops at the first match.
    """

    def find_matches(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        columns = "asks", "is_probe", "is_member"
        is_query, is_probe, is_member = (np.asarray(batch[name]) for name in columns)
        pair_ids = batch["gap"].dictionary_encode().indices.to_numpy()
        comparator = TextPairComparator(batch["text"], min_similarity)
        match_rows = np.full(len(batch), -1)
        for left, right in iter_tile_pairs(offsets, is_query & is_probe, is_member):
            is_pending = match_rows[pair_ids[left]] < 0
            rows = left[is_pending][
                comparator.edits_if_similar(left[is_pending], right[is_pending]) >= 0
            ]
            match_rows[pair_ids[rows]] = rows
        yield batch["groups"].take(match_rows[match_rows >= 0]).flatten()

    sizes = lines.where("first = head").select("head", "size")
    for side in ("one", "other"):
        pairs = lookup_join(pairs, sizes.toDF(side, "size"), [side], "inner")
        pairs = pairs.withColumn(side, struct("size", col(side).alias("head"))).drop(
            "size"
        )
    side_exprs = "greatest(one, other).head AS larger", "least(one, other).head AS head"
    pairs = materialize(
        pairs.selectExpr(*side_exprs, "struct(one_group, other_group) AS groups")
    )
    larger = pairs.selectExpr("larger", "larger AS head").distinct()
    sides = pairs.unionByName(larger, allowMissingColumns=True).selectExpr(
        "head",
        "groups",
        "string(larger) AS hub",
        "coalesce(string(groups), '') AS gap",
        "head != larger AS asks",
        "head = larger AS is_member",
    )
    candidates = lookup_join(
        lines.selectExpr("head", "first AS node", "text"), sides, ["head"], "inner"
    )
    node_type = lines.schema["head"].dataType.simpleString()
    return _map_tiles(
        candidates, tile_rows, find_matches, f"one {node_type}, other {node_type}"
    ).distinct()


def _map_tiles(
    lines: DataFrame,
    tile_rows: int,
    func: Callable[..., Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the tiles of each bucket (``hub``), shuffling two rows per line per pass."""
    with working_tables(lines.sparkSession) as store:
        lines = store(lines)
        tiled = assign_tiles(lines, ["hub"], tile_rows, _line_weight())
        return map_groups_in_passes(
            tiled, ["hub", "tile"], func, schema, 2 * lines.count()
        )


def _hubs_or_empty(lines: DataFrame) -> Column:
    return col("hubs") if "hubs" in lines.columns else array().cast("array<long>")


def _line_weight() -> Column:
    return ceil(octet_length("text") / _LINE_BYTES)
