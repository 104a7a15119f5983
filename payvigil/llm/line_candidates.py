"""Character-based candidate generation for the line edit-distance check.

Changing one word flips many bits of a line's SimHash, so SimHash alone misses most edited lines.
Here the shortest lines are blocked on common subsequences, which has no false negatives. All other
lines use MinHash LSH over character n-grams, which can miss a pair by chance.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    substring,
    xxhash64,
)

from payvigil.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_offsets,
    iter_weighted_slices,
    concat_ranges,
    argsort_by_high_bits,
    iter_tile_pairs,
    union_sets,
    iter_group_batches,
)
from payvigil.llm.edit_distance import max_edit_distance
from payvigil.llm.frames import assign_tiles
from payvigil.llm.tasks import (
    Columns,
    as_byte_matrix,
    map_groups_in_passes,
    map_keyed_records,
)
from payvigil.operators.joins import lookup_join
from payvigil.workspace import IterationState, materialize, working_tables

_MAX_SHORT_LINE_LENGTH = 14
_NUMBER_PATTERN = re.compile("[0-9]+")
# Maps n-gram size in bytes to the min and max length of a pair's longer line. Long lines need
# larger n-grams because they would share short ones by chance.
_LENGTH_RANGE_BY_NGRAM = {
    3: (_MAX_SHORT_LINE_LENGTH + 1, 32),
    5: (33, 96),
    8: (97, np.inf),
}
_BANDS, _BAND_VALUES = 32, 3
_NUM_HASHES = _BANDS * _BAND_VALUES
_MULTIPLIERS = [xxhash.xxh32_intdigest(b"", n) | 1 for n in range(_NUM_HASHES)]
# Ratios of consecutive multipliers (mod 2**32), so one array can be updated in place for each hash.
_FACTORS = np.uint32(
    [b * pow(a, -1, 1 << 32) % (1 << 32) for a, b in pairwise([1, *_MULTIPLIERS])]
)
# With fewer matching hashes, a band collision is a false positive caused by a few common words.
_MIN_MATCHING_HASHES = _NUM_HASHES // 5
# Shuffle the bands in multiple passes to limit disk usage.
_NUM_PASSES = 2
_BAND_ENTRY_DTYPE = np.dtype([("band", f"V{2 * _BAND_VALUES}"), ("node", "<i8")])
_MEMBER_DTYPE = np.dtype(
    [("hub", "<i8"), ("digest", "<i8"), ("sketch", "u1", _NUM_HASHES)]
)
_CHARACTERS_AT_ONCE = 1 << 17
_GRAMS_AT_ONCE = 1 << 14
_SKETCHES_AT_ONCE = 1 << 14


def blocking_keys(line: str, min_similarity: float) -> list[int]:
    """Return hashed blocking keys such that any two similar short lines share at least one.

    Short lines have at most ``_MAX_SHORT_LINE_LENGTH`` characters. Lines of any length that differ
    only in their numbers, such as dated footers, also share a key.
    """
    has_number = any(map(line.__contains__, string.digits))
    if len(line) > _MAX_SHORT_LINE_LENGTH and not has_number:
        return []
    sizes = {
        n - max_edit_distance(n, min_similarity)
        for n in range(len(line), _MAX_SHORT_LINE_LENGTH + 1)
    }
    variants = {
        "".join(chars).encode() for size in sizes for chars in combinations(line, size)
    }
    if has_number:
        variants.add(_NUMBER_PATTERN.sub("#", line).encode())
    return [xxhash.xxh3_64_intdigest(variant) >> 1 for variant in variants]


def batch_blocking_keys(
    lines: pa.LargeStringArray, min_similarity: float
) -> pa.ListArray:
    """Return each line's :func:`blocking_keys`. Most are long and digit-free, so they have none."""
    data = as_byte_matrix(lines, 1).ravel()
    sizes = pc.binary_length(lines).to_numpy()
    num_digits = np.diff(
        np.flatnonzero(data - ord("0") < 10).searchsorted(counts_to_offsets(sizes))
    )
    is_short = (sizes > 0) & (
        pc.utf8_length(lines).to_numpy() <= _MAX_SHORT_LINE_LENGTH
    )
    rows = np.flatnonzero(is_short | (num_digits > 0))
    key_counts = np.zeros(len(lines), np.int64)
    keys = [
        blocking_keys(line, min_similarity) for line in lines.take(rows).to_pylist()
    ]
    key_counts[rows] = [*map(len, keys)]
    values = np.fromiter(chain.from_iterable(keys), np.int64)
    return pa.ListArray.from_arrays(counts_to_offsets(key_counts), values)


def sketches(
    lines: Sequence[str] | pa.Array, min_similarity: float
) -> list[list[bytes]]:
    """Return each line's MinHash sketches, one per n-gram size at which it could have a match."""
    lines = pa.array(lines, pa.large_string())
    line_sketches = [[] for _ in range(len(lines))]
    lengths = pc.utf8_length(lines).to_numpy()
    for ngram_size, (min_length, max_length) in _LENGTH_RANGE_BY_NGRAM.items():
        min_length = max(min_length - max_edit_distance(min_length, min_similarity), 1)
        eligible_rows = np.flatnonzero(
            (lengths >= min_length) & (lengths <= max_length)
        )
        for chunk in iter_weighted_slices(lengths[eligible_rows], _CHARACTERS_AT_ONCE):
            rows = eligible_rows[chunk]
            minhashes = _compute_minhashes(lines.take(rows), ngram_size)
            for row, sketch in zip(
                rows.tolist(), minhashes.view(f"V{2 * _NUM_HASHES}").ravel().tolist()
            ):
                line_sketches[row].append(sketch)
    return line_sketches


def _compute_minhashes(lines: pa.LargeStringArray, ngram_size: int) -> np.ndarray:
    """Return each line's 16-bit MinHash values as all low bytes followed by all high bytes."""
    padding = pa.scalar("  ", lines.type)
    padded = pc.binary_join_element_wise(padding, padding, lines)
    sizes = pc.binary_length(padded).to_numpy()
    starts = counts_to_offsets(sizes)[:-1]
    counts = np.maximum(sizes - ngram_size + 1, 1)
    hashes = _hash_ngrams(as_byte_matrix(padded, 1).tobytes(), ngram_size)
    # N-grams that cross a line boundary reuse their line's first hash, so no minimum is affected.
    hashes[concat_ranges(starts + counts, sizes - counts)] = np.repeat(
        hashes[starts], sizes - counts
    )
    minhashes = np.empty((_NUM_HASHES, len(lines)), np.uint32)
    for factor, values in zip(_FACTORS, minhashes):
        np.minimum.reduceat(np.multiply(hashes, factor, out=hashes), starts, out=values)
    return np.vstack([minhashes, minhashes >> 8]).T.astype(np.uint8, order="C")


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    """Return a 32-bit hash of the n-gram starting at each byte offset."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    hashes = _allocate_aligned(len(data))
    for start in range(0, len(data), _GRAMS_AT_ONCE):
        ngrams = windows[start : start + _GRAMS_AT_ONCE].copy()
        if ngram_size < 8:
            ngrams &= (1 << 8 * ngram_size) - 1
        ngrams *= HASH_MULTIPLIER
        ngrams ^= ngrams >> 32
        ngrams *= HASH_MULTIPLIER
        hashes[start : start + _GRAMS_AT_ONCE] = np.right_shift(ngrams, 32, out=ngrams)
    return hashes


def _allocate_aligned(count: int) -> np.ndarray:
    """Allocate a uint32 array aligned to a cache line, where SIMD operations are fastest."""
    buffer = np.empty(count + 16, np.uint32)
    return buffer[-buffer.ctypes.data % 64 // 4 :][:count]


def group_by_blocking_keys(lines: DataFrame) -> DataFrame:
    """Group lines that share any of their ``keys``, as ``hub`` (group id) and ``digest`` rows."""
    keyed = lines.select("digest", explode("keys").alias("key")).distinct()
    blocks = keyed.groupBy("key").agg(
        F.min("digest").alias("hub"), F.count("*").alias("lines")
    )
    return lookup_join(keyed, blocks.where("lines > 1"), ["key"], "inner").select(
        "hub", "digest"
    )


def group_by_lsh_bands(lines: DataFrame, tile_rows: int) -> DataFrame:
    """Group lines whose ``sketches`` share an LSH band under a ``hub``, dropping false positives."""

    def encode_members(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hubs = batch["hub"].to_numpy()
        members = np.empty(len(batch), _MEMBER_DTYPE)
        members["hub"], members["digest"] = hubs, batch["digest"].to_numpy()
        members["sketch"] = as_byte_matrix(batch["sketch"], _NUM_HASHES)
        return hubs, members

    def cluster_buckets(records: np.ndarray) -> Iterator[Columns]:
        for members, offsets in iter_group_batches(records, "hub"):
            minhashes = members["sketch"].copy()
            all_true = np.ones(len(members), bool)
            yield _cluster_matching_sketches(
                minhashes, members["digest"], offsets, all_true, all_true
            )

    nodes = lines.select("digest", explode("sketches").alias("sketch"))
    nodes = nodes.withColumn("node", xxhash64("digest", "sketch"))
    num_lines = lines.count()
    state = IterationState(lines.sparkSession)
    with working_tables(lines.sparkSession) as store:
        edges = state.advance(
            _build_band_edges(nodes.select("node", "sketch"), num_lines, store)
        )
    # The low bytes match whenever the full values do and take half the space. Duplicates rarely
    # share a partition, so skip map-side deduplication before the shuffle.
    nodes = nodes.withColumn("sketch", substring("sketch", 1, _NUM_HASHES))
    nodes = nodes.repartition("node").distinct()
    with working_tables(lines.sparkSession) as store:
        bucket_sizes = store(edges.groupBy("hub").count())
        oversized_buckets = materialize(bucket_sizes.where(col("count") >= tile_rows))
        members = state.advance(
            nodes.join(edges.union(bucket_sizes.select("hub", "hub")), "node")
        )
    small_bucket_members = lookup_join(
        members.drop("node"), oversized_buckets, ["hub"], "left_anti"
    )
    groups = map_keyed_records(
        small_bucket_members,
        encode_members,
        _MEMBER_DTYPE,
        members.count(),
        cluster_buckets,
        "hub long, digest long",
    )
    with working_tables(lines.sparkSession) as store:
        if not oversized_buckets.isEmpty():
            oversized_members = store(
                lookup_join(members, oversized_buckets, ["hub"], "left_semi")
            )
            groups = groups.union(
                _group_oversized_buckets(oversized_members, tile_rows, num_lines, store)
            )
        return state.advance(groups)


def _group_oversized_buckets(
    members: DataFrame,
    tile_rows: int,
    rows_per_pass: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Group matching sketches within buckets that are too large for a single task.

    Sketches that match their hub already form one group. Only the rest are compared with the whole
    bucket, so a bucket skewed by near-duplicates costs one comparison per near-duplicate.
    """

    def sketches_differ(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            ~_sketches_match(
                as_byte_matrix(left, _NUM_HASHES), as_byte_matrix(right, _NUM_HASHES)
            )
        )

    def cluster_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        digests, *masks = (
            np.asarray(batch[name]) for name in ("digest", "is_probe", "is_member")
        )
        yield _cluster_matching_sketches(
            as_byte_matrix(batch["sketch"], _NUM_HASHES), digests, offsets, *masks
        )

    hubs = members.where("node = hub").select("hub", "digest", "sketch")
    members = store(
        lookup_join(
            members, store(hubs.toDF("hub", "leader", "theirs")), ["hub"], "inner"
        )
        .withColumn(
            "is_member", arrow_udf(sketches_differ, "boolean")("sketch", "theirs")
        )
        .drop("theirs")
    )
    tiled = assign_tiles(members.drop("leader"), ["hub"], tile_rows)
    tile_groups = map_groups_in_passes(
        tiled, ["hub", "tile"], cluster_tiles, "hub long, digest long", rows_per_pass
    )
    hub_matches = members.where("NOT is_member AND node != hub")
    return tile_groups.union(
        hub_matches.select("leader", explode(array("leader", "digest")))
    )


def _cluster_matching_sketches(
    minhashes: np.ndarray,
    digests: np.ndarray,
    offsets: np.ndarray,
    is_probe: np.ndarray,
    is_member: np.ndarray,
) -> Columns:
    """Find the connected components of matching sketches within each tile.

    Returns the component's minimum digest alongside each member's digest, omitting singletons.
    """
    roots = np.arange(len(minhashes))
    for left, right in iter_tile_pairs(offsets, is_probe, is_member, _SKETCHES_AT_ONCE):
        is_duplicate_pair = (left > right) & is_member[left] & is_probe[right]
        should_compare = ~is_duplicate_pair & (roots[left] != roots[right])
        left = left[should_compare]
        right = right[should_compare]
        is_match = _sketches_match(minhashes.take(left, 0), minhashes.take(right, 0))
        union_sets(roots, left[is_match], right[is_match])
    hubs = digests.copy()
    rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
    np.minimum.at(hubs, roots, digests)
    return hubs[roots[rows]], digests[rows]


def _build_band_edges(
    nodes: DataFrame, num_lines: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build edges from the smallest node (``hub``) in each LSH bucket to every other ``node``."""
    size = _NUM_HASHES // _NUM_PASSES
    bands_per_pass = _BANDS // _NUM_PASSES

    def encode_bands(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        raw_bytes = as_byte_matrix(batch["sketch"], 2 * size)
        minhashes = np.zeros(len(batch) * size + 4, "<u2")
        minhashes[:-4] = (
            raw_bytes[:, size:].astype(np.uint16) << 8 | raw_bytes[:, :size]
        ).ravel()
        keys = _band_keys(minhashes, len(batch) * bands_per_pass, 2 * _BAND_VALUES)
        entries = np.empty(len(keys), _BAND_ENTRY_DTYPE)
        # Each key's padding bytes overlap the node field, so the node must be written afterwards.
        np.ndarray(len(keys), "<u8", entries, strides=_BAND_ENTRY_DTYPE.itemsize)[:] = (
            keys
        )
        entries["node"] = np.repeat(batch["node"].to_numpy(), bands_per_pass)
        return keys, entries

    def find_collisions(entries: np.ndarray) -> Iterator[Columns]:
        keys = _band_keys(entries, len(entries), _BAND_ENTRY_DTYPE.itemsize)
        order, is_tied = argsort_by_high_bits(keys * HASH_MULTIPLIER)
        rows = order[np.append(is_tied, False) | np.append(False, is_tied)]
        collisions = np.rec.fromarrays(
            [keys.take(rows), entries["node"][rows]], names="band,node"
        )
        for buckets, offsets in iter_group_batches(collisions, "band"):
            node_ids = buckets["node"]
            hubs = np.repeat(
                np.minimum.reduceat(node_ids, offsets[:-1]), np.diff(offsets)
            )
            yield hubs[hubs != node_ids], node_ids[hubs != node_ids]

    def build_pass_edges(pass_index: int) -> DataFrame:
        byte_slices = (
            substring("sketch", start + pass_index * size, size)
            for start in (1, 1 + _NUM_HASHES)
        )
        pass_nodes = nodes.withColumn("sketch", concat(*byte_slices))
        return store(
            map_keyed_records(
                pass_nodes,
                encode_bands,
                _BAND_ENTRY_DTYPE,
                num_lines * bands_per_pass,
                find_collisions,
                "hub long, node long",
            )
        )

    return reduce(DataFrame.union, map(build_pass_edges, range(_NUM_PASSES))).distinct()


def _band_keys(records: np.ndarray, count: int, stride: int) -> np.ndarray:
    """Read the band at the start of each ``stride``-byte record as an integer key."""
    return (
        np.ndarray(count, "<u8", records, strides=stride) & (1 << 16 * _BAND_VALUES) - 1
    )


def _sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", (left == right).view(np.uint8)) >= _MIN_MATCHING_HASHES
