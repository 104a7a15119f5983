"""SimHash fingerprints and neighbour search by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from payvigil.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    iter_weighted_slices,
    concat_ranges,
    union_sets,
    iter_group_batches,
)
from payvigil.llm.tasks import Columns, map_groups, map_keyed_records
from payvigil.operators.joins import lookup_join
from payvigil.workspace import materialize

BUCKET_LIMIT = 4_096

_BITS, _ALL = 64, ~np.uint64(0)
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101
_BYTE_CAPACITY = 255
_BLOCKS_PER_BATCH = 1 << 14
_BUCKET_KEYS = ["mask", "masked"]
_BUCKET_ENTRY_DTYPE = np.dtype(
    [("bucket", "<i8"), ("node", "<i8"), ("fingerprint", "<i8")]
)


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each row's feature hashes, or 0 for an empty row."""
    counts = np.diff(offsets)
    # Each addition counts one bit position in all eight bytes. Chunking prevents byte overflow.
    n_chunks = -(-counts // _BYTE_CAPACITY)
    rows = parent_indices(n_chunks)
    fingerprints = np.zeros(len(counts), np.int64)
    chunk_starts = (
        offsets[rows]
        + concat_ranges(np.zeros_like(n_chunks), n_chunks) * _BYTE_CAPACITY
    )
    sums = [
        np.add.reduceat(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_starts)
        for bit in range(8)
    ]
    chunk_sums = np.stack([lanes.view(np.uint8) for lanes in sums], axis=1).reshape(
        -1, _BITS
    )
    totals = np.add.reduceat(
        chunk_sums[n_chunks[rows] > 1], counts_to_offsets(n_chunks[n_chunks > 1])[:-1]
    )
    for row_mask, bit_counts in (n_chunks == 1, chunk_sums[n_chunks[rows] == 1]), (
        n_chunks > 1,
        totals,
    ):
        thresholds = (counts[row_mask, None] // 2).astype(bit_counts.dtype)
        fingerprints[row_mask] = np.packbits(
            bit_counts > thresholds, bitorder="little"
        ).view("<i8")
    return fingerprints


def link_hamming_neighbours(
    nodes: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Connect nodes whose distinct ``fingerprint`` values differ in at most ``radius`` bits.

    Returns star graph edges as ``hub`` and ``node``. Any two neighbours share a hub, or one is the
    other's hub, and a path of neighbours connects each node to its hub. The row count is therefore
    linear in the size of a cluster rather than quadratic.
    """

    def find_roots(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows = np.arange(offsets[-1])
        roots = np.arange(offsets[-1])
        ends = np.repeat(offsets[1:], np.diff(offsets))
        for left, right in find_hamming_pairs(fingerprints, rows + 1, ends, radius):
            union_sets(roots, left, right)
        return roots

    def build_edges(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        roots = find_roots(batch["fingerprint"].to_numpy(), offsets)
        leaves = np.flatnonzero(roots != np.arange(len(batch)))
        yield batch["node"].take(roots[leaves]), batch["node"].take(leaves)

    def to_keyed_records(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        columns = [batch[name].to_numpy() for name in _BUCKET_ENTRY_DTYPE.names]
        return columns[0], np.stack(columns, axis=1).view(_BUCKET_ENTRY_DTYPE).ravel()

    def build_integer_edges(records: np.ndarray) -> Iterator[Columns]:
        for entries, offsets in iter_group_batches(records, "bucket"):
            roots = find_roots(entries["fingerprint"], offsets)
            node_ids = entries["node"]
            min_ids = node_ids.copy()
            np.minimum.at(min_ids, roots, node_ids)
            leaves = np.flatnonzero(min_ids[roots] != node_ids)
            yield min_ids[roots[leaves]], node_ids[leaves]

    schema = nodes.select(col("node").alias("hub"), "node").schema
    buckets_df = assign_pigeonhole_buckets(
        nodes.select("node", "fingerprint"), radius, bucket_limit
    )
    if not isinstance(schema["node"].dataType, IntegralType):
        return map_groups(buckets_df, _BUCKET_KEYS, build_edges, schema)
    # Sorting by a single integer key is much faster. Colliding buckets are searched together.
    buckets_df = buckets_df.select(
        xxhash64(*_BUCKET_KEYS).alias("bucket"), "node", "fingerprint"
    )
    return map_keyed_records(
        buckets_df,
        to_keyed_records,
        _BUCKET_ENTRY_DTYPE,
        buckets_df.count(),
        build_integer_edges,
        schema,
    )


def assign_pigeonhole_buckets(nodes: DataFrame, radius: int, limit: int) -> DataFrame:
    """Assign distinct fingerprints to size-bounded buckets so that any two neighbours share one.

    Two fingerprints within ``radius`` agree on at least one of ``radius + 1`` blocks of bits. Those
    in an oversized bucket differ only in the remaining bits, so it is split recursively on those.
    """
    limit, completed_dfs = max(limit, 1 << radius), []
    masks, pending_df = [0], nodes.withColumn("mask", lit(0).cast("long"))
    while masks:
        entries = (
            f"{mask}L, array({', '.join(_refine_mask(mask, radius))})" for mask in masks
        )
        bucketed_df = pending_df.withColumn(
            "mask", explode(expr(f"map({', '.join(entries)})[mask]"))
        )
        bucketed_df = bucketed_df.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes_df = bucketed_df.groupBy(*_BUCKET_KEYS).count()
        oversized_df = materialize(
            sizes_df.where(col("count") > limit).select(*_BUCKET_KEYS)
        )
        # Safe to collect: the number of masks is bounded by the radius and the depth alone.
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        completed_dfs.append(
            lookup_join(bucketed_df, oversized_df, _BUCKET_KEYS, "left_anti")
            if masks
            else bucketed_df
        )
        pending_df = (
            materialize(
                lookup_join(bucketed_df, oversized_df, _BUCKET_KEYS, "left_semi")
            )
            if masks
            else None
        )
    return reduce(DataFrame.unionByName, completed_dfs)


def _refine_mask(mask: int, radius: int) -> Iterator[str]:
    """Extend the mask with each block of its unset bits, and return the results as SQL literals."""
    bit_values = [1 << bit for bit in range(_BITS - 1)] + [-1 << (_BITS - 1)]
    unset_bits = [value for value in bit_values if not mask & value]
    return (
        f"{mask + sum(unset_bits[block :: radius + 1])}L" for block in range(radius + 1)
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with the rows in its ``[start, end)`` range that are within the Hamming radius.

    The fingerprints are bit-sliced: word ``b`` of plane ``i`` holds bit ``i`` of the 64
    rows of block ``b``, so one bitwise operation updates 64 distances.
    """
    values = np.pad(fingerprints, (0, -len(fingerprints) % _BITS)).view(np.uint64)
    planes = np.packbits(_unpack_bits(values).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )
    first_block = starts // _BITS
    block_counts = np.where(ends > starts, (ends - 1) // _BITS - first_block + 1, 0)
    for rows in iter_weighted_slices(block_counts, _BLOCKS_PER_BATCH):
        probes = parent_indices(block_counts[rows]) + rows.start
        blocks = concat_ranges(first_block[rows], block_counts[rows])
        lanes = _lane_start_mask(starts[probes], blocks) & ~_lane_start_mask(
            ends[probes], blocks
        )
        matched, lanes = _match_lanes_within_radius(
            planes, values[probes], blocks, lanes, radius
        )
        hits, lane_indices = np.nonzero(_unpack_bits(lanes))
        yield probes[matched[hits]], blocks[matched[hits]] * _BITS + lane_indices


def _match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the given lanes of a block; return matching indices and lane masks.

    The counters are also bit-sliced. They are initialised to overflow exactly when the radius is
    exceeded, and a block is pruned once all its lanes have overflowed.
    """
    counter_bits, indices = max(radius.bit_length(), 1), np.arange(len(probes))
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full_like(lanes, _ALL if initial_count >> bit & 1 else 0)
        for bit in range(counter_bits)
    ]
    for start_bit in range(0, _BITS, 8):
        for bit in range(start_bit, start_bit + 8, 2):
            low_diff, high_diff = (
                planes[pos][blocks] ^ -(probes >> pos & 1) for pos in (bit, bit + 1)
            )
            parity = low_diff ^ high_diff
            carry = low_diff & high_diff | parity & counters[0]
            counters[0] ^= parity
            for level in range(1, counter_bits):
                counters[level], carry = (
                    counters[level] ^ carry,
                    counters[level] & carry,
                )
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes != 0)
        indices, probes, blocks, lanes, *counters = (
            state[active] for state in (indices, probes, blocks, lanes, *counters)
        )
    return indices, lanes


def _lane_start_mask(rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _ALL << np.clip(rows - blocks * _BITS, 0, _BITS).astype(np.uint64)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, _BITS)
