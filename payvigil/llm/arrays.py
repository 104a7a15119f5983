"""NumPy helpers for ragged arrays: variable-length rows stored in a single flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.typing import ArrayLike

# Odd multiplier for Fibonacci hashing, which mixes a 64-bit value into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PAIRS_AT_ONCE = 1 << 18
_RECORDS_AT_ONCE = 1 << 14


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def argsort_by_high_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort 64-bit keys by their high bits, and a mask of adjacent ties.

    Each key's low bits are replaced with its index, because ``sort`` is much faster than ``argsort``.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & index_mask).view(np.int64), packed[1:] ^ packed[:-1] <= index_mask


def iter_weighted_slices(weights: ArrayLike, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose weight exceeds ``limit`` by less than their last row's."""
    start_offsets = counts_to_offsets(weights)[:-1]
    bounds = [*find_run_starts(start_offsets // limit).tolist(), len(start_offsets)]
    return (slice(start, end) for start, end in pairwise(bounds))


def iter_group_batches(
    records: np.ndarray, key: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group records by ``key`` and yield batches of whole groups with their group offsets."""
    keys = np.ascontiguousarray(records[key])
    order = np.argsort(keys)
    offsets = np.append(find_run_starts(keys.take(order)), len(keys))
    for group_slice in iter_weighted_slices(np.diff(offsets), _RECORDS_AT_ONCE):
        bounds = offsets[group_slice.start : group_slice.stop + 1]
        yield records.take(order[bounds[0] : bounds[-1]]), bounds - bounds[0]


def iter_tile_pairs(
    offsets: np.ndarray,
    is_probe: np.ndarray,
    is_member: np.ndarray,
    batch_size: int = _PAIRS_AT_ONCE,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (probe, member) index pairs within each tile, about ``batch_size`` at a time.

    Probes are processed in exponentially growing rounds, starting with the first probe of each
    tile, so that callers can skip pairs already connected by earlier rounds.
    """
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(is_member)
    probe_tiles = parent_indices(np.diff(offsets))[probes]
    member_offsets = members.searchsorted(offsets)
    ranks = np.arange(len(probes)) - probes.searchsorted(offsets)[probe_tiles]
    round_ids = np.ceil(np.log2(ranks + 1) / 3)
    for round_id in np.unique(round_ids):
        rows = probes[round_ids == round_id]
        tiles = probe_tiles[round_ids == round_id]
        starts = member_offsets[tiles]
        counts = np.diff(member_offsets)[tiles]
        for batch in iter_weighted_slices(counts, batch_size):
            yield np.repeat(rows[batch], counts[batch]), members[
                concat_ranges(starts[batch], counts[batch])
            ]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on row pairs in place, so ``roots`` maps each row to its set's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


class KeyIndex:
    """Sorted index of a small set of 64-bit keys, with a hash prefilter that rejects most misses."""

    _SLOT_BITS = 18

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self._taken = np.zeros(1 << self._SLOT_BITS, bool)
        self._taken[self._slots(self.keys)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``values`` and their indices in the sorted keys."""
        candidate_indices = np.flatnonzero(self._taken[self._slots(values)])
        key_indices = np.searchsorted(self.keys[:-1], values[candidate_indices])
        is_match = self.keys[key_indices] == values[candidate_indices]
        return candidate_indices[is_match], key_indices[is_match]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return ((values * HASH_MULTIPLIER) >> (64 - self._SLOT_BITS)).view(np.int64)
