"""Word splitting and hashing for batches of UTF-8 texts, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import xxhash
from numpy.typing import ArrayLike

from payvigil.llm.arrays import counts_to_offsets, parent_indices

_SPACE, _PADDING, _SEED = ord(" "), b" " * 8, 42

# The five primes of the XXH64 specification.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_XXH64_STRIPE_BYTES = 32


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Translation tables that map separators to spaces. Non-ASCII bytes are always part of a word.
CASED_TOKENS = _make_separator_table(string.whitespace.encode())
TOKENS = CASED_TOKENS.lower()
ALPHANUMERICS = _make_separator_table(
    bytes(b for b in range(128) if not chr(b).isalnum())
).lower()


def fold_case(text: bytes) -> bytes:
    """Lower-case all Unicode letters; the translation tables above only handle A to Z."""
    return text.decode(errors="replace").lower().encode()


class Words:
    """The words in a batch of texts, in order; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], table: bytes = ALPHANUMERICS) -> None:
        self.data = np.frombuffer(
            b" ".join([b"", *texts, _PADDING]).translate(table), np.uint8
        )
        self._solid = self.data != _SPACE
        boundaries = np.flatnonzero(self._solid[1:] != self._solid[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The XXH64 hash of each word."""
        return hash_ranges(self.data, self.starts, self.lengths)

    @cached_property
    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The words delimited by single spaces, and their start offsets plus a final offset."""
        keep_mask = self._solid.copy()
        keep_mask[:-1] |= self._solid[1:]
        keep_mask[-len(_PADDING) - 1 :] = True
        return self.data[keep_mask], counts_to_offsets(self.lengths + 1) + 1

    def normalised(self) -> list[bytes]:
        """Return each text with its words joined by single spaces."""
        data = self.joined[0].tobytes()
        starts = self.joined[1][self.offsets].tolist()
        return [data[start : end - 1] for start, end in pairwise(starts)]

    def leading_bytes(self) -> np.ndarray:
        """Return the eight bytes at each word's start offset as a little-endian integer."""
        return _unaligned_uint64_view(self.data)[self.starts]

    def character_spans(self, row: int, word_spans: ArrayLike) -> list[list[int]]:
        """Convert one text's half-open word ranges to character ranges in the original text."""
        start, end = self._text_starts[row : row + 2]
        char_offsets = counts_to_offsets(self.data[start:end] & 0xC0 != 0x80)
        first, last = (np.reshape(word_spans, (-1, 2)) + self.offsets[row] - [0, 1]).T
        byte_spans = np.stack(
            [self.starts[first], self.starts[last] + self.lengths[last]], axis=1
        )
        return char_offsets[byte_spans - start].tolist()


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute XXH64 (seed 42) for ranges of a buffer, which must end in eight padding bytes.

    A library call per word would cost several times more than the hashing itself, so ranges shorter
    than one XXH64 stripe use a vectorised implementation of its finalisation steps.
    """
    p1, p2, p3, p4, p5 = _PRIMES
    # Sort by length modulo 8, so ranges whose trailing bytes need the same steps are contiguous.
    remainders = lengths.astype(np.uint8) & 7
    order = np.argsort(remainders, kind="stable")
    bounds = remainders.take(order).searchsorted(np.arange(9, dtype=np.uint8))
    data_u64 = _unaligned_uint64_view(data)
    offsets = starts.take(order)
    sizes = lengths.take(order)
    acc = sizes.astype(np.uint64) + (p5 + _SEED)
    tail = data_u64[offsets]
    active = np.flatnonzero(sizes >= 8)
    for consumed in range(8, _XXH64_STRIPE_BYTES, 8):
        acc[active] = (
            _rotate_left(acc[active] ^ _rotate_left(tail[active] * p2, 31) * p1, 27)
            * p1
            + p4
        )
        tail[active] = data_u64[offsets[active] + consumed]
        active = active[sizes[active] >= consumed + 8]
    active = slice(bounds[4], None)
    acc[active] = (
        _rotate_left(acc[active] ^ (tail[active] & 0xFFFFFFFF) * p1, 23) * p2 + p3
    )
    tail[active] >>= 32
    for base, consumed in product((0, 4), range(3)):
        active = slice(bounds[base + consumed + 1], bounds[base + 4])
        acc[active] = (
            _rotate_left(acc[active] ^ (tail[active] >> 8 * consumed & 0xFF) * p5, 11)
            * p1
        )
    for bits, prime in (33, p2), (29, p3):
        acc ^= acc >> bits
        acc *= prime
    hashes = np.empty_like(acc)
    hashes[order] = acc ^ acc >> 32

    long_ranges = np.flatnonzero(lengths >= _XXH64_STRIPE_BYTES)
    spans = zip(starts[long_ranges].tolist(), lengths[long_ranges].tolist())
    view = data.data
    hashes[long_ranges] = [
        xxhash.xxh64_intdigest(view[start : start + size], _SEED)
        for start, size in spans
    ]
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)
