"""Vectorised edit distances for pairs of texts within one batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike

from payvigil.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    iter_weighted_slices,
    find_run_starts,
)
from payvigil.llm.edit_distance import (
    passage_distance_bound,
    edits_within,
    may_be_similar,
)

_BITS, _ALL = 64, ~np.uint64(0)
# Bands totalling this many 64-bit words fit in the CPU cache.
_WORDS_AT_ONCE, _COLUMNS_AT_ONCE = 1 << 13, 16
# With fewer pairs or wider bands than this, comparing each pair individually is faster.
_FEW_PAIRS, _MOST_WORDS = 32, 32
# Below this many active pairs, the passage-based bound resolves similar pairs faster.
_MIN_VECTORISED_PAIRS = 400
_DIGIT_BITS = 6
_WINDOW, _WINDOWS_AT_ONCE = _BITS, 1 << 11
_CLASSES = 64
_CHARACTERS_AT_ONCE = 1 << 16
_TALLIES_AT_ONCE = 1 << 11


class TextPairComparator:
    """Compares pairs of texts, specified as two arrays of row indices."""

    def __init__(self, texts: ArrayLike, min_similarity: float) -> None:
        self._texts = np.asarray(texts, object)
        self._min_similarity = min_similarity
        self.lengths = np.fromiter(map(len, self._texts), np.int64, len(self._texts))

    def allowed(self, lengths: np.ndarray, other_lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distances at which texts of these lengths count as similar."""
        max_lengths = np.maximum(lengths, other_lengths)
        return ((1 - self._min_similarity) * max_lengths + 1e-9).astype(np.int64)

    def edits_if_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's edit distance, or -1 if the pair is not similar."""
        max_edits = self.allowed(self.lengths[left], self.lengths[right])
        return self.edits_within(left, right, max_edits)

    def edits_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a bound between each pair's edit distance and ``max_edits``, or -1 if exceeded."""
        pairs = np.where(
            self.lengths[left] < self.lengths[right], [right, left], [left, right]
        )
        edits = np.full(len(left), -1)
        rows = np.flatnonzero(np.subtract(*self.lengths[pairs]) <= max_edits)
        rows = rows[self._least_edits(pairs[:, rows]) <= max_edits[rows]]
        if len(rows):
            distances = self._edits(pairs[:, rows], max_edits[rows])
            edits[rows] = np.where(distances <= max_edits[rows], distances, -1)
        return edits

    def _least_edits(self, pairs: np.ndarray) -> np.ndarray:
        """Return a lower bound on each distance: every excess character requires an edit."""
        lower_bounds = np.empty(pairs.shape[1], np.int64)
        for start in range(0, len(lower_bounds), _TALLIES_AT_ONCE):
            rows = slice(start, start + _TALLIES_AT_ONCE)
            left, right = self._tallies.take(pairs[:, rows], 0)
            lower_bounds[rows] = (left - np.minimum(left, right)).sum(
                axis=1, dtype=np.uint32
            )
        return lower_bounds

    @cached_property
    def _tallies(self) -> np.ndarray:
        """Character class histogram per text. The most frequent characters get distinct classes."""
        codes = self._windows[_WINDOW:, 0]
        offsets = counts_to_offsets(self.lengths)
        frequencies = np.bincount(codes[:: len(codes) // _CHARACTERS_AT_ONCE + 1])
        alphabet = np.flatnonzero(frequencies)
        classes = np.zeros(len(frequencies), np.uint8)
        classes[alphabet[np.argsort(-frequencies[alphabet])]] = (
            np.arange(len(alphabet)) % _CLASSES
        )
        histograms = np.empty((len(self.lengths), _CLASSES), np.uint16)
        for rows in iter_weighted_slices(self.lengths + _CLASSES, _CHARACTERS_AT_ONCE):
            bins = parent_indices(self.lengths[rows]) * _CLASSES
            bins += classes.take(
                codes[offsets[rows.start] : offsets[rows.stop]], mode="clip"
            )
            counts = np.bincount(bins, minlength=histograms[rows].size).reshape(
                -1, _CLASSES
            )
            histograms[rows] = np.minimum(counts, np.iinfo(histograms.dtype).max)
        return histograms

    def _edits(self, pairs: np.ndarray, max_edits: np.ndarray) -> np.ndarray:
        """Compare each pair after stripping its common prefix and suffix."""
        prefix_lengths = self._shared_lengths(
            pairs, self.lengths[pairs[1]], from_end=False
        )
        lengths = self.lengths[pairs] - prefix_lengths
        lengths -= self._shared_lengths(pairs, lengths[1], from_end=True)
        edits = lengths[0].copy()
        max_edits = np.minimum(max_edits, lengths[0])
        unresolved = lengths[1] > 0
        # Treat long texts as wide bands to bound the number of characters indexed at once.
        band_widths = np.maximum(max_edits, lengths[0] // 8) // _BITS + 1
        pending = np.flatnonzero(unresolved & (band_widths <= _MOST_WORDS))
        pending = pending[np.argsort(-band_widths[pending], kind="stable")]
        while len(pending) >= _FEW_PAIRS:
            width = band_widths[pending[0]]
            rows, pending = np.split(pending, [_WORDS_AT_ONCE // width])
            batch = pairs[:, rows], prefix_lengths[rows], lengths[:, rows]
            edits[rows], unresolved[rows] = self._side_by_side(
                *batch, max_edits[rows], width
            )
        edits[unresolved] = self._one_by_one(
            *pairs[:, unresolved], max_edits[unresolved]
        )
        return edits

    @cached_property
    def _windows(self) -> np.ndarray:
        """Sliding windows of code points over the concatenated texts, padded at both ends."""
        padded = "".join([" " * _WINDOW, *self._texts, " " * _WINDOW])
        return sliding_window_view(
            np.frombuffer(padded.encode("utf-32-le"), "<u4"), _WINDOW
        )

    def _shared_lengths(
        self, pairs: np.ndarray, limits: np.ndarray, from_end: bool
    ) -> np.ndarray:
        """Return each pair's common prefix length (suffix if ``from_end``), up to ``limits``."""
        offsets = counts_to_offsets(self.lengths)
        step = -1 if from_end else 1
        starts = offsets[pairs + 1] if from_end else offsets[pairs] + _WINDOW
        common = limits.copy()
        for start in range(0, len(limits), _WINDOWS_AT_ONCE):
            active = np.arange(start, min(start + _WINDOWS_AT_ONCE, len(limits)))
            processed = 0
            while len(active):
                mismatches = np.not_equal(
                    *self._windows[starts[:, active] + step * processed]
                )
                bits = np.packbits(mismatches, bitorder="big" if from_end else "little")
                bits = bits.view(">u8" if from_end else "<u8").astype(np.uint64)
                common[active] = (
                    np.bitwise_count(~bits & bits - 1).astype(np.int64) + processed
                )
                processed += _WINDOW
                active = active[(bits == 0) & (limits[active] > processed)]
        return np.minimum(common, limits)

    def _one_by_one(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        edits, texts = np.full(len(left), -1), self._texts
        min_similarity = 1 - max_edits / np.maximum(
            self.lengths[left], self.lengths[right]
        ).clip(1)
        for rows in np.split(np.arange(len(left)), find_run_starts(left))[1:]:
            left_text = texts[left[rows[0]]]
            for row in rows[
                may_be_similar(left_text, texts[right[rows]], min_similarity[rows])
            ]:
                if (
                    distance := edits_within(
                        left_text, texts[right[row]], int(max_edits[row])
                    )
                ) is not None:
                    edits[row] = distance
        return edits

    def _side_by_side(
        self,
        pairs: np.ndarray,
        prefix_lengths: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edit distances up to ``max_edits`` and a mask of the few unresolved pairs.

        Uses the bit-parallel algorithm of Hyyrö (2003): a band of ``width`` words slides down the
        diagonals of each DP matrix that are reachable within ``max_edits``. The distance never
        decreases along the diagonal ending in the last cell, so a pair is pruned once it exceeds
        the limit there. Distances within the limit are exact unless resolved by the passage bound.
        """
        text_ids, inverse = np.unique(pairs, return_inverse=True)
        span_starts = self.lengths[text_ids]
        span_ends = np.zeros(len(text_ids), np.int64)
        np.minimum.at(span_starts, inverse.ravel(), np.tile(prefix_lengths, 2))
        np.maximum.at(span_ends, inverse.ravel(), (prefix_lengths + lengths).ravel())
        spans = zip(self._texts[text_ids], span_starts.tolist(), span_ends.tolist())
        substrings = [text[start:end] for text, start, end in spans]
        char_index = _CharacterBitmapIndex(substrings, margin=_BITS * (width + 2))
        starts, (longer, shorter) = (
            char_index.starts[inverse] + prefix_lengths - span_starts[inverse],
            lengths,
        )
        edits = longer - shorter
        active = np.arange(len(max_edits))
        processed = 0
        band_offset = (max_edits - edits) // 2
        last_word, last_bit = np.divmod(band_offset + edits, _BITS)
        vp = _ALL << (band_offset - _BITS * np.arange(width)[:, None]).clip(
            0, _BITS
        ).astype(np.uint64)
        vn, passages_checked = ~vp, False
        unresolved = np.ones(len(active), bool)
        # Keep the last few pairs vectorised while that is cheaper than restarting them one by one.
        while len(active) and shorter[active].sum() >= _FEW_PAIRS * (
            shorter[active].mean() - processed
        ):
            columns = processed + np.arange(_COLUMNS_AT_ONCE)[:, None]
            d0_words = []
            windows = starts[0, active] - band_offset[active] + columns
            targets = starts[1, active] + columns
            diagonal_indices = last_word[active] * len(active) + np.arange(len(active))
            for match_mask in char_index.matches(windows, targets, width):
                d0, vp, vn = _next_column(match_mask, vp, vn)
                d0_words.append(d0.take(diagonal_indices))
            increments = np.stack(d0_words).view(np.int64) >> last_bit[active] & 1 == 0
            edits[active] += (increments & (columns < shorter[active])).sum(axis=0)
            processed += _COLUMNS_AT_ONCE
            unresolved[active] = (edits[active] <= max_edits[active]) & (
                shorter[active] > processed
            )
            if len(active) < _MIN_VECTORISED_PAIRS and not passages_checked:
                passages_checked = True
                for row in np.flatnonzero(unresolved & (shorter > processed + _BITS)):
                    bound = passage_distance_bound(
                        *self._texts[pairs[:, row]], int(max_edits[row])
                    )
                    if bound <= max_edits[row]:
                        edits[row], unresolved[row] = bound, False
            remaining = np.flatnonzero(unresolved[active])
            active = active[remaining]
            vp = vp.take(remaining, 1)
            vn = vn.take(remaining, 1)
        return edits, unresolved


class _CharacterBitmapIndex:
    """Bitmap index of character positions in concatenated texts.

    Characters are dictionary-encoded, with one bitmap for each value of each digit of their ids,
    so even a script with thousands of characters needs few bitmaps.
    """

    def __init__(self, texts: list[str], margin: int) -> None:
        self.starts = counts_to_offsets([*map(len, texts)]) + margin
        padded = "".join(
            [" " * margin, *texts, " " * (margin + -self.starts[-1] % _BITS)]
        )
        codes = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
        char_ids = np.cumsum(np.bincount(codes) > 0)
        self._digits = []
        for shift in range(0, int(char_ids[-1]).bit_length(), _DIGIT_BITS):
            values = (
                ((char_ids >> shift) % (1 << _DIGIT_BITS)).astype(np.uint8).take(codes)
            )
            bitmaps = [
                np.packbits(values == n, bitorder="little")
                for n in range(values.max() + 1)
            ]
            self._digits.append((values, np.stack(bitmaps).view("<u8")))

    def matches(
        self, windows: np.ndarray, targets: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        """Yield per-row bitmasks, starting at ``windows``, of the characters at ``targets``."""
        first_words = windows // _BITS
        low_shift = (windows & _BITS - 1).view(np.uint64)
        high_shift = _BITS - low_shift
        word_offsets = np.arange(width + 1)[:, None]
        lookups = [
            (bitmaps, values.take(targets) * np.int64(bitmaps.shape[1]) + first_words)
            for values, bitmaps in self._digits
        ]
        for row in range(len(windows)):
            bits = reduce(
                np.bitwise_and,
                (bitmaps.take(idx[row] + word_offsets) for bitmaps, idx in lookups),
            )
            yield bits[:-1] >> low_shift[row] | bits[1:] << high_shift[row]


def _next_column(
    match_mask: np.ndarray, vp: np.ndarray, vn: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Advance the band, returning its diagonal zero (D0) and vertical +1/-1 (VP/VN) delta masks."""
    total = (match_mask & vp) + vp
    if is_multiword := len(total) > 1:
        carries = total[:-1] < vp[:-1]
        propagates = total[1:-1] == _ALL
        step = 1
        while step < len(carries):
            carries[step:] |= propagates & carries[:-step]
            propagates = propagates[step:] & propagates[:-step]
            step = 2 * step
        total[1:] += carries
    d0 = np.bitwise_xor(total, vp, out=total)
    d0 |= match_mask
    d0 |= vn
    hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
    if is_multiword:
        d0_shifted[:-1] |= d0[1:] << _BITS - 1
    return d0, d0 & vp | ~(d0_shifted | hp), d0_shifted & hp
