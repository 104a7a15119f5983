"""Levenshtein distance, for verifying the candidate pairs from a fingerprint search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import zip_longest

import numpy as np
from numpy.typing import ArrayLike

from payvigil.llm.arrays import counts_to_offsets

_PIECE_LENGTH = 4_096
_ANCHOR_LENGTH = 10
_COLUMNS_AT_ONCE = 32
_STRIP_COLUMNS = 4 * _COLUMNS_AT_ONCE
# Below this many texts, individual comparisons are faster than a vectorised one.
_MIN_VECTORISED_TEXTS = 4


def are_similar(one: str, other: str, min_similarity: float) -> bool:
    """Return whether ``1 - distance / longer length`` is at least ``min_similarity``."""
    return edits_if_similar(one, other, min_similarity) is not None


def may_be_similar(
    one: str, candidates: Sequence[str], min_similarity: ArrayLike
) -> np.ndarray:
    """Return a mask that filters out most dissimilar candidates, with no false negatives.

    Each character of the longer text outside the longest common subsequence costs an edit.
    """
    lengths = np.fromiter(map(len, candidates), np.int64, len(candidates))
    min_lcs = np.maximum(lengths, len(one)) * min_similarity - 1e-6
    mask = np.minimum(lengths, len(one)) >= min_lcs
    if len(indices := np.flatnonzero(mask)) >= _MIN_VECTORISED_TEXTS:
        mask[indices] = (
            _lcs_lengths(one, [candidates[i] for i in indices]) >= min_lcs[indices]
        )
    return mask


def edits_if_similar(one: str, other: str, min_similarity: float) -> int | None:
    """Return an upper bound on the edit distance, or None if the texts are not similar."""
    return edits_within(
        one, other, max_edit_distance(max(len(one), len(other)), min_similarity)
    )


def max_edit_distance(length: int, min_similarity: float) -> int:
    """Return the largest distance that meets ``min_similarity``, given the longer text's length."""
    return int((1 - min_similarity) * length + 1e-9)


def edits_within(one: str, other: str, allowed: int) -> int | None:
    """Return an upper bound on the distance within ``allowed``, or None if the distance exceeds it."""
    if one == other:
        return 0
    if abs(len(one) - len(other)) > allowed:
        return None
    if (edits := passage_distance_bound(one, other, allowed)) <= allowed:
        return edits
    if (edits := _word_distance_bound(one, other)) <= allowed:
        return edits
    one, other = _strip_common_affixes(one, other)
    if (edits := max(len(one), len(other))) <= allowed:
        return edits
    # Two cheaper bounds resolve most very long pairs: the sum of per-chunk distances is an upper
    # bound, and the distance after dropping suffixes of equal length is a lower bound.
    if (n_chunks := min(len(one), len(other)) // _PIECE_LENGTH) > 1:
        if (
            edits := sum(
                map(
                    edit_distance,
                    _split_evenly(one, n_chunks),
                    _split_evenly(other, n_chunks),
                )
            )
        ) <= allowed:
            return edits
        suffix_length = 2 * n_chunks * _PIECE_LENGTH // 3
        if edit_distance(one[:-suffix_length], other[:-suffix_length]) > allowed:
            return None
    edits = edit_distance(one, other, allowed)
    return edits if edits <= allowed else None


def passage_distance_bound(one: str, other: str, allowed: int) -> int:
    """Return an upper bound on the distance: the cost of replacing text between shared passages.

    Each edited region takes a few iterations. The search stops early once ``allowed`` is exceeded.
    """
    edits = pos = other_pos = gap = 0
    while pos + gap + _ANCHOR_LENGTH <= len(one) and edits + gap // 2 <= allowed:
        anchor = one[pos + gap : pos + gap + _ANCHOR_LENGTH]
        match_pos = other.find(
            anchor, other_pos, other_pos + 2 * gap + 4 * _ANCHOR_LENGTH
        )
        if match_pos < 0:
            gap += (_ANCHOR_LENGTH + gap) // 2
            continue
        suffix_length = _common_prefix_length(
            one[pos : pos + gap][::-1], other[other_pos:match_pos][::-1]
        )
        edits += max(gap, match_pos - other_pos) - suffix_length
        match_length = _common_prefix_length(one, other, pos + gap, match_pos)
        pos = pos + gap + match_length
        other_pos = match_pos + match_length
        gap = _ANCHOR_LENGTH // 2
    return edits + max(len(one) - pos, len(other) - other_pos)


def edit_distance(one: str, other: str, allowed: float = np.inf) -> int:
    """Compute the Levenshtein distance with Myers's bit-vector algorithm (1999).

    If the distance exceeds ``allowed``, any value above ``allowed`` may be returned. The distance
    matrix is processed in strips of columns, keeping only the band of rows reachable within the limit.
    """
    shorter, longer = sorted(_strip_common_affixes(one, other), key=len)
    edits = length_diff = len(longer) - len(shorter)
    band_margin = int(min(allowed, len(longer)) - length_diff) // 2
    # Bit i of vp / vn marks a vertical delta of +1 / -1 at row low + i, starting from top_score.
    match_masks, vp, vn, top_score, low, high, column = (
        defaultdict(int),
        0,
        0,
        0,
        0,
        0,
        0,
    )
    while column < len(shorter) and edits <= allowed:
        if column % _STRIP_COLUMNS == 0:
            if shift := max(column - band_margin, 0) - low:
                top_score = top_score + _column_delta(vp, vn, shift)
                low = low + shift
                vp, vn = vp >> shift, vn >> shift
                match_masks = defaultdict(
                    int, {c: b >> shift for c, b in match_masks.items() if b >> shift}
                )
            new_chars = longer[
                high : column + _STRIP_COLUMNS + length_diff + band_margin
            ]
            for pos, char in enumerate(new_chars, high - low):
                match_masks[char] |= 1 << pos
            vp |= (1 << len(new_chars)) - 1 << high - low
            high += len(new_chars)
            band_mask = (1 << high - low) - 1
        for char in (chunk := shorter[column : column + _COLUMNS_AT_ONCE]):
            xv = match_masks[char] | vn
            d0 = ((xv & vp) + vp) ^ vp | xv
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | (d0 | hp) ^ band_mask) & band_mask
            vn = hp & d0 & band_mask
        # The distance is non-decreasing along the diagonal that ends in the last cell.
        column = column + len(chunk)
        top_score = top_score + len(chunk)
        edits = top_score + _column_delta(vp, vn, column + length_diff - low)
    return edits


def _column_delta(vp: int, vn: int, rows: int) -> int:
    """Sum the vertical deltas over the first ``rows`` rows of a distance matrix column."""
    mask = (1 << rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _lcs_lengths(one: str, candidates: list[str]) -> np.ndarray:
    """Compute the LCS length for each candidate with the bit-vector algorithm of Hyyrö (2004)."""

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    # Pack all candidates into one integer, with a zero bit after each to stop carry propagation.
    code_points = np.frombuffer(
        " ".join([*candidates, ""]).encode("utf-32-le"), "<i4"
    ).copy()
    offsets = counts_to_offsets([len(candidate) + 1 for candidate in candidates])
    code_points[offsets[1:] - 1] = -1
    match_masks = {char: pack_bits(code_points == ord(char)) for char in set(one)}
    text_mask = unmatched = pack_bits(code_points >= 0)
    for char in one:
        matches = unmatched & match_masks[char]
        unmatched = (unmatched + matches | unmatched ^ matches) & text_mask
    matched = np.frombuffer(
        (text_mask ^ unmatched).to_bytes(len(code_points) // 8 + 1, "little"), np.uint8
    )
    return np.add.reduceat(
        np.unpackbits(matched, bitorder="little"), offsets[:-1], dtype=np.int64
    )


def _word_distance_bound(one: str, other: str) -> int:
    """Return an upper bound on the distance: the cost of replacing words that differ by position."""
    pairs = zip_longest(one.split(" "), other.split(" "))
    return sum(1 + max(len(a or ""), len(b or "")) for a, b in pairs if a != b)


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Remove the common prefix and suffix from both texts."""
    for _ in range(2):
        prefix_length = _common_prefix_length(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    return one, other


def _common_prefix_length(
    one: str, other: str, start: int = 0, other_start: int = 0
) -> int:
    """Return the length of the common prefix of two texts, starting at the given offsets."""
    pos = start
    end = len(one)
    shift = other_start - start
    for step in (64, 16, 4, 1):
        while pos + step <= end and other.startswith(
            one[pos : pos + step], pos + shift
        ):
            pos += step
    return pos - start


def _split_evenly(text: str, n_chunks: int) -> list[str]:
    return [
        text[i * len(text) // n_chunks : (i + 1) * len(text) // n_chunks]
        for i in range(n_chunks)
    ]
