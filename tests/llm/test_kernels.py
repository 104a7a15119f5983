"""Test executor-side kernels against naive reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from payvigil.llm.arrays import KeyIndex, counts_to_offsets, union_sets
from payvigil.llm.edit_distance import are_similar, edit_distance, edits_within
from payvigil.llm.fingerprints import find_hamming_pairs, majority_bits
from payvigil.llm.linear import minimise
from payvigil.llm.packing import SumOfSquaresPacker
from payvigil.llm.words import Words, hash_ranges
from tests.llm.corpora import replace_random_words, connected_components, generate_text

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.text("aB9 .\n\x00_é日🙂"), max_size=5))
def test_tokens_and_spans_match_regex(texts):
    words = Words([text.encode() for text in texts])
    matches_by_row = [
        list(re.finditer("[0-9A-Za-z\x80-\U0010ffff]+", text)) for text in texts
    ]
    assert words.normalised() == [
        " ".join(m[0] for m in ms).encode().lower() for ms in matches_by_row
    ]
    for row, matches in enumerate(matches_by_row):
        spans = [(i, i + 1) for i in range(len(matches))]
        assert not spans or words.character_spans(row, spans) == [
            [*m.span()] for m in matches
        ]


def test_hash_ranges_matches_xxhash_across_lengths():
    data = np.random.default_rng(0).integers(0, 256, 300, np.uint8)
    lengths = np.arange(100)
    expected = [xxhash.xxh64_intdigest(data[n : 2 * n].tobytes(), 42) for n in lengths]
    assert hash_ranges(data, lengths, lengths).tolist() == expected


@pytest.mark.parametrize("counts", [[0], [0, 1, 2, 0, 255, 256, 1_000, 0]])
def test_fingerprint_bit_requires_strict_majority(counts):
    offsets = counts_to_offsets(counts)
    hashes = np.random.default_rng(1).integers(
        0, 2**64, offsets[-1], np.uint64
    ) | np.uint64(1)
    rows = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in row) > len(row)
        )
        for row in rows
    ]
    assert majority_bits(hashes, offsets).view(np.uint64).tolist() == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_hamming_pairs_match_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.packbits(rng.random((300, 64)) < 0.04).view(
        np.int64
    ) ^ rng.integers(-(2**63), 0)
    starts, ends = rng.integers(0, 301, (2, 300))
    actual = [
        pair
        for batch in find_hamming_pairs(fingerprints, starts, ends, radius)
        for pair in zip(*batch)
    ]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    close_pairs = zip(*np.nonzero(distances <= radius))
    assert sorted(actual) == [
        (i, j) for i, j in close_pairs if starts[i] <= j < ends[i]
    ]


@no_deadline
@given(st.text("abé🙂", max_size=80), st.text("abé🙂", max_size=80))
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    assert edit_distance(left, right) == row[-1]


def test_similarity_threshold_is_inclusive_and_long_lines_are_not_truncated():
    assert are_similar("abcdefghij", "abcdefghXY", 0.8)
    assert not are_similar("abcdefghij", "abcdefgXYZ", 0.8)
    line = generate_text("long line", 3_000)
    assert are_similar(line, replace_random_words(line, 0, changes=30), 0.9)
    assert not are_similar(line, line[:9_000] + generate_text("other tail", 1_500), 0.9)


@no_deadline
@given(st.text("ab ", max_size=40), st.text("ab ", max_size=40))
def test_similarity_bounds_agree_with_exact_distance(left, right):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("payvigil.llm.edit_distance._PIECE_LENGTH", 3)
        expected = 2 * edit_distance(left, right) <= max(len(left), len(right))
        assert are_similar(left, right, 0.5) == expected


@no_deadline
@given(st.text("ab ", max_size=30), st.text("ab ", max_size=30), st.integers(0, 30))
def test_edits_within_returns_upper_bound_on_distance(left, right, max_edits):
    distance = edit_distance(left, right)
    edits = edits_within(left, right, max_edits)
    assert distance > max_edits if edits is None else distance <= edits <= max_edits


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_sets_uses_smallest_index_as_root(edges):
    roots = np.arange(20)
    union_sets(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == connected_components(20, edges)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_key_index_finds_exactly_the_indexed_keys(size):
    values = np.random.default_rng(2).integers(0, 2**64, 100_000, np.uint64)
    index = KeyIndex(values[:size])
    positions, ranks = index.find(values)
    assert positions.tolist() == list(range(size))
    assert (index.keys[ranks] == values[:size]).all()


@no_deadline
@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer = SumOfSquaresPacker(12)
    fill_levels = Counter()

    def sum_of_squares(window: int, size: int) -> int:
        new_levels = fill_levels + Counter({window: size})
        return sum(
            n * n for level, n in Counter(new_levels.values()).items() if level < 12
        )

    for size in sizes:
        min_cost = min(
            sum_of_squares(w, size)
            for w in [-1, *fill_levels]
            if fill_levels[w] + size <= 12
        )
        window, offset = packer.place(size)
        assert (sum_of_squares(window, size), offset) == (min_cost, fill_levels[window])
        fill_levels[window] += size
    assert max(fill_levels.values(), default=0) <= 12


def test_minimise_converges_or_raises(monkeypatch):
    scales = np.geomspace(1, 1e4, 30)

    def quadratic_objective(point):
        return scales @ (point - 3) ** 2, 2 * scales * (point - 3)

    assert minimise(quadratic_objective, np.zeros(30)) == pytest.approx(3, abs=1e-3)
    monkeypatch.setattr("payvigil.llm.linear._SAFETY_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        minimise(quadratic_objective, np.zeros(30))
