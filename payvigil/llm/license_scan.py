"""License detection using winnowed fingerprints followed by banded alignment.

Winnowing follows Schleimer, Wilkerson and Aiken (2003). A text that contains six consecutive words
of a template, or all of a shorter template, is guaranteed to share a fingerprint with it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from payvigil.llm.arrays import HASH_MULTIPLIER, KeyIndex
from payvigil.llm.license_templates import TEMPLATES, Template
from payvigil.llm.tasks import Columns, annotate
from payvigil.llm.words import Words

_GRAM_WORDS, _WINNOW_GRAMS = 3, 4
_MIN_BAND, _MAX_BAND = 2, 32
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Align a template only where at least this fraction of its fingerprints falls within one band.
_MIN_SEED_SHARE = 0.1
# In templates up to this length, a single word may be all that distinguishes two licenses.
_NOTICE_WORDS = 16
_LICENSE_MATCH_TYPE = (
    "struct<license string, form string, coverage double, start long, end long>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace a ``licenses`` column listing each document's license matches in text order.

    Each match has the template's ``license`` and ``form``, the fraction of template words matched
    (``coverage``) and the half-open character span from ``start`` to ``end``. Matching ignores
    case, punctuation and line breaks. A short notice must match the name and version in its license
    identifier. Overlapping matches are resolved by alignment score, with ties broken by coverage.
    Null and empty texts get an empty list, and duplicate rows get identical results.
    """
    index = documents.sparkSession.sparkContext.broadcast(
        _TemplateIndex(templates, min_coverage)
    )
    return annotate(
        documents,
        lambda texts: index.value.scan(texts),
        f"licenses array<{_LICENSE_MATCH_TYPE}>",
    )


class Alignment(NamedTuple):
    """A local alignment's score and the (template, text) positions of its matching words."""

    score: int
    pairs: list[tuple[int, int]]

    @property
    def span(self) -> tuple[int, int]:
        return self.pairs[0][1], self.pairs[-1][1] + 1


def align(
    template: Sequence[int], text: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Run Smith-Waterman alignment, keeping word ``i`` within ``band`` of ``diagonal + i``."""
    # Each cell holds a score and a linked list of its matches, most recent first.
    empty_cell = best = (0, None)
    prev_row: dict[int, tuple] = {}
    for i, word in enumerate(template):
        row = {}
        for j in range(
            max(0, diagonal + i - band), min(len(text), diagonal + i + band + 1)
        ):
            score, path = prev_row.get(j - 1, empty_cell)
            is_match = word == text[j]
            cell = (
                (score + _MATCH, (i, j, path))
                if is_match
                else (score + _MISMATCH, path)
            )
            for score, path in (
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            ):
                if score + _GAP > cell[0]:
                    cell = score + _GAP, path
            if cell[0] > 0:
                row[j] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = row
    pairs, path = [], best[1]
    while path:
        i, j, path = path
        pairs.append((i, j))
    return Alignment(best[0], pairs[::-1])


def winnow(ngram_hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of n-grams."""
    windows = sliding_window_view(ngram_hashes, min(_WINNOW_GRAMS, len(ngram_hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _hash_ngrams(word_hashes: np.ndarray) -> np.ndarray:
    ngram_hashes = word_hashes
    for offset in range(1, _GRAM_WORDS):
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
    return ngram_hashes


class _Match(NamedTuple):
    template: int
    score: int
    coverage: float
    span: tuple[int, int]


class _TemplateIndex:
    """An inverted index from winnowed fingerprints to their templates and positions."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words = []
        self._names = []
        self._min_seeds = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, template in enumerate(templates):
            words, name = (
                Words([t.encode()]).hashes for t in (template.text, template.license)
            )
            if len(words) < _GRAM_WORDS:
                raise ValueError(
                    f"a template needs {_GRAM_WORDS} words: {template.text!r}"
                )
            ngram_hashes = _hash_ngrams(words)
            positions = winnow(ngram_hashes).tolist()
            for pos in positions:
                self._postings[int(ngram_hashes[pos])].append((template_id, pos))
            self._words.append(words.tolist())
            self._names.append(
                set(name) & set(words) if len(words) <= _NOTICE_WORDS else set()
            )
            self._min_seeds.append(_MIN_SEED_SHARE * len(positions))
        self._fingerprints = KeyIndex(np.array(list(self._postings), np.uint64))

    def scan(self, texts: list[bytes]) -> Columns:
        words = Words(texts)
        licenses = [[] for _ in texts]
        for row, seeds in self._seeds(words).items():
            text = words.hashes[words.offsets[row] : words.offsets[row + 1]].tolist()
            matches = _select_non_overlapping(self._matches(text, seeds), len(text))
            spans = matches and words.character_spans(
                row, [match.span for match in matches]
            )
            for match, span in zip(matches, spans):
                licenses[row].append(
                    (*self._templates[match.template][:2], match.coverage, *span)
                )
        return [licenses]

    def _seeds(self, words: Words) -> dict[int, Counter[tuple[int, int]]]:
        """Count each text's fingerprint matches by template and diagonal."""
        ngram_hashes = _hash_ngrams(words.hashes)
        seeds = defaultdict(Counter)
        positions, _ = self._fingerprints.find(ngram_hashes)
        rows = words.offsets.searchsorted(positions, side="right") - 1
        for pos, row in zip(positions.tolist(), rows.tolist()):
            if pos + _GRAM_WORDS <= words.offsets[row + 1]:
                for template_id, template_pos in self._postings[int(ngram_hashes[pos])]:
                    seeds[row][
                        template_id, pos - int(words.offsets[row]) - template_pos
                    ] += 1
        return seeds

    def _matches(
        self, text: list[int], seeds: Counter[tuple[int, int]]
    ) -> Iterator[_Match]:
        visited = set()
        for (template_id, diagonal), _ in seeds.most_common():
            template = self._words[template_id]
            band = min(max(len(template) // 4, _MIN_BAND), _MAX_BAND)
            support = sum(
                seeds[template_id, diagonal + shift] for shift in range(-band, band + 1)
            )
            if (template_id, diagonal) in visited or support < self._min_seeds[
                template_id
            ]:
                continue
            alignment = align(template, text, diagonal, band)
            visited.update((template_id, j - i) for i, j in alignment.pairs)
            has_name = self._names[template_id] <= {
                template[i] for i, _ in alignment.pairs
            }
            if (
                has_name
                and (coverage := len(alignment.pairs) / len(template))
                >= self._min_coverage
            ):
                yield _Match(template_id, alignment.score, coverage, alignment.span)


def _select_non_overlapping(matches: Iterator[_Match], num_words: int) -> list[_Match]:
    is_covered = np.zeros(num_words, bool)
    selected = []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, m.template)):
        if not is_covered[slice(*match.span)].any():
            is_covered[slice(*match.span)] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.span)
