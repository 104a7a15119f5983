"""Heuristic labelling functions that vote on whether a text is prose. Each often errs or abstains."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from enum import IntFlag
from functools import cached_property
from math import inf
from typing import NamedTuple

import numpy as np

from payvigil.llm.arrays import KeyIndex, counts_to_offsets
from payvigil.llm.linear import SparseRows
from payvigil.llm.words import CASED_TOKENS, Words

GOOD, SILENT, BAD = 1, 0, -1

# Ratios are not meaningful for texts with fewer words than this.
_MIN_WORDS = 6

# The most common function words of English, German, French and Spanish, one language per line.
_STOP_WORDS = """
the of and to a in is that it for was with as on by be are this from at
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine
de la le et les des en un du une que est pour qui dans par pas au sur
de la que el en y a los del se las por un para con no una su al
"""
_STOP_WORD_INDEX = KeyIndex(Words([_STOP_WORDS.encode()]).hashes)


class ByteKind(IntFlag):
    """Character class flags for the bytes of a token."""

    LOWER = 1
    UPPER = 2
    NON_ASCII = 4
    DIGIT = 8
    FULL_STOP = 16
    PUNCTUATION = 32
    SYMBOL = 64
    LETTER = LOWER | UPPER | NON_ASCII
    MARK = FULL_STOP | PUNCTUATION | SYMBOL


def _build_byte_kinds() -> bytes:
    chars_by_kind = {
        0: " ",
        ByteKind.LOWER: string.ascii_lowercase,
        ByteKind.UPPER: string.ascii_uppercase,
        ByteKind.DIGIT: string.digits,
        ByteKind.FULL_STOP: ".!?",
        ByteKind.PUNCTUATION: ",;:'\"()-",
    }
    kind_by_byte = {
        ord(char): kind for kind, chars in chars_by_kind.items() for char in chars
    }
    return bytes(
        kind_by_byte.get(b, ByteKind.SYMBOL if b < 128 else ByteKind.NON_ASCII)
        for b in range(256)
    )


_BYTE_KINDS = _build_byte_kinds()


class Tokens(Words):
    """Whitespace-delimited tokens, with the character classes that each contains and ends with."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        super().__init__(texts, CASED_TOKENS)
        kinds = np.frombuffer(self.data.tobytes().translate(_BYTE_KINDS), np.uint8)
        ends = self.starts + self.lengths
        self.shapes = np.bitwise_or.reduceat(kinds, self.starts)
        self.last = kinds[ends - 1]
        self.last_but_one = kinds[ends - 2]

    def having(self, kind: ByteKind) -> np.ndarray:
        """Return a mask of the tokens that contain a byte of the given kind."""
        return self.shapes & kind.value != 0

    def share(self, values: np.ndarray) -> np.ndarray:
        """Average per-token values over each text."""
        return np.diff(counts_to_offsets(values)[self.offsets]) / np.maximum(
            self.counts, 1
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag the values by one token, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.counts > 0]] = 0
        return shifted

    @cached_property
    def stutters(self) -> np.ndarray:
        """A mask of the tokens that repeat the previous token."""
        return self.hashes == self.previous(self.hashes)

    @cached_property
    def frequencies(self) -> SparseRows:
        """The relative frequency of each distinct token within its text."""
        token_ids = (self.hashes >> 32).view(np.int64)
        return SparseRows.counting(self.rows, token_ids, len(self.counts)).divided(
            self.counts
        )


class Labeller(NamedTuple):
    """Votes good if a metric is within ``usual``, bad if outside ``tolerable``, or else abstains."""

    measure: Callable[[Tokens], np.ndarray]
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, tokens: Tokens) -> np.ndarray:
        values = self.measure(tokens)
        is_good = (values >= self.usual[0]) & (values <= self.usual[1])
        is_bad = (values < self.tolerable[0]) | (values > self.tolerable[1])
        return np.select(
            [tokens.counts < _MIN_WORDS, is_good, is_bad], [SILENT, GOOD, BAD], SILENT
        )


def symbol_share(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.having(ByteKind.SYMBOL))


def letterless_share(tokens: Tokens) -> np.ndarray:
    return tokens.share(~tokens.having(ByteKind.LETTER))


def capitals_share(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.having(ByteKind.UPPER) & ~tokens.having(ByteKind.LOWER))


def plain_word_share(tokens: Tokens) -> np.ndarray:
    return tokens.share(~tokens.having(ByteKind.MARK | ByteKind.DIGIT))


def stop_word_share(tokens: Tokens) -> np.ndarray:
    indices, _ = _STOP_WORD_INDEX.find(tokens.hashes)
    return tokens.share(np.bincount(indices, minlength=len(tokens.starts)))


def sentence_end_share(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.last == ByteKind.FULL_STOP.value)


def piled_marks_share(tokens: Tokens) -> np.ndarray:
    mark_flags = ByteKind.MARK.value
    return tokens.share(
        (tokens.last & mark_flags != 0) & (tokens.last_but_one & mark_flags != 0)
    )


def stutter_share(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.stutters)


def monotony(tokens: Tokens) -> np.ndarray:
    """Return Simpson's index: the probability that two tokens at different positions are equal."""
    frequencies = tokens.frequencies
    counts = tokens.counts
    sum_squares = np.bincount(
        frequencies.rows, frequencies.values**2, frequencies.height
    )
    return np.maximum(sum_squares * counts - 1, 0) / np.maximum(counts - 1, 1)


def richness(tokens: Tokens) -> np.ndarray:
    """Return the log type-token ratio, which varies little with text length."""
    n_distinct = np.bincount(tokens.frequencies.rows, minlength=len(tokens.counts))
    return np.log1p(n_distinct) / np.log1p(np.maximum(tokens.counts, 1))


def mean_token_bytes(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.lengths)


LABELLERS = (
    Labeller(symbol_share, usual=(0, 0.05), tolerable=(0, 0.2)),
    Labeller(letterless_share, usual=(0, 0.1), tolerable=(0, 0.3)),
    Labeller(capitals_share, usual=(0, 0.1), tolerable=(0, 0.4)),
    Labeller(plain_word_share, usual=(0.7, 1), tolerable=(0.55, 1)),
    Labeller(stop_word_share, usual=(0.12, 1), tolerable=(0.04, 1)),
    Labeller(sentence_end_share, usual=(0.03, 0.25), tolerable=(0.01, 0.5)),
    Labeller(piled_marks_share, usual=(0, 0.05), tolerable=(0, 0.25)),
    Labeller(stutter_share, usual=(0, 0.05), tolerable=(0, 0.25)),
    Labeller(monotony, usual=(0, 0.025), tolerable=(0, 0.06)),
    Labeller(richness, usual=(0.8, inf), tolerable=(0.7, inf)),
    Labeller(mean_token_bytes, usual=(4, 9), tolerable=(3, 14)),
)
