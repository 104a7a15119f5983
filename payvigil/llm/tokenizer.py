"""Byte-level BPE tokenizer for vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import regex
import tiktoken

# The pattern byte-level BPE uses to split text before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in the vocabulary. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WHITESPACE_RUN_PATTERN = regex.compile(r"\s\s+")


class ByteTokenizer:
    """Produces the same ids as ``tokenizers`` without added special tokens, several times faster.

    The vocabulary is loaded on the driver and serialised to the executors, where ``tiktoken``
    applies the merges. Special tokens appearing in a text get their own ids, as in ``tokenizers``.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE whose ids follow its merges"
            )
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {0x100 + rank: byte for rank, byte in enumerate(non_printable)}
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._special
        }

    def __call__(self, text: str) -> np.ndarray:
        # Splitting before the last character of a whitespace run replaces the pattern's lookahead.
        # Without the lookahead, matching is twice as fast and cannot overflow the stack.
        ends = (run.end() for run in _WHITESPACE_RUN_PATTERN.finditer(text))
        special = tuple(self._special)
        splits = [
            end - 1
            for end in ends
            if end < len(text) and not text.startswith(special, end)
        ]
        parts = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        encode = self._encoding.encode_to_numpy
        return np.concatenate([encode(part, allowed_special="all") for part in parts])

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        pattern = _PRETOKENIZE_PATTERN.replace(r"|\s+(?!\S)", "")
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=pattern,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
