"""Benchmark contamination detection, using an Aho-Corasick scan of each document."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import takewhile
from math import ceil
from operator import eq
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, octet_length, pmod, xxhash64

from payvigil.functions.values import sum_or_zero
from payvigil.llm.tasks import Columns, annotate
from payvigil.llm.words import ALPHANUMERICS, Words
from payvigil.workspace import materialize

_PASSAGES_TYPE = "array<struct<first_word long, end_word long, start long, end long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, passages {_PASSAGES_TYPE}, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    words_per_hit: int = 20,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the n-grams of ``window`` words it shares with a benchmark.

    Each of the benchmark's ``fields``, such as question and answer, is matched separately under its
    ``item_id``. A field shorter than ``window`` must match in full. Words are runs of letters,
    digits and non-ASCII characters, with A to Z lower-cased. These columns are added or overwritten:
    ``n_words``; ``n_hit``; the matched ``passages``, as half-open ranges of words and of the
    original characters; the sorted ``item_ids`` as strings; and ``contaminated``, which is true if
    at least one word in ``words_per_hit`` is matched.

    Null texts are treated as empty in both inputs. Items with a null id still match but are omitted
    from ``item_ids``, which is deduplicated. Every document row is preserved, including duplicates.
    A benchmark larger than ``automaton_bytes`` is split into shards that take one scan each.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    items_df = (
        items_df.where("text != ''")
        .select("item_id", col("text").cast("binary"))
        .distinct()
    )
    total_bytes = items_df.agg(sum_or_zero(octet_length("text"))).first()[0]
    n_shards = max(1, ceil(total_bytes / automaton_bytes))
    result_df = documents.withColumns(
        {
            "passages": array().cast(_PASSAGES_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for shard in range(n_shards):
        shard_items = items_df.where(
            pmod(xxhash64(*items_df.columns), lit(n_shards)) == shard
        ).collect()
        matcher = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkMatcher(shard_items, window)
        )
        previous_df = materialize(result_df) if shard else result_df
        result_df = annotate(
            previous_df,
            partial(_scan, matcher),
            _CONTAMINATION_SCHEMA,
            col("passages"),
            col("item_ids"),
        )
    n_hit = col("n_hit")
    return result_df.withColumn(
        "contaminated", (n_hit > 0) & (words_per_hit * n_hit >= result_df.n_words)
    )


class _BlockContext(NamedTuple):
    """The words around a block in an item, nearest first, and how many must match to fill a window."""

    before: tuple[bytes, ...]
    after: tuple[bytes, ...]
    needed: int


class _BenchmarkMatcher:
    """A seed-and-extend matcher that indexes benchmark items in blocks of half a window.

    Every window contains a whole block, so extending each matched block in both directions finds
    all windows. Each word is therefore indexed once, rather than once per window containing it.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int) -> None:
        self._items = [tuple(item) for item in items]
        self._window = window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        contexts_by_block = defaultdict(lambda: defaultdict(set))
        for item_id, text in self._items:
            for block, context in self._blocks(
                tuple(text.translate(ALPHANUMERICS).split())
            ):
                contexts_by_block[block][context].add(item_id)
        automaton = ahocorasick.Automaton()
        for block, contexts in contexts_by_block.items():
            key = b" ".join([b"", *block, b""]).decode("latin-1")
            automaton.add_word(key, (len(block), contexts))
        automaton.make_automaton()
        return automaton

    def _blocks(
        self, words: tuple[bytes, ...]
    ) -> Iterator[tuple[tuple[bytes, ...], _BlockContext]]:
        window = min(self._window, len(words))
        block_size = window if window < self._window else (window + 1) // 2
        context_size = window - block_size
        for start in range(0, len(words) - block_size + 1, block_size) if words else ():
            before = words[max(0, start - context_size) : start]
            end = start + block_size
            yield words[start:end], _BlockContext(
                before[::-1], words[end : end + context_size], context_size
            )

    def matches(
        self, words: Words
    ) -> Iterator[tuple[int, tuple[int, int], set[str | None]]]:
        """Yield the row index, word range and item ids of each match that covers a full window."""
        data = words.joined[0].tobytes()
        starts = words.joined[1]
        block_matches = (
            self._automaton.iter(data.decode("latin-1")) if len(self._automaton) else ()
        )
        for last_byte, (block_size, contexts) in block_matches:
            end = int(starts.searchsorted(last_byte))
            start = end - block_size
            row = int(words.offsets.searchsorted(end)) - 1
            row_start, row_end = words.offsets[row : row + 2].tolist()
            if start < row_start:
                continue
            before = data[
                starts[max(row_start, start - self._window)] : starts[start]
            ].split()[::-1]
            after = data[starts[end] : starts[min(row_end, end + self._window)]].split()
            for context, item_ids in contexts.items():
                left = _common_prefix_length(before, context.before)
                right = _common_prefix_length(after, context.after)
                if left + right >= context.needed:
                    yield row, (
                        start - left - row_start,
                        end + right - row_start,
                    ), item_ids


def _scan(
    matcher: Broadcast[_BenchmarkMatcher],
    texts: list[bytes],
    passages: pa.Array,
    item_ids: pa.Array,
) -> Columns:
    """Merge one shard's matches into the passages and item ids found by previous shards."""
    words = Words(texts)
    matched_ids = [set(ids) for ids in item_ids.to_pylist()]
    intervals = [
        [(p["first_word"], p["end_word"]) for p in row_passages]
        for row_passages in passages.to_pylist()
    ]
    for row, interval, ids in matcher.value.matches(words):
        intervals[row].append(interval)
        matched_ids[row] |= ids
    merged = [_merge_intervals(row_intervals) for row_intervals in intervals]
    merged_passages = [
        hits
        and [
            (*interval, *span)
            for interval, span in zip(hits, words.character_spans(row, hits))
        ]
        for row, hits in enumerate(merged)
    ]
    n_hit = [sum(end - start for start, end in hits) for hits in merged]
    return (
        words.counts,
        n_hit,
        merged_passages,
        [sorted(ids - {None}) for ids in matched_ids],
    )


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
