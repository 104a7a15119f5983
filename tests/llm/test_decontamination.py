"""Test benchmark contamination detection against a brute-force n-gram lookup."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from payvigil.llm import jobs
from payvigil.llm.decontamination import find_contamination
from payvigil.sources.datasets import read_table
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    collect_tuples,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows, items, ngram_size=13) -> list[tuple]:
    items_by_ngram, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            items_by_ngram[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in items_by_ngram}:
            for start in range(len(words) - length + 1):
                if ngram_item_ids := items_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_item_ids
        item_ids = sorted(map(str, matched_ids - {None}))
        is_contaminated = 20 * len(hit_positions) >= len(words) > 0
        results.append(
            (doc_id, len(words), len(hit_positions), item_ids, is_contaminated)
        )
    return sort_rows(results)


def summary(df):
    return collect_tuples(df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(13, 1 << 20), (13, 1_000), (8, 1 << 20)]
)
def test_finds_all_ngram_occurrences(spark, window, automaton_bytes):
    rng = random.Random(window)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a ", "A, ", "ab\n", "ab_"]) for _ in range(num_words)
        )

    items = [(n, make_random_text(rng.randint(9, 45))) for n in range(24)]
    items += [(3, items[4][1]), (None, "two words"), (50, None), (51, "?")]
    items += [(52, "one"), (52, "ONE")]
    rows = [
        (n, make_random_text(rng.randint(0, 120))) for n in range(200)
    ] + EDGE_CASE_ROWS
    result_df = find_contamination(
        documents(spark, rows),
        table(spark, ITEM_SCHEMA, items),
        window=window,
        automaton_bytes=automaton_bytes,
    )
    assert summary(result_df) == brute_force(rows, items, window)
    assert_extra_columns_preserved(result_df)


def test_passage_offsets_refer_to_original_text(spark):
    question = generate_text("question", 15)
    answer = "the Ölberg"
    quoted = question.replace(" ", " ,\n")
    text = f"🙂 Größe: {quoted} 日本語 -- THE   Ölberg!"
    items_df = table(
        spark, "item_id int, question string, answer string", [(7, question, answer)]
    )
    row = find_contamination(
        documents(spark, [(1, text)]), items_df, ["question", "answer"]
    ).first()
    assert [text[p.start : p.end] for p in row.passages] == [quoted, "THE   Ölberg"]
    assert row.item_ids == ["7"]


def test_job_hashes_matched_item_ids_per_document(spark, medium_dir):
    rows = collect_tuples(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in brute_force(
            rows, read_table(spark, medium_dir, "benchmark").collect()
        )
    ]
    assert any(row[-1] for row in expected)
    result_df = jobs.benchmark_contamination(spark, medium_dir).drop("passages")
    assert collect_tuples(result_df, "*") == sort_rows(expected)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "one")]), (EDGE_CASE_ROWS, [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), table(spark, ITEM_SCHEMA, items)
    )
    assert summary(result_df) == brute_force(rows, items)
