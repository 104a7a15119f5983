"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
import xxhash

from payvigil.llm import jobs
from payvigil.llm.simhash_dedup import drop_near_duplicates, group_by_simhash
from payvigil.sources.datasets import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    connected_components,
    sort_rows,
    generate_text,
    min_ids_by_group,
    collect_tuples,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows) -> list[tuple]:
    ids = [row[0] for row in rows]
    simhashes = [fingerprint(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = ((i, j) for i, j in pairs if (simhashes[i] ^ simhashes[j]).bit_count() <= 2)
    return sort_rows(
        zip(
            ids,
            simhashes,
            min_ids_by_group(ids, connected_components(len(rows), edges)),
        )
    )


@pytest.fixture(scope="module")
def rows():
    edit_chain = [generate_text("chain", 1_500)]
    for step in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], step))
    variants = [
        replace_random_words(generate_text("cloud", 900), seed) for seed in range(120)
    ]
    texts = [
        *reversed(edit_chain),
        *variants,
        *[generate_text("copy")] * 90,
        generate_text("copy").replace("a", "A"),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, generate_text("copy"))]


@pytest.mark.parametrize("bucket_limit", [4_096, 12])
def test_groups_match_brute_force(spark, rows, bucket_limit):
    groups = group_by_simhash(documents(spark, rows), bucket_limit=bucket_limit)
    actual = collect_tuples(groups, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (i, simhash % 2**64, component_id) for i, simhash, component_id in actual
    ) == brute_force(rows)


def test_keeps_one_row_per_group(spark, rows):
    deduplicated = drop_near_duplicates(documents(spark, rows))
    representatives = {
        (i, simhash)
        for i, simhash, component_id in brute_force(rows)
        if i == component_id
    }
    assert collect_tuples(deduplicated, "doc_id") == sort_rows(
        (i,) for i, _ in representatives
    )
    assert_extra_columns_preserved(deduplicated)


def test_job_returns_hex_fingerprints(spark, small_dir):
    input_rows = collect_tuples(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = sort_rows(
        (i, f"{simhash:016x}", component_id)
        for i, simhash, component_id in brute_force(input_rows)
    )
    assert collect_tuples(jobs.simhash_duplicates(spark, small_dir), "*") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
