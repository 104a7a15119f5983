"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import combinations

import pytest

from payvigil.llm.edit_distance import edit_distance
from payvigil.llm.line_candidates import blocking_keys
from payvigil.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    connected_components,
    sort_rows,
    generate_text,
    collect_tuples,
)


def normalised(line: str) -> str:
    return " ".join(re.findall("[0-9a-z\x80-\U0010ffff]+", line.lower()))


@cache
def alike(one: str, other: str) -> bool:
    max_edits = max(len(one), len(other)) // 5
    if abs(len(one) - len(other)) > max_edits:
        return False
    # Trimming equal-length suffixes never increases the distance and rejects most pairs faster.
    suffix_len = 3 * max_edits
    if (
        edit_distance(one[: len(one) - suffix_len], other[: len(other) - suffix_len])
        > max_edits
    ):
        return False
    return edit_distance(one, other) <= max_edits


def brute_force(rows) -> list[tuple]:
    sorted_docs = sorted(
        {row for row in rows if row[1]}, key=lambda row: (row[0] is None, row[0])
    )
    lines = sorted(
        {normalised(line) for _, text in sorted_docs for line in text.split("\n")}
        - {""}
    )
    edges = (
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if alike(lines[i], lines[j])
    )
    group_by_line = dict(zip(lines, connected_components(len(lines), edges)))
    seen = set()
    results = {}
    for row in sorted_docs:
        retained_lines = []
        for line in row[1].split("\n"):
            if (
                group_id := group_by_line.get(normalised(line))
            ) is None or group_id not in seen:
                retained_lines.append(line)
                seen.add(group_id)
        results[row] = (
            row[0],
            "\n".join(retained_lines),
            row[1].count("\n") + 1 - len(retained_lines),
        )
    return sort_rows(results.get(row, (*row, 0)) for row in rows)


def shuffled(line: str, start: int, end: int) -> str:
    """Shuffle the words in ``[start, end)``, which leaves the line's fingerprint unchanged."""
    words = line.split()
    words[start:end] = random.Random(start).sample(words[start:end], end - start)
    return " ".join(words)


@pytest.mark.parametrize("tile_rows", [512, 8])
def test_keeps_first_line_of_each_connected_component(spark, tile_rows):
    rng = random.Random(0)
    notice = generate_text("notice", 121)
    line_pool = [
        *(replace_random_words(notice, seed) for seed in range(70)),
        *(generate_text(seed, 12) for seed in range(30)),
        *["Accept cookies!", "accept,  COOKIES", "", "---"] * 15,
        shuffled(notice, 0, 121),
        *(f"{generate_text('page', n % 4)} {n * 7} p{n}" for n in range(30)),
    ]
    rows = [
        (n, "\n".join(rng.sample(line_pool, 5))) for n in range(120)
    ] + EDGE_CASE_ROWS
    result_df = dedup_lines(documents(spark, rows), tile_rows=tile_rows)
    assert collect_tuples(result_df, "doc_id", "text", "lines_removed") == brute_force(
        rows
    )
    assert_extra_columns_preserved(result_df)


def test_deduplicates_by_edit_similarity_at_any_line_length(spark):
    # Synthetic edits and misspellings across a range of line lengths.
    lines = [
        "Login",
        "Logon",
        "Next page",
        "Text pages",
        "Read the rest",
        "Reed the rust",
        "Menu",
    ]
    for num_words in (3, 5, 8, 12, 20, 50, 130):
        for seed in range(6):
            line = generate_text((num_words, seed), num_words)
            misspelt = "".join("x" if i % 25 == 7 else c for i, c in enumerate(line))
            lines += [
                line,
                replace_random_words(line, seed, 1 + num_words // 15),
                misspelt,
                f"So {line}",
            ]
    rows = list(enumerate(lines))
    result_df = dedup_lines(documents(spark, rows))
    assert collect_tuples(result_df, "doc_id", "text", "lines_removed") == brute_force(
        rows
    )


def test_groups_lines_transitively_but_not_by_shared_words_alone(spark):
    first = generate_text("first", 100)
    middle = shuffled(first, 0, 20)
    last = shuffled(middle, 60, 80)
    scrambled = shuffled(first, 1, 100)
    assert 5 * edit_distance(normalised(first), normalised(last)) > len(
        normalised(first)
    )
    rows = list(enumerate([first, last, middle, scrambled]))
    result_df = dedup_lines(documents(spark, rows))
    assert collect_tuples(result_df, "doc_id", "text") == [
        (0, first),
        (1, ""),
        (2, ""),
        (3, scrambled),
    ]


def test_deduplicates_dated_notices_but_keeps_numeric_lines(spark):
    rows = [
        (n, f"Copyright {n} Example. All rights reserved.\n{n} {n**3}")
        for n in range(3_000)
    ]
    result_df = dedup_lines(documents(spark, rows))
    assert (
        collect_tuples(result_df.where("lines_removed != 1"), "doc_id", "text")
        == rows[:1]
    )


def test_deduplicates_similar_lines_differing_only_in_numbers(spark):
    # Synthetic footers and readings that differ only in their digits.
    similar_pairs = [
        ("Copyright 2023 Acme", "Copyright 2024 Acme"),
        ("Last updated 2024-05-01", "Last updated 2024-05-02"),
        ("Posted by admin on 2024-05-01 12:30", "Posted by admin on 2024-05-02 12:30"),
        ("Page 12 of 30", "Page 13 of 30"),
        [
            " ".join(f"{letter}407{digit}" for letter in "abcdefghijklmnopqrst")
            for digit in "12"
        ],
    ]
    dissimilar_pair = ("Order 1111111111", "Order 2345678902")
    rows = list(
        enumerate(line for pair in [*similar_pairs, dissimilar_pair] for line in pair)
    )
    unchanged_df = dedup_lines(documents(spark, rows)).where("lines_removed = 0")
    assert {row.text for row in unchanged_df.collect()} == {
        first for first, _ in similar_pairs
    } | {*dissimilar_pair}
    assert all(
        set(blocking_keys(one, 0.8)) & set(blocking_keys(other, 0.8))
        for one, other in similar_pairs
    )


def test_large_groups_with_reordered_words_are_not_merged(spark):
    # Synthetic notices. Comparing every pair across the two groups would take hours.
    notices = (
        "Copyright {} by the Example Company, all rights are reserved",
        "All rights are reserved by the Example Company, copyright {}",
    )
    rows = [(n, notices[n % 2].format(n)) for n in range(40_000)]
    result_df = dedup_lines(documents(spark, rows))
    assert (
        collect_tuples(result_df.where("lines_removed = 0"), "doc_id", "text")
        == rows[:2]
    )


def test_document_with_many_lines_can_be_deduplicated_then_filtered(spark):
    # Re-splitting this text for every retained line would take minutes.
    separators = "---\n" * 200_000
    result_df = dedup_lines(documents(spark, [(1, f"Title\n{separators}title")])).where(
        "text RLIKE 'T'"
    )
    assert collect_tuples(result_df, "text", "lines_removed") == [
        (f"Title\n{separators[:-1]}", 1)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_empty_input_and_blank_documents_are_unchanged(spark, rows):
    assert collect_tuples(dedup_lines(documents(spark, rows)), "doc_id", "text") == rows
