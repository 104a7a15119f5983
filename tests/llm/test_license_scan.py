"""Test that license scanning finds embedded license text with its span and rejects near misses."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from payvigil.llm import jobs
from payvigil.llm.license_scan import align, scan_licenses, winnow
from payvigil.llm.license_templates import TEMPLATES
from payvigil.sources.datasets import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    collect_tuples,
)

TEMPLATE_TEXTS = {
    (template.license, template.form): template.text for template in TEMPLATES
}
short_lists = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def scan_texts(spark, texts):
    result_df = scan_licenses(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    return [row.licenses for row in result_df.collect()]


@settings(deadline=None, database=None)
@given(short_lists, short_lists)
def test_wide_band_finds_optimal_local_alignment(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            diagonal = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    alignment = align(template, text, 0, 14)
    assert alignment.score == scores.max()
    assert all(template[i] == text[j] for i, j in alignment.pairs)


def test_winnowing_is_sparse_and_covers_every_window():
    positions = winnow(np.random.default_rng(0).integers(0, 2**63, 1_000))
    assert np.diff(positions, prepend=-1, append=1_000).max() <= 4
    assert len(positions) < 450


def test_distinguishes_similar_templates(spark):
    quotes = [template.text.upper().replace(" ", "\n # ") for template in TEMPLATES]
    texts = [
        f"🙂 {generate_text(n)}\n{quote}\n{generate_text(-n)}"
        for n, quote in enumerate(quotes)
    ]
    for template, quote, text, [match] in zip(
        TEMPLATES, quotes, texts, scan_texts(spark, texts)
    ):
        assert (match.license, match.form, match.coverage) == (*template[:2], 1.0)
        assert text[match.start : match.end] == quote.rstrip("./")


def test_edited_license_matches_with_lower_coverage(spark):
    edited = replace_random_words(TEMPLATE_TEXTS["MIT", "text"], 0, changes=6).replace(
        "subject", "and only subject"
    )
    [[match]] = scan_texts(spark, [f"{generate_text('before', 30_000)} {edited}"])
    assert match.license == "MIT"
    assert 0.9 < match.coverage < 1


def test_reports_multiple_notices_and_rejects_near_misses(spark):
    notices = (
        "All rights reserved. All rights reserved. Released under the MIT License."
    )
    near_misses = [
        "Released under the Beer License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    fragments = [TEMPLATE_TEXTS["MIT", "text"][:200], "All rights", "reserved"]
    matches_by_doc = scan_texts(spark, [notices, *near_misses, *fragments])
    assert [(match.start, match.end) for match in matches_by_doc[0]] == [
        (0, 19),
        (21, 40),
        (42, 72),
    ]
    assert not any(matches_by_doc[1:])


def test_job_finds_license_notices_in_corpus(spark, medium_dir):
    expected_df = read_table(spark, medium_dir, "documents").where(
        "text RLIKE 'icense|reserved'"
    )
    assert collect_tuples(
        jobs.license_findings(spark, medium_dir), "doc_id"
    ) == collect_tuples(expected_df, "doc_id")


def test_finds_no_licenses_in_edge_case_rows_or_empty_input(spark):
    result_df = scan_licenses(documents(spark, EDGE_CASE_ROWS))
    assert collect_tuples(result_df, "licenses") == [([],)] * len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(result_df)
    assert scan_licenses(documents(spark, [])).isEmpty()
