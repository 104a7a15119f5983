"""Test toxicity severity scoring on held-out texts. The insults are synthetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from payvigil.llm import jobs
from payvigil.llm.toxicity import (
    derive_severity_grades,
    sample_labelled_examples,
    score_toxicity,
    train_toxicity,
)
from payvigil.sources.datasets import read_table
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    collect_tuples,
)

STEMS = ["", "quirx", "jarx", "chyx"]
EXAMPLE_SCHEMA = "text string, grade int"


def generate_comment(
    seed: int, grade: int, endings: str = "aeiou", insults: int = 3
) -> str:
    rng = random.Random(seed)
    offensive_words = [
        STEMS[grade] + rng.choice(endings) for _ in range(insults * bool(grade))
    ]
    return " ".join([generate_text(seed, rng.randint(60, 90)), *offensive_words])


@pytest.fixture(scope="module")
def model(spark):
    grades = [max(0, n % 8 - 4) for n in range(400)]
    return train_toxicity(
        table(
            spark,
            EXAMPLE_SCHEMA,
            [(generate_comment(n, g), g) for n, g in enumerate(grades)],
        )
    )


def test_predicts_held_out_grades_with_unseen_suffixes(spark, model):
    rows = [
        (n, generate_comment(n, n % 4, endings="xyz").upper())
        for n in range(1_000, 1_200)
    ]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert len(model.thresholds) == 3
    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in scored]) < 0.5
    )
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in scored)


def test_derives_grades_from_binary_labels_by_offensive_word_count(spark):
    counts = [0] * 120 + [2, 7, 20] * 8
    texts = [generate_comment(n, 1, insults=count) for n, count in enumerate(counts)]
    binary_examples = table(
        spark, EXAMPLE_SCHEMA, [(text, int(n > 0)) for text, n in zip(texts, counts)]
    )
    grades = dict(derive_severity_grades(binary_examples).collect())
    assert [grades[text] for text in texts] == [0] * 120 + [1, 2, 3] * 8


def test_classifies_held_out_corpus_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    corpus = read_table(spark, data_dir, "documents").join(
        labels, "doc_id", "left_semi"
    )
    scored = jobs.with_toxicity(corpus, labels.where("doc_id % 3 > 0")).where(
        "doc_id % 3 = 0"
    )
    true_labels = dict(collect_tuples(labels, "doc_id", "toxic"))
    outcomes = np.array(
        [
            (true_labels[i], predicted)
            for i, predicted in collect_tuples(scored, "doc_id", "toxic")
        ]
    )
    assert outcomes[outcomes[:, 0] == 1, 1].mean() > 0.9
    assert outcomes[outcomes[:, 0] == 0, 1].mean() < 0.01


def test_sampling_respects_limit_and_skips_null_or_unmatched_rows(spark):
    label_rows = [
        (900, 1),
        (904, 0),
        (904, 2),
        (905, None),
        (907, 0),
        (None, 1),
        (5, 1),
    ]
    labels = table(spark, "doc_id bigint, toxic int", label_rows)
    corpus = documents(spark, EDGE_CASE_ROWS)
    expected = {"One": 2, generate_text("repeated row"): 0}
    assert dict(sample_labelled_examples(corpus, labels, "toxic").collect()) == expected
    assert (
        sample_labelled_examples(corpus, labels, "toxic", max_examples=1).count() <= 1
    )


def test_edge_case_rows_are_scored_non_toxic(spark, model):
    scored = score_toxicity(
        documents(spark, EDGE_CASE_ROWS).selectExpr("*", "'old' AS toxic"), model
    )
    assert collect_tuples(scored, "toxic") == [(False,)] * len(EDGE_CASE_ROWS)
    assert (
        collect_tuples(scored.where("doc_id BETWEEN 900 AND 902"), "expected_severity")
        == [(0.0,)] * 3
    )
    assert_extra_columns_preserved(scored)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("examples", "severity"), [([], 0), ([("a", 0)], 0), ([("a", 2)], 2)]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, examples, severity):
    constant_model = train_toxicity(table(spark, EXAMPLE_SCHEMA, examples))
    scored = score_toxicity(documents(spark, [(1, "any text")]), constant_model)
    assert collect_tuples(scored, "expected_severity", "toxic") == [
        (severity, severity > 0)
    ]
