"""Test that the label model recovers known accuracies and the scorer matches held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from payvigil.llm.quality import LabelModel, score_quality, train_quality
from payvigil.sources.datasets import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    collect_tuples,
)


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_quality(
        read_table(spark, medium_dir, "documents").where("doc_id % 2 = 0")
    )


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert label_model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    is_good = true_labels[:, 0] > 0
    majority_accuracy = ((votes.sum(axis=1) >= 0) == is_good).mean()
    assert (
        (label_model.posterior(votes) > 0.5) == is_good
    ).mean() > majority_accuracy + 0.03


def test_held_out_predictions_match_manual_labels(spark, medium_dir, model):
    held_out = read_table(spark, medium_dir, "documents").where("doc_id % 2 = 1")
    scored = score_quality(held_out, model).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    quality, kept = np.array(collect_tuples(scored, "quality", "kept")).T
    assert kept[quality == 1].mean() > 0.98
    assert kept[quality == 0].mean() < 0.1


def test_separates_spam_from_prose_with_unseen_vocabulary(spark, model):
    # Synthetic text, deliberately corrupted.
    words = generate_text("clean", 200).split()
    spam = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        "buy " * 200,
    ]
    scored = score_quality(
        documents(spark, list(enumerate([" ".join(words), *spam]))), model
    )
    assert collect_tuples(scored.where("kept"), "doc_id") == [(0,)]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [], [(1, None)]])
def test_model_trained_on_degenerate_input_scores_edge_case_rows(spark, rows):
    scored = score_quality(
        documents(spark, EDGE_CASE_ROWS), train_quality(documents(spark, rows))
    )
    assert scored.where("quality_score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    blank_docs = scored.where("doc_id BETWEEN 900 AND 902")
    assert collect_tuples(blank_docs, "quality_score", "kept") == [(0.0, False)] * 3
    assert_extra_columns_preserved(scored)
