"""Score document quality using weak supervision.

Heuristic labellers vote on every document. Expectation-maximisation (EM) estimates each labeller's
accuracy from their agreement. The resulting posteriors train a linear scorer on hashed features,
which generalises to texts where the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payvigil.llm.arrays import HASH_MULTIPLIER
from payvigil.llm.frames import bounded_sample
from payvigil.llm.heuristics import BAD, GOOD, LABELLERS, Labeller, Tokens
from payvigil.llm.linear import SparseRows, collect_features, minimise, sigmoid
from payvigil.llm.tasks import Columns, annotate
from payvigil.workspace import materialize

_FEATURE_BITS = 17
_TOLERANCE, _SAFETY_STEPS = 1e-7, 100_000
# Pseudo-counts of correct and incorrect votes per labeller and class. They identify which class
# is the good one, and keep a labeller with no observed errors from reaching an accuracy of 1.
_PRIOR_RIGHT, _PRIOR_WRONG = 2.0, 0.5


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run EM on vote patterns and their counts until the posteriors converge."""
        good_votes = votes == GOOD
        bad_votes = votes == BAD
        # Each kind of bad text triggers only a few labellers, so majority vote initialises poorly.
        p_good = 0.5 ** bad_votes.sum(axis=1)

        def estimate_accuracy(
            texts: np.ndarray, correct: np.ndarray, incorrect: np.ndarray
        ) -> np.ndarray:
            num_correct = texts @ correct + _PRIOR_RIGHT
            return num_correct / (num_correct + texts @ incorrect + _PRIOR_WRONG)

        for _ in range(_SAFETY_STEPS):
            model = cls(
                (counts @ p_good + 1) / (counts.sum() + 2),
                estimate_accuracy(counts * p_good, good_votes, bad_votes),
                estimate_accuracy(counts * (1 - p_good), bad_votes, good_votes),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                return model
        raise RuntimeError(f"the label model did not converge in {_SAFETY_STEPS} steps")

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        on_good = self.accuracy_on_good
        on_bad = self.accuracy_on_bad
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(on_good / (1 - on_bad))
            + (votes == BAD) @ np.log((1 - on_good) / on_bad)
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on hashed features, and the label model used to train it."""

    weights: np.ndarray
    bias: float
    labels: LabelModel


def train_quality(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 8_000,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Estimate labeller accuracies on all documents and fit the scorer to the soft labels.

    The scorer trains on at most ``max_examples`` distinct texts. ``l2_penalty`` is the precision of
    a Gaussian prior on its weights. With no training text, the model scores every text as 0.5.
    """

    def apply_labellers(texts: list[bytes]) -> np.ndarray:
        tokens = Tokens(texts)
        return np.stack([labeller.vote(tokens) for labeller in labellers], axis=1)

    texts = documents.select("text")
    votes = annotate(
        texts, lambda batch: [apply_labellers(batch).tolist()], "votes array<tinyint>"
    )
    # Safe to collect: there are at most 3 ** len(labellers) patterns, regardless of corpus size.
    patterns = sorted(votes.groupBy("votes").count().collect())
    label_model = LabelModel.fit(
        np.reshape([pattern for pattern, _ in patterns], (-1, len(labellers))),
        np.array([count for _, count in patterns]),
    )
    sample = bounded_sample(texts, max_examples).where("text != ''")
    labelled = annotate(
        sample,
        lambda batch: [label_model.posterior(apply_labellers(batch))],
        "good double",
    )
    *weights, bias = _fit_scorer(
        *collect_features(materialize(labelled), _extract_features, "good"), l2_penalty
    )
    return QualityModel(np.array(weights), bias, label_model)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (probability of good prose) and ``kept`` (score meets ``threshold``).

    Existing columns with those names are replaced. Texts are not truncated. Null and blank texts
    score 0. Every row is scored, including duplicates.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> Columns:
        features = _extract_features(texts)
        scorer = broadcast_model.value
        has_text = np.bincount(features.rows, minlength=len(texts)) > 0
        return [sigmoid(features.times(scorer.weights) + scorer.bias) * has_text]

    scored = annotate(documents, score_batch, "quality_score double")
    return scored.withColumn("kept", col("quality_score") >= threshold)


def _extract_features(texts: list[bytes]) -> SparseRows:
    """Return hashed relative frequencies of tokens, token shapes and shape bigrams."""
    tokens = Tokens(texts)
    shapes = tokens.shapes.astype(np.uint64) << 1 | tokens.stutters
    codes = np.concatenate(
        [tokens.hashes, shapes, (tokens.previous(shapes) + 1) << 8 | shapes]
    )
    columns = ((codes * HASH_MULTIPLIER) >> (64 - _FEATURE_BITS)).view(np.int64)
    return SparseRows.counting(np.tile(tokens.rows, 3), columns, len(texts)).divided(
        tokens.counts
    )


def _fit_scorer(
    features: SparseRows, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a logistic regression on soft labels and return the weights followed by the bias."""
    num_features = 1 << _FEATURE_BITS

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(params) + params[-1]
        loss = (np.logaddexp(0, logits) - labels * logits).sum()
        errors = sigmoid(logits) - labels
        gradient = np.r_[features.column_sums(errors, num_features), errors.sum()]
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    return minimise(objective, np.zeros(num_features + 1))
