"""Document toxicity scoring with cumulative-link ordinal regression.

The probability that a text's grade exceeds ``k`` is ``sigmoid(weights . features - thresholds[k])``:
all grades share the weights, and the thresholds are ordered. Features are counts of words and word
prefixes, so an insult is still recognised with a suffix that was not in the training data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, log, zeroifnull

from payvigil.llm.arrays import KeyIndex
from payvigil.llm.frames import bounded_sample
from payvigil.llm.linear import SparseRows, collect_features, minimise, sigmoid
from payvigil.llm.tasks import Columns, annotate, map_partitions, iter_text_batches
from payvigil.llm.words import Words, fold_case
from payvigil.workspace import materialize

_STEM_BYTES = (4, 5, 6, 7)
# Smoothing added to the word count during length normalisation, to stabilise very short texts.
_PRIOR_WORDS = 20
# Thresholds for using a term as a feature and for treating it as offensive on its own. Each is the
# minimum toxic fraction of texts containing the term and the minimum likelihood-ratio statistic.
# By chance, 1 term in 100 reaches the first statistic, and 1 in 10,000 the second.
_SUSPECT, _OFFENSIVE = (0.4, 6.6), (0.9, 15.1)
_MAX_TERMS = 16_384


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression model with a weight per term and thresholds between adjacent grades."""

    terms: KeyIndex
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of each grade for each text."""
        scores = _extract_features(texts, self.terms).times(self.weights)
        cdf = sigmoid(self.thresholds - scores[:, None])
        return np.diff(cdf, prepend=0, append=1, axis=1)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, the ``toxic_probability`` of a grade above 0, and ``toxic``.

    Existing columns with those names are replaced. Texts are not truncated. Null and blank texts
    score zero and are not toxic. Every row is scored, including duplicates.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes]) -> Columns:
        grades = broadcast_model.value.grades
        has_text = [[bool(text.strip())] for text in texts]
        probabilities = broadcast_model.value.chances(texts) * has_text
        return probabilities @ grades, probabilities @ (grades > 0)

    scored = annotate(
        documents, score, "expected_severity double, toxic_probability double"
    )
    return scored.withColumn("toxic", col("toxic_probability") > cutoff)


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, grade_col: str, max_examples: int = 20_000
) -> DataFrame:
    """Sample ``text`` and ``grade`` for up to ``max_examples`` distinct labelled texts.

    Null ids, texts and grades are dropped. Conflicting grades resolve to the highest.
    """
    valid_labels = labels.select(
        "doc_id", col(grade_col).cast("int").alias("grade")
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    return materialize(
        documents.select("doc_id", "text")
        .join(broadcast(bounded_sample(max_grades, max_examples)), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
        .dropna()
    )


def derive_severity_grades(
    examples: DataFrame, thresholds: Sequence[int] = (5, 15)
) -> DataFrame:
    """Convert binary labels to severity grades, for datasets without severity annotations.

    A toxic text's grade increases by one for each of the ``thresholds`` that its offensive word
    count reaches. The offensive words are learnt from the examples.
    """
    offensive_terms = _select_discriminative_terms(examples, *_OFFENSIVE)

    def assign_severity(texts: list[bytes], labels: pa.Array) -> Columns:
        words, word_indices, terms = _extract_terms(texts)
        matched_words = np.unique(word_indices[offensive_terms.find(terms)[0]])
        counts = np.bincount(words.rows[matched_words], minlength=len(texts))
        return [
            (labels.to_numpy() > 0)
            * (1 + np.searchsorted(thresholds, counts, side="right"))
        ]

    return materialize(annotate(examples, assign_severity, "grade int", col("grade")))


def train_toxicity(examples: DataFrame, penalty: float = 0.003) -> ToxicityModel:
    """Fit the model to the output of :func:`sample_labelled_examples`, where grade 0 is non-toxic.

    ``penalty`` is the L2 strength (the precision of a normal prior on the weights). Given only one
    grade, the model always predicts it. Given no examples, it predicts every text as non-toxic.
    """
    terms = _select_discriminative_terms(examples, *_SUSPECT)
    features, labels = collect_features(
        examples, lambda texts: _extract_features(texts, terms), "grade"
    )
    grades, ranks = np.unique(labels, return_inverse=True)
    n_terms = len(terms.keys)
    if len(grades) < 2:
        return ToxicityModel(
            terms, np.zeros(n_terms), np.zeros(0), np.array([grades.sum()])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_terms]
        thresholds = np.r_[-np.inf, params[n_terms:], np.inf]
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        scores = features.times(weights)
        upper = thresholds[ranks + 1] - scores
        lower = thresholds[ranks] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product for numerical stability in the tails.
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = 1 / gap_factor - 1 + sigmoid(lower)
        grad_weights = penalty * weights - features.column_sums(
            grad_upper + grad_lower, n_terms
        )
        grad_thresholds = (
            np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
        )
        return (
            loss + penalty * (weights @ weights) / 2,
            np.r_[grad_weights, grad_thresholds],
        )

    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    fitted_params = minimise(
        objective, np.r_[np.zeros(n_terms), np.log(cdf / (1 - cdf))]
    )
    return ToxicityModel(
        terms, fitted_params[:n_terms], fitted_params[n_terms:], grades
    )


def _extract_terms(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, each term's source word index, and each term's 64-bit code."""
    words = Words([*map(fold_case, texts)])
    prefixes = words.leading_bytes()
    stem_indices = [np.flatnonzero(words.lengths >= size) for size in _STEM_BYTES]
    stems = [
        prefixes[idx] & ((1 << 8 * size) - 1)
        for idx, size in zip(stem_indices, _STEM_BYTES)
    ]
    word_indices = np.concatenate([np.arange(len(prefixes)), *stem_indices])
    return words, word_indices, np.concatenate([words.hashes, *stems])


def _extract_features(texts: list[bytes], vocabulary: KeyIndex) -> SparseRows:
    words, word_indices, terms = _extract_terms(texts)
    positions, columns = vocabulary.find(terms)
    counts = SparseRows.counting(
        words.rows[word_indices[positions]], columns, len(texts)
    )
    return counts.divided(np.sqrt(words.counts + _PRIOR_WORDS))


def _select_discriminative_terms(
    examples: DataFrame, min_toxic_rate: float, min_g_stat: float
) -> KeyIndex:
    """Select the terms most significantly over-represented in toxic texts, using a G-test."""
    n_total, n_toxic = examples.agg(count("*"), count_if(col("grade") > 0)).first()
    partial_counts = map_partitions(
        examples.select(col("text").cast("binary"), "grade"),
        _count_document_frequencies,
        "term long, holders long, toxic long",
    )
    totals = (
        partial_counts.groupBy("term")
        .sum("holders", "toxic")
        .toDF("term", "holders", "toxic")
    )
    base_rate = (n_toxic + 1) / (n_total + 2)
    doc_freq = col("holders")
    toxic_freq = col("toxic")
    g_stat = 2 * sum(
        observed * zeroifnull(log(observed / (doc_freq * rate)))
        for observed, rate in [
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        ]
    )
    significant = totals.where(
        (toxic_freq >= doc_freq * max(min_toxic_rate, base_rate))
        & (g_stat >= min_g_stat)
    )
    top_terms = significant.orderBy(g_stat.desc(), "term").limit(_MAX_TERMS)
    return KeyIndex(
        np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)
    )


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each term's total and toxic document frequencies for each text batch."""
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            words, word_indices, terms = _extract_terms(texts)
            encoded = pa.array(terms).dictionary_encode()
            is_toxic = batch["grade"][rows].to_numpy() > 0
            counts = SparseRows.counting(
                words.rows[word_indices], encoded.indices.to_numpy(), len(texts)
            )
            doc_freq = np.bincount(counts.columns)
            toxic_freq = np.bincount(
                counts.columns[is_toxic[counts.rows]], minlength=len(doc_freq)
            )
            yield encoded.dictionary.view(pa.int64()), doc_freq, toxic_freq
