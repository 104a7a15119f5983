"""Per-payment fraud model: logistic regression on deviations from the user's baseline behaviour.

Labelled payments are counted per feature combination in a single pass. MLlib uses the counts as
sample weights, which is equivalent to fitting on every payment. Inference is a native column
expression, so it stays within whole-stage codegen, and the saved model is human-readable.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, isnotnull, log1p, when

from payvigil.functions.signals import logistic
from payvigil.functions.values import sum_or_zero, sum_where
from payvigil.learning import convergence
from payvigil.learning.features import (
    FEATURE_COLUMNS,
    feature_expressions,
    build_user_features,
    with_features,
)
from payvigil.operators.activity import filter_valid_payments
from payvigil.sources.files import SharedPath
from payvigil.workspace import materialize

LABEL = "is_fraud_simulated"


def count_examples(payments: DataFrame, *split_cols: Column) -> DataFrame:
    """Count labelled payments by feature combination, label and any split columns."""
    return (
        payments.where(isnotnull(LABEL))
        .groupBy(*FEATURE_COLUMNS, LABEL, *split_cols)
        .count()
    )


@dataclass(frozen=True)
class Coefficients:
    """Intercept and named feature weights that define the log odds of fraud."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> Coefficients:
        """Fit on materialised example counts. The model is intercept-only if a class is missing."""
        total_count, fraud_count = examples.agg(
            sum_or_zero("count"), sum_where(col(LABEL), "count")
        ).first()
        if fraud_count in (0, total_count):
            return cls(
                math.log((fraud_count + 1) / (total_count - fraud_count + 1)), {}
            )
        features = feature_expressions()
        train_df = examples.select(
            array_to_vector(array(*map(expr, features.values()))).alias("features"),
            col(LABEL).cast("double").alias("label"),
            "count",
        )
        max_iter = convergence.SAFETY_ITERATIONS
        model = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=max_iter
        ).fit(train_df)
        convergence.require_convergence(model.summary.totalIterations, "fraud model")
        weights = model.coefficients.toArray().tolist()
        return cls(model.intercept, dict(zip(features, weights, strict=True)))

    def margin(self) -> Column:
        """Return an expression that computes the log odds from the feature columns."""
        features = feature_expressions()
        terms = (
            f"{float(weight)}D * {features[name]}"
            for name, weight in self.weights.items()
        )
        return expr(" + ".join([f"{float(self.intercept)}D", *terms]))

    def log_loss(self) -> Column:
        """Return an aggregate for the mean log loss, weighted by example count. Lower is better."""
        loss = log1p(exp(when(col(LABEL), -1).otherwise(1) * self.margin()))
        return F.sum(loss * col("count")) / F.sum("count")


@dataclass(frozen=True)
class FraudModel:
    """Baseline features for all known users, and the coefficients that score deviations from them.

    With ``sees_minute``, the model also detects bursts, but needs each minute's payments in one batch.
    """

    habits: DataFrame
    examples: DataFrame
    coefficients: Coefficients
    sees_minute: bool

    @classmethod
    def train(cls, payments: DataFrame, sees_minute: bool = False) -> FraudModel:
        """Build user features from all valid payments and fit coefficients on the labelled ones."""
        payments = filter_valid_payments(payments)
        user_features = materialize(build_user_features(payments))
        examples = materialize(
            count_examples(with_features(payments, user_features, sees_minute))
        )
        return cls(user_features, examples, Coefficients.fit(examples), sees_minute)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add a ``fraud_score`` in [0, 1] to valid payments. Labels are not used."""
        score = logistic(self.coefficients.margin()).alias("fraud_score")
        return with_features(payments, self.habits, self.sees_minute).select(
            *payments.columns, score
        )

    def save(self, path: str | SharedPath) -> None:
        """Save the model to a new directory, including the example counts for retraining."""
        model_dir = SharedPath(self.habits.sparkSession, path)
        self.habits.write.parquet(str(model_dir / "habits"))
        self.examples.write.parquet(str(model_dir / "examples"))
        metadata = {"sees_minute": self.sees_minute, **asdict(self.coefficients)}
        (model_dir / "model.json").create_text(json.dumps(metadata, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str | SharedPath) -> FraudModel:
        """Load a model written by :meth:`save`."""
        model_dir = SharedPath(spark, path)
        metadata = json.loads((model_dir / "model.json").read_text())
        return cls(
            spark.read.parquet(str(model_dir / "habits")),
            spark.read.parquet(str(model_dir / "examples")),
            Coefficients(metadata["intercept"], metadata["weights"]),
            metadata["sees_minute"],
        )
