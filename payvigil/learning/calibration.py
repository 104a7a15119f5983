"""Calibration of rule-based scores against historical fraud rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payvigil.operators.evaluation import compute_score_histogram
from payvigil.workspace import materialize


def build_calibration_table(labelled_df: DataFrame) -> DataFrame:
    """Map scores to non-decreasing fraud probabilities using isotonic regression.

    The least-squares fit runs on the weighted score histogram, which is equivalent to fitting
    on the individual windows.
    """
    fraud_rate = col("fraud_windows") / col("windows")
    histogram = materialize(compute_score_histogram(labelled_df)).withColumn(
        "rate", fraud_rate
    )
    regression = IsotonicRegression(
        featuresCol="fraud_probability",
        labelCol="rate",
        weightCol="windows",
        predictionCol="calibrated_probability",
    )
    return regression.fit(histogram).transform(histogram).drop("rate")
