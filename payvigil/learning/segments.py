"""User segmentation by spending behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from payvigil.functions.values import all_of, is_positive_finite
from payvigil.learning import convergence

_CLUSTERING_FEATURES = [
    "total_transactions",
    "avg_transaction_amount",
    "max_transaction_amount",
]


def segment_users(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Assign each user a ``segment``, along with that segment's size and mean baseline.

    Runs k-means on the standardised logarithms of transaction count, mean amount and maximum
    amount. Profiles are excluded unless all three are positive and finite.
    """
    valid_profiles = profiles.where(
        all_of(is_positive_finite(col(name)) for name in _CLUSTERING_FEATURES)
    )
    user_count, *stats = valid_profiles.agg(
        count("*"), *(_mean_and_stddev(ln(c)) for c in _CLUSTERING_FEATURES)
    ).first()
    if user_count:
        scaled_features = (
            (ln(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(_CLUSTERING_FEATURES, stats, strict=True)
        )
        features_df = valid_profiles.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        # The block solver fails when there are fewer distinct users than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=0.005, solver="row", predictionCol="segment"
        )
        model = kmeans.setMaxIter(convergence.SAFETY_ITERATIONS).fit(features_df)
        convergence.require_convergence(model.summary.numIter, "clustering")
        clustered_df = model.transform(features_df)
    else:
        clustered_df = valid_profiles.withColumn("segment", lit(0))

    segment_stats = clustered_df.groupBy("segment").agg(
        count("*").alias("segment_users"),
        avg("avg_transaction_amount").alias("segment_baseline"),
    )
    # Safe to broadcast: there is only one row per segment.
    return clustered_df.join(broadcast(segment_stats), "segment").select(
        "user_id", "avg_transaction_amount", *segment_stats.columns
    )


def _mean_and_stddev(value: Column) -> Column:
    """Return a struct of mean and standard deviation; the latter is null for a constant column."""
    return struct(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
