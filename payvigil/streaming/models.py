"""Score a message stream with the fraud model and retrain the model on the stream's labels."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from payvigil.functions.signals import logistic
from payvigil.functions.values import sum_or_zero
from payvigil.learning.classifier import LABEL, Coefficients, FraudModel, count_examples
from payvigil.learning.features import FEATURE_COLUMNS, with_features
from payvigil.operators.messages import (
    filter_accepted,
    decode,
    rejected,
    prune_for_cache,
)
from payvigil.session import cached
from payvigil.sources.files import SharedPath
from payvigil.sources.parquet_table import Batch, ParquetTable
from payvigil.streaming.runner import for_each_batch

SCORED_SCHEMA = (
    "log_partition bigint, log_offset bigint, user_id bigint, amount double, "
    f"{LABEL} boolean, fraud_score double"
)

_FIELDS = (
    "transaction_id",
    "user_id",
    "event_time",
    "amount",
    "country",
    "device",
    LABEL,
)
# One in N transactions is held out of training to evaluate the challenger model.
_HOLDOUT_MODULUS = 3


def start_model_scoring(
    messages: DataFrame,
    model_path: str | SharedPath,
    scored_table: ParquetTable,
    rejects_table: ParquetTable,
    checkpoint: str | SharedPath,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each valid message with its ``fraud_score`` from a saved model."""
    model = _load_for_stream(messages.sparkSession, model_path)

    def score_batch(decoded: DataFrame, batch: Batch) -> None:
        rejects_table.append(rejected(decoded), batch)
        scored_table.append(model.score(filter_accepted(decoded)), batch)

    return for_each_batch(
        prune_for_cache(decode(messages), *_FIELDS), score_batch, checkpoint, interval
    )


class RefreshingScorer:
    """Scores a message stream with champion/challenger retraining.

    Each batch is scored before it is used for training. A challenger is then fitted to all
    labelled examples so far except a holdout set from the batch, and is promoted if its holdout
    log loss is lower. Examples are stored as counts, so retraining cost does not grow over time.
    The saved model's ``habits`` stay fixed so that features are comparable across all examples.

    The counts and the serving coefficients are published together under ``path``.
    """

    def __init__(
        self, spark: SparkSession, model_path: str | SharedPath, path: str | SharedPath
    ) -> None:
        self._first = _load_for_stream(spark, model_path)
        schema = f"{self._first.examples.schema.toDDL()}, is_held_out boolean"
        self.examples = ParquetTable(spark, path, schema)

    def serving(self) -> tuple[int, Coefficients]:
        """Return the model version and coefficients that will score the next batch."""
        metadata = self.examples.version().marks
        if not metadata:
            return 1, self._first.coefficients
        return metadata["model_version"], Coefficients(**metadata["coefficients"])

    def start(
        self,
        messages: DataFrame,
        scored_table: ParquetTable,
        rejects_table: ParquetTable,
        checkpoint: str | SharedPath,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that appends valid messages with ``fraud_score`` and ``model_version``."""

        def process_batch(decoded: DataFrame, batch: Batch) -> None:
            rejects_table.append(rejected(decoded), batch)
            version, champion = self.serving()
            score_cols = {
                "fraud_score": logistic(champion.margin()),
                "model_version": lit(version),
            }
            with cached(
                with_features(filter_accepted(decoded), self._first.habits)
            ) as payments:
                scored_table.append(payments.withColumns(score_cols), batch)
                self._learn(payments, batch)

        return for_each_batch(
            prune_for_cache(decode(messages), *_FIELDS),
            process_batch,
            checkpoint,
            interval,
        )

    def _learn(self, payments: DataFrame, batch: Batch) -> None:
        snapshot = self.examples.version()
        if snapshot.includes(batch):
            return
        # Split by content hash so duplicate payments cannot leak between training and holdout.
        is_held_out = F.hash("transaction_id", "event_time") % _HOLDOUT_MODULUS == 0
        prior_examples = (
            self.examples.scan(snapshot.folders)
            if snapshot.folders
            else self._first.examples
        )
        staged_folders = self.examples.stage(
            count_examples(payments, is_held_out.alias("is_held_out"))
            .unionByName(prior_examples.withColumn("is_held_out", lit(False)))
            .groupBy(*FEATURE_COLUMNS, LABEL, "is_held_out")
            .agg(F.sum("count").alias("count"))
        )
        examples = self.examples.scan(staged_folders)

        version, champion = self.serving()
        challenger = Coefficients.fit(examples.where("NOT is_held_out"))
        metrics_df = examples.where("is_held_out").agg(
            sum_or_zero("count").alias("held_out"),
            champion.log_loss().alias("serving_loss"),
            challenger.log_loss().alias("challenger_loss"),
        )
        metrics = metrics_df.first()
        if metrics.held_out and metrics.challenger_loss < metrics.serving_loss:
            version, champion = version + 1, challenger
        self.examples.publish(
            snapshot,
            staged_folders,
            snapshot.folders,
            batch,
            model_version=version,
            coefficients=asdict(champion),
            last_contest=metrics.asDict(),
        )


def _load_for_stream(spark: SparkSession, path: str | SharedPath) -> FraudModel:
    model = FraudModel.load(spark, path)
    if model.sees_minute:
        raise ValueError(
            "a stream cannot wait for the rest of a minute; use a per-message model"
        )
    return model
