"""Limit the size of a streaming score table by rolling up old low-risk windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery

from payvigil.functions.clock import DAY, period_start, utc_day
from payvigil.sources.files import SharedPath
from payvigil.sources.parquet_table import Batch, ParquetTable, folder_day
from payvigil.sources.stores import ScoreTable
from payvigil.streaming.runner import for_each_batch

_SUMMARY_SCHEMA = (
    "user_id bigint, period_start timestamp, windows bigint, tx_count bigint, sum_amount double, "
    "peak_probability double"
)
# Equal to date(1970, 1, 1).toordinal(); Python's date ordinals start at 1.
_EPOCH_ORDINAL = 719_163


class ScoreArchive:
    """A score table that rolls up expired LOW windows into one summary per user and day.

    Windows expire once their date is at least ``retention_days`` before the latest date received.
    Summaries are committed first and record the last expired date, so an interrupted or replayed
    batch neither loses nor double-counts a window.
    """

    def __init__(
        self, spark: SparkSession, path: str | SharedPath, retention_days: int = 7
    ) -> None:
        self.scores = ScoreTable(spark, f"{path}/scores")
        self.summaries = ParquetTable(
            spark, f"{path}/summaries", _SUMMARY_SCHEMA, "period_start"
        )
        self._retention_days = retention_days

    def start(
        self,
        scores: DataFrame,
        checkpoint: str | SharedPath,
        interval: str | None = None,
    ) -> StreamingQuery:
        return for_each_batch(scores, self._process, checkpoint, interval)

    def history(self) -> DataFrame:
        """Return the union of scores and daily summaries, with ``kind`` as ``window`` or ``day``."""
        scores = self.scores.read()
        summary_snapshot = self.summaries.version()
        windows = _to_periods(
            scores.where(~_has_expired(summary_snapshot.marks.get("expired", 0)))
        )
        summaries = self.summaries.scan(summary_snapshot.folders).selectExpr(
            "'day' AS kind", "*"
        )
        return windows.selectExpr("'window' AS kind", "*").union(summaries)

    def _process(self, scores: DataFrame, batch: Batch) -> None:
        self.scores.append(scores)
        table = self.scores.files
        snapshot = table.version()
        batch_days = table.days_of(scores)
        previous_cutoff = snapshot.marks.get("expired", 0)
        cutoff = max(
            previous_cutoff, max(batch_days).toordinal() - self._retention_days
        )
        rollup_days = {
            day
            for day in map(folder_day, snapshot.folders)
            if day.toordinal() <= cutoff
            and (day.toordinal() > previous_cutoff or day in batch_days)
        }
        if rollup_days:
            folders = snapshot.folders_of(rollup_days)
            is_expired = _has_expired(cutoff)
            expired = table.scan(folders).where(is_expired)
            periods = _to_periods(
                expired.withColumn("window_start", period_start("window_end", DAY))
            )
            summaries = _aggregate_periods(
                periods.union(self.summaries.read(rollup_days))
            )
            self.summaries.replace(summaries, batch, rollup_days, expired=cutoff)
            table.rewrite(
                snapshot, folders, lambda df: df.where(~is_expired), expired=cutoff
            )


def _has_expired(cutoff_ordinal: int) -> Column:
    is_past_retention = (
        unix_date(utc_day("window_end")) <= cutoff_ordinal - _EPOCH_ORDINAL
    )
    return is_past_retention & (col("risk_level") == "LOW")


def _to_periods(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        *(
            "user_id",
            "window_start AS period_start",
            "1L AS windows",
            "tx_count",
            "sum_amount",
        ),
        "fraud_probability AS peak_probability",
    )


def _aggregate_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy("user_id", "period_start").agg(
        *(F.sum(name).alias(name) for name in ("windows", "tx_count", "sum_amount")),
        F.max("peak_probability").alias("peak_probability"),
    )
