"""A watermark stored in table metadata, for streams that need the late rows Spark would drop."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros

from payvigil.functions.clock import micros_to_timestamp, period_start, add_seconds
from payvigil.settings import Windowing
from payvigil.sources.parquet_table import TableVersion


@dataclass(frozen=True)
class Watermark:
    """Tracks the maximum event time of previous batches in microseconds (initially None)."""

    latest_event: int | None
    windowing: Windowing

    @classmethod
    def of(cls, version: TableVersion, windowing: Windowing) -> Watermark:
        """Load the watermark from a table version's metadata."""
        return cls(version.marks.get("latest_event"), windowing)

    @property
    def marks(self) -> dict[str, int | None]:
        """The metadata to commit with a batch's rows."""
        return {"latest_event": self.latest_event}

    def observe(self, payments: DataFrame) -> tuple[DataFrame, Observation]:
        """Return the payments and an observation that records the maximum event time on write."""
        observation = Observation()
        return (
            payments.observe(observation, self._latest().alias("latest_event")),
            observation,
        )

    def advanced_by(self, payments: DataFrame | Observation) -> Watermark:
        """Return the watermark after a batch. An observation from :meth:`observe` avoids a rescan."""
        if isinstance(payments, Observation):
            return replace(self, latest_event=payments.get["latest_event"])
        return replace(self, latest_event=payments.agg(self._latest()).first()[0])

    def closed_through(self) -> Column:
        """Return the end of the last closed window, or null if none has closed yet."""
        cutoff = add_seconds(
            micros_to_timestamp(self.latest_event), -self.windowing.delay_seconds
        )
        return period_start(cutoff, self.windowing.seconds)

    def has_closed(self, time_col: str) -> Column:
        """Return whether the window containing ``time_col`` has closed."""
        return coalesce(col(time_col) < self.closed_through(), lit(False))

    def _latest(self) -> Column:
        return unix_micros(
            greatest(F.max("event_time"), micros_to_timestamp(self.latest_event))
        )
