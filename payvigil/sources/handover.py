"""Message log offsets consumed by a backfill, from which the monitor can resume."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, unix_micros, when


@dataclass(frozen=True)
class Handover:
    """Backfill progress as (log partition, last offset read, latest valid event time) entries.

    Times are in epoch microseconds. Empty ``positions`` means no backfill has read any messages.
    """

    positions: Sequence[Sequence[int | None]] = ()

    @classmethod
    def after(cls, decoded: DataFrame) -> Handover:
        """Build from each partition's max offset and valid event time in the decoded messages."""
        valid_micros = when(isnull("reason"), unix_micros("event_time"))
        positions = decoded.groupBy("log_partition").agg(
            F.max("log_offset"), F.max(valid_micros)
        )
        return cls([list(position) for position in positions.collect()])

    @property
    def latest_event(self) -> int | None:
        return max(
            (micros for _, _, micros in self.positions if micros is not None),
            default=None,
        )

    def unread(self, messages: DataFrame) -> DataFrame:
        """Filter out messages at or before their partition's recorded offset."""
        if not self.positions:
            return messages
        offsets = ", ".join(
            f"{partition}L, {offset}L" for partition, offset, _ in self.positions
        )
        return messages.where(
            f"coalesce(log_offset > map({offsets})[log_partition], true)"
        )
