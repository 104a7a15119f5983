"""Live monitor that scores windows and updates profiles from a single message stream.

The two run as separate queries because they handle late data differently: a closed window is
final, while a profile includes every payment regardless of when it arrives.

After a backfill, both resume from their checkpoints. The profile query skips messages the backfill
already processed. Scoring rereads them, but only counts those whose window was still open at the
end of the backfill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from payvigil.functions.clock import micros_to_timestamp
from payvigil.operators.messages import (
    filter_accepted,
    decode,
    reject_future_payments,
    rejected,
    prune_for_cache,
)
from payvigil.operators.profiles import build_profiles
from payvigil.operators.scoring import score
from payvigil.settings import DEFAULT_RULES, DEFAULT_WINDOWING, RiskRules, Windowing
from payvigil.sources.files import SharedPath
from payvigil.sources.parquet_table import Batch, ParquetTable
from payvigil.sources.stores import ProfileStore, ScoreStore
from payvigil.streaming.runner import for_each_batch, run_concurrently
from payvigil.streaming.watermark import Watermark
from payvigil.streaming.windows import closed_windows


@dataclass(frozen=True)
class Monitor:
    """Runs the monitoring queries with the given sinks, checkpoint location and scoring rules.

    With a trigger ``interval`` such as ``"10 seconds"``, a run continues until it fails or is
    stopped. Without one, it ends once all available data is processed. Either way, the next run
    resumes from ``checkpoints``. All three run methods write invalid messages to ``rejects``.
    """

    scores: ScoreStore
    profiles: ProfileStore
    rejects: ParquetTable
    checkpoints: str | SharedPath
    rules: RiskRules = DEFAULT_RULES
    windowing: Windowing = DEFAULT_WINDOWING
    interval: str | None = None

    def run(self, messages: DataFrame) -> None:
        """Score a message stream and update the profiles. Raises if either query fails."""
        decoded = self._decode(messages)
        unprocessed = self._uncounted(decoded)
        run_concurrently(
            lambda: self._start_scoring(decoded),
            lambda: self._start_upkeep(unprocessed),
        )

    def run_scoring(self, messages: DataFrame) -> None:
        """Score the stream against profiles maintained by another job."""
        decoded = self._decode(messages)
        run_concurrently(
            lambda: self._start_scoring(decoded),
            lambda: self._start_quarantine(decoded),
        )

    def run_profile_upkeep(self, messages: DataFrame) -> None:
        """Update the profiles without scoring."""
        run_concurrently(
            lambda: self._start_upkeep(self._uncounted(self._decode(messages)))
        )

    def _decode(self, messages: DataFrame) -> DataFrame:
        return reject_future_payments(decode(messages), self.windowing.max_lead_seconds)

    def _uncounted(self, decoded: DataFrame) -> DataFrame:
        """Filter out already backfilled messages. Spark pushes this filter below decoding."""
        return self.profiles.handover().unread(decoded)

    def _start_scoring(self, decoded: DataFrame) -> StreamingQuery:
        """Start a query that scores each closed window against current profiles and stores it."""
        backfill_watermark = Watermark(
            self.profiles.handover().latest_event, self.windowing
        )
        payments = filter_accepted(decoded).where(
            ~backfill_watermark.has_closed("event_time")
        )
        windows = closed_windows(payments, self.windowing)
        return for_each_batch(
            windows, self._score, f"{self.checkpoints}/scoring", self.interval
        )

    def _score(self, windows: DataFrame, _: Batch) -> None:
        write_scores = self.scores.append
        backfill_end = self.profiles.handover().latest_event
        if backfill_end is not None:
            is_final = Watermark(backfill_end, self.windowing).has_closed(
                "window_start"
            )
            windows = windows.where(~is_final)
            if not windows.where(
                col("window_start") <= micros_to_timestamp(backfill_end)
            ).isEmpty():
                write_scores = self.scores.upsert
        with self.profiles.baselines_for(windows) as windows_with_baselines:
            write_scores(score(windows_with_baselines, self.rules))

    def _start_upkeep(self, decoded: DataFrame) -> StreamingQuery:
        """Start a query that merges batch totals into profiles and quarantines invalid messages."""

        def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
            batch_df = self.profiles.handover().unread(batch_df)
            self.rejects.append(rejected(batch_df), batch)
            self.profiles.merge(build_profiles(filter_accepted(batch_df)), batch)

        pruned = prune_for_cache(decoded, "user_id", "amount", "country")
        return for_each_batch(
            pruned, merge_batch, f"{self.checkpoints}/profiles", self.interval
        )

    def _start_quarantine(self, decoded: DataFrame) -> StreamingQuery:
        def quarantine_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.rejects.append(self.profiles.handover().unread(batch_df), batch)

        checkpoint = f"{self.checkpoints}/quarantine"
        return for_each_batch(
            rejected(decoded), quarantine_batch, checkpoint, self.interval
        )
