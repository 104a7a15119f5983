"""Tests for streaming jobs under late data, restarts and crashes between write and checkpoint."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from payvigil import Windowing
from payvigil.functions.clock import DAY
from payvigil.schemas import PAYMENT_SCHEMA, RECEIVED_PAYMENT_SCHEMA, SCORES
from payvigil.sources.inbox import Inbox
from payvigil.sources.message_log import FolderLog
from payvigil.sources.parquet_table import ParquetTable
from payvigil.sources.stores import ProfileTable, ScoreTable, open_reject_table
from payvigil.streaming import alerts, intake, windows
from payvigil.streaming.followups import FollowUps
from payvigil.streaming.monitor import Monitor
from payvigil.streaming.replay import CrashInjector
from payvigil.streaming.retention import ScoreArchive
from payvigil.streaming.runner import to_parquet
from tests.builders import (
    at,
    list_files,
    messages,
    payment,
    payments,
    score,
    scores,
    values,
)


@pytest.fixture
def log(spark, tmp_path):
    return FolderLog(spark, f"{tmp_path}/log")


@pytest.fixture
def feed(spark, tmp_path):
    return Inbox(spark, f"{tmp_path}/feed", RECEIVED_PAYMENT_SCHEMA)


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def monitor(spark, tmp_path, checkpoint):
    return Monitor(
        ScoreTable(spark, f"{tmp_path}/tables/scores"),
        ProfileTable(spark, f"{tmp_path}/tables/profiles"),
        open_reject_table(spark, f"{tmp_path}/tables/rejects"),
        checkpoint,
    )


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Return a helper that crashes a query right after it writes to a table, then restarts it."""

    def run(table, start_query):
        def publish_and_crash(*args, **kwargs):
            ParquetTable.publish(table, *args, **kwargs)
            raise RuntimeError("made to crash")

        with monkeypatch.context() as patch:
            patch.setattr(table, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="made to crash"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_late_payments_update_open_windows_only_but_always_update_profiles(
    spark, log, monitor
):
    # Each batch lists event times in seconds and the windows expected in the table afterwards.
    batches = [
        ([10, 50, 150], []),
        ([20, 180], [(at(0), 3)]),
        ([40, 600], [(at(0), 3), (at(120), 1), (at(180), 1)]),
    ]
    for seconds, expected_windows in batches:
        log.deliver(messages(spark, [*(payment(1, second) for second in seconds), b""]))
        monitor.run(log.stream())
        assert (
            values(monitor.scores.read(), "window_start", "tx_count")
            == expected_windows
        )
    assert values(monitor.profiles.read(), "total_transactions") == [(7,)]
    assert values(monitor.rejects.read(), "reason") == [("empty",)] * 3


def test_each_batch_uses_latest_profiles_and_idle_run_writes_nothing(
    spark, log, monitor, tmp_path
):
    log.deliver(messages(spark, [payment(1, 0, 10.0), payment(1, 180, 70.0)]))
    monitor.run_scoring(log.stream())
    monitor.run_profile_upkeep(log.stream())
    log.deliver(messages(spark, [payment(2, 999)]))
    monitor.run(log.stream())
    ratios = values(monitor.scores.read(), "window_start", "amount_deviation_ratio")
    assert ratios == [(at(0), 1.0), (at(180), 70 / 40)]

    files_before = list_files(tmp_path / "tables")
    monitor.run(log.stream())
    assert list_files(tmp_path / "tables") == files_before


def test_max_lead_prevents_future_dated_payment_from_stalling_monitor(
    spark, log, monitor
):
    guarded_monitor = replace(monitor, windowing=Windowing(max_lead_seconds=3_600))
    for seconds in ([999 * DAY], [0, 180]):
        log.deliver(messages(spark, [payment(1, second) for second in seconds]))
        guarded_monitor.run_scoring(log.stream())
    assert values(monitor.scores.read(), "window_start") == [(at(0),)]
    assert values(monitor.rejects.read(), "reason") == [("future_time",)]


@pytest.mark.parametrize("store", ["scores", "profiles"])
def test_continuous_monitor_stops_if_either_query_fails_and_recovers(
    spark, log, monitor, store
):
    log.deliver(messages(spark, [payment(1, 0), payment(1, 180), None]))
    failing_monitor = replace(
        monitor, interval="1 second", **{store: CrashInjector(getattr(monitor, store))}
    )
    with pytest.raises(StreamingQueryException, match="PlannedCrash"):
        failing_monitor.run(log.stream())
    assert not spark.streams.active

    monitor.run(log.stream())
    assert values(monitor.scores.read(), "window_start", "tx_count") == [(at(0), 1)]
    assert values(monitor.profiles.read(), "total_transactions") == [(2,)]
    assert monitor.rejects.read().count() == 1


def test_window_closes_when_all_event_times_precede_unix_epoch(spark, log, monitor):
    event_times = [datetime(1969, 6, 1, 0, minute, tzinfo=UTC) for minute in (0, 10)]
    log.deliver(
        messages(spark, [payment(1, 0, event_time=time) for time in event_times])
    )
    monitor.run_scoring(log.stream())
    assert values(monitor.scores.read(), "window_start") == [(event_times[0],)]


def test_interrupted_expiry_does_not_lose_or_duplicate_windows(
    spark, checkpoint, tmp_path, crash_and_resume
):
    inbox = Inbox(spark, f"{tmp_path}/scores", SCORES.schema)
    archive = ScoreArchive(spark, f"{tmp_path}/archive", retention_days=2)
    low_risk = [score(1, second, risk_level="LOW") for second in (0, 60, DAY)]
    for rows in (
        [low_risk[0], score(1, 120), low_risk[2], score(1, 2 * DAY)],
        [low_risk[1]],
    ):
        inbox.deliver(scores(spark, *rows))
        crash_and_resume(
            archive.summaries, lambda: archive.start(inbox.stream(), checkpoint)
        )
    retained_windows = [("window", at(second), 1) for second in (120, DAY, 2 * DAY)]
    history = values(archive.history(), "kind", "period_start", "windows")
    assert history == [("day", at(0), 2), *retained_windows]
    assert archive.scores.read().count() == 3


def test_removes_duplicates_across_restarts(spark, log, monitor, checkpoint, tmp_path):
    output_table = ParquetTable(spark, f"{tmp_path}/passed", PAYMENT_SCHEMA)
    first = payment(1, 0, 0.0)
    changed = payment(1, 0, 5.0)
    for batch in (
        [first] * 3,
        [payment(1, 0, -0.0), changed, payment(1, 9, transaction_id=None)],
    ):
        log.deliver(messages(spark, batch))
        intake.run_deduplication(
            log.stream(), output_table, monitor.rejects, checkpoint
        )
    assert values(output_table.read(), "amount", "merchant") == [
        (0.0, "shop"),
        (5.0, "shop"),
    ]
    assert values(monitor.rejects.read(), "reason") == [("no_transaction",)]


def test_replayed_batch_keeps_same_late_and_on_time_split(
    spark, feed, checkpoint, tmp_path, crash_and_resume
):
    on_time, late = (
        ParquetTable(spark, f"{tmp_path}/{n}", PAYMENT_SCHEMA) for n in ("a", "b")
    )
    for seconds, crash_table in (([0, 200], on_time), ([59, 60, 900], late)):
        feed.deliver(payments(spark, [payment(1, second) for second in seconds]))
        crash_and_resume(
            crash_table,
            lambda: intake.start_late_capture(feed.stream(), on_time, late, checkpoint),
        )
    assert values(late.read(), "event_time") == [(at(59),)]
    assert on_time.read().count() == 4


def test_replayed_batch_is_counted_once_in_health_table(
    spark, log, checkpoint, tmp_path, crash_and_resume
):
    health_table = intake.open_health_table(spark, f"{tmp_path}/health")
    for batch in ([payment(1, -121), None], [payment(1, 5)]):
        log.deliver(messages(spark, batch))
        crash_and_resume(
            health_table,
            lambda: intake.start_health_report(log.stream(), health_table, checkpoint),
        )
    metrics = values(
        health_table.read(), "messages", "rejected", "delayed", "max_lag_seconds"
    )
    assert metrics == [(3, 1, 1, 121.0)]


def test_early_alert_is_emitted_once_and_window_state_is_evicted(
    spark, feed, checkpoint, tmp_path, crash_and_resume
):
    early_alerts = alerts.EarlyAlerts(spark, f"{tmp_path}/early")
    for seconds in ([0, 1, 2, 3], [4, 5, 6, 600]):
        feed.deliver(payments(spark, [payment(1, second) for second in seconds]))
        crash_and_resume(
            early_alerts.alerts, lambda: early_alerts.start(feed.stream(), checkpoint)
        )
    assert values(early_alerts.alerts.read(), "triggered_at", "amount_at_trigger") == [
        (at(6), 60.0)
    ]
    assert values(early_alerts.open_windows.read(), "window_start") == [(at(600),)]


def test_notification_cooldown_persists_after_crash(
    spark, checkpoint, tmp_path, crash_and_resume
):
    inbox = Inbox(spark, f"{tmp_path}/scores", SCORES.schema)
    notifier = alerts.Notifier(spark, f"{tmp_path}/notifier")
    for seconds in ([0, 60], [240, 300]):
        inbox.deliver(scores(spark, *(score(1, second) for second in seconds)))
        crash_and_resume(
            notifier.notifications, lambda: notifier.start(inbox.stream(), checkpoint)
        )
    notifications = values(
        notifier.notifications.read(), "window_start", "suppressed_before"
    )
    assert notifications == [(at(0), 0), (at(300), 2)]


def test_followup_payment_is_matched_once_regardless_of_batch(
    spark, feed, checkpoint, tmp_path, crash_and_resume
):
    followups = FollowUps(spark, f"{tmp_path}/followups")
    # The payment at 70s arrives before the burst window closes, the one at 359s after it closes,
    # and the one at 61s after its own window has closed.
    for seconds in ([*range(6), 70], [300], [61, 359, 360, DAY]):
        feed.deliver(payments(spark, [payment(1, second) for second in seconds]))
        crash_and_resume(
            followups.matches, lambda: followups.start(feed.stream(), checkpoint)
        )
    matches = values(followups.matches.read(), "window_start", "event_time")
    assert matches == [(at(0), at(second)) for second in (70, 300, 359)]
    assert values(followups.waiting.read(), "event_time") == [(at(DAY),)]


@pytest.mark.parametrize(
    "operator",
    [windows.closed_windows, windows.sliding_bursts, windows.spending_sessions],
)
def test_state_older_than_watermark_is_evicted(
    spark, feed, checkpoint, tmp_path, operator
):
    feed.deliver(
        payments(spark, [payment(1, second) for second in [*range(6), 70, DAY]])
    )
    query = to_parquet(operator(feed.stream()), f"{tmp_path}/output", checkpoint)
    query.awaitTermination()
    assert query.lastProgress.stateOperators
    assert all(state.numRowsRemoved > 0 for state in query.lastProgress.stateOperators)


def test_sliding_windows_align_to_unix_epoch_for_any_slide(
    spark, feed, checkpoint, tmp_path
):
    feed.deliver(payments(spark, [*[payment(1, 0)] * 6, payment(2, DAY)]))
    bursts_df = windows.sliding_bursts(feed.stream(), slide_seconds=11)
    to_parquet(bursts_df, f"{tmp_path}/output", checkpoint).awaitTermination()
    expected_starts = [
        (at(second),) for second in range(-59, 1) if at(second).timestamp() % 11 == 0
    ]
    assert (
        values(spark.read.parquet(f"{tmp_path}/output"), "window_start")
        == expected_starts
    )
