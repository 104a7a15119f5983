"""Jobs that run streaming queries over recorded data and return their output tables.

Input is replayed either as a single backlog or one day at a time. In a daily replay, the query
stops after each day and resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, length, lit, unix_seconds, when

from payvigil import maintenance
from payvigil.functions.clock import HOUR, micros_to_timestamp, add_seconds
from payvigil.operators.activity import filter_valid_payments
from payvigil.operators.joins import lookup_join
from payvigil.operators.messages import filter_accepted, decode
from payvigil.operators.profiles import aggregate_spending
from payvigil.plans.workbench import JobContext
from payvigil.schemas import (
    MESSAGE_SCHEMA,
    PAYMENT_SCHEMA,
    RECEIVED_PAYMENT_SCHEMA,
    WINDOW_KEY,
)
from payvigil.settings import DEFAULT_WINDOWING, Windowing
from payvigil.sources.message_log import FolderLog
from payvigil.streaming import alerts, intake, windows
from payvigil.streaming.followups import FollowUps
from payvigil.streaming.monitor import Monitor
from payvigil.streaming.replay import (
    CrashInjector,
    Replay,
    replay_by_equal_intervals,
    replay_by_offset_ranges,
)
from payvigil.streaming.retention import ScoreArchive
from payvigil.streaming.runner import for_each_batch, read_output


def stream_monitor_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring and profile updates concurrently, and return the scores with final totals."""
    ctx = JobContext(spark, data_dir, "monitor")
    scores = ctx.empty_scores()
    profiles = ctx.stored_profiles()
    monitor = Monitor(scores, profiles, ctx.rejects(), ctx.checkpoint)
    with ctx.sized_for("payment_messages"):
        monitor.run(ctx.even_backlog("payment_messages"))
    return _join_scores_with_totals(monitor)


def backfill_handover(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2025, 3, 8, tzinfo=UTC),
    backfilled_at: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Recover from an outage: backfill scores and profiles from the log, then resume the monitor.

    Returns the closed windows with their users' final totals. No payment is double-counted, and
    windows that were still open at backfill time are completed.
    """
    ctx = JobContext(spark, data_dir, "handover")
    log = FolderLog(spark, ctx.folder / "log")
    tables = ctx.empty_scores(), ctx.empty_profiles(), ctx.rejects()
    replay = replay_by_offset_ranges(
        ctx.read("payment_messages"), [stopped_at, backfilled_at], log
    )
    monitor = Monitor(*tables, ctx.checkpoint)
    before_outage, during_outage, after_backfill = range(3)

    replay.deliver(before_outage)
    with ctx.sized_for("payment_messages"):
        monitor.run(log.stream())
    replay.deliver(during_outage)
    maintenance.backfill(log.read(), *tables)
    replay.deliver(after_backfill)
    # The second run has no new messages, so it must leave the tables unchanged.
    for _ in range(2):
        monitor.run(log.stream())

    handover = monitor.profiles.handover()
    max_time_after_backfill = (
        filter_accepted(decode(handover.unread(log.read())))
        .agg(F.max("event_time"))
        .scalar()
    )
    max_event_time = greatest(
        micros_to_timestamp(handover.latest_event), max_time_after_backfill
    )
    closed_at = add_seconds("window_end", monitor.windowing.delay_seconds)
    return _join_scores_with_totals(monitor).where(closed_at <= max_event_time)


def _join_scores_with_totals(monitor: Monitor) -> DataFrame:
    totals = monitor.profiles.read().select(
        "user_id", "total_transactions", "total_amount"
    )
    return lookup_join(monitor.scores.read(), totals, ["user_id"])


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream in one-minute windows against the stored profiles."""
    ctx = JobContext(spark, data_dir, "scoring")
    scores = ctx.empty_scores()
    monitor = Monitor(scores, ctx.stored_profiles(), ctx.rejects(), ctx.checkpoint)
    with ctx.sized_for("payment_messages"):
        monitor.run_scoring(ctx.even_backlog("payment_messages"))
    return scores.read()


def stream_guarded_scores(
    spark: SparkSession, data_dir: str, max_lead_seconds: int = 120
) -> DataFrame:
    """Score a stream day by day, rejecting future-dated payments that would stall it."""
    ctx = JobContext(spark, data_dir, "guarded-scoring")
    windowing = Windowing(max_lead_seconds=max_lead_seconds)
    tables = ctx.empty_scores(), ctx.stored_profiles(), ctx.rejects()
    monitor = Monitor(*tables, ctx.checkpoint, windowing=windowing)
    messages, days = ctx.day_by_day("misdated_messages")
    with ctx.sized_for("misdated_messages"):
        for _ in days:
            monitor.run_scoring(messages)
    return monitor.scores.read()


def stream_score_retention(
    spark: SparkSession,
    data_dir: str,
    retention_days: int = 7,
    deliveries_at_once: int = 3,
) -> DataFrame:
    """Archive a stream of scores, rolling up old low-risk windows into daily summaries.

    Scores are delivered in six-hour batches to a single running query. The job waits for the query
    to catch up after every ``deliveries_at_once`` batches.
    """
    ctx = JobContext(spark, data_dir, "retention")
    scores = ctx.read("stored_scores")
    archive = ScoreArchive(spark, ctx.output, retention_days)
    source = ctx.inbox(scores.schema)
    replay = Replay(scores, floor(unix_seconds("window_end") / (6 * HOUR)), source)
    query = archive.start(source.stream(), ctx.checkpoint, interval="200 milliseconds")
    try:
        for num_delivered, _ in enumerate(replay, start=1):
            if num_delivered % deliveries_at_once == 0 or num_delivered == len(
                replay.lots
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    # A query can report idle based on a file listing taken just before the last delivery.
    archive.start(source.stream(), ctx.checkpoint).awaitTermination()
    return archive.history()


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored profiles from the message stream."""
    ctx = JobContext(spark, data_dir, "profile-upkeep")
    profiles = ctx.stored_profiles()
    monitor = Monitor(ctx.empty_scores(), profiles, ctx.rejects(), ctx.checkpoint)
    monitor.run_profile_upkeep(ctx.backlog_in_batches("payment_messages"))
    return profiles.read()


def restart_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream across daily restarts and one crash, with no lost or duplicate windows."""
    ctx = JobContext(spark, data_dir, "scoring-restarts")
    crash_injector = CrashInjector(ctx.empty_scores())
    monitor = Monitor(
        crash_injector, ctx.stored_profiles(), ctx.rejects(), ctx.checkpoint
    )
    messages, days = ctx.day_by_day("payment_messages")
    with ctx.sized_for("payment_messages"):
        for _ in days:
            crash_injector.run(lambda: monitor.run_scoring(messages))
    return monitor.scores.read()


def restart_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles from scratch across daily restarts and one crash, without double counting."""
    ctx = JobContext(spark, data_dir, "profile-restarts")
    crash_injector = CrashInjector(ctx.empty_profiles())
    monitor = Monitor(ctx.empty_scores(), crash_injector, ctx.rejects(), ctx.checkpoint)
    messages, days = ctx.day_by_day("payment_messages")
    for _ in days:
        crash_injector.run(lambda: monitor.run_profile_upkeep(messages))
    # The final run has no new messages, so it must leave the table unchanged.
    monitor.run_profile_upkeep(messages)
    return monitor.profiles.read()


def stream_ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = datetime(2025, 3, 8, tzinfo=UTC),
    stopped_at: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Ingest from the latest offsets on first start, then resume after a stop without data loss."""
    ctx = JobContext(spark, data_dir, "landing")
    log = FolderLog(spark, ctx.folder / "log")
    broker_time = col("broker_time")
    before_start, while_running, while_stopped = range(3)
    phase_expr = when(broker_time < started_at, before_start).when(
        broker_time < stopped_at, while_running
    )
    replay = Replay(
        ctx.read("payment_messages"), phase_expr.otherwise(while_stopped), log
    )

    for phase, run_number in (
        (before_start, 1),
        (while_running, 1),
        (while_stopped, 2),
    ):
        replay.deliver(phase)
        query = intake.start_raw_ingestion(
            log, "latest", ctx.output, ctx.checkpoint, run_number
        )
        query.awaitTermination()
    return (
        read_output(spark, ctx.output, f"{MESSAGE_SCHEMA}, run_number int")
        .withColumn("payload", length("payload").cast("bigint"))
        .withColumnRenamed("payload", "payload_bytes")
    )


def stream_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user's one-minute window once the watermark closes it, with the emission day."""
    ctx = JobContext(spark, data_dir, "velocity")
    payments, days = ctx.day_by_day("payments", "user_id", "event_time", "amount")

    def build_closed_windows(day: date | None) -> DataFrame:
        return windows.closed_windows(payments).withColumn(
            "emitted_after", lit(day).cast("date")
        )

    with ctx.sized_for("payments"):
        for day in days:
            ctx.drain(build_closed_windows(day))
    return ctx.drained(build_closed_windows(None))


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of every user's cumulative profile after each day of the stream."""
    ctx = JobContext(spark, data_dir, "snapshots")
    payments, days = ctx.day_by_day("payments", "user_id", "amount")

    def build_snapshot(day: date | None) -> DataFrame:
        return aggregate_spending(payments).select(
            lit(day).cast("date").alias("delivery_day"), "*"
        )

    snapshots = ctx.table("snapshots", build_snapshot(None).schema)
    for day in days:
        for_each_batch(
            build_snapshot(day), snapshots.append, ctx.checkpoint, mode="complete"
        ).awaitTermination()
    return snapshots.read()


def stream_dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream, emitting each payment once regardless of redeliveries."""
    ctx = JobContext(spark, data_dir, "deduplication")
    deduplicated = ctx.table("passed", PAYMENT_SCHEMA)
    rejects = ctx.rejects()
    messages, days = ctx.day_by_day("payment_messages")
    for _ in days:
        intake.run_deduplication(messages, deduplicated, rejects, ctx.checkpoint)
    return deduplicated.read().select(intake.DEDUP_KEY)


def stream_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture late payments that scoring would silently drop because their window had closed."""
    ctx = JobContext(spark, data_dir, "late-capture")
    on_time = ctx.table("on_time", RECEIVED_PAYMENT_SCHEMA)
    late = ctx.table(
        "late",
        f"{RECEIVED_PAYMENT_SCHEMA}, window_end timestamp, closed_through timestamp",
    )
    payments, days = ctx.day_by_day("payments")
    for _ in days:
        intake.start_late_capture(
            payments, on_time, late, ctx.checkpoint
        ).awaitTermination()
    return late.read().drop(
        "currency", "country", "device", "merchant", "is_fraud_simulated"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly volume, reject and lag metrics for each partition of the message stream."""
    ctx = JobContext(spark, data_dir, "feed-health")
    health_table = intake.open_health_table(spark, ctx.output)
    messages = ctx.backlog_in_batches("payment_messages")
    intake.start_health_report(
        messages, health_table, ctx.checkpoint
    ).awaitTermination()
    return health_table.read()


def stream_sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in sliding windows, including those that span a minute boundary."""
    ctx = JobContext(spark, data_dir, "sliding-bursts")
    windows_per_event = DEFAULT_WINDOWING.seconds // windows.SLIDE_SECONDS
    bursts = windows.sliding_bursts(
        filter_valid_payments(ctx.even_backlog("payments", windows_per_event))
    )
    with ctx.sized_for("payments", windows_per_event):
        ctx.drain(bursts)
    return ctx.drained(bursts)


def stream_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed payments with a two-minute inactivity gap."""
    ctx = JobContext(spark, data_dir, "sessions")
    sessions = windows.spending_sessions(
        filter_valid_payments(ctx.even_backlog("payments"))
    )
    with ctx.sized_for("payments"):
        ctx.drain(sessions)
    return ctx.drained(sessions)


def stream_alert_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each burst to the same user's payments in the next five minutes."""
    ctx = JobContext(spark, data_dir, "followups")
    followups = FollowUps(spark, ctx.output)
    followups.start(ctx.backlog("payments"), ctx.checkpoint).awaitTermination()
    return followups.matches.read()


def stream_early_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as a user's sixth payment in a minute arrives, before the window closes."""
    ctx = JobContext(spark, data_dir, "early-alerts")
    detector = alerts.EarlyAlerts(spark, ctx.output)
    payments, days = ctx.day_by_day("payments", "user_id", "event_time", "amount")
    for _ in days:
        detector.start(payments, ctx.checkpoint).awaitTermination()
    return detector.alerts.read()


def stream_new_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a known user pays from a country for the first time."""
    ctx = JobContext(spark, data_dir, "new-countries")
    detector = alerts.NewCountryAlerts(spark, ctx.output)
    payments, days = ctx.day_by_day("payments", "user_id", "country")
    for _ in days:
        detector.start(payments, ctx.checkpoint).awaitTermination()
    return detector.alerts()


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Throttle the alert stream to at most one notification per user every five minutes."""
    ctx = JobContext(spark, data_dir, "notifications")
    scores = ctx.read("stored_scores").select(
        *WINDOW_KEY, "fraud_probability", "risk_level"
    )
    source = ctx.inbox(scores.schema)
    notifier = alerts.Notifier(spark, ctx.output)
    for _ in replay_by_equal_intervals(scores, "window_start", source, deliveries):
        notifier.start(source.stream(), ctx.checkpoint).awaitTermination()
    return notifier.notifications.read()
