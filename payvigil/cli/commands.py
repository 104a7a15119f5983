"""CLI command handlers and their option groups."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payvigil import maintenance
from payvigil.cli.options import (
    Options,
    add_data,
    add_job,
    add_log,
    add_output,
    add_rules,
    add_score_filters,
    add_stream,
    add_tables,
    add_time_range,
    add_windowing,
    get_job_defaults,
)
from payvigil.erasure import erase_users
from payvigil.operators.audits import VALIDATED_SCORES_SCHEMA
from payvigil.operators.lookups import filter_by_risk_level, get_top_risk_windows
from payvigil.operators.messages import encode
from payvigil.plans.registry import discover_jobs
from payvigil.sources.datasets import read_table, write_table
from payvigil.sources.files import write_parquet
from payvigil.sources.parquet_table import ParquetTable
from payvigil.sources.stores import ScoreTable
from payvigil.streaming.monitor import Monitor


def monitor(options: Options) -> None:
    """Score the message stream and keep user profiles up to date."""
    checkpoint_dir = options.checkpoints or f"{options.tables}/checkpoints"
    Monitor(
        options.scores,
        options.profiles,
        options.rejects,
        checkpoint_dir,
        options.rules,
        options.windowing,
        interval=None if options.once else options.interval,
    ).run(options.log.subscribe(options.start, checkpoint_dir))


def publish(options: Options) -> None:
    """Publish the payments in a data directory to the message log."""
    options.log.publish(encode(read_table(options.spark, options.data, "payments")))


def scores(options: Options) -> None:
    """Query scored windows by time range, risk level or user."""
    scores_df = options.scores.ended_between(options.since, options.until)
    if options.level:
        scores_df = filter_by_risk_level(scores_df, options.level)
    if options.user:
        scores_df = scores_df.where(col("user_id").isin(options.user))
    _write_or_show(
        get_top_risk_windows(scores_df, options.top) if options.top else scores_df,
        options,
    )


def export(options: Options) -> None:
    """Export the score and profile tables to a data directory as plain Parquet for downstream use."""
    write_table(options.scores.read(), options.data, "stored_scores")
    write_table(options.profiles.read(), options.data, "stored_profiles")


def backfill(options: Options) -> None:
    """Rebuild the scores and profiles from all retained messages."""
    tables = options.scores, options.profiles, options.rejects
    maintenance.backfill(options.log.read(), *tables, options.rules, options.windowing)


def load(options: Options) -> None:
    """Append the valid rows of a data directory's staged_scores and show counts by outcome."""
    staged_df = read_table(options.spark, options.data, "staged_scores")
    validated_df = maintenance.load_staged(
        staged_df, options.scores, _rejected_scores_table(options)
    )
    validated_df.groupBy("outcome").count().show()


def correct(options: Options) -> None:
    """Rescore windows with late-arriving data, using the payments in a data directory."""
    payments = read_table(options.spark, options.data, "payments")
    corrections = maintenance.correct_late_windows(
        payments,
        options.scores,
        options.profiles.read(),
        options.rules,
        options.windowing,
    )
    _write_or_show(corrections, options)


def reweigh(options: Options) -> None:
    """Apply new weights and risk thresholds to the stored signals in a time range."""
    maintenance.roll_out_weights(
        options.scores, options.rules, options.since, options.until
    )


def erase(options: Options) -> None:
    """Erase a data directory's watched_users from the Parquet tables and list files left to delete."""
    if not isinstance(options.scores, ScoreTable):
        raise SystemExit("erase works on Parquet tables only")
    users = read_table(options.spark, options.data, "watched_users")
    for table in (
        options.scores.files,
        options.profiles.files,
        options.rejects,
        _rejected_scores_table(options),
    ):
        for path in erase_users(table, users):
            print(path)


def compact(options: Options) -> None:
    """Compact all daily Parquet partitions, including the one a stream was still writing to."""
    options.rejects.compact()
    if isinstance(store := options.scores, ScoreTable):
        store.files.compact()


def reset(options: Options) -> None:
    """Truncate the score and profile tables."""
    options.scores.reset()
    options.profiles.reset()


def run(options: Options) -> None:
    """Run a built-in job on a data directory."""
    job = discover_jobs()[options.job]
    job_kwargs = options.job_arguments
    _write_or_show(job(options.spark, options.data, **job_kwargs), options)


def jobs(_: Options) -> None:
    """List the built-in jobs and their parameters."""
    for name, job in discover_jobs().items():
        parameters = "".join(
            f" [{key}={value}]" for key, value in get_job_defaults(job).items()
        )
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}{parameters}")


def _rejected_scores_table(options: Options) -> ParquetTable:
    return ParquetTable(
        options.spark, f"{options.tables}/refused_scores", VALIDATED_SCORES_SCHEMA
    )


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        write_parquet(df, options.output)
    else:
        df.show(truncate=40)


COMMANDS = {
    monitor: [add_log, add_stream, add_tables, add_rules, add_windowing],
    publish: [add_log, add_data],
    scores: [add_tables, add_time_range, add_score_filters, add_output],
    export: [add_tables, add_data],
    backfill: [add_log, add_tables, add_rules, add_windowing],
    load: [add_tables, add_data],
    correct: [add_tables, add_data, add_rules, add_windowing, add_output],
    reweigh: [add_tables, add_time_range, add_rules],
    erase: [add_tables, add_data],
    compact: [add_tables],
    reset: [add_tables],
    run: [add_job, add_data, add_output],
    jobs: [],
}
