"""Shared CLI option groups and the objects built from the parsed options."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from payvigil.plans.registry import Job, discover_jobs
from payvigil.session import create_session
from payvigil.settings import DEFAULT_RULES, DEFAULT_WINDOWING, RiskRules, Windowing
from payvigil.sources.database import Database
from payvigil.sources.database_stores import DatabaseProfiles, DatabaseScores
from payvigil.sources.message_log import FolderLog, KafkaLog, MessageLog
from payvigil.sources.parquet_table import ParquetTable
from payvigil.sources.stores import (
    ProfileStore,
    ProfileTable,
    ScoreStore,
    ScoreTable,
    open_reject_table,
)

_EARLIEST = datetime(1, 1, 2, tzinfo=UTC)
_LATEST = datetime(9999, 12, 30, tzinfo=UTC)


class Options(Namespace):
    """Parsed command-line options. The Spark session is created lazily on first use."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or create_session(conf=dict(self.conf))

    @property
    def log(self) -> MessageLog:
        if self.log_folder:
            return FolderLog(self.spark, self.log_folder)
        return KafkaLog(
            self.spark, self.kafka_servers, self.topic, dict(self.kafka_option)
        )

    @property
    def scores(self) -> ScoreStore:
        if database := Database.from_settings(self.spark):
            return DatabaseScores(database)
        return ScoreTable(self.spark, f"{self.tables}/scores")

    @property
    def profiles(self) -> ProfileStore:
        if database := Database.from_settings(self.spark):
            return DatabaseProfiles(database)
        return ProfileTable(self.spark, f"{self.tables}/profiles")

    @property
    def rejects(self) -> ParquetTable:
        return open_reject_table(self.spark, f"{self.tables}/rejects")

    @property
    def rules(self) -> RiskRules:
        return RiskRules(
            **{name: getattr(self, name) for name in asdict(DEFAULT_RULES)}
        )

    @property
    def windowing(self) -> Windowing:
        return Windowing(self.window_seconds, self.delay_seconds, self.max_lead_seconds)

    @property
    def job_arguments(self) -> dict[str, object]:
        """The ``--set`` values, each parsed to the type of the job parameter's default."""
        defaults = get_job_defaults(discover_jobs()[self.job])
        if unknown_params := dict(self.set).keys() - defaults.keys():
            raise SystemExit(
                f"{self.job} has no parameter {', '.join(sorted(unknown_params))}"
            )
        return {
            name: _PARSERS_BY_TYPE[type(defaults[name])](text)
            for name, text in self.set
        }


def get_job_defaults(job: Job) -> dict[str, object]:
    """Return the defaults of the job parameters that can be set on the command line."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _PARSERS_BY_TYPE
    }


def add_log(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka-servers", metavar="HOST:PORT,...")
    source_group.add_argument("--log-folder", metavar="PATH")
    parser.add_argument("--topic", default="transactions")
    add_key_value_option(
        parser, "--kafka-option", "an option for Spark's Kafka connector"
    )


def add_stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints", metavar="PATH", help="default: inside --tables"
    )
    parser.add_argument("--start", choices=["earliest", "latest"], default="latest")
    parser.add_argument(
        "--interval", default="10 seconds", help="time between micro-batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the log is drained"
    )


def add_tables(parser: ArgumentParser) -> None:
    help_text = "folder for rejects, and for the result tables unless spark.payvigil.jdbc.url is set"
    parser.add_argument("--tables", required=True, metavar="PATH", help=help_text)


def add_rules(parser: ArgumentParser) -> None:
    for name, default in asdict(DEFAULT_RULES).items():
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )


def add_windowing(parser: ArgumentParser) -> None:
    parser.add_argument("--window-seconds", type=int, default=DEFAULT_WINDOWING.seconds)
    parser.add_argument(
        "--delay-seconds", type=int, default=DEFAULT_WINDOWING.delay_seconds
    )
    parser.add_argument(
        "--max-lead-seconds", type=int, help="reject payments dated further ahead"
    )


def add_time_range(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--since", type=_parse_timestamp, default=_EARLIEST, help="first window end"
    )
    parser.add_argument(
        "--until", type=_parse_timestamp, default=_LATEST, help="exclusive window end"
    )


def add_score_filters(parser: ArgumentParser) -> None:
    parser.add_argument("--level", action="append")
    parser.add_argument("--user", action="append", type=int)
    parser.add_argument(
        "--top", type=int, metavar="COUNT", help="only the highest scores, ranked"
    )


def add_job(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    add_key_value_option(parser, "--set", "a parameter of the job")


def add_data(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder of <table>.parquet"
    )


def add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="write to this new folder, not the screen"
    )


def add_key_value_option(parser: ArgumentParser, option: str, help_text: str) -> None:
    parser.add_argument(
        option,
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS_BY_TYPE = {int: int, float: float, str: str, datetime: _parse_timestamp}
