"""Shared command-line options. Each helper returns a list so that groups can be concatenated."""

import argparse
from collections.abc import Callable
from datetime import datetime

from skyledger import schemas
from skyledger.operators.windows import DEFAULT_RULES
from skyledger.sources.tables import AGGREGATE_TABLE_NAME

# (flag, kwargs) pairs for ``add_argument``.
Options = list[tuple[str, dict]]

INPUT_TABLES = {
    "archive": (schemas.READING_ARCHIVE, "archived readings"),
    "log": (schemas.SITE_WINDOW_LOG, "per-site revisions"),
    "responses": (schemas.API_RESPONSES, "logged provider responses"),
    "sites": (schemas.POLL_SITES, "sites"),
    "summaries": (schemas.WINDOW_SUMMARIES, "window summaries"),
}


class CommandRegistry:
    """Decorator that registers a module's commands, using their docstrings as help text."""

    def __init__(self) -> None:
        self.registered: list[tuple[str, Callable, Options]] = []

    def __call__(self, name: str, *option_groups: Options) -> Callable:
        def register(job: Callable) -> Callable:
            options = [option for group in option_groups for option in group]
            self.registered.append(
                (name, job, options + key_value_option("--conf", "Spark setting"))
            )
            return job

        return register


def option(name: str, help_text: str, **kwargs) -> Options:
    return [(name, {"help": help_text, **kwargs})]


def path(name: str, help_text: str, required: bool = True) -> Options:
    return option(name, help_text, type=_parse_non_empty, required=required)


def flag_option(name: str, help_text: str) -> Options:
    return option(name, help_text, action="store_true")


def number(name: str, help_text: str, default: int | None) -> Options:
    help_text += "" if default is None else f" (default {default})"
    return option(name, help_text, type=_parse_positive_int, default=default)


def utc_time_option(name: str, help_text: str) -> Options:
    return option(
        name,
        f"{help_text}, in UTC, as 2026-04-18T10:00",
        type=_parse_naive_datetime,
        required=True,
    )


def key_value_option(name: str, help_text: str) -> Options:
    return option(
        name,
        help_text,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def location_option(name: str, help_text: str) -> Options:
    return option(
        name,
        help_text,
        type=_parse_location,
        action="append",
        default=[],
        metavar="LAT,LON",
    )


def input_table_option(name: str, required: bool = True) -> Options:
    return path(f"--{name}", f"Parquet table of {INPUT_TABLES[name][1]}", required)


def streaming_options(trigger_seconds: int) -> Options:
    return [
        *CHECKPOINT_OPTIONS,
        *flag_option(
            "--reset", "start again from the earliest offset with empty state"
        ),
        *flag_option("--drain", "process what has arrived, then stop"),
        *number("--trigger-seconds", "time between micro-batches", trigger_seconds),
    ]


def _parse_non_empty(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError("must be a positive whole number")
    return int(text)


def _parse_naive_datetime(text: str) -> datetime:
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError("must be an ISO 8601 date or time") from error
    if parsed.tzinfo:
        raise argparse.ArgumentTypeError("must not name a zone")
    return parsed


def _parse_location(text: str) -> tuple[float, float]:
    try:
        lat, lon = map(float, text.split(","))
    except ValueError as error:
        raise argparse.ArgumentTypeError("must have the form LAT,LON") from error
    return lat, lon


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must have the form KEY=VALUE")
    return key, value


CHECKPOINT_OPTIONS = path(
    "--checkpoint", "shared folder for this job's offsets and state"
)
OUTPUT_OPTIONS = path("--output", "folder to write to")
RESULT_OPTIONS = path(
    "--output", "new Parquet folder for the result, not the console", required=False
)
TARGET_OPTIONS = path("--target", "folder of the table that this job keeps")
TOPIC_OPTIONS = [
    *path("--topic", "kafka://host:port/name, or a folder that stands in for it"),
    *key_value_option("--topic-option", "option of the Kafka or file source"),
]
TABLE_OPTIONS = [
    *path("--table", "jdbc: URL, or a folder of Parquet files"),
    *option("--db-table", "table name in the database", default=AGGREGATE_TABLE_NAME),
    *key_value_option("--db-option", "JDBC option, such as user=..."),
]
RULES_OPTIONS = [
    *option(
        "--zone", "zone of local time (default %(default)s)", default=DEFAULT_RULES.zone
    ),
    *number("--window-minutes", "window length", DEFAULT_RULES.window_minutes),
]
