"""CLI commands that consume the raw topic as a stream."""

from skyledger.cli.launch import JobContext
from skyledger.cli.options import (
    OUTPUT_OPTIONS,
    RULES_OPTIONS,
    TABLE_OPTIONS,
    TARGET_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    flag_option,
    input_table_option,
    number,
    path,
    streaming_options,
)
from skyledger.streaming import alerts, archiver, dedup, routing, summaries, upserts
from skyledger.streaming.runs import TRIGGER_SECONDS

command = CommandRegistry()

_STREAM_OPTIONS = TOPIC_OPTIONS + streaming_options(TRIGGER_SECONDS)
_ORDERED_STREAM_OPTIONS = _STREAM_OPTIONS + number(
    "--disorder-seconds", "tolerated departure from arrival order", 0
)


@command(
    "summarise",
    _STREAM_OPTIONS,
    TABLE_OPTIONS,
    RULES_OPTIONS,
    flag_option("--preview", "print each batch's id and first rows"),
    flag_option("--console", "also show the complete result after each batch"),
)
def summarise(launch: JobContext) -> None:
    """Run the main streaming job: append every revision of the all-location window summaries."""
    summaries.summarise_topic(
        launch.topic,
        launch.table,
        launch.run,
        launch.rules,
        preview=launch.args.preview,
        console=launch.args.console,
    )


@command("summarise-locations", _STREAM_OPTIONS, TABLE_OPTIONS, RULES_OPTIONS)
def summarise_locations(launch: JobContext) -> None:
    """Append every revision of each location's window summaries."""
    summaries.summarise_locations(launch.topic, launch.table, launch.run, launch.rules)


@command("summarise-sliding", _STREAM_OPTIONS, TABLE_OPTIONS, RULES_OPTIONS)
def summarise_sliding(launch: JobContext) -> None:
    """Append every revision of each location's one-hour sliding window summaries."""
    summaries.summarise_sliding(launch.topic, launch.table, launch.run, launch.rules)


@command(
    "summarise-closed",
    _STREAM_OPTIONS,
    OUTPUT_OPTIONS,
    RULES_OPTIONS,
    number(
        "--lateness-minutes", "allowed lateness", summaries.ALLOWED_LATENESS_MINUTES
    ),
    flag_option(
        "--per-location", "keep one series per location instead of pooling them"
    ),
)
def summarise_closed(launch: JobContext) -> None:
    """Write each window once, after its allowed lateness has passed."""
    summaries.write_closed_windows(
        launch.topic,
        launch.output(),
        launch.run,
        launch.rules,
        launch.args.lateness_minutes,
        launch.args.per_location,
    )


@command("summarise-distinct", _ORDERED_STREAM_OPTIONS, TARGET_OPTIONS, RULES_OPTIONS)
def summarise_distinct(launch: JobContext) -> None:
    """Maintain window summaries over deduplicated readings."""
    table = launch.target(dedup.totals_table)
    dedup.summarise_distinct_readings(launch.topic, table, launch.run, launch.rules)


@command(
    "summarise-sites",
    _STREAM_OPTIONS,
    input_table_option("sites"),
    input_table_option("log", required=False),
    TARGET_OPTIONS,
    RULES_OPTIONS,
)
def summarise_sites(launch: JobContext) -> None:
    """Upsert per-site summaries into a keyed table. A new table is seeded from --log, if given."""
    table = upserts.live_site_windows(launch.spark, launch.args.target)
    if launch.args.log and not table.snapshot.exists():
        upserts.seed_site_windows(launch.read("log"), table)
    upserts.upsert_site_windows(
        launch.topic, launch.read_sites, table, launch.run, launch.rules
    )
    table.fold()


@command(
    "inspect",
    _STREAM_OPTIONS,
    path("--output", "folder to write to, not the console", False),
)
def inspect(launch: JobContext) -> None:
    """Print or write every payload with its partition and offset."""
    if launch.args.output:
        routing.write_payloads(launch.topic, launch.output(), launch.run)
    else:
        routing.show_payloads(launch.topic, launch.run)


@command(
    "route",
    _STREAM_OPTIONS,
    OUTPUT_OPTIONS,
    path("--rejects", "folder for dead letters"),
    RULES_OPTIONS,
)
def route(launch: JobContext) -> None:
    """Split the topic into processed readings and dead-letter records."""
    processed = launch.output()
    rejects = launch.output("rejects")
    routing.route_events(launch.topic, processed, rejects, launch.run, launch.rules)


@command(
    "archive",
    _ORDERED_STREAM_OPTIONS,
    input_table_option("sites"),
    input_table_option("archive", required=False),
    OUTPUT_OPTIONS,
)
def archive(launch: JobContext) -> None:
    """Write every event as an archive row, continuing the ID sequence of --archive, if given."""
    first_id = (
        archiver.next_reading_id(launch.read("archive")) if launch.args.archive else 1
    )
    archiver.archive_events(
        launch.topic, launch.read_sites, launch.output(), launch.run, first_id
    )


@command("dedup", _ORDERED_STREAM_OPTIONS, OUTPUT_OPTIONS)
def deduplicate(launch: JobContext) -> None:
    """Deduplicate each location's readings and write them to --output."""
    dedup.write_distinct_readings(launch.topic, launch.output(), launch.run)


@command("conditions", _STREAM_OPTIONS, TARGET_OPTIONS, RULES_OPTIONS)
def conditions(launch: JobContext) -> None:
    """Maintain a table of the current conditions at each location."""
    table = launch.target(upserts.conditions_table)
    upserts.track_current_conditions(launch.topic, table, launch.run, launch.rules)


@command("active-locations", _STREAM_OPTIONS, TABLE_OPTIONS)
def active_locations(launch: JobContext) -> None:
    """Estimate the number of distinct locations reporting in each hour."""
    summaries.count_active_locations(launch.topic, launch.table, launch.run)


@command("wind-episodes", _STREAM_OPTIONS, TARGET_OPTIONS)
def wind_episodes(launch: JobContext) -> None:
    """Track high-wind episodes for each location."""
    alerts.track_wind_episodes(
        launch.topic, launch.target(alerts.episode_table), launch.run
    )


@command(
    "silences",
    _ORDERED_STREAM_OPTIONS,
    TARGET_OPTIONS,
    OUTPUT_OPTIONS,
    number(
        "--silence-minutes", "longest silence without an alert", alerts.SILENCE_MINUTES
    ),
)
def silences(launch: JobContext) -> None:
    """Write alerts for inactive locations to --output, tracking last-seen times in --target."""
    last_seen_table = launch.target(alerts.last_heard_table)
    alerts.monitor_silences(
        launch.topic,
        last_seen_table,
        launch.output(),
        launch.run,
        launch.args.silence_minutes,
    )
