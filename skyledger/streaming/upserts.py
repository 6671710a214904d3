"""Streaming jobs that upsert into keyed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from skyledger.functions.labels import LABELS
from skyledger.functions.ranges import is_plausible
from skyledger.jobs.upkeep import with_local_date
from skyledger.operators.events import ARRIVAL_ORDER, LABEL_FIELDS, located_events
from skyledger.operators.readings import with_site_id
from skyledger.operators.revisions import SITE_WINDOW_KEYS, newest_rows
from skyledger.operators.windows import DEFAULT_RULES, SummaryRules, summarise_windows
from skyledger.schemas import (
    CONDITIONS,
    LIVE_SITE_WINDOWS,
    SITE_WINDOW_CHANGES,
    WINDOW_SUMMARIES,
)
from skyledger.sources.datasets import SiteSource
from skyledger.sources.keyed import KeyedTable
from skyledger.sources.tables import BatchKey
from skyledger.sources.topics import Topic
from skyledger.streaming.runs import Sink, StreamRun

_DISPLAY_COLUMNS = ("temperature", "windspeed", "winddirection")


def live_site_windows(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of :func:`upsert_site_windows`, partitioned by local date."""
    return KeyedTable.at(
        spark, path, SITE_WINDOW_CHANGES, SITE_WINDOW_KEYS, "local_date"
    )


def seed_site_windows(revision_log: DataFrame, table: KeyedTable) -> None:
    """Initialise :func:`live_site_windows` with the latest revision of each site window."""
    latest_df = with_local_date(
        newest_rows(revision_log, SITE_WINDOW_KEYS, ["batch_id"])
    )
    seed_df = latest_df.withColumns({"streamed": lit(False), "seeded": lit(True)})
    table.snapshot.replace_all(seed_df.select(*LIVE_SITE_WINDOWS.names))


def upsert_site_windows(
    topic: Topic,
    read_sites: SiteSource,
    table: KeyedTable,
    run: StreamRun,
    rules: SummaryRules = DEFAULT_RULES,
) -> None:
    """Upsert the window summaries updated by each micro-batch, for registered sites only.

    The site lookup runs after aggregation, when even a heavily skewed location has been reduced to
    one row per window.
    """
    readings = located_events(topic.read_stream(), *LABEL_FIELDS)
    summaries = summarise_windows(readings, ["lat", "lon"], rules=rules).drop(
        "readings"
    )

    def upsert_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        changes_df = with_local_date(with_site_id(batch_df, read_sites()))
        table.upsert(changes_df.withColumn("streamed", lit(True)), batch_key)

    table.snapshot.create_if_absent(LIVE_SITE_WINDOWS)
    run.execute({"windows": Sink(summaries, "update", upsert_batch)})


def read_site_windows(table: KeyedTable) -> DataFrame:
    """Read the summaries in :func:`live_site_windows`, with each row's origin as ``outcome``.

    The outcome is ``kept`` for an unchanged seed row, ``inserted`` for a row added by the stream,
    or ``replaced`` for a seed row overwritten by the stream.
    """
    outcome = when(~col("streamed"), "kept").when(col("seeded"), "replaced")
    columns = ("site_id", *WINDOW_SUMMARIES.names)
    return table.read().select(*columns, outcome.otherwise("inserted").alias("outcome"))


def conditions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of :func:`track_current_conditions`."""

    def merge_latest(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return _get_latest_readings(stored_df.unionByName(changes_df))

    return KeyedTable.at(spark, path, CONDITIONS, ["lat", "lon"], combine=merge_latest)


def track_current_conditions(
    topic: Topic, table: KeyedTable, run: StreamRun, rules: SummaryRules = DEFAULT_RULES
) -> None:
    """Maintain the latest plausible reading for each location, by event time.

    Ties go to the last arrival, so corrections take effect. Readings dated after their record
    timestamp are dropped, since they would mask valid ones. The table stores each row's ordering
    columns, so neither late data nor a topic replay can overwrite a newer reading. Each micro-batch
    writes one row per location in the batch, without reading the table.
    """
    readings = located_events(topic.read_stream(), "winddirection", *LABEL_FIELDS)
    readings = readings.where(is_plausible() & expr("time_utc <= record_ts"))
    readings = readings.select(
        "lat", "lon", "time_utc", *ARRIVAL_ORDER, *_DISPLAY_COLUMNS, *LABEL_FIELDS
    )

    def upsert_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        labelled_df = rules.with_labels(_get_latest_readings(batch_df))
        table.upsert(
            labelled_df.withColumn("local_time", rules.local_time()), batch_key
        )

    table.snapshot.create_if_absent(CONDITIONS)
    run.execute({"conditions": Sink(readings, "append", upsert_batch)})


def read_current_conditions(table: KeyedTable) -> DataFrame:
    """Read the output of :func:`track_current_conditions`, excluding internal columns."""
    return table.read().select("lat", "lon", "local_time", *_DISPLAY_COLUMNS, *LABELS)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return newest_rows(readings, ["lat", "lon"], ["time_utc", *ARRIVAL_ORDER])
