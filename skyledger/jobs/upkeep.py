"""Batch jobs that build and repair stored tables. Each is safe to interrupt or rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from skyledger.functions.ranges import is_plausible
from skyledger.operators.events import ARRIVAL_ORDER, located_events
from skyledger.operators.readings import observations, with_site_id
from skyledger.operators.revisions import SITE_WINDOW_KEYS, RevisionLog, newest_rows
from skyledger.operators.windows import (
    WINDOW_BOUNDS,
    DEFAULT_RULES,
    SummaryRules,
    summarise_archive,
)
from skyledger.schemas import WINDOW_SUMMARIES
from skyledger.scratch import persisted
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import AppendTable, ParquetTable

_OBSERVATION_KEY = ["site_id", "time_utc"]
_OBSERVATION_VALUES = ("temperature", "windspeed", "weathercode")


def summary_log(table: AppendTable) -> RevisionLog:
    """Wrap the aggregate table as a revision log keyed by window."""
    return RevisionLog(table, WINDOW_SUMMARIES, WINDOW_BOUNDS)


def site_window_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the summary table keyed by site and window, partitioned by local date."""
    return SnapshotTable(spark, path, "local_date", SITE_WINDOW_KEYS)


def observation_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the observation table keyed by site and time, partitioned by UTC date."""
    return SnapshotTable(spark, path, "date_utc", _OBSERVATION_KEY)


def with_local_date(summaries: DataFrame) -> DataFrame:
    """Prepend ``local_date``, the partition column of the summary tables."""
    return summaries.selectExpr("CAST(window_start AS DATE) AS local_date", "*")


def load_summaries(summaries: DataFrame, table: AppendTable) -> None:
    """Append summaries unchanged to the aggregate table, creating it if it does not exist."""
    table.create_if_absent(WINDOW_SUMMARIES)
    table.append(summaries.select(*WINDOW_SUMMARIES.names))


def backfill_windows(
    archive: DataFrame, table: ParquetTable, rules: SummaryRules = DEFAULT_RULES
) -> None:
    """Summarise the archive into a Parquet table, overwriting the affected date partitions."""
    summaries = with_local_date(summarise_archive(archive, rules))
    table.replace_partitions(summaries.repartition("local_date"), "local_date")


def compact_log(log: DataFrame, table: SnapshotTable) -> None:
    """Overwrite a :func:`site_window_table` with each window's latest row and revision count."""
    revisions = log.dropDuplicates([*SITE_WINDOW_KEYS, "batch_id"])
    latest = newest_rows(
        revisions, SITE_WINDOW_KEYS, ["batch_id"], count("*").alias("revisions")
    )
    columns = ("site_id", "batch_id", "revisions", *WINDOW_SUMMARIES.names)
    table.replace_all(with_local_date(latest.select(*columns)))


def repair_windows(
    stored: DataFrame,
    archive: DataFrame,
    table: SnapshotTable,
    rules: SummaryRules = DEFAULT_RULES,
) -> None:
    """Write ``stored`` to ``table``, recomputing one row for every window the archive covers.

    These rows are flagged ``recomputed`` and replace all revisions with the same window bounds.
    Other rows are unchanged. ``stored`` may be read from ``table`` itself.
    """
    if "recomputed" not in stored.columns:
        stored = stored.withColumn("recomputed", lit(False))
    with persisted(summarise_archive(archive, rules)) as recomputed:
        unmatched = stored.join(recomputed, list(WINDOW_BOUNDS), "left_anti")
        table.replace_all(
            unmatched.unionByName(recomputed.withColumn("recomputed", lit(True)))
        )


def load_observations(archive: DataFrame, table: SnapshotTable) -> None:
    """Overwrite an :func:`observation_table` with the archive's observations."""
    df = observations(archive).select(*_OBSERVATION_KEY, *_OBSERVATION_VALUES)
    table.replace_all(_with_utc_date(df.withColumn("outcome", lit("unchanged"))))


def merge_readings(records: DataFrame, sites: DataFrame, table: SnapshotTable) -> None:
    """Upsert the topic's plausible readings for registered sites into an :func:`observation_table`.

    Readings are deduplicated by site and time, keeping the latest arrival. ``outcome`` records a
    row's last change: ``inserted``, ``updated``, or ``unchanged`` since the table was loaded.
    """
    readings = (
        located_events(records, "weathercode")
        .where(is_plausible())
        .select("lat", "lon", "time_utc", *ARRIVAL_ORDER, *_OBSERVATION_VALUES)
    )
    latest = with_site_id(
        newest_rows(readings, ["time_utc", "lat", "lon"], ARRIVAL_ORDER), sites
    )
    changes = _with_utc_date(latest.select(*_OBSERVATION_KEY, *_OBSERVATION_VALUES))
    table.merge(changes, _upsert_readings)


def _with_utc_date(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "CAST(time_utc AS DATE) AS date_utc")


def _upsert_readings(stored: DataFrame, changes: DataFrame) -> DataFrame:
    values = struct(*_OBSERVATION_VALUES)
    target = stored.select(*_OBSERVATION_KEY, values.alias("old"), "outcome")
    source = changes.select(*_OBSERVATION_KEY, values.alias("new"))
    merged = target.join(source, _OBSERVATION_KEY, "full").selectExpr(
        *_OBSERVATION_KEY,
        "coalesce(new, old) AS merged",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL OR new <=> old THEN outcome
                ELSE 'updated' END AS outcome""",
    )
    return _with_utc_date(merged.select(*_OBSERVATION_KEY, "merged.*", "outcome"))
