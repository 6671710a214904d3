"""Data quality checks for the stored window summaries."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from skyledger.functions.labels import LABELS, label_values
from skyledger.functions.ranges import in_range, is_finite
from skyledger.functions.times import (
    from_epoch,
    epoch_minutes,
    floor_time,
    minute_interval,
)
from skyledger.operators.events import ARRIVAL_ORDER, LABEL_FIELDS, accepted_events
from skyledger.operators.revisions import SITE_WINDOW_KEYS
from skyledger.operators.sequences import BLOCK_MINUTES, with_previous
from skyledger.operators.windows import (
    WINDOW_BOUNDS,
    DEFAULT_RULES,
    LABEL_INPUTS,
    MEASURES,
    SummaryRules,
    first_reading,
    summarise_archive,
)
from skyledger.schemas import WINDOW_SUMMARIES
from skyledger.scratch import materialise

_BATCHES_PER_BLOCK = 2**14


def audit_by_date(
    summaries: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows, windows, exact duplicates and invalid bounds, values or labels per local date."""
    duration = expr("window_end - window_start")
    valid_labels = label_values(rules.category_codes)
    checks = {
        "bad_bounds": [
            _is_window_aligned(rules),
            duration == minute_interval(rules.window_minutes),
        ],
        "bad_measures": [in_range(name.split("_")[1], name) for name in MEASURES],
        "bad_labels": [
            col(name).isin(sorted(values)) for name, values in valid_labels.items()
        ],
    }
    violation_counts = (
        F.sum(when(reduce(and_, conditions), 0).otherwise(col("count"))).alias(name)
        for name, conditions in checks.items()
    )
    return (
        summaries.groupBy(*WINDOW_SUMMARIES.names)
        .count()
        .groupBy(col("window_start").cast("date").alias("local_date"))
        .agg(
            F.sum("count").alias("stored_rows"),
            count_distinct("window_start").alias("windows"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            *violation_counts,
        )
    )


def find_missing_windows(
    summaries: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Return the gaps with no summary between the first and last stored windows."""
    window_starts = (
        summaries.select("window_start").where(_is_window_aligned(rules)).distinct()
    )
    missing_count = expr(f"(minute - previous.minute) div {rules.window_minutes} - 1")
    gap_ends = with_previous(
        window_starts.withColumn("minute", epoch_minutes(col("window_start"))),
        keys=[],
        position="minute",
        block_size=BLOCK_MINUTES,
        carried=["window_start"],
        keep=missing_count > 0,
    )
    return gap_ends.select(
        (col("previous.window_start") + minute_interval(rules.window_minutes)).alias(
            "gap_start"
        ),
        col("window_start").alias("gap_end"),
        missing_count.alias("missing_windows"),
    )


def reconcile_with_archive(
    summaries: DataFrame,
    archive: DataFrame,
    tolerance: float = 0.05,
    rules: SummaryRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare windows recomputed from the archive with their stored revisions to preview a repair.

    ``status`` is ``missing`` if no revision exists, ``confirmed`` if any revision has all four
    measures within ``tolerance`` of the recomputed values, and ``differs`` otherwise.
    """
    recomputed = summarise_archive(archive, rules).select(*WINDOW_BOUNDS, *MEASURES)
    recomputed = materialise(recomputed, "recomputed")
    match_sql = " AND ".join(
        f"(stored.{name} = {name} OR abs(stored.{name} - {name}) <= {tolerance!r}D)"
        for name in MEASURES
    )
    statuses = (
        summaries.select(*WINDOW_BOUNDS, struct(*MEASURES).alias("stored"))
        .join(recomputed, list(WINDOW_BOUNDS))
        .groupBy(*WINDOW_BOUNDS)
        .agg(
            count("*").alias("stored_rows"),
            expr(f"if(any({match_sql}), 'confirmed', 'differs') AS status"),
        )
    )
    windows = recomputed.select(*WINDOW_BOUNDS).join(
        statuses, list(WINDOW_BOUNDS), "left"
    )
    return windows.fillna({"stored_rows": 0, "status": "missing"})


def compute_revision_drift(revision_log: DataFrame) -> DataFrame:
    """Compute mean temperature drift for each site window that was revised at least once."""
    revisions = with_previous(
        revision_log.select(
            *SITE_WINDOW_KEYS, "batch_id", "avg_temperature"
        ).distinct(),
        keys=SITE_WINDOW_KEYS,
        position="batch_id",
        block_size=_BATCHES_PER_BLOCK,
        carried=["avg_temperature"],
    )
    current = col("avg_temperature")
    previous = col("previous.avg_temperature")
    abs_change = when(
        is_finite(current) & is_finite(previous), F.abs(current - previous)
    )
    return (
        revisions.groupBy(*SITE_WINDOW_KEYS)
        .agg(
            count("*").alias("revisions"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            min_by(current, "batch_id").alias("first_avg_temperature"),
            max_by(current, "batch_id").alias("last_avg_temperature"),
            F.max(abs_change).alias("largest_step"),
        )
        .where("revisions > 1")
    )


def compute_majority_labels(
    records: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Return each window's most frequent labels and whether they differ from its first reading."""

    def most_frequent(label: str) -> Column:
        # Count each value; min(-count, value) selects the mode and breaks ties alphabetically.
        value_counts = (
            struct(-count_if(col(label) == value), lit(value).alias("value"))
            for value in sorted(label_values(rules.category_codes)[label])
        )
        return array_min(array(*value_counts))["value"].alias(label)

    readings = rules.with_labels(
        rules.with_window_start(accepted_events(records, *LABEL_FIELDS))
    )
    windows = readings.groupBy("window_start").agg(
        count("*").alias("readings"),
        *map(most_frequent, LABELS),
        F.min(struct(*ARRIVAL_ORDER, *LABELS)).alias("first"),
    )
    mismatch_sql = " OR ".join(f"{label} != first.{label}" for label in LABELS)
    return windows.withColumn("differs_from_first", expr(mismatch_sql)).drop("first")


def simulate_revision_log(
    records: DataFrame, trigger_seconds: int, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Simulate the streaming job's revision log, triggering every ``trigger_seconds`` of send time.

    Readings are pre-aggregated by window and trigger, so the running totals scan at most one row
    per trigger, even for the largest window.
    """
    metrics = ("temperature", "windspeed")
    increments = (
        rules.with_window_start(accepted_events(records, *LABEL_FIELDS))
        .withColumn(
            "trigger_start", floor_time(col("record_ts"), f"{trigger_seconds} seconds")
        )
        .groupBy("trigger_start", "window_start")
        .agg(
            count("*").alias("readings"),
            *(F.sum(name).alias(f"sum_{name}") for name in metrics),
            *(F.max(name).alias(f"max_{name}") for name in metrics),
            first_reading().alias("first"),
        )
    )
    running_window = (
        Window.partitionBy("window_start")
        .orderBy("trigger_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_count = F.sum("readings").over(running_window)
    running_totals = increments.select(
        "trigger_start",
        "window_start",
        running_count.alias("readings"),
        *(
            (F.sum(f"sum_{name}").over(running_window) / running_count).alias(
                f"avg_{name}"
            )
            for name in metrics
        ),
        *(
            F.max(f"max_{name}").over(running_window).alias(f"max_{name}")
            for name in metrics
        ),
        F.min("first").over(running_window).alias("first"),
    ).select("*", *(f"first.{name}" for name in LABEL_INPUTS))
    revisions = rules.with_labels(rules.with_window_end(running_totals))
    return revisions.select(
        "trigger_start", *WINDOW_BOUNDS, "readings", *MEASURES, *LABELS
    )


def _is_window_aligned(rules: SummaryRules) -> Column:
    minute = epoch_minutes(col("window_start"))
    return col("window_start") == from_epoch(
        minute - minute % rules.window_minutes, "MINUTE"
    )
