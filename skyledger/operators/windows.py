"""Labelling and windowed aggregation of readings, for both streaming and batch DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from skyledger.functions import labels
from skyledger.functions.times import LOCAL_ZONE, floor_time, minute_interval, to_local
from skyledger.operators.events import ADDRESS_COLUMNS, ARRIVAL_ORDER, LABEL_FIELDS
from skyledger.operators.readings import filter_valid_readings, deduplicate_by_id

WINDOW_BOUNDS = ("window_start", "window_end")
MEASURES = ("avg_temperature", "avg_windspeed", "max_temperature", "max_windspeed")
LABEL_INPUTS = ("windspeed", *LABEL_FIELDS)


@dataclass(frozen=True)
class SummaryRules:
    """Configuration for assigning readings to windows and labelling them."""

    zone: str = LOCAL_ZONE
    window_minutes: int = 5
    wind_limits: tuple[float, float] = labels.WIND_LIMITS
    category_codes: Mapping[str, Sequence[int]] = field(
        default_factory=lambda: labels.CATEGORY_CODES
    )

    @property
    def duration(self) -> str:
        return f"{self.window_minutes} minutes"

    def local_time(self) -> Column:
        """Convert ``time_utc`` to local time in the configured time zone."""
        return to_local(col("time_utc"), self.zone)

    def with_window_start(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start", floor_time(self.local_time(), self.duration)
        )

    def with_window_end(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_end", col("window_start") + minute_interval(self.window_minutes)
        )

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Add the three label columns derived from ``windspeed``, ``is_day`` and ``weathercode``."""
        category = labels.weather_category(col("weathercode"), self.category_codes)
        return df.withColumns(
            {
                "wind_level": labels.wind_level(col("windspeed"), self.wind_limits),
                "day_night": labels.day_night(col("is_day")),
                "weather_category": category,
            }
        )


DEFAULT_RULES = SummaryRules()


def measure_aggregates(count_col: str = "readings") -> list[Column]:
    """Return aggregates for the row count, aliased as ``count_col``, and the four ``MEASURES``."""
    agg_specs = (name.split("_") for name in MEASURES)
    return [
        expr(f"count(*) AS {count_col}"),
        *(
            expr(f"{function}({column}) AS {function}_{column}")
            for function, column in agg_specs
        ),
    ]


def merge_measures(count_col: str = "readings") -> list[Column]:
    """Return aggregates that merge :func:`measure_aggregates` results, weighting means by count."""
    return [
        expr(f"sum({count_col}) AS {count_col}"),
        *(
            expr(f"sum({name} * {count_col}) / sum({count_col}) AS {name}")
            for name in MEASURES[:2]
        ),
        *(expr(f"max({name}) AS {name}") for name in MEASURES[2:]),
    ]


def first_reading(order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """Return a struct aggregate containing the ``LABEL_INPUTS`` of the first row by ``order``."""
    if len(order) == 1:
        # Numeric buffers allow hash aggregation; a struct buffer forces sort-based aggregation.
        return struct(*(min_by(name, order[0]).alias(name) for name in LABEL_INPUTS))
    return F.min(struct(*order, *LABEL_INPUTS))


def process_readings(
    events_df: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich accepted events with local time and labels, keeping their partition and offset."""
    return rules.with_labels(events_df).select(
        *ADDRESS_COLUMNS,
        rules.local_time().alias("local_time"),
        "temperature",
        "windspeed",
        "winddirection",
        *LABEL_FIELDS,
        *labels.LABELS,
    )


def summarise_windows(
    readings_df: DataFrame,
    keys: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
    rules: SummaryRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the count, means, maxima and labels per ``keys`` and local-time tumbling window.

    Labels come from each window's first reading by ``order``, so they do not depend on task
    scheduling or micro-batch boundaries. There is no watermark: on a stream, a reading updates its
    window however late it arrives. Partial aggregation mitigates skew on the latest window.
    """
    windows_df = (
        rules.with_window_start(readings_df)
        .groupBy("window_start", *keys)
        .agg(*measure_aggregates(), first_reading(order).alias("first"))
        .select("*", *(f"first.{name}" for name in LABEL_INPUTS))
    )
    summaries_df = rules.with_labels(rules.with_window_end(windows_df))
    return summaries_df.select(
        *keys, *WINDOW_BOUNDS, "readings", *MEASURES, *labels.LABELS
    )


def summarise_archive(
    archive_df: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the archive per window across all sites, using the aggregate table's schema."""
    readings_df = deduplicate_by_id(
        filter_valid_readings(archive_df), "time_utc", "temperature", *LABEL_INPUTS
    )
    return summarise_windows(readings_df, order=["reading_id"], rules=rules).drop(
        "readings"
    )
