"""Per-site time series analysis. Every function takes ``readings.observations``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from skyledger.functions.ranges import exceeds_limit
from skyledger.functions.times import (
    MINUTES_PER_DAY,
    from_epoch,
    epoch_minutes,
    minute_interval,
)
from skyledger.operators.plan_shaping import join_skewed
from skyledger.operators.sequences import (
    BLOCK_MINUTES,
    partition_by_time_block,
    merge_runs,
)
from skyledger.operators.windows import DEFAULT_RULES, SummaryRules


def detect_weather_spells(
    observations: DataFrame,
    max_gap_minutes: int = 60,
    rules: SummaryRules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionise each site's observations, splitting on weather category changes and long gaps."""
    intervals = rules.with_labels(_to_unit_intervals(observations)).withColumnsRenamed(
        {"temperature": "total_temperature", "windspeed": "max_windspeed"}
    )
    within_max_gap = expr("started_utc - previous.ended_utc") <= minute_interval(
        max_gap_minutes
    )
    # Category is a measure, not a key: partitioning by it would hide the rows between two spells.
    runs = merge_runs(
        intervals,
        keys=["site_id"],
        start="started_utc",
        blocks=[_time_block("started_utc")],
        continues=expr("weather_category = previous.weather_category") & within_max_gap,
        measures={
            "ended_utc": F.max,
            "weather_category": F.min,
            "observations": F.sum,
            "total_temperature": F.sum,
            "max_windspeed": F.max,
        },
    )
    return runs.selectExpr(
        "* EXCEPT (total_temperature, max_windspeed)",
        "total_temperature / observations AS avg_temperature",
        "max_windspeed",
    )


def detect_flatline_runs(
    observations: DataFrame, min_observations: int = 4, min_minutes: int = 60
) -> DataFrame:
    """Find runs of observations with constant temperature and wind speed, ignoring time gaps."""
    meets_min_duration = expr("ended_utc - started_utc") >= minute_interval(min_minutes)
    return merge_runs(
        _to_unit_intervals(observations),
        keys=["site_id"],
        start="started_utc",
        blocks=[_time_block("started_utc")],
        continues=expr(
            "temperature = previous.temperature AND windspeed = previous.windspeed"
        ),
        measures={
            "ended_utc": F.max,
            "observations": F.sum,
            "temperature": F.min,
            "windspeed": F.min,
        },
        keep=(col("observations") >= min_observations) & meets_min_duration,
    )


def with_run_length(
    observations: DataFrame, runs: DataFrame, block: Column | None = None
) -> DataFrame:
    """Add ``run_length``, the size of the :func:`detect_flatline_runs` run that a row continues.

    It is null for the first observation of a run and for observations outside any run. For the
    output of :func:`detect_spikes`, pass its ``block`` column to avoid another shuffle.
    """
    block = _time_block("time_utc") if block is None else block
    run_blocks = explode(sequence(_time_block("started_utc"), _time_block("ended_utc")))
    runs = runs.select(struct("*").alias("run"), run_blocks.alias("run_block"))
    join_condition = (block == col("run_block")) & expr(
        "site_id = run.site_id AND time_utc > run.started_utc AND time_utc <= run.ended_utc"
    )
    joined = observations.join(runs, join_condition, "left")
    return joined.select(
        *observations.columns, col("run.observations").alias("run_length")
    )


def resample(
    observations: DataFrame, step_minutes: int = 15, max_gap_minutes: int = 180
) -> DataFrame:
    """Resample each site to a regular time grid, interpolating linearly across short gaps only."""
    value_cols = ("temperature", "windspeed")
    padded_blocks, window = partition_by_time_block(observations, after=max_gap_minutes)
    # Each observation generates the grid points from its own time up to, but excluding, the next.
    last_minute = (
        f"if(next.minute - minute <= {max_gap_minutes}, next.minute - 1, minute)"
    )
    grid_points = (
        padded_blocks.withColumn(
            "next", lead(struct("minute", *value_cols)).over(window)
        )
        .selectExpr(
            "*",
            f"ceil(minute / {step_minutes}) * {step_minutes} AS first_minute",
            f"{last_minute} AS last_minute",
        )
        .where("own AND first_minute <= last_minute")
        .selectExpr(
            "*", f"explode(sequence(first_minute, last_minute, {step_minutes})) AS grid"
        )
    )

    def interpolate(col_name: str) -> Column:
        delta = (
            f"(next.{col_name} - {col_name}) * (grid - minute) / (next.minute - minute)"
        )
        return expr(
            f"if(grid = minute, {col_name}, {col_name} + {delta}) AS {col_name}"
        )

    return grid_points.select(
        "site_id",
        from_epoch(col("grid"), "MINUTE").alias("time_utc"),
        *map(interpolate, value_cols),
        expr("grid != minute AS interpolated"),
    )


def compute_rolling_statistics(
    observations: DataFrame, window_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Compute per-site statistics over ``(t - window_minutes, t]`` at each observation time ``t``.

    Spark recomputes a sliding frame for every row, so time is instead partitioned into blocks of
    one window length. Each frame is then a suffix of the previous block plus a prefix of the
    current block, and both are running aggregates. The cost is linear, and no window partition
    holds more than two window lengths of a site's data.
    """
    replicated = observations.withColumn(
        "minute", epoch_minutes(col("time_utc"))
    ).selectExpr(
        "*",
        f"pmod(minute, {window_minutes}) AS offset",
        f"floor(minute / {window_minutes}) AS home",
        "explode(array(true, false)) AS own",
    )
    block_window = Window.partitionBy("site_id", "block")
    # At equal offsets, the previous block's row is exactly one window length older and is excluded.
    prefix_window = block_window.orderBy("offset", desc("own"))
    suffix_window = block_window.orderBy(desc("offset"), desc("own"))

    def partial_aggregates(agg_func, col_name: str) -> list[Column]:
        frame = (Window.unboundedPreceding, Window.currentRow)
        return [
            agg_func(when(col("own"), col(col_name))).over(
                prefix_window.rowsBetween(*frame)
            ),
            agg_func(when(~col("own"), col(col_name))).over(
                suffix_window.rowsBetween(*frame)
            ),
        ]

    prefix_count, suffix_count = partial_aggregates(F.count, "temperature")
    prefix_sum, suffix_sum = partial_aggregates(F.sum, "temperature")
    count = prefix_count + suffix_count
    return (
        replicated.withColumn("block", expr("if(own, home, home + 1)"))
        .select(
            "own",
            "site_id",
            "time_utc",
            count.alias("observations"),
            least(*partial_aggregates(F.min, "temperature")).alias("min_temperature"),
            ((prefix_sum + coalesce(suffix_sum, lit(0.0))) / count).alias(
                "avg_temperature"
            ),
            greatest(*partial_aggregates(F.max, "temperature")).alias(
                "max_temperature"
            ),
            greatest(*partial_aggregates(F.max, "windspeed")).alias("max_windspeed"),
        )
        .where("own")
        .drop("own")
    )


def detect_spikes(
    observations: DataFrame,
    threshold_degrees: float = 5,
    max_gap_minutes: int = 60,
    keep_others: bool = False,
) -> DataFrame:
    """Find temperatures far above or far below both adjacent readings within ``max_gap_minutes``.

    If ``keep_others`` is set, return every observation with an ``is_spike`` flag and the time
    ``block`` by which each site's rows are partitioned.
    """
    padded_blocks, window = partition_by_time_block(
        observations, before=max_gap_minutes, after=max_gap_minutes
    )
    minute = col("minute")
    with_neighbours = padded_blocks.withColumns(
        {
            "previous_temperature": lag("temperature").over(window),
            "next_temperature": lead("temperature").over(window),
            "gap_before": minute - lag(minute).over(window),
            "gap_after": lead(minute).over(window) - minute,
        }
    )
    neighbour_cols = ("previous_temperature", "next_temperature")
    deltas = [col("temperature") - col(col_name) for col_name in neighbour_cols]
    is_outlier = exceeds_limit(least(*deltas), threshold_degrees) | exceeds_limit(
        -greatest(*deltas), threshold_degrees
    )
    within_max_gap = expr(
        f"gap_before <= {max_gap_minutes} AND gap_after <= {max_gap_minutes}"
    )
    flagged = with_neighbours.where("own").withColumn(
        "is_spike", (within_max_gap & is_outlier).eqNullSafe(True)
    )
    if keep_others:
        return flagged.select(*observations.columns, "block", "is_spike")
    return flagged.where("is_spike").select(
        "site_id", "time_utc", "temperature", *neighbour_cols
    )


def compute_anomaly_scores(
    observations: DataFrame, min_baseline_size: int = 5
) -> DataFrame:
    """Compute each temperature's z-score against its site's baseline for that UTC hour of day."""
    readings_with_hour = observations.selectExpr(
        "site_id", "time_utc", "temperature", "hour(time_utc) AS hour"
    )
    baselines = readings_with_hour.groupBy("site_id", "hour").agg(
        F.count("*").alias("baseline_size"),
        avg("temperature").alias("normal_temperature"),
        # Rounding error from merging partial moments can give equal values a non-zero stddev.
        when(expr("count(*) > 1 AND min(temperature) = max(temperature)"), 0.0)
        .otherwise(stddev_samp("temperature"))
        .alias("spread"),
    )
    z_score = expr("try_divide(temperature - normal_temperature, spread)")
    return (
        join_skewed(readings_with_hour, baselines, ["site_id", "hour"])
        .withColumn("z_score", when(col("baseline_size") >= min_baseline_size, z_score))
        .drop("hour")
    )


def _to_unit_intervals(observations: DataFrame) -> DataFrame:
    return observations.selectExpr(
        "*", "time_utc AS started_utc", "time_utc AS ended_utc", "1L AS observations"
    )


def _time_block(col_name: str) -> Column:
    return floor(epoch_minutes(col(col_name)) / BLOCK_MINUTES)
