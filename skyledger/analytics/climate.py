"""Weather reports. Each takes ``operators.readings.observations`` unless noted otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    floor,
    lit,
    percentile_approx,
    row_number,
    trunc,
)

from skyledger.functions.labels import LABELS, UNKNOWN, weather_category
from skyledger.functions.times import floor_time, to_local, zone_or_default
from skyledger.operators.readings import deduplicate_by_id
from skyledger.operators.sequences import with_later_observation
from skyledger.operators.windows import (
    DEFAULT_RULES,
    MEASURES,
    SummaryRules,
    merge_measures,
    measure_aggregates,
)

# Accuracy for percentile_approx: the maximum relative rank error is 1 / accuracy.
PERCENTILE_ACCURACY = 1000


def compute_daily_summaries(
    observations: DataFrame, sites: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate weather by site and local date, using the default time zone if a site has none."""
    site_zones = sites.select(
        "site_id", zone_or_default(col("time_zone"), rules.zone).alias("zone")
    )
    zone = coalesce("zone", lit(rules.zone))
    count, avg_temperature, avg_windspeed, max_temperature, max_windspeed = (
        measure_aggregates("observations")
    )
    warmest_time = expr("min(struct(-temperature, time_utc)).time_utc")
    return (
        observations.join(site_zones, "site_id", "left")
        .groupBy(
            "site_id",
            to_local(col("time_utc"), zone).cast("date").alias("local_date"),
            zone.alias("zone_used"),
        )
        .agg(
            count,
            F.min("temperature").alias("min_temperature"),
            avg_temperature,
            max_temperature,
            avg_windspeed,
            max_windspeed,
            warmest_time.alias("warmest_utc"),
        )
        .withColumn("warmest_local", to_local(col("warmest_utc"), col("zone_used")))
        .drop("warmest_utc")
    )


def compute_rollups(
    observations: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up each site by local hour, day and month, building each grain from the previous one."""

    def roll_up(summaries: DataFrame, grain: str, start_date: Column) -> DataFrame:
        period_start = start_date.cast("timestamp_ntz").alias("period_start")
        by_period = summaries.groupBy(
            "site_id", lit(grain).alias("grain"), period_start
        )
        return by_period.agg(*merge_measures("observations"))

    hourly = (
        observations.withColumn(
            "period_start", floor_time(rules.local_time(), "1 hour")
        )
        .groupBy("site_id", lit("hour").alias("grain"), "period_start")
        .agg(*measure_aggregates("observations"))
    )
    date = col("period_start").cast("date")
    daily = roll_up(hourly, "day", date)
    return hourly.union(daily).union(roll_up(daily, "month", trunc(date, "month")))


def build_label_cube(
    observations: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate over every combination of the three labels, marking subtotals with ``all``.

    The cube expands its input eightfold, so rows are pre-aggregated by site and label combination.
    """
    per_site = rules.with_labels(observations).groupBy("site_id", *LABELS)
    return (
        per_site.agg(*measure_aggregates("observations"))
        .cube(*LABELS)
        .agg(*merge_measures("observations"), count_distinct("site_id").alias("sites"))
        .fillna("all", LABELS)
        .select(*LABELS, "observations", "sites", *MEASURES)
    )


def compute_wind_roses(
    observations: DataFrame, num_sectors: int = 16, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Compute wind frequency and speed by site and sector. Sector 0 is centred on north."""
    sector_width = 360 / num_sectors
    sector = (
        floor((col("winddirection") + sector_width / 2) / sector_width) % num_sectors
    ).cast("int")
    share = col("observations") / F.sum("observations").over(
        Window.partitionBy("site_id")
    )
    group_keys = ("site_id", "sector", "wind_level")
    return (
        rules.with_labels(
            observations.where("winddirection BETWEEN 0 AND 360 AND windspeed > 0")
        )
        .withColumn("sector", sector)
        .groupBy(*group_keys)
        .agg(*measure_aggregates("observations"))
        .select(*group_keys, "observations", share.alias("share"), "avg_windspeed")
    )


def rank_daily_extremes(
    observations: DataFrame,
    sites: DataFrame,
    top_n: int = 10,
    rules: SummaryRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank the hottest, coldest and windiest sites per local date. Ties go to the lower site id.

    Spark limits each ranking to ``top_n`` rows per task before the shuffle.
    """
    daily_extremes = observations.groupBy(
        rules.local_time().cast("date").alias("local_date"), "site_id"
    ).agg(
        F.max("temperature").alias("hottest"),
        F.min("temperature").alias("coldest"),
        F.max("windspeed").alias("windiest"),
    )
    ranking_window = Window.partitionBy("local_date", "ranking").orderBy(
        expr("if(ranking = 'coldest', extreme_value, -extreme_value)"), "site_id"
    )
    return (
        daily_extremes.unpivot(
            ["local_date", "site_id"], None, "ranking", "extreme_value"
        )
        .withColumn("place", row_number().over(ranking_window))
        .where(col("place") <= top_n)
        .join(sites.select("site_id", "site_name"), "site_id", "left")
        .select(
            "local_date", "ranking", "place", "site_id", "site_name", "extreme_value"
        )
    )


def compute_daily_percentiles(
    observations: DataFrame, rules: SummaryRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate percentiles by local date and weather category using mergeable sketches."""

    def approx_percentiles(col_name: str, *percentiles: int) -> list:
        estimates = percentile_approx(
            col_name, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
        )
        return [
            estimates[index].alias(f"{col_name}_p{p:02d}")
            for index, p in enumerate(percentiles)
        ]

    return (
        rules.with_labels(observations)
        .groupBy(
            rules.local_time().cast("date").alias("local_date"), "weather_category"
        )
        .agg(
            F.count("*").alias("observations"),
            *approx_percentiles("temperature", 5, 50, 95),
            *approx_percentiles("windspeed", 50, 95),
        )
    )


def compute_transition_probabilities(
    observations: DataFrame,
    ahead_minutes: int = 60,
    rules: SummaryRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute transition probabilities between weather categories, split by day and night."""
    pairs = with_later_observation(observations, ahead_minutes, "weathercode")
    from_category_window = Window.partitionBy("day_night", "from_category")
    return (
        rules.with_labels(pairs)
        .groupBy(
            "day_night",
            col("weather_category").alias("from_category"),
            weather_category(col("later.weathercode"), rules.category_codes).alias(
                "to_category"
            ),
        )
        .agg(F.count("*").alias("pairs"))
        .withColumn(
            "probability", col("pairs") / F.sum("pairs").over(from_category_window)
        )
    )


def compare_category_mappings(archive: DataFrame, code_table: DataFrame) -> DataFrame:
    """Count all archived readings by built-in category and custom ``code_table`` category.

    Pre-aggregating by site and code keeps the most frequent code from skewing the join.
    """
    return (
        deduplicate_by_id(archive, "site_id", "weathercode")
        .groupBy("site_id", "weathercode")
        .count()
        .join(code_table, "weathercode", "left")
        .groupBy(
            weather_category(col("weathercode")).alias("weather_category"),
            coalesce("category", lit(UNKNOWN)).alias("custom_category"),
        )
        .agg(
            F.sum("count").alias("readings"),
            count_distinct("site_id").alias("sites"),
            count_distinct("weathercode").alias("codes"),
        )
    )
