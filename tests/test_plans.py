"""Test physical plan properties that affect query scalability."""

import re

import pytest

from skyledger.operators.plan_shaping import join_skewed
from skyledger.plans import feed_health, serving, weather


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, large_tables):
    def uses_skew_join(joined):
        total = joined.selectExpr("sum(id * count)")
        total.collect()
        return "skew=true" in get_executed_plan(total)

    df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "id", "greatest(id % 90, 70) AS key"
    )
    counts = df.groupBy("key").count()
    assert uses_skew_join(join_skewed(df, counts, ["key"]))
    assert not uses_skew_join(df.join(counts, "key"))


@pytest.mark.parametrize(
    "query",
    [
        feed_health.failed_fetch_fallback,
        feed_health.lateness_loss_profile,
        feed_health.site_daily_completeness,
        weather.daily_site_summary,
        weather.interpolate_temperature_grid,
        weather.neighbour_temperature_check,
        weather.relabel_with_code_table,
    ],
)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(
    spark, edge_dir, large_tables, query
):
    assert not re.search(
        "Cartesian|Broadcast", get_executed_plan(query(spark, edge_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        weather.category_transitions,
        weather.resample_quarter_hours,
        weather.rolling_day_statistics,
        weather.temperature_spikes,
    ],
)
def test_shuffles_by_site_also_partition_by_time(spark, edge_dir, query):
    plan = get_executed_plan(query(spark, edge_dir))
    assert re.findall(r"hashpartitioning\(site_id#\w+, (\w+)", plan) == [
        "block",
        "time_utc",
    ]


@pytest.mark.parametrize(
    "query", [weather.daily_extreme_sites, serving.serve_site_latest_windows]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, edge_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(query(spark, edge_dir))
    )


def test_backtest_pushes_down_cutoff_filter(spark, edge_dir, capsys):
    weather.forecast_rain(spark, edge_dir).explain("formatted")
    pushed_filters = re.search("PushedFilters: (.*)", capsys.readouterr().out)[1]
    assert "GreaterThanOrEqual(time_text,2025-10-30T00:00)" in pushed_filters


def test_serving_query_avoids_shuffle(spark, edge_dir):
    plan = get_executed_plan(serving.serve_latest_windows(spark, edge_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_archive_scan_is_pruned_filtered_and_hash_aggregated(spark, edge_dir, capsys):
    weather.site_daily_cycle_fit(spark, edge_dir).explain("formatted")
    plan = capsys.readouterr().out
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert columns == ["reading_id", "site_id", "time_text", "temperature", "windspeed"]
    assert "LessThanOrEqual(temperature,60.0)" in plan and "SortAggregate" not in plan
