"""Tests for serving queries, audits with custom rules and batch job idempotency."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest

from skyledger.analytics.summary_health import (
    audit_by_date,
    compute_majority_labels,
    reconcile_with_archive,
)
from skyledger.jobs import serving, upkeep
from skyledger.jobs.archive import (
    archive_store,
    expire_readings,
    expired_summary_table,
    load_store,
    summarise_site_days,
)
from skyledger.operators.windows import SummaryRules
from skyledger.plans.serving import serve_latest_windows, serve_window_history
from skyledger.sources.datasets import load
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import ParquetTable
from skyledger.streaming.summaries import pooled_summaries
from tests.building import make_archive_rows, read_table, record
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("folder", ["edge_dir", "sample_dir"])
@pytest.mark.parametrize(
    ("query", "bound", "count"),
    [
        (serve_latest_windows, "window_end", 10),
        (serve_window_history, "window_start", 50),
    ],
)
def test_serving_returns_latest_stored_rows(
    spark, request, folder, query, bound, count
):
    data_dir = request.getfixturevalue(folder)
    stored = read_table(data_dir, "stream_aggregates")
    served = query(spark, data_dir).collect()

    def count_occurrences(rows):
        return Counter(
            repr([row[name] for name in serving.SERVING_SCHEMA.names]) for row in rows
        )

    bounds = sorted(
        (row[bound] for row in stored), key=lambda t: t or datetime.max, reverse=True
    )
    assert [row[bound] for row in served] == bounds[:count]
    assert count_occurrences(served) <= count_occurrences(stored)


def test_export_writes_strict_json_with_all_fields(spark, edge_dir, tmp_path):
    summaries_df = load(spark, edge_dir, "stream_aggregates")
    serving.export_records(summaries_df, str(tmp_path / "export"))
    files = (tmp_path / "export").glob("*.json")
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert len(lines) == summaries_df.count()
    for line in lines:
        assert (
            list(json.loads(line, parse_constant=pytest.fail))
            == serving.SERVING_SCHEMA.names
        )


def test_audits_use_categories_from_custom_rules(table_of):
    rules = SummaryRules(category_codes={"sailor's storm": [95]})
    codes = enumerate([0, 95, 95])
    records_df = table_of(
        "topic_records", [record(n, n, weathercode=code) for n, code in codes]
    )
    window = compute_majority_labels(records_df, rules).first()
    assert (window.weather_category, window.differs_from_first) == (
        "sailor's storm",
        True,
    )
    storm_summaries_df = pooled_summaries(records_df.where("record_offset > 0"), rules)
    assert audit_by_date(storm_summaries_df, rules).first().bad_labels == 0
    assert audit_by_date(storm_summaries_df).first().bad_labels == 1


def test_backfill_overwrites_only_affected_date_partitions(spark, edge_dir, tmp_path):
    archive_df = load(spark, edge_dir, "reading_archive")
    for input_df in (archive_df, archive_df.where("time_text LIKE '2025-03%'")):
        upkeep.backfill_windows(input_df, ParquetTable(spark, str(tmp_path)))
    stored_df = spark.read.parquet(str(tmp_path)).selectExpr(
        "local_date", "* EXCEPT (local_date)"
    )
    assert_matches_sql(stored_df, "backfill_window_aggregates", edge_dir)


def test_expiry_retry_after_failure_counts_each_reading_once(
    spark, table_of, tmp_path, monkeypatch
):
    fetched_epochs = [
        0.0,
        86_399.5,
        86_400.0,
        90_000.0,
        200_000.0,
        None,
        math.nan,
        -math.inf,
    ]
    rows = make_archive_rows(
        [
            {"time_text": "2026-04-18T10:00", "fetched_epoch": epoch}
            for epoch in fetched_epochs
        ]
    )
    archive_df = table_of("reading_archive", rows * 2)
    store = archive_store(spark, str(tmp_path / "store"))
    summary_table = expired_summary_table(spark, str(tmp_path / "summaries"))
    load_store(archive_df, store)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store, "merge", None)
        expire_readings(store, summary_table, datetime(1970, 1, 2))
    for _ in range(2):
        assert expire_readings(store, summary_table, datetime(1970, 1, 2, 0, 30)) == []
    expired_df = archive_df.where("reading_id IN (0, 1, 2, 7)")
    assert_same_rows(summary_table.read(), summarise_site_days(expired_df))
    on_disk_df = spark.read.parquet(
        str(tmp_path / "store" / "data"), recursiveFileLookup=True
    )
    for retained_df in (store.read(), on_disk_df):
        assert_same_rows(retained_df.select("reading_id"), [(3,), (4,), (5,), (6,)] * 2)

    reopened_store = archive_store(spark, str(tmp_path / "store"))
    (leftover_path,) = expire_readings(
        reopened_store, summary_table, datetime(1970, 1, 3)
    )
    assert leftover_path.endswith("fetch_day=1") and reopened_store.read().count() == 6


def test_compaction_is_idempotent(spark, edge_dir, tmp_path):
    table = upkeep.site_window_table(spark, str(tmp_path))
    for _ in range(2):
        upkeep.compact_log(load(spark, edge_dir, "site_window_log"), table)
    assert_matches_sql(
        table.read().drop("local_date"), "compact_current_windows", edge_dir
    )


def test_repair_is_idempotent(spark, edge_dir, tmp_path):
    archive_df = load(spark, edge_dir, "reading_archive")
    table = SnapshotTable(spark, str(tmp_path))
    upkeep.repair_windows(load(spark, edge_dir, "stream_aggregates"), archive_df, table)
    upkeep.repair_windows(table.read(), archive_df, table)
    assert_matches_sql(table.read(), "repair_stored_windows", edge_dir)


def test_repaired_windows_reconcile_with_archive(spark, edge_dir, tmp_path):
    archive_df = load(spark, edge_dir, "reading_archive")
    table = SnapshotTable(spark, str(tmp_path))
    upkeep.repair_windows(load(spark, edge_dir, "stream_aggregates"), archive_df, table)
    report_df = reconcile_with_archive(table.read(), archive_df)
    assert_same_rows(
        report_df.select("stored_rows", "status").distinct(), [(1, "confirmed")]
    )


def test_merge_is_idempotent(spark, edge_dir, tmp_path):
    table = upkeep.observation_table(spark, str(tmp_path))
    upkeep.load_observations(load(spark, edge_dir, "reading_archive"), table)
    records_df = load(spark, edge_dir, "topic_records")
    sites_df = load(spark, edge_dir, "poll_sites")
    for _ in range(2):
        upkeep.merge_readings(records_df, sites_df, table)
    assert_matches_sql(
        table.read().drop("date_utc"), "merge_topic_into_observations", edge_dir
    )
