"""Test the quality-control job's scans and its output for edge-case archives."""

import re

import pytest
from pyspark.sql.functions import expr

from skyledger.jobs.archive import run_quality_control, with_verdict
from skyledger.plans.workspace import new_snapshot_table
from skyledger.schemas import READING_ARCHIVE
from skyledger.scratch import materialise_split
from skyledger.sources.snapshots import SnapshotTable
from tests.building import at, local_time_at, make_archive_rows, time_text
from tests.comparing import assert_same_rows
from tests.test_plans import get_executed_plan


def make_reading(minute, **overrides):
    return {"time_text": time_text(at(minute)), **overrides}


def test_spike_detection_adds_no_scan_or_shuffle(table_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        with_verdict(table_of("reading_archive", make_archive_rows([make_reading(0)])))
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*time_utc", plan)) == 2
    site_shuffles = re.findall(r"Exchange hashpartitioning\(.*site_id", plan)
    # Two shuffles detect the runs; the other two partition the runs and observations by block.
    assert len(site_shuffles) == 4


def test_each_output_scans_only_its_own_rows(spark, table_of, monkeypatch):
    scanned_row_counts = []

    def record_scanned_row_count(_, df):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())

    monkeypatch.setattr(SnapshotTable, "replace_all", record_scanned_row_count)
    archive = table_of("reading_archive", make_archive_rows([make_reading(0)] * 3))
    run_quality_control(archive, new_snapshot_table(spark), new_snapshot_table(spark))
    assert scanned_row_counts == [1, 2]


def test_spikes_and_flatlines_are_flagged_across_time_blocks(table_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hours = range(120)
    flatline = [make_reading(60 * hour) for hour in hours]
    spikes = [
        make_reading(60 * hour, site_id=2, temperature=hour % 2 * 9.0) for hour in hours
    ]
    classified = with_verdict(
        table_of("reading_archive", make_archive_rows(flatline + spikes))
    )
    expected = ["clean", *["frozen"] * 119, "clean", *["spike"] * 118, "clean"]
    assert_same_rows(classified.select("reading_id", "verdict"), enumerate(expected))


def test_rerun_overwrites_both_outputs_even_with_empty_results(spark, table_of):
    clean = new_snapshot_table(spark)
    quarantine = new_snapshot_table(spark)
    # These invalid rows are synthetic.
    invalid_rows = [
        *make_archive_rows([make_reading(0, site_id=None), {"time_text": ""}]),
        {"reading_id": 2},
    ]
    for rows, expected_clean, expected_quarantine in [
        (make_archive_rows([make_reading(0)]) * 2, [(0, local_time_at(0))], []),
        (invalid_rows * 2, [], enumerate(["no_site", "bad_time", "missing_field"])),
        ([], [], []),
    ]:
        run_quality_control(table_of("reading_archive", rows), clean, quarantine)
        assert_same_rows(
            clean.read().select("reading_id", "local_time"), expected_clean
        )
        assert_same_rows(
            quarantine.read().select("reading_id", "verdict"), expected_quarantine
        )
        assert quarantine.read().columns == [*READING_ARCHIVE.names, "verdict"]


def test_split_keeps_rows_with_null_predicate_and_restores_session_config(
    spark, configure
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "7"})
    matched, unmatched = materialise_split(
        spark.range(3), expr("nullif(id, 0) = 1"), "numbers"
    )
    assert_same_rows(matched, [(1,)])
    assert_same_rows(unmatched, [(0,), (2,)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "7"
