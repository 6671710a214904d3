"""Test the named queries against their SQL definitions and on empty tables."""

import re
from pathlib import Path

import pytest

from skyledger.plans import workspace
from skyledger.plans.catalog import named_queries, sql_definitions
from skyledger.sources.datasets import SCHEMAS, dataset_path
from tests.building import read_table, write_rows, write_table
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-tables")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize("name", sql_definitions())
@pytest.mark.parametrize("folder", ["edge_dir", "sample_dir"])
def test_query_matches_sql_definition(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(named_queries()[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", named_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    rows = named_queries()[name](spark, empty_dir).collect()
    assert len(rows) == (6 if name == "lateness_loss_profile" else 0)


@pytest.mark.parametrize(
    "name",
    [
        "stream_window_aggregates",
        "stream_current_conditions",
        "stream_high_wind_episodes",
        "stream_dedup_readings",
        "stream_closed_windows",
        "stream_silent_locations",
        "stream_dedup_window_aggregates",
        "stream_archive_events",
        "stream_restart_resume",
        "responses_to_served_history",
    ],
)
def test_stream_handles_large_backlog_of_unordered_files(
    spark, edge_dir, tmp_path, monkeypatch, configure, name
):
    monkeypatch.setattr(workspace, "BATCH_BYTES_PER_CORE", 1)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for table in SCHEMAS.keys() - {"topic_records"}:
        write_table(tmp_path, table, read_table(edge_dir, table))
    records = read_table(edge_dir, "topic_records")
    topic_dir = Path(dataset_path(str(tmp_path), "topic_records"))
    topic_dir.mkdir()
    for part in range(3):
        write_rows(topic_dir / f"{part}.parquet", "topic_records", records[part::3])
    assert_matches_sql(named_queries()[name](spark, str(tmp_path)), name, edge_dir)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` ", query_docs, re.MULTILINE)) == sorted(
        named_queries()
    )


@pytest.mark.parametrize(
    "other",
    [[(1, 2.0)], [(1, 2.0)] * 3, [(1, 2.0), (1, 2.000001)], [(1, 2.0), (1, None)]],
)
def test_assert_same_rows_fails_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0), (1, 2.0)], other)
