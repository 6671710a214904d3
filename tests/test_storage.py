"""Tests for append-only tables, snapshot tables, topics and scratch storage."""

import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from skyledger.jobs import serving, upkeep
from skyledger.operators.revisions import RevisionLog
from skyledger.schemas import TOPIC_RECORDS, WINDOW_SUMMARIES
from skyledger.scratch import materialise, release_scratch
from skyledger.sources import snapshots
from skyledger.sources.keyed import KeyedTable
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import BatchKey, BatchOutput, open_table
from skyledger.sources.topics import FolderTopic, from_kafka_columns, open_topic
from tests.comparing import assert_same_rows

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)
SUMMARIES = [
    (
        DST_GAP_TIME,
        datetime(2026, 3, 8, 2, 35),
        0.1 + 0.2,
        5.0,
        31.0,
        6.0,
        "low",
        "day",
        "fog",
    ),
    (
        datetime(2026, 3, 9),
        datetime(2026, 3, 9, 0, 5),
        None,
        1.0,
        None,
        1.0,
        None,
        "night",
        None,
    ),
    (None,) * 9,
]
MONDAY = date(2026, 4, 13)
TUESDAY = date(2026, 4, 14)
FRIDAY = date(2026, 4, 17)


@pytest.fixture(params=["files", "database"])
def table(request, spark, tmp_path):
    """Return a table backed by files or by Spark's embedded Derby database in the driver JVM."""
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return open_table(
        spark, jdbc_url if request.param == "database" else str(tmp_path / "table")
    )


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, value int")


def test_appended_rows_round_trip(spark, table):
    upkeep.load_summaries(spark.createDataFrame(SUMMARIES, WINDOW_SUMMARIES), table)
    upkeep.load_summaries(spark.createDataFrame(SUMMARIES[:1], WINDOW_SUMMARIES), table)
    stored_df = table.read(WINDOW_SUMMARIES)
    assert stored_df.schema.simpleString() == WINDOW_SUMMARIES.simpleString()
    assert_same_rows(stored_df, SUMMARIES + SUMMARIES[:1])


def test_latest_rows_sort_nulls_first(spark, table):
    upkeep.load_summaries(spark.createDataFrame(SUMMARIES, WINDOW_SUMMARIES), table)
    latest_rows = serving.get_latest_rows(table, 2).collect()
    assert list(map(tuple, latest_rows)) == [SUMMARIES[2][:4], SUMMARIES[1][:4]]


def test_legacy_table_requires_schema_upgrade_and_flags_ambiguous_revisions(
    spark, table
):
    def make_revision(temperature):
        return (*SUMMARIES[0][:2], temperature, *SUMMARIES[0][3:])

    legacy_rows = [make_revision(1.0), make_revision(2.0), SUMMARIES[1], SUMMARIES[1]]
    upkeep.load_summaries(spark.createDataFrame(legacy_rows, WINDOW_SUMMARIES), table)
    log = upkeep.summary_log(table)
    for operation in (log.create_if_absent, log.current, log.current_with_status):
        with pytest.raises(ValueError, match="upgrade it first"):
            operation()

    table.add_batch_key()
    table.add_batch_key()
    assert_same_rows(table.read(WINDOW_SUMMARIES), legacy_rows)
    settled_row = (*SUMMARIES[1][:2], "settled", 2, 1, *SUMMARIES[1][2:])
    ambiguous_row = (*SUMMARIES[0][:2], "ambiguous", 2, 2, *[None] * 7)
    assert_same_rows(log.current_with_status(), [ambiguous_row, settled_row])
    with pytest.raises(Exception, match="revisions of unknown order"):
        log.current().collect()

    for batch_id, temperature in enumerate([30.0, 20.0]):
        batch_df = spark.createDataFrame([make_revision(temperature)], WINDOW_SUMMARIES)
        log.append(batch_df, BatchKey(1, batch_id))
    assert_same_rows(log.current(), [make_revision(20.0), SUMMARIES[1]])


def test_revision_log_returns_latest_revision(spark, table):
    log = RevisionLog(table, WINDOW_SUMMARIES, ["window_start"])
    log.create_if_absent()
    summary_df = spark.createDataFrame(SUMMARIES[:1], WINDOW_SUMMARIES)
    log.append(summary_df, BatchKey(2, 0))
    log.append(summary_df.withColumn("avg_temperature", lit(99.0)), BatchKey(1, 5))
    assert_same_rows(log.current(), SUMMARIES[:1])


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path, days):
    table = open_table(spark, str(tmp_path))
    table.replace_partitions(days((MONDAY, 1), (TUESDAY, 2), (None, 3)), "day")
    table.replace_partitions(days((TUESDAY, 4)), "day")
    assert_same_rows(
        spark.read.parquet(table.path), [(1, MONDAY), (4, TUESDAY), (3, None)]
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, days
):
    table = SnapshotTable(spark, str(tmp_path), "day")
    table.replace_all(days((MONDAY, 1), (None, 2)))
    monday_files = {path for path in table.read().inputFiles() if str(MONDAY) in path}
    for _ in range(2):
        table.merge(
            days((None, 3)), lambda target, source: target.union(source), BatchKey(1, 0)
        )
    assert_same_rows(table.read(), [(MONDAY, 1), (None, 2), (None, 3)])
    assert monday_files and monday_files <= set(table.read().inputFiles())


def test_upserts_are_merged_on_read_until_compaction(spark, tmp_path, days):
    snapshot = SnapshotTable(spark, str(tmp_path), "day")
    snapshot.replace_all(
        days((MONDAY, 1), (TUESDAY, 2)).withColumn("note", lit("seed"))
    )
    seed_files = snapshot.read().inputFiles()
    change_log = BatchOutput(spark, str(tmp_path / "changes"))
    table = KeyedTable(snapshot, change_log, days().schema, ["day"], fold_batches=3)

    table.upsert(days((TUESDAY, 3), (FRIDAY, 4)), BatchKey(1, 0))
    table.upsert(days((TUESDAY, 5)), BatchKey(1, 1))
    table.upsert(days((TUESDAY, None)), BatchKey(2, 0))
    table.upsert(days((FRIDAY, 99)), BatchKey(2, 0))
    expected = [(MONDAY, 1, "seed"), (TUESDAY, None, "seed"), (FRIDAY, 4, None)]
    assert_same_rows(table.read(), expected)
    assert sorted(snapshot.read().inputFiles()) == sorted(seed_files)

    table.upsert(days(), BatchKey(2, 1))
    table.upsert(days(), BatchKey(2, 2))
    assert_same_rows(snapshot.read(), expected)
    assert sorted(table.read().inputFiles()) == sorted(snapshot.read().inputFiles())


def test_failed_write_leaves_table_unchanged(spark, tmp_path, days):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace_all(days((MONDAY, 1), (TUESDAY, 2)))
    failing_df = table.read().withColumn(
        "value", expr("if(value = 2, raise_error('lost'), 0)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_all(failing_df)
    assert_same_rows(
        SnapshotTable(spark, str(tmp_path)).read(), [(MONDAY, 1), (TUESDAY, 2)]
    )


def test_merge_fails_on_concurrent_write_conflict(spark, tmp_path, days):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace_all(days((MONDAY, 1)))

    def merge_with_concurrent_write(target, source):
        SnapshotTable(spark, str(tmp_path)).replace_all(days((MONDAY, 2)))
        return target.union(source)

    with pytest.raises(FileExistsError, match="another writer"):
        table.merge(days((MONDAY, 3)), merge_with_concurrent_write)
    assert_same_rows(table.read(), [(MONDAY, 2)])


def test_writer_deletes_only_its_own_expired_directories(
    spark, tmp_path, days, monkeypatch
):
    monkeypatch.setattr(snapshots, "RETAINED_COMMITS", 2)
    SnapshotTable(spark, str(tmp_path)).replace_all(days((MONDAY, 0)))
    other_writer_dirs = set((tmp_path / "data").iterdir())
    table = SnapshotTable(spark, str(tmp_path))
    for value in range(1, 5):
        table.replace_all(days((MONDAY, value)))
    remaining_dirs = set((tmp_path / "data").iterdir())
    assert other_writer_dirs < remaining_dirs and len(remaining_dirs) == 3
    assert_same_rows(table.read(), [(MONDAY, 4)])


def test_folder_topic_assigns_consecutive_offsets_without_rescanning(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path / "raw"))
    messages_df = spark.range(0, 6, numPartitions=2).selectExpr(
        "CAST('m' AS BINARY) AS value"
    )
    topic.publish(messages_df)
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        topic.publish(messages_df)
    records_df = topic.read().select(
        "topic", "record_key", "record_partition", "record_offset"
    )
    assert_same_rows(
        records_df, [("raw", None, p, offset) for p in (0, 1) for offset in range(6)]
    )


def test_kafka_reads_from_earliest_offsets_and_tolerates_data_loss(spark):
    topic = open_topic(
        spark, "kafka://a.invalid:9092/raw", {"maxOffsetsPerTrigger": "5"}
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "subscribe": "raw",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.write_options()["topic"] == "raw"
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, "kafka://a.invalid:9092")


def test_kafka_columns_map_to_topic_records_in_utc(spark):
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "raw", 3, 40, DST_GAP_TIME.replace(tzinfo=UTC), 0)],
        "key binary, value binary, topic string, partition int, offset long,"
        " timestamp timestamp, timestampType int",
    )
    records_df = from_kafka_columns(kafka_df)
    assert records_df.schema == TOPIC_RECORDS
    assert_same_rows(records_df, [(40, 3, DST_GAP_TIME, 0, "raw", None, b"{}")])


def test_scratch_data_is_stored_in_shared_checkpoint_dir_until_released(spark):
    data_file = Path(
        materialise(spark.range(3), "test").inputFiles()[0].removeprefix("file:")
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert data_file.parent.parent == Path(checkpoint_dir.removeprefix("file:"))
    release_scratch()
    assert not data_file.parent.exists() and data_file.parent.parent.exists()
