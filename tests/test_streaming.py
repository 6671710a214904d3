"""Tests for streaming jobs across micro-batches, restarts, crashes and checkpoint resets."""

import json
import os
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.operators.windows import SummaryRules
from skyledger.plans.workspace import create_site_source
from skyledger.schemas import WINDOW_SUMMARIES
from skyledger.sources.datasets import load
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import BatchOutput, ParquetTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import (
    alerts,
    archiver,
    dedup,
    recovery,
    routing,
    summaries,
    upserts,
)
from skyledger.streaming.chain import run_pipeline
from skyledger.streaming.progress import logged_progress
from skyledger.streaming.runs import Sink, open_run
from tests.building import at, local_time_at, read_table, record, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows


class StreamingHarness:
    """Provide output tables and a source topic that yields one micro-batch per input file."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        (folder / "topic").mkdir()
        self.topic = FolderTopic(
            spark, str(folder / "topic"), {"maxFilesPerTrigger": "1"}
        )
        self.table = ParquetTable(spark, str(folder / "table"))
        self.output = BatchOutput(spark, str(folder / "output"))

    def deliver(self, *batches):
        for records in batches:
            self.deliveries += 1
            path = self.folder / "topic" / f"{self.deliveries}.parquet"
            write_rows(path, "topic_records", records)
            os.utime(path, (self.deliveries, self.deliveries))

    def run(self, checkpoint="checkpoint", **options):
        return open_run(
            self.spark, str(self.folder / checkpoint), **{"drain": True, **options}
        )

    def snapshots(self, table_factory=SnapshotTable):
        return table_factory(self.spark, str(self.folder / "snapshots"))

    def keyed(self, table_factory):
        return replace(self.snapshots(table_factory), fold_batches=2)


class CrashingRun:
    """Wrap a run to fail after its first micro-batch is written but before Spark commits it."""

    def __init__(self, run):
        self.run = run

    def __getattr__(self, name):
        return getattr(self.run, name)

    def execute(self, sinks):
        ((name, sink),) = sinks.items()

        def write_then_fail(batch_df, batch_key):
            sink.write(batch_df, batch_key)
            raise RuntimeError("simulated crash")

        self.run.execute({name: Sink(sink.rows, sink.mode, write_then_fail)})


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def parse_batch_logs(caplog):
    return [
        json.loads(message) for message in caplog.messages if message.startswith("{")
    ]


def routed(rig, run, _):
    dead_letter_output = BatchOutput(rig.spark, str(rig.folder / "rejects"))
    valid_df, rejected_df = routing.route_events(
        rig.topic, rig.output, dead_letter_output, run
    )
    key_cols = ("record_partition", "record_offset")
    valid_df = valid_df.selectExpr(
        *key_cols, "'processed' AS destination", "NULL AS reject_reason"
    )
    return valid_df.union(
        rejected_df.selectExpr(*key_cols, "'dead_letter'", "reject_reason")
    )


def archived(rig, run, data_dir):
    read_sites = create_site_source(rig.spark, data_dir)
    first_id = archiver.next_reading_id(load(rig.spark, data_dir, "reading_archive"))
    archive_df = archiver.archive_events(
        rig.topic, read_sites, rig.output, run, first_id
    )
    return archive_df.selectExpr("* EXCEPT (coords)", "coords.*")


def distinct_summaries(rig, run, _):
    return dedup.summarise_distinct_readings(
        rig.topic, rig.keyed(dedup.totals_table), run
    )


def conditions(rig, run, _):
    upserts.track_current_conditions(
        rig.topic, rig.keyed(upserts.conditions_table), run
    )
    return upserts.read_current_conditions(rig.keyed(upserts.conditions_table))


def site_windows(rig, run, data_dir):
    table = rig.keyed(upserts.live_site_windows)
    if not table.snapshot.exists():
        upserts.seed_site_windows(load(rig.spark, data_dir, "site_window_log"), table)
    upserts.upsert_site_windows(
        rig.topic, create_site_source(rig.spark, data_dir), table, run
    )
    return upserts.read_site_windows(table)


def episodes(rig, run, _):
    return alerts.track_wind_episodes(rig.topic, rig.keyed(alerts.episode_table), run)


def silences(rig, run, _):
    return alerts.monitor_silences(
        rig.topic, rig.keyed(alerts.last_heard_table), rig.output, run
    )


def make_table_job_runner(job):
    return lambda rig, run, _: job(rig.topic, rig.table, run).current()


def make_file_job_runner(job):
    return lambda rig, run, _: job(rig.topic, rig.output, run)


JOBS = {
    "stream_window_aggregates": make_table_job_runner(summaries.summarise_topic),
    "stream_location_window_aggregates": make_table_job_runner(
        summaries.summarise_locations
    ),
    "stream_sliding_hour": make_table_job_runner(summaries.summarise_sliding),
    "stream_closed_windows": make_file_job_runner(summaries.write_closed_windows),
    "stream_inspect_records": make_file_job_runner(routing.write_payloads),
    "stream_dedup_readings": make_file_job_runner(dedup.write_distinct_readings),
    "stream_route_dead_letters": routed,
    "stream_archive_events": archived,
    "stream_dedup_window_aggregates": distinct_summaries,
    "stream_current_conditions": conditions,
    "stream_upsert_site_windows": site_windows,
    "stream_high_wind_episodes": episodes,
    "stream_silent_locations": silences,
}


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_across_batch_splits_restarts_and_retries(
    rig, edge_dir, name
):
    records = sorted(
        read_table(edge_dir, "topic_records"),
        key=lambda row: (
            row["record_ts"],
            row["record_partition"],
            row["record_offset"],
        ),
    )
    job = JOBS[name]
    rig.deliver(records[:650])
    job(rig, rig.run(), edge_dir)
    rig.deliver(records[650:1050], records[1050:])
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job(rig, CrashingRun(rig.run()), edge_dir)
    assert_matches_sql(job(rig, rig.run(), edge_dir), name, edge_dir)


@pytest.mark.parametrize("job", [distinct_summaries, conditions, episodes, silences])
def test_batch_writes_only_changed_rows(rig, job):
    def make_record(offset, minute):
        return record(
            offset,
            minute,
            windspeed=30,
            location={"lat": offset % 500 / 10, "lon": 0.0},
        )

    def count_stored_rows():
        files = (rig.folder / "snapshots").rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    rig.deliver(
        *(
            [make_record(n, 5 * n) for n in half]
            for half in (range(250), range(250, 500))
        )
    )
    job(rig, rig.run(), None)
    initial_count = count_stored_rows()
    rig.deliver([make_record(500, 2496)])
    job(rig, rig.run(), None)
    assert initial_count >= 500 and count_stored_rows() == initial_count + 1


@pytest.mark.parametrize(
    "name",
    [
        "stream_archive_events",
        "stream_closed_windows",
        "stream_dedup_readings",
        "stream_dedup_window_aggregates",
        "stream_silent_locations",
    ],
)
def test_jobs_requiring_arrival_order_fail_on_lagging_partition(rig, edge_dir, name):
    lagging_record = {**record(0, 0), "record_partition": 1}
    rig.deliver(
        [record(0, 0, sent=1), record(1, 300)], [record(2, 301)], [lagging_record]
    )
    with pytest.raises(Exception, match="out of arrival order"):
        JOBS[name](rig, rig.run(), edge_dir)


@pytest.mark.parametrize("name", ["stream_dedup_readings", "stream_archive_events"])
def test_accepts_out_of_order_records_within_tolerance(rig, edge_dir, name):
    rig.deliver([record(0, 0, sent=1)], [{**record(0, 0), "record_partition": 1}])
    assert not JOBS[name](rig, rig.run(disorder_seconds=90), edge_dir).isEmpty()


def test_console_shows_every_payload(rig, capsys):
    rig.deliver([record(n, n) for n in range(100)])
    routing.show_payloads(rig.topic, rig.run())
    console_rows = map(json.loads, capsys.readouterr().out.splitlines()[1:])
    assert [row["payload"].encode() for row in console_rows] == [
        record(n, n)["record_value"] for n in range(100)
    ]


def test_pipeline_output_is_independent_of_input_partitioning(
    spark, edge_dir, tmp_path
):
    def run_and_read(input_df, folder):
        table = ParquetTable(spark, str(folder / "table"))
        run_pipeline(
            input_df,
            FolderTopic(spark, str(folder / "topic")),
            table,
            str(folder / "state"),
        )
        return table.read(WINDOW_SUMMARIES)

    api_df = load(spark, edge_dir, "api_responses")
    assert_same_rows(
        run_and_read(api_df.repartition(7), tmp_path / "a"),
        run_and_read(api_df, tmp_path / "b"),
    )


def test_log_appends_one_revision_per_updated_window_per_batch(rig):
    def make_record(offset, minute, temperature, windspeed, is_day, weather_code):
        values = {"temperature": temperature, "windspeed": windspeed, "is_day": is_day}
        return record(
            offset, minute, sent=700 + offset, weathercode=weather_code, **values
        )

    rig.deliver(
        [make_record(0, 0, 30, 4, 1, 0), make_record(1, 4, 32, 6, 1, 2)],
        [make_record(2, 5, 28, 15, None, 95), make_record(3, 600, 24, 5, 0, 45)],
        [make_record(4, 2, 37, 20, 1, 61)],
    )
    view = rig.snapshots()
    log = summaries.summarise_topic(rig.topic, rig.table, rig.run(), view=view)
    revisions = [
        (
            local_time_at(0),
            local_time_at(5),
            31.0,
            5.0,
            32.0,
            6.0,
            "low",
            "day",
            "clear",
            0,
        ),
        (
            local_time_at(5),
            local_time_at(10),
            28.0,
            15.0,
            28.0,
            15.0,
            "high",
            "night",
            "unknown",
            1,
        ),
        (
            local_time_at(600),
            local_time_at(605),
            24.0,
            5.0,
            24.0,
            5.0,
            "medium",
            "night",
            "fog",
            1,
        ),
        (
            local_time_at(0),
            local_time_at(5),
            33.0,
            10.0,
            37.0,
            20.0,
            "low",
            "day",
            "clear",
            2,
        ),
    ]
    assert_same_rows(log.read().drop("run_id"), revisions)
    assert_same_rows(log.current(), [row[:-1] for row in revisions[1:]])
    assert_same_rows(view.read(), log.current())


def test_summary_batch_writes_one_file_per_day(rig):
    rig.deliver([record(n, 5 * n) for n in range(60)])
    log = summaries.summarise_topic(rig.topic, rig.table, rig.run())
    rows_per_file_df = log.read().groupBy("_metadata.file_name").count()
    assert_same_rows(rows_per_file_df.select("count"), [(60,)])


def test_upsert_job_handles_empty_site_registry(rig, table_of):
    def upsert_and_read(sites):
        table = rig.snapshots(upserts.live_site_windows)
        read_sites = partial(table_of, "poll_sites", sites)
        upserts.upsert_site_windows(rig.topic, read_sites, table, rig.run())
        return upserts.read_site_windows(table).select(
            "site_id", "avg_temperature", "outcome"
        )

    rig.deliver([record(0, 0, temperature=10)])
    assert_same_rows(upsert_and_read([]), [])
    rig.deliver([record(1, 1, temperature=20)])
    assert_same_rows(
        upsert_and_read([{"site_id": 7, "lat": 1.0, "lon": 2.0}]),
        [(7, 15.0, "inserted")],
    )


def test_summary_rules_configure_time_zone_window_size_and_labels(rig):
    rules = SummaryRules("Asia/Kathmandu", 30, (1, 2), {"storm": [95]})
    rig.deliver([record(0, 0, weathercode=95)])
    row = (
        summaries.summarise_topic(rig.topic, rig.table, rig.run(), rules)
        .current()
        .first()
    )
    assert (row.window_start, row.window_end) == (at(330), at(360))
    assert (row.wind_level, row.weather_category) == ("high", "storm")


def test_preview_shows_twenty_rows_without_limiting_console_or_table(rig, capsys):
    rig.deliver([record(n, 5 * n) for n in range(30)])
    log = summaries.summarise_topic(
        rig.topic, rig.table, rig.run(), preview=True, console=True
    )
    stdout = capsys.readouterr().out
    assert "Batch 0" in stdout and stdout.count("|unknown") == 20
    console_rows = [
        json.loads(line) for line in stdout.splitlines() if line.startswith("{")
    ]
    expected_starts = [
        local_time_at(5 * n).isoformat(timespec="milliseconds")
        for n in reversed(range(30))
    ]
    assert [row["window_start"] for row in console_rows] == expected_starts
    assert log.read().count() == 30
    assert sorted(rig.run().checkpoint.names()) == ["console", "table"]


@pytest.mark.parametrize("relaunch", [{"reset": True}, {"checkpoint": "replacement"}])
def test_replay_supersedes_earlier_revisions_with_higher_batch_ids(rig, relaunch):
    rig.deliver([record(0, 0, temperature=10)], [record(1, 1, temperature=20)])
    summaries.summarise_topic(rig.topic, rig.table, rig.run())
    rig.deliver([record(2, 2, temperature=60)])
    replay_run = rig.run(**relaunch)
    log = summaries.summarise_topic(
        FolderTopic(rig.spark, rig.topic.path), rig.table, replay_run
    )
    assert log.current().first().avg_temperature == 30
    (window,) = recovery.build_replay_report(log, replay_run.run_id).collect()
    assert (window.earlier_rows, window.replayed, window.avg_temperature) == (
        2,
        True,
        30,
    )


def test_checkpoint_reset_does_not_double_count_readings(rig):
    rig.deliver([record(0, 0, windspeed=30)])
    episodes(rig, rig.run(), None)
    assert episodes(rig, rig.run(reset=True), None).first().readings == 1


def test_late_reading_merges_two_episodes_across_midnight(rig):
    def run_episode_job():
        return episodes(rig, rig.run(), None).select(
            "started_utc", "ended_utc", "readings"
        )

    rig.deliver([record(0, 790, windspeed=15), record(1, 910, windspeed=15)])
    assert_same_rows(run_episode_job(), [(at(790), at(790), 1), (at(910), at(910), 1)])
    rig.deliver([record(2, 850, sent=5000, windspeed=15)])
    assert_same_rows(run_episode_job(), [(at(790), at(910), 3)])


def test_silence_alert_fires_once_when_stream_time_exceeds_threshold(rig):
    def run_alert_job(*records):
        rig.deliver(list(records))
        return silences(rig, rig.run(), None).select("lat", "last_heard", "resumed_at")

    other_location = {"lat": 5.0, "lon": 5.0}
    record_past_threshold = record(2, 120, location=other_location)
    record_past_threshold["record_ts"] += timedelta(microseconds=1)
    assert_same_rows(
        run_alert_job(record(0, 0), record(1, 120, location=other_location)), []
    )
    assert_same_rows(run_alert_job(record_past_threshold), [(1.0, at(0), None)])
    rig.deliver([record(3, 130, location=other_location)])
    assert_same_rows(run_alert_job(record(4, 140)), [(1.0, at(0), at(140))])
    assert rig.spark.read.parquet(rig.output.path).count() == 2


def test_window_closes_exactly_when_allowed_lateness_elapses(rig):
    def run_window_job(*records):
        rig.deliver(list(records))
        windows_df = summaries.write_closed_windows(rig.topic, rig.output, rig.run())
        return windows_df.select("window_start", "readings")

    future_dated_record = record(2, 9000, sent=64)
    assert_same_rows(
        run_window_job(record(0, 0), record(1, 64), future_dated_record), []
    )
    assert_same_rows(run_window_job(record(3, 65)), [(local_time_at(0), 1)])


def test_closed_per_location_windows_are_evicted_from_state(rig, caplog):
    other_location = {"lat": 5.0, "lon": 5.0}
    rig.deliver(
        [record(0, 0), record(1, 1), record(2, 1, location=other_location)],
        [record(3, 65)],
    )
    with caplog.at_level("INFO", "skyledger"), logged_progress(rig.spark):
        closed_df = summaries.write_closed_windows(
            rig.topic, rig.output, rig.run(), per_location=True
        )
    expected = [(1.0, local_time_at(0), 2), (5.0, local_time_at(0), 1)]
    assert_same_rows(closed_df.select("lat", "window_start", "readings"), expected)
    assert parse_batch_logs(caplog)[-1]["state_rows"] == 1


def test_archive_ids_stay_consecutive_after_batch_without_valid_events(rig, table_of):
    # Synthetic payload, deliberately truncated.
    malformed_record = {**record(2, 2), "record_value": b"{"}
    rig.deliver([record(1, 1), record(0, 0)], [malformed_record], [record(3, 3)])
    empty_site_source = partial(table_of, "poll_sites", [])
    archive_df = archiver.archive_events(
        rig.topic, empty_site_source, rig.output, rig.run(), 50
    )
    minutes_df = archive_df.selectExpr("reading_id", "right(time_text, 2)")
    assert_same_rows(minutes_df, [(50, "00"), (51, "01"), (52, "03")])


def test_dead_letters_preserve_raw_payload_bytes(rig):
    # Synthetic payload, deliberately corrupted.
    rig.deliver([{**record(0, 0), "record_value": b"\xff\xfe"}, record(1, 0)])
    dead_letter_output = BatchOutput(rig.spark, str(rig.folder / "rejects"))
    valid_df, rejected_df = routing.route_events(
        rig.topic, rig.output, dead_letter_output, rig.run()
    )
    assert_same_rows(rejected_df, [(at(0), 0, 0, b"\xff\xfe", "malformed")])
    labelled_df = valid_df.select("record_offset", "local_time", "wind_level")
    assert_same_rows(labelled_df, [(1, local_time_at(0), "low")])


def test_sink_failure_stops_all_queries_and_propagates_error(rig):
    def fail_write(batch_df, batch_key):
        raise RuntimeError("table is gone")

    rig.deliver([record(0, 0)])
    stream_df = rig.topic.read_stream()
    sinks = {
        "good": Sink(stream_df, "append", rig.output.write),
        "bad": Sink(stream_df, "append", fail_write),
    }
    with pytest.raises(StreamingQueryException, match="table is gone"):
        rig.run(drain=False, trigger_seconds=0.2).execute(sinks)
    assert not rig.spark.streams.active


def test_every_micro_batch_is_logged(rig, caplog):
    rig.deliver([record(0, 0), record(1, 1)], [record(2, 5)])
    with caplog.at_level("INFO", "skyledger"), logged_progress(rig.spark):
        summaries.summarise_topic(rig.topic, rig.table, rig.run())
    batches = parse_batch_logs(caplog)
    metrics = [
        (batch["batch_id"], batch["records"], batch["state_rows"]) for batch in batches
    ]
    assert metrics == [(0, 2, 1), (1, 1, 2)]


def test_checkpoint_is_required(spark):
    with pytest.raises(ValueError, match="path is required"):
        open_run(spark, "")
