"""End-to-end tests for the CLI, from argument parsing to output files."""

import json
import shlex

import pytest

from skyledger.cli import main
from skyledger.plans.catalog import named_queries
from skyledger.sources.datasets import SCHEMAS, dataset_path

STREAM_ARGS = "--topic {topic_records} --checkpoint {tmp}/checkpoint --drain"
POLLING_ARGS = (
    "--sites {poll_sites} --responses {api_responses} --endpoint https://provider.invalid"
    " --answers {tmp}/answers --topic {out}"
)


@pytest.fixture
def launch(spark, edge_dir, tmp_path):
    paths = {name: dataset_path(edge_dir, name) for name in SCHEMAS}
    return lambda line: main(
        shlex.split(line.format(tmp=tmp_path, out=tmp_path / "out", **paths))
    )


def test_individual_stages_match_chain_output(launch, capsys):
    launch(
        "chain --responses {api_responses} --topic {tmp}/a --table {tmp}/b --checkpoint {tmp}/c"
    )
    chain_rows = json.loads(capsys.readouterr().out)
    launch("load --table {out}")
    launch("ingest --responses {api_responses} --topic {tmp}/raw")
    for _ in range(2):
        launch(
            "summarise --topic {tmp}/raw --table {out} --checkpoint {tmp}/checkpoint --drain"
        )
    launch("history --table {out}")
    launch("latest --table {out}")
    history, latest = map(json.loads, capsys.readouterr().out.splitlines())
    assert len(history) == 50 and latest == history[:10]
    assert [row["window_start"] for row in history] == [
        row["window_start"] for row in chain_rows
    ]
    assert list(latest[0]) == [
        "window_start",
        "window_end",
        "avg_temperature",
        "avg_windspeed",
    ]


@pytest.mark.parametrize(
    "line",
    [
        f"poll {POLLING_ARGS}",
        f"collect {POLLING_ARGS} --checkpoint {{tmp}}/checkpoint --drain --trigger-seconds 1",
        "sort-topic --topic {topic_records} --output {out}",
        "quality-control --archive {reading_archive} --target {tmp}/clean --quarantine {out}",
        "expire --archive {reading_archive} --target {tmp}/store --expired {out}"
        " --cutoff 2025-10-30",
        "republish --archive {reading_archive} --topic {out}",
        f"summarise-locations {STREAM_ARGS} --table {{out}} --zone UTC --window-minutes 60",
        f"summarise-sliding {STREAM_ARGS} --table {{out}}",
        f"summarise-closed {STREAM_ARGS} --output {{out}}",
        f"summarise-distinct {STREAM_ARGS} --target {{out}}",
        f"summarise-sites {STREAM_ARGS} --sites {{poll_sites}} --target {{out}}",
        f"inspect {STREAM_ARGS} --output {{out}}",
        f"route {STREAM_ARGS} --output {{tmp}}/good --rejects {{out}}",
        f"archive {STREAM_ARGS} --sites {{poll_sites}} --output {{out}}",
        f"dedup {STREAM_ARGS} --output {{out}}",
        f"conditions {STREAM_ARGS} --target {{out}}",
        f"active-locations {STREAM_ARGS} --table {{out}}",
        f"wind-episodes {STREAM_ARGS} --target {{out}}",
        f"silences {STREAM_ARGS} --target {{tmp}}/heard --output {{out}}",
        "load --summaries {stream_aggregates} --table {out}",
        "backfill --archive {reading_archive} --target {out}",
        "compact --log {site_window_log} --target {out}",
        "repair --table {stream_aggregates} --archive {reading_archive} --target {out}",
        "merge --archive {reading_archive} --topic {topic_records} --sites {poll_sites}"
        " --target {out}",
        "forecast --archive {reading_archive} --sites {poll_sites} --output {out}",
        "backtest --archive {reading_archive} --sites {poll_sites} --cutoff 2025-10-30"
        " --output {out}",
        "query wind_rose --data {poll_sites}/.. --output {out}",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_rows(spark, launch, tmp_path, line):
    launch(line)
    assert not spark.read.parquet(
        str(tmp_path / "out"), recursiveFileLookup=True
    ).isEmpty()


def test_poll_accepts_location_without_sites_table(spark, launch, tmp_path):
    poll_args = POLLING_ARGS.removeprefix("--sites {poll_sites}")
    with pytest.raises(SystemExit, match="either --sites or --location"):
        launch(f"poll {poll_args}")
    launch(f"poll {poll_args} --location=-16.5,179.95")
    (response,) = spark.read.parquet(str(tmp_path / "answers")).collect()
    assert response.url.endswith(
        "?latitude=-16.5&longitude=179.95&current_weather=true"
    )


def test_upgraded_table_accepts_streaming_writes(spark, launch, edge_dir, tmp_path):
    spark.read.parquet(dataset_path(edge_dir, "stream_aggregates")).write.parquet(
        str(tmp_path / "old")
    )
    with pytest.raises(ValueError, match="upgrade it first"):
        launch(f"summarise {STREAM_ARGS} --table {{tmp}}/old")
    launch("upgrade --table {tmp}/old")
    launch(f"summarise {STREAM_ARGS} --table {{tmp}}/old")
    launch("current --table {tmp}/old --output {out}")
    assert (
        not spark.read.parquet(str(tmp_path / "out"))
        .where("status = 'streamed'")
        .isEmpty()
    )


def test_backfilled_table_can_be_served(launch, capsys):
    launch("backfill --archive {reading_archive} --target {out}")
    launch("latest --table {out} --count 3")
    window_ends = [row["window_end"] for row in json.loads(capsys.readouterr().out)]
    assert len(window_ends) == 3 and window_ends == sorted(
        set(window_ends), reverse=True
    )


def test_streamed_site_windows_can_be_served(spark, launch, tmp_path):
    launch(
        f"summarise-sites {STREAM_ARGS} --sites {{poll_sites}} --target {{tmp}}/windows"
    )
    launch(
        "latest-by-site --target {tmp}/windows --sites {poll_sites} --count 2 --output {out}"
    )
    served_df = spark.read.parquet(str(tmp_path / "out"))
    assert {row.recency for row in served_df.collect()} == {1, 2}


def test_health_check_distinguishes_readable_and_missing_tables(launch, capsys):
    with pytest.raises(SystemExit, match="1"):
        launch("health --table {out}")
    launch("load --table {out}")
    launch("health --table {out}")
    responses = list(map(json.loads, capsys.readouterr().out.splitlines()))
    assert responses == [
        {"healthy": False},
        {"healthy": True, "newest_window_end": None},
    ]


def test_export_writes_json_lines(launch, tmp_path):
    launch("export --table {stream_aggregates} --output {out}")
    assert list((tmp_path / "out").glob("*.json"))


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == named_queries().keys()
        and "None" not in descriptions.values()
    )


@pytest.mark.parametrize("rest", [[], ["--checkpoint", ""]])
def test_missing_required_option_fails_fast(capsys, rest):
    with pytest.raises(SystemExit):
        main(["summarise", "--topic", "raw", "--table", "summaries", *rest])
    assert "--checkpoint" in capsys.readouterr().err.splitlines()[-1]
