"""Test requests, transports and the collector with stubbed API responses and no network calls."""

import io
import math
import urllib.error
import urllib.request
from functools import partial
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.jobs.ingestion import poll_sites
from skyledger.operators.events import decode_events
from skyledger.operators.responses import classify_responses
from skyledger.sources.provider import HttpTransport, http_get
from skyledger.sources.tables import BatchKey, BatchOutput
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.collector import collect_readings, filter_due_sites
from skyledger.streaming.runs import open_run
from tests.comparing import assert_same_rows

ENDPOINT = "https://provider.invalid/now"


@pytest.fixture
def request_log(tmp_path):
    return tmp_path / "requests.txt"


@pytest.fixture
def transport(request_log):
    def fake_get(url, timeout_seconds):
        with open(request_log, "a") as log:
            log.write(f"{url} {timeout_seconds}\n")
        if "latitude=2.0" in url:
            raise TimeoutError("timed out")
        status = 503 if "latitude=3.0" in url else 200
        return status, '{"current_weather": {"temperature": 21.5}}'

    return HttpTransport(fake_get, tasks=2)


@pytest.fixture
def answers(spark, tmp_path):
    return BatchOutput(spark, str(tmp_path / "answers"))


def test_each_site_is_polled_once_despite_failures(
    table_of, transport, answers, request_log
):
    rows = [
        {"site_id": n, "lat": lat, "lon": 9.0}
        for n, lat in enumerate([1, 1, 2, 3, math.nan])
    ]
    sites = table_of("poll_sites", rows)
    for _ in range(2):
        responses = poll_sites(sites, transport, answers, BatchKey(1, 0), ENDPOINT)
    outcomes = classify_responses(responses).select(
        "site_id", "failure", "fetch_error", "temperature"
    )
    assert_same_rows(
        outcomes,
        [
            (0, None, None, 21.5),
            (1, None, None, 21.5),
            (2, "network", "TimeoutError: timed out", None),
            (3, "http", None, None),
            (4, "network", "unreachable", None),
        ],
    )
    assert responses.select("fetch_id").distinct().count() == 5
    assert sorted(request_log.read_text().splitlines()) == [
        f"{ENDPOINT}?latitude={lat}.0&longitude=9.0&current_weather=true 10"
        for lat in (1, 1, 2, 3)
    ]


def test_coordinates_are_formatted_as_shortest_plain_decimals(
    table_of, transport, answers
):
    text_by_lat = {
        1e-05: "0.00001",
        0.1 + 0.2: "0.30000000000000004",
        -7.0: "-7.0",
        1e7: "10000000.0",
    }
    text_by_lat |= {-1.5e-9: "-0.0000000015", 1e22: "10000000000000000000000.0"}
    sites = table_of(
        "poll_sites", [{"site_id": 1, "lat": lat, "lon": 0.0} for lat in text_by_lat]
    )
    urls = poll_sites(
        sites, transport, answers, BatchKey(1, 0), f"{ENDPOINT}?key=k"
    ).select("url")
    template = ENDPOINT + "?key=k&latitude={}&longitude=0.0&current_weather=true"
    assert_same_rows(urls, [(template.format(text),) for text in text_by_lat.values()])


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO(b"later \xff")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(ENDPOINT, 10) == (429, "later �")


def test_sites_are_due_at_poll_interval_boundaries(table_of):
    intervals = enumerate([None, -1, 30, 90, 180])
    sites = table_of(
        "poll_sites", [{"site_id": n, "poll_seconds": p} for n, p in intervals]
    )
    ticks = pairwise([None, 0, 30, 61, 90, 89, 200])
    due_ids = [
        {row.site_id for row in filter_due_sites(sites, *pair).collect()}
        for pair in ticks
    ]
    assert due_ids == [{0, 1, 2, 3, 4}, {2}, {0, 1, 2}, {2, 3}, set(), {0, 1, 2, 3, 4}]


def test_collector_resumes_schedule_after_restart(
    spark, tmp_path, table_of, transport, answers
):
    rows = [
        {"site_id": n, "lat": 5.0, "lon": n, "poll_seconds": 60 * n} for n in (1, 2)
    ]
    read_sites = partial(table_of, "poll_sites", rows)
    clock = partial(next, count(0, 60))
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def run_collector(trigger_seconds):
        run = open_run(
            spark, str(tmp_path / "state"), drain=True, trigger_seconds=trigger_seconds
        )
        collect_readings(read_sites, transport, answers, topic, run, ENDPOINT, clock)

    for _ in range(3):
        run_collector(60)
    events = decode_events(topic.read(), ["temperature", "location"])
    expected = [(1.0, 21.5)] * 3 + [(2.0, 21.5)] * 2
    assert_same_rows(events.select("coords.lon", "temperature"), expected)
    with pytest.raises(StreamingQueryException, match="polled every 60 s"):
        run_collector(61)


def test_fetch_ids_increase_across_polls_and_runs(table_of, transport, answers):
    sites = table_of(
        "poll_sites", [{"site_id": n, "lat": 5.0, "lon": n} for n in range(3)]
    )
    polls = [(sites, 1, 0), (sites, 1, 1), (sites.limit(0), 2, 0), (sites, 3, 0)]
    batches = (
        poll_sites(due, transport, answers, BatchKey(*key), ENDPOINT)
        for due, *key in polls
    )
    ids = [row.fetch_id for batch in batches for row in sorted(batch.collect())]
    assert len(ids) == 9 and ids == sorted(set(ids))


def test_running_collector_picks_up_new_sites(
    spark, tmp_path, table_of, transport, answers
):
    sites = [{"site_id": n, "lat": 5.0, "lon": n, "poll_seconds": 1} for n in (1, 2)]
    site_snapshots = [sites[:1], sites]

    def read_sites():
        if not site_snapshots:
            raise RuntimeError("enough ticks")
        return table_of("poll_sites", site_snapshots.pop(0))

    topic = FolderTopic(spark, str(tmp_path / "topic"))
    run = open_run(spark, str(tmp_path / "checkpoint"), trigger_seconds=1)
    with pytest.raises(StreamingQueryException, match="enough ticks"):
        collect_readings(
            read_sites, transport, answers, topic, run, clock=partial(next, count())
        )
    events = decode_events(topic.read(), ["location"])
    assert_same_rows(events.select("coords.lon"), [(1.0,), (1.0,), (2.0,)])
