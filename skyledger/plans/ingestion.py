"""Ingestion queries for polling the provider and for publishing and decoding events."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.ingestion import poll_sites, publish_archive, publish_responses
from skyledger.operators.events import (
    ADDRESS_COLUMNS,
    LABEL_FIELDS,
    accepted_events,
    column_name,
    decode_events,
)
from skyledger.operators.responses import classify_responses
from skyledger.operators.windows import process_readings
from skyledger.plans.workspace import create_site_source, new_output, new_run, new_topic
from skyledger.schemas import EVENT, READING
from skyledger.sources.datasets import load
from skyledger.sources.provider import POLL_SECONDS, RecordedTransport
from skyledger.sources.tables import BatchKey
from skyledger.sources.topics import Topic
from skyledger.streaming.collector import collect_readings, min_polling_period
from skyledger.streaming.runs import new_run_id

# Collector clock times in seconds. The last tick is delayed to simulate a slow poll.
SIMULATED_TICKS = (0, 30, 60, 300)

_READING_COLUMNS = tuple(map(column_name, READING.names))


def fetch_site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each site once, using recorded API responses."""
    sites_df = load(spark, data_dir, "poll_sites")
    transport = RecordedTransport(load(spark, data_dir, "api_responses"))
    responses_df = poll_sites(
        sites_df, transport, new_output(spark), BatchKey(new_run_id(), 0)
    )
    return classify_responses(responses_df).select(
        "site_id",
        "url",
        "http_status",
        "fetch_error",
        "succeeded",
        "time_text",
        "temperature",
        "windspeed",
    )


def poll_live_provider(
    spark: SparkSession, data_dir: str, ticks: Sequence[int] = SIMULATED_TICKS
) -> DataFrame:
    """Run the collector once per tick on recorded responses and return the published events."""
    read_sites = create_site_source(spark, data_dir)
    response_sink = new_output(spark)
    topic = new_topic(spark)
    transport = RecordedTransport(load(spark, data_dir, "api_responses")).stored()
    run = replace(
        new_run(spark), trigger_seconds=min_polling_period(read_sites()) or POLL_SECONDS
    )
    tick_iter = iter(ticks)
    for _ in ticks:
        collect_readings(
            read_sites,
            transport,
            response_sink,
            topic,
            run,
            clock=partial(next, tick_iter),
        )
    return _read_published_events(topic).drop("has_location")


def ingest_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a timestamped event for each successful response and read the topic back."""
    topic = new_topic(spark)
    publish_responses(load(spark, data_dir, "api_responses"), topic)
    return _read_published_events(topic).drop("has_location")


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a new topic and read it back."""
    topic = new_topic(spark)
    publish_archive(load(spark, data_dir, "reading_archive"), topic)
    return _read_published_events(topic)


def parse_events(
    spark: SparkSession, data_dir: str, drop_malformed: bool = False
) -> DataFrame:
    """Parse the seven reading fields from each record and flag malformed payloads."""
    records_df = load(spark, data_dir, "topic_records")
    events_df = decode_events(records_df, drop_malformed=drop_malformed)
    return events_df.select(*ADDRESS_COLUMNS, "malformed", *_READING_COLUMNS)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich accepted readings with local time and labels."""
    records_df = load(spark, data_dir, "topic_records")
    return process_readings(accepted_events(records_df, "winddirection", *LABEL_FIELDS))


def _read_published_events(topic: Topic) -> DataFrame:
    return decode_events(topic.read(), EVENT.names).selectExpr(
        *_READING_COLUMNS,
        "fetched_epoch",
        "coords IS NOT NULL AS has_location",
        "coords.*"
    )
