"""Streaming collector that polls the provider on a schedule and publishes the responses."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from skyledger.jobs.ingestion import poll_sites, publish_responses
from skyledger.sources.datasets import SiteSource
from skyledger.sources.provider import PLACEHOLDER_ENDPOINT, Transport, polling_period
from skyledger.sources.tables import BatchKey, BatchOutput
from skyledger.sources.topics import Topic
from skyledger.streaming.runs import Sink, StreamRun


def filter_due_sites(sites: DataFrame, last_tick: int | None, tick: int) -> DataFrame:
    """Return the sites that started a new polling period between two ticks, in epoch seconds.

    All sites are due on the first tick.
    """
    if last_tick is None:
        return sites
    return sites.where(pmod(lit(tick), polling_period()) < tick - last_tick)


def min_polling_period(sites: DataFrame) -> int | None:
    """Return the shortest polling period in seconds, the upper bound for the trigger interval."""
    return sites.agg(F.min(polling_period())).first()[0]


def collect_readings(
    read_sites: SiteSource,
    transport: Transport,
    responses: BatchOutput,
    topic: Topic,
    run: StreamRun,
    endpoint: str = PLACEHOLDER_ENDPOINT,
    clock: Callable[[], float] = time.time,
) -> None:
    """On every trigger, poll the sites that are due, store the responses and publish the events.

    Each trigger is one scheduler tick, and a run in drain mode triggers once. Polling periods are
    measured by ``clock``, so slow polls and restarts do not cause drift. Missed polls are not
    backfilled. A period shorter than the trigger interval is an error. A retried batch republishes
    its stored responses without polling again.
    """
    ticks = responses.spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)

    def poll_due_sites(_batch_df: DataFrame, batch: BatchKey) -> None:
        now = run.note("clock", batch.batch_id, int(clock()))
        sites = read_sites()
        if (period := min_polling_period(sites)) and period < run.trigger_seconds:
            raise ValueError(
                f"a site is polled every {period} s; the trigger must be as short"
            )
        due_sites = filter_due_sites(sites, run.noted("clock", batch.batch_id - 1), now)
        publish_responses(
            poll_sites(due_sites, transport, responses, batch, endpoint), topic
        )

    run.execute({"ticks": Sink(ticks, "append", poll_due_sites)})
