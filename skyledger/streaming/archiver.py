"""Consumer that archives events beyond the topic's retention period, for backfills and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.operators.events import ARRIVAL_ORDER, column_name, decode_events
from skyledger.operators.numbering import make_rank_consecutive, with_sparse_rank
from skyledger.operators.readings import with_site_id
from skyledger.schemas import EVENT, READING_ARCHIVE
from skyledger.scratch import persisted
from skyledger.sources.datasets import SiteSource
from skyledger.sources.tables import BatchKey, BatchOutput
from skyledger.sources.topics import Topic
from skyledger.streaming.order import advance_high_watermark
from skyledger.streaming.runs import Sink, StreamRun


def archive_events(
    topic: Topic,
    read_sites: SiteSource,
    output: BatchOutput,
    run: StreamRun,
    first_id: int = 1,
) -> DataFrame:
    """Archive every well-formed event and return the rows written so far.

    Events are parsed but not cleaned, so downstream jobs can apply their own rules. ``reading_id``
    is assigned sequentially in arrival order from ``first_id``, across micro-batches and restarts.
    ``site_id`` is null if no site is registered at the event's location. An out-of-order
    micro-batch fails the job.
    """
    events = decode_events(topic.read_stream(), EVENT.names, drop_malformed=True)
    events = events.select(*ARRIVAL_ORDER, *map(column_name, EVENT.names))

    def write_batch(batch_df: DataFrame, batch: BatchKey) -> None:
        # Sorting samples its input first, so persist it to avoid parsing every payload twice.
        with persisted(batch_df), persisted(
            with_sparse_rank(batch_df, "reading_id", *ARRIVAL_ORDER)
        ) as ranked:
            advance_high_watermark(batch_df, run, batch)
            numbered = make_rank_consecutive(
                ranked, "reading_id", _next_id(output, batch, first_id)
            )
            enriched = with_site_id(
                numbered.select("*", "coords.*"), read_sites(), keep_unowned=True
            )
            output.write(enriched.select(*READING_ARCHIVE.names), batch)

    run.execute({"archive": Sink(events, "append", write_batch)})
    return output.read(READING_ARCHIVE, run.run_id)


def next_reading_id(archive: DataFrame) -> int:
    """Return the archive's maximum ``reading_id`` plus one, or 1 if the archive is empty."""
    return archive.agg(expr("coalesce(max(reading_id), 0) + 1")).first()[0]


def _next_id(output: BatchOutput, batch: BatchKey, first_id: int) -> int:
    for batch_id in reversed(range(batch.batch_id)):
        previous_df = output.read_batches(
            READING_ARCHIVE, [BatchKey(batch.run_id, batch_id)]
        )
        if not previous_df.isEmpty():
            return next_reading_id(previous_df)
    return first_id
