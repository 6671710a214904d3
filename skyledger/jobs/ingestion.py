"""Ingest readings from the provider or the archive into the raw topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from skyledger.operators.events import encode_events
from skyledger.operators.numbering import row_index_in_partition
from skyledger.operators.responses import responses_to_events
from skyledger.schemas import API_RESPONSES
from skyledger.sources.provider import PLACEHOLDER_ENDPOINT, Transport, request_url
from skyledger.sources.tables import BatchKey, BatchOutput
from skyledger.sources.topics import Topic

# Within a poll, a fetch ID offset has the partition ID in its low 16 bits and the row index above.
_TASKS_PER_POLL = 2**16


def poll_sites(
    sites: DataFrame,
    transport: Transport,
    response_store: BatchOutput,
    poll_key: BatchKey,
    endpoint: str = PLACEHOLDER_ENDPOINT,
) -> DataFrame:
    """Fetch each site's reading once and return the raw responses saved in ``response_store``.

    Requests have side effects and Spark may recompute a DataFrame, so responses are written before
    any downstream use. Reusing a ``poll_key`` returns the stored responses without refetching.
    Fetch IDs are greater than those of every earlier poll in ``response_store``, across all runs.
    """
    url = request_url(col("lat"), col("lon"), endpoint)
    requests = sites.select("site_id", "lat", "lon", url.alias("url"))
    id_offset = row_index_in_partition() * _TASKS_PER_POLL + spark_partition_id()
    fetch_id = id_offset + _first_fetch_id(response_store, poll_key)
    responses = transport.send(requests).select(fetch_id.alias("fetch_id"), "*")
    response_store.write(responses, poll_key)
    return response_store.read_batches(responses.schema, [poll_key]).drop(
        *BatchKey._fields
    )


def publish_responses(responses: DataFrame, topic: Topic) -> None:
    """Publish one event with fetch metadata per successful fetch. Failed fetches are skipped.

    Events are published in fetch ID order, so a window's first reading, which determines its
    labels, does not depend on the file layout of the responses.
    """
    topic.publish(responses_to_events(responses.orderBy("fetch_id")))


def publish_archive(archive: DataFrame, topic: Topic) -> None:
    """Replay all archived readings to a topic, deduplicated by ID and including invalid ones."""
    topic.publish(encode_events(archive.dropDuplicates(["reading_id"])))


def _first_fetch_id(response_store: BatchOutput, poll_key: BatchKey) -> int:
    for batch_key in response_store.batches_before(poll_key):
        max_id = (
            response_store.read_batches(API_RESPONSES, [batch_key])
            .agg(F.max("fetch_id"))
            .first()[0]
        )
        if max_id is not None:
            return max_id + 1
    return 0
