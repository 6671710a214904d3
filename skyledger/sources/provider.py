"""Weather provider API requests and the transports that execute them."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from skyledger.functions.ranges import is_finite
from skyledger.schemas import FETCH_RESULT
from skyledger.scratch import materialise

# A reserved domain that never resolves. Pass the real endpoint to make live requests.
PLACEHOLDER_ENDPOINT = "https://weather.invalid/v1/forecast"
POLL_SECONDS = 60
TIMEOUT_SECONDS = 10
UNREACHABLE = "unreachable"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Transport(Protocol):
    """Executes requests. Failures are returned as result rows and are never retried."""

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Append the ``schemas.FETCH_RESULT`` columns to rows of ``url``, ``lat`` and ``lon``."""


def polling_period() -> Column:
    """Return a site's ``poll_seconds``, or the default if it is null or not positive."""
    return expr(f"if(poll_seconds > 0, poll_seconds, {POLL_SECONDS})")


def request_url(
    lat: Column, lon: Column, endpoint: str = PLACEHOLDER_ENDPOINT
) -> Column:
    """Build the current-weather URL for a location, or null if a coordinate is not finite."""
    format_decimal = arrow_udf(_format_plain_decimals, StringType())
    return concat(
        lit(f"{endpoint}{'&' if '?' in endpoint else '?'}latitude="),
        format_decimal(lat),
        lit("&longitude="),
        format_decimal(lon),
        lit("&current_weather=true"),
    )


def _format_plain_decimals(numbers: pa.Array) -> pa.Array:
    """Format as shortest round-trip decimals. The JVM uses scientific notation for small values."""
    strings = pc.if_else(pc.is_finite(numbers), numbers.cast(pa.string()), None)
    is_scientific = pc.match_substring(strings, "e").fill_null(False)
    to_expand = numbers.filter(is_scientific).to_pylist()
    expanded = pa.array(
        [np.format_float_positional(n, trim="0") for n in to_expand], pa.string()
    )
    strings = pc.replace_with_mask(strings, is_scientific, expanded)
    return pc.replace_substring_regex(strings, r"^-?\d+$", r"\0.0")


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. Only network failures raise."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, with at most ``tasks * threads`` in flight.

    ``get`` makes a single request; override it to add authentication or use another HTTP client.
    ``tasks`` defaults to one per cluster core.
    """

    get: Callable[[str, float], tuple[int, str]] = http_get
    timeout_seconds: float = TIMEOUT_SECONDS
    tasks: int | None = None
    threads: int = 16

    def send(self, requests_df: DataFrame) -> DataFrame:
        schema = StructType([*requests_df.schema, *FETCH_RESULT])
        num_tasks = (
            self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        return requests_df.repartition(num_tasks).mapInArrow(
            self._answer_batches, schema
        )

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                rows = list(pool.map(self._answer, batch["url"].to_pylist()))
                results = pa.RecordBatch.from_pylist(
                    rows, to_arrow_schema(FETCH_RESULT)
                )
                names = batch.schema.names + results.schema.names
                yield pa.record_batch(batch.columns + results.columns, names=names)

    def _answer(self, url: str | None) -> dict:
        start_time = time.monotonic()
        result = self._outcome(url) if url else {"fetch_error": UNREACHABLE}
        return {
            **result,
            "elapsed_ms": round((time.monotonic() - start_time) * 1000),
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }

    def _outcome(self, url: str) -> dict:
        try:
            status, body = self.get(url, self.timeout_seconds)
        except Exception as error:
            # Record any exception in the result so that one failed request does not abort the rest.
            return {"fetch_error": f"{type(error).__name__}: {error}"}
        return {"http_status": status, "response_body": body}


@dataclass(frozen=True)
class RecordedTransport:
    """An offline transport that replays the latest recorded response for the same coordinates."""

    responses: DataFrame

    def send(self, requests_df: DataFrame) -> DataFrame:
        error = when(col("fetch_id").isNull(), UNREACHABLE).otherwise(
            col("fetch_error")
        )
        return (
            requests_df.join(self._newest(), ["lat", "lon"], "left")
            .withColumn("fetch_error", error)
            .select(*requests_df.columns, *FETCH_RESULT.names)
        )

    def stored(self) -> "RecordedTransport":
        """Return a transport with the latest responses materialised for reuse across polls."""
        return RecordedTransport(materialise(self._newest(), "answers"))

    def _newest(self) -> DataFrame:
        # Select the latest IDs first to keep response bodies out of the aggregation.
        valid_df = self.responses.where(is_finite(col("lat")) & is_finite(col("lon")))
        latest_df = valid_df.groupBy("lat", "lon").agg(
            F.max("fetch_id").alias("fetch_id")
        )
        return self.responses.select("fetch_id", *FETCH_RESULT.names).join(
            latest_df, "fetch_id"
        )
