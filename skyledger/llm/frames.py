"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    expr,
    getbit,
    lit,
    pmod,
    regexp_count,
    shiftright,
    substring,
    xxhash64,
)

from skyledger.scratch import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key filters are capped at 16 MB. Beyond roughly ten million keys, the false positive rate rises.
_FILTER_BITS = 2**27
_BITS_PER_KEY = 32

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under two sub-batches, so that the last row of a batch does not start a third.
_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Text columns fill Spark's default of 64 MB, and a task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def deduplicate_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return each non-null ``key`` with its maximum ``value``.

    Checks for duplicate keys first, to avoid shuffling the values when the keys are unique.
    """
    df = df.select(col(key).cast("long"), value).where(col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    return df.groupBy(key).agg(F.max(value).alias(value))


def build_key_filter(keys: DataFrame) -> Callable[[Column | str], Column]:
    """Build a single-hash Bloom filter predicate from the one-column DataFrame ``keys``.

    It matches every key, with few false positives. Apply it to a wide table before joining with
    ``keys`` to keep most rows out of the shuffle.
    """
    slots = keys.select(pmod(xxhash64(keys[0]), _FILTER_BITS).alias("slot"))
    words = (
        slots.groupBy(shiftright("slot", 6).alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .toArrow()
    )
    bits = words["bits"].to_numpy().view(np.uint64)
    target_bits = _BITS_PER_KEY * int(np.bitwise_count(bits).sum())
    num_bits = min(_FILTER_BITS, 2 ** max(target_bits, 64).bit_length())
    bitmap = np.zeros(num_bits // 64, "<u8")
    np.bitwise_or.at(bitmap, words["index"].to_numpy() % len(bitmap), bits)
    bitmap_df = keys.sparkSession.createDataFrame(
        pa.table({"bitmap": [bitmap.tobytes()]})
    )
    bitmap_df = materialise(bitmap_df, "key-filter")

    def might_contain(key: Column | str) -> Column:
        slot = pmod(xxhash64(key), num_bits).cast("int")
        byte = substring(bitmap_df.scalar(), shiftright(slot, 3) + 1, 1)
        return getbit(conv(F.hex(byte), 16, 10).cast("int"), slot % 8) == 1

    return might_contain


def exclusive_running_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``column`` over the preceding rows of the window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - col(column)
