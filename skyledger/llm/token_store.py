"""Random-access storage for a tokenized corpus, compressed as Re-Pair grammars.

The store is a Parquet directory with one row per shard of consecutive documents:

- ``part``, ``offset``: the range partition that wrote the shard, and its token offset within it
- ``first_doc_id``, ``last_doc_id``, ``n_tokens``: the shard's id range and total token count
- ``doc_ids``, ``doc_tokens``: its document ids in ascending order, and their token counts
- ``alphabet``, ``rules``, ``lengths``, ``sequence``: the little-endian arrays of its
  :class:`~skyledger.llm.grammar.Grammar`
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.llm.arrays import flatten, lengths_to_offsets, split_batches, unflatten
from skyledger.llm.frames import deduplicate_by_key
from skyledger.llm.grammar import Grammar, compress, symbol_dtype
from skyledger.llm.vocabulary import (
    TOKEN_ID,
    broadcast_tokenizer,
    sanitise_text,
    get_vocabulary,
)

_SHARD_SCHEMA = """part long, offset long, first_doc_id long, last_doc_id long, n_tokens long,
    doc_ids array<long>, doc_tokens array<long>,
    alphabet binary, rules binary, lengths binary, sequence binary"""

# Readers load a whole row group into memory, so keep row groups small despite the large rows.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}
_FULL_ID_RANGE = (-(2**63), 2**63 - 1)


def write_token_store(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 500_000,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not exist. Null text is treated as empty, rows with a null id are dropped, and the
    rest are deduplicated by id, keeping the maximum text. A shard is flushed once it reaches
    ``shard_tokens`` tokens; documents are never split across shards.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    texts = deduplicate_by_key(documents, "doc_id", "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = sorted_texts.withColumn("text", sanitise_text("text")).mapInArrow(
        partial(_build_shards, tokenizer, end_id, shard_tokens), _SHARD_SCHEMA
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] = _FULL_ID_RANGE
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``doc_id_range`` is inclusive. Shards outside it are skipped, and only documents within it are
    decompressed.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    # Collects only one row per task that wrote the store.
    part_sizes = dict(sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect()))
    part_starts = dict(
        zip(part_sizes, accumulate(part_sizes.values(), initial=0), strict=False)
    )
    overlaps_range = (col("last_doc_id") >= doc_id_range[0]) & (
        col("first_doc_id") <= doc_id_range[1]
    )
    return shards.where(overlaps_range).mapInArrow(
        partial(_decompress_shards, part_starts, doc_id_range),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _build_shards(
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for encoded_batches in _encode_in_shards(tokenizer, end_id, shard_tokens, batches):
        doc_ids, token_counts, token_ids = map(
            np.concatenate, zip(*encoded_batches, strict=True)
        )
        shard = {
            "part": TaskContext.get().partitionId(),
            "offset": offset,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_tokens": len(token_ids),
            "doc_ids": doc_ids,
            "doc_tokens": token_counts,
            **{
                name: array.tobytes()
                for name, array in compress(token_ids)._asdict().items()
            },
        }
        yield pa.RecordBatch.from_pylist([shard])
        offset += len(token_ids)


def _encode_in_shards(
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Yield each shard as a list of per-batch (document ids, token counts, token ids) tuples."""
    buffer, buffered_tokens = [], 0
    for batch in split_batches(batches):
        token_ids, offsets = get_vocabulary(tokenizer).encode(*flatten(batch["text"]))
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        buffer.append((batch["doc_id"].to_numpy(), np.diff(offsets) + 1, token_ids))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= shard_tokens:
            yield buffer
            buffer, buffered_tokens = [], 0
    if buffer:
        yield buffer


def _decompress_shards(
    part_starts: dict[int, int],
    wanted: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "sequence"):
        for shard in batch.to_pylist():
            doc_ids = np.array(shard["doc_ids"])
            start = doc_ids.searchsorted(wanted[0])
            stop = doc_ids.searchsorted(wanted[1], "right")
            if start >= stop:
                continue
            offsets = lengths_to_offsets(shard["doc_tokens"])[start : stop + 1]
            token_ids = _deserialise_grammar(shard).expand(offsets[0], offsets[-1])
            columns = {
                "doc_id": doc_ids[start:stop],
                "start": part_starts[shard["part"]] + shard["offset"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": unflatten(token_ids, offsets - offsets[0]),
            }
            yield pa.record_batch(columns)


def _deserialise_grammar(shard: dict) -> Grammar:
    alphabet = np.frombuffer(shard["alphabet"], TOKEN_ID)
    dtype = symbol_dtype(len(alphabet))
    return Grammar(
        alphabet,
        np.frombuffer(shard["rules"], dtype).reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        np.frombuffer(shard["sequence"], dtype),
    )
