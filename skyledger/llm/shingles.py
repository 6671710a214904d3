"""Word shingles and their document frequencies across the corpus.

One row per shingle would be several times the size of the corpus, so shingles are shuffled as
packed postings: each row holds all the shingles from one batch of texts in one hash range.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, pmod

from skyledger.llm.arrays import (
    search_sorted,
    flatten,
    lengths_to_offsets,
    run_offsets,
    split_batches,
    value_counts,
    unflatten,
)

# A ranked shingle packs its level (log2 of its document frequency) into the bits above its key.
LEVEL_SHIFT = 56

_SET_STATS_SCHEMA = "doc_id long, n_shingles long, digest binary, crowded array<struct<hash:long,count:long>>"

_RANGE_SHINGLES = 2**19
# The range id occupies the bits between the level and the 32-bit hash. Past this cap, ranges grow.
_MAX_RANGES = 2 ** (LEVEL_SHIFT - 32)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PRIME, _ROOT = 2**31 - 1, 48271

# A shingle is a hot key if its count, summed over batches where it occurs at least 4 times, reaches
# this threshold. At most 2**17 hot keys are salted; the rest are counted normally.
_HOT_DOCUMENTS = 2**12
_MAX_HOT_KEYS = 2**17


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as ascending 64-bit hashes.

    ASCII letters are lowercased. A shorter text yields a single shingle, or none if it has no words.
    """
    word_hashes, offsets = _hash_words(*flatten(pc.ascii_lower(texts)))
    ngram_hashes = [word_hashes]
    for shift in range(1, width):
        ngram_hashes.append(
            ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
        )

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if start == stop:
            return word_hashes[:0]
        span = min(width, stop - start)
        hashes = np.sort(ngram_hashes[span - 1][start : stop - span + 1])
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    return [get_distinct_shingles(*bounds) for bounds in pairwise(offsets.tolist())]


def summarise_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and a ``digest`` of its shingle set.

    On the first row of each batch, ``crowded`` lists that batch's hot-key candidates.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_shingles = shingle_sets(batch["text"], width)
            hashes, counts = value_counts(np.concatenate(doc_shingles).view(np.int64))
            hot_candidates = pa.StructArray.from_arrays(
                [hashes, counts], ["hash", "count"]
            )
            hot_candidates = hot_candidates.filter(counts >= 4)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "crowded": pa.ListArray.from_arrays(
                    [0] + [len(hot_candidates)] * len(doc_shingles), hot_candidates
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(summarise_batches, _SET_STATS_SCHEMA)


def estimate_partition_count(set_stats: DataFrame) -> int:
    """Estimate the number of task-sized partitions from :func:`summarise_shingle_sets` output."""
    return (set_stats.agg(F.sum("n_shingles")).first()[0] or 0) // _RANGE_SHINGLES + 1


def assign_block(doc_id: str, blocks: int) -> Column:
    """Return the block that :func:`find_shared_shingles` assigns to a document's shingles."""
    return pmod(doc_id, _PRIME) * _ROOT % _PRIME % blocks


def find_shared_shingles(
    texts: DataFrame, set_stats: DataFrame, width: int, blocks: int
) -> DataFrame:
    """Return shingles found in multiple documents as packed ``doc_ids`` and ``ranked`` by ``block``.

    A shingle's key is its range id plus 32 more bits of its hash. Key collisions can only
    overestimate document frequency and overlap.
    """
    # Like blocks, each range must fit in a task, and there must be enough to balance the load.
    ranges = max(
        blocks, 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    ranges = min(ranges, _MAX_RANGES)
    hot_shingles = (
        set_stats.select(inline("crowded"))
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= _HOT_DOCUMENTS)
        .orderBy(desc("count"), "hash")
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    hot_keys, first_indices = np.unique(
        _shingle_keys(hot_shingles["hash"].to_numpy().view(np.uint64), ranges), True
    )
    postings = texts.mapInArrow(
        partial(_partition_shingles, width, ranges, hot_keys),
        "range long, keys binary, doc_ids binary, salt long",
    )
    return postings.groupBy("range", "salt").applyInArrow(
        lambda group: _count_shingles(
            blocks, hot_keys, hot_shingles["count"].to_numpy()[first_indices], group
        ),
        "block long, ranked binary, doc_ids binary",
    )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = np.append(
        (data != ord(" ")) & ((data < 0x09) | (data > 0x0D)), False
    )
    is_word_start = is_word_byte & ~np.roll(is_word_byte, 1)
    is_word_start[offsets] = is_word_byte[offsets]
    word_bytes = data[is_word_byte[:-1]]
    words = unflatten(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    words = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    return hashes.take(words.indices.to_numpy()), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def _shingle_keys(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> 32) * ranges >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _pack_by_destination(
    key_column: str, destinations: np.ndarray, **payload: np.ndarray
) -> dict[str, pa.Array]:
    """Group the payload arrays into one row per destination, packing the values as binary."""
    order = np.sort(destinations << 32 | np.arange(len(destinations))) & 0xFFFFFFFF
    offsets = run_offsets(destinations[order])
    packed = {
        column: unflatten(values[order], offsets) for column, values in payload.items()
    }
    return {key_column: pa.array(destinations[order[offsets[:-1]]]), **packed}


def _partition_shingles(
    width: int, ranges: int, hot_keys: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash range. Hot keys, already counted, are salted by partition id."""
    hot_key_bitmap = np.zeros(2**20, bool)
    hot_key_bitmap[hot_keys % len(hot_key_bitmap)] = True
    for batch in split_batches(batches):
        doc_shingles = shingle_sets(batch["text"], width)
        keys = _shingle_keys(np.concatenate(doc_shingles), ranges)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingles) for shingles in doc_shingles]
        )
        is_hot = hot_key_bitmap[keys & len(hot_key_bitmap) - 1]
        is_hot[is_hot] = search_sorted(hot_keys, keys[is_hot])[0]
        for salt, mask in ((-1, ~is_hot), (TaskContext.get().partitionId(), is_hot)):
            low_bits = keys[mask].astype(np.uint32)
            postings = _pack_by_destination(
                "range", keys[mask] >> 32, keys=low_bits, doc_ids=doc_ids[mask]
            )
            yield pa.record_batch(
                {**postings, "salt": np.full(len(postings["range"]), salt)}
            )


def _count_shingles(
    blocks: int, hot_keys: np.ndarray, hot_counts: np.ndarray, postings: pa.Table
) -> pa.Table:
    """Count the shingles in one hash range and regroup the shared ones by document block."""
    low_bits, _ = flatten(postings["keys"], np.uint32)
    sorted_entries = np.sort(
        low_bits.astype(np.uint64) << 32 | np.arange(len(low_bits), dtype=np.uint64)
    )
    keys = postings["range"][0].as_py() << 32 | (sorted_entries >> 32).view(np.int64)
    counts = np.diff(run_offsets(keys))
    is_hot, hot_indices = search_sorted(hot_keys, keys[lengths_to_offsets(counts)[:-1]])
    doc_frequencies = counts.copy()
    doc_frequencies[is_hot] = hot_counts[hot_indices]

    levels = np.repeat(np.log2(doc_frequencies).astype(np.int64), counts)
    shared_indices = np.flatnonzero(levels)
    doc_ids = flatten(postings["doc_ids"], np.int64)[0][
        sorted_entries[shared_indices] & 0xFFFFFFFF
    ]
    ranked = levels[shared_indices] << LEVEL_SHIFT | keys[shared_indices]
    block_ids = doc_ids % _PRIME * _ROOT % _PRIME % blocks
    return pa.table(
        _pack_by_destination("block", block_ids, ranked=ranked, doc_ids=doc_ids)
    )
