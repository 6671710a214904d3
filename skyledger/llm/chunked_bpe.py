"""BPE encoding with chunk deduplication, so text shared between documents is encoded only once.

Content-defined chunking with a rolling hash splits identical passages the same way regardless of
position. Only chunk fingerprints are shuffled to find duplicates. Each shared chunk is encoded from
one document, and the others reuse its token ids. Since a chunk boundary may fall inside a token,
the text around it is re-encoded in a window that grows until it matches the chunks at both ends.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, xxhash64

from skyledger.llm.arrays import (
    search_sorted,
    flatten,
    lengths_to_offsets,
    expand_ranges,
    split_batches,
    unflatten,
)
from skyledger.llm.frames import build_key_filter
from skyledger.llm.vocabulary import (
    TOKEN_ID,
    Vocabulary,
    broadcast_tokenizer,
    sanitise_text,
    get_vocabulary,
    find_word_boundaries,
)
from skyledger.scratch import materialise

_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"

# Encoding uses more memory per byte of text than other steps, and also loads a vocabulary.
_SUB_BATCH_BYTES = 2**19

_HASH_WINDOW_BYTES = 16
_MIN_CHUNK_BYTES = 32
_GEAR_TABLE = np.random.default_rng(0).integers(2**16, size=256, dtype=np.uint16)


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode ``text`` exactly as the tokenizer does, without special tokens or truncation.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers) for every
    row, including duplicates and null ids. Null text is treated as empty. ``chunk_bytes`` is the
    mean chunk length and does not affect the token ids. ``with_decoded`` adds a ``decoded`` column
    with the text decoded from the token ids.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    texts = documents.select(
        col("doc_id").cast("long"),
        sanitise_text("text").alias("text"),
        xxhash64("doc_id", "text").alias("holder"),
    )
    chunk_refs = _find_shared_chunks(texts, chunk_bytes)
    might_share_chunks = build_key_filter(chunk_refs.select("holder"))("holder")

    assignments = (
        chunk_refs.where("lends")
        .groupBy("holder")
        .agg(collect_set("chunk").alias("chunks"))
    )
    encoded = (
        texts.where(
            build_key_filter(chunk_refs.where("lends").select("holder"))("holder")
        )
        .join(assignments, "holder")
        .mapInArrow(
            partial(_encode_assigned_chunks, tokenizer, chunk_bytes),
            "chunk binary, ids binary",
        )
    )
    # Duplicate rows get the same assignments and encode the same chunks, so deduplicate the output.
    encoded = materialise(encoded.distinct(), "chunk-ids")
    shared_chunks = chunk_refs.join(encoded, "chunk").groupBy("holder")
    shared_chunks = shared_chunks.agg(
        collect_set(struct("chunk", "ids")).alias("loans")
    )

    joined = texts.where(might_share_chunks).join(shared_chunks, "holder", "left")
    return joined.unionByName(
        texts.where(~might_share_chunks), allowMissingColumns=True
    ).mapInArrow(
        partial(_assemble_documents, tokenizer, chunk_bytes, with_decoded),
        f"{_ENCODED_SCHEMA}, decoded string" if with_decoded else _ENCODED_SCHEMA,
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. Nulls decode to empty text."""
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "token_ids"):
            texts = get_vocabulary(tokenizer).decode(
                *flatten(batch["token_ids"], TOKEN_ID)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    df = encoded.select(col("doc_id").cast("long"), "token_ids")
    return df.mapInArrow(decode, "doc_id long, text string")


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Split flattened texts at character boundaries where a gear hash is below a threshold."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    boundaries = np.flatnonzero(hashes[:-1] < 2**16 // chunk_bytes) + 1
    offset_in_text = (
        boundaries - offsets[np.searchsorted(offsets, boundaries, "right") - 1]
    )
    boundaries = boundaries[
        (offset_in_text >= _HASH_WINDOW_BYTES) & (data[boundaries] >> 6 != 0b10)
    ]
    boundaries = np.union1d(boundaries, offsets)
    return np.union1d(boundaries[1:][np.diff(boundaries) >= _MIN_CHUNK_BYTES], offsets)


def repair_chunk_boundaries(
    vocabulary: Vocabulary,
    data: np.ndarray,
    offsets: np.ndarray,
    ids: np.ndarray,
    boundaries: np.ndarray,
) -> np.ndarray:
    """Re-encode around chunk ``boundaries`` (byte offsets) so ``ids`` match whole-text encoding.

    Each window is aligned to word boundaries. Its ids replace the per-chunk ids once each end
    matches the existing token or reaches the edge of the text. Until then, its radius is doubled.
    """
    is_anchor = np.zeros(len(data) + 1, bool)
    is_anchor[find_word_boundaries(data)] = is_anchor[offsets] = True
    radius = 2
    while len(boundaries):
        token_offsets = vocabulary.byte_offsets(ids)
        anchors = token_offsets[is_anchor[token_offsets]]
        text_end_index = np.searchsorted(offsets, boundaries, "right")
        anchor_index = np.searchsorted(anchors, boundaries)
        starts = np.maximum(
            anchors.take(anchor_index - radius, mode="clip"),
            offsets[text_end_index - 1],
        )
        stops = np.minimum(
            anchors.take(anchor_index + radius - 1, mode="clip"),
            offsets[text_end_index],
        )
        is_new_window = np.append(True, starts[1:] >= stops[:-1])
        starts = starts[is_new_window]
        stops = stops[np.append(is_new_window[1:], True)]

        windows = data[expand_ranges(starts, stops)]
        new_ids, new_offsets = vocabulary.encode(
            windows, lengths_to_offsets(stops - starts)
        )
        first, last = np.searchsorted(token_offsets, [starts, stops])
        converged = (new_ids[new_offsets[:-1]] == ids[first]) | search_sorted(
            offsets, starts
        )[0]
        converged &= (new_ids[new_offsets[1:] - 1] == ids[last - 1]) | search_sorted(
            offsets, stops
        )[0]

        ids = _splice(
            ids,
            first[converged],
            last[converged],
            unflatten(new_ids, new_offsets).filter(converged),
        )
        boundaries = boundaries[~converged[np.cumsum(is_new_window) - 1]]
        radius *= 2
    return ids


def _splice(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, replacements: pa.Array
) -> np.ndarray:
    """Replace each range of ``ids`` with its entry in ``replacements``. Ranges must be sorted."""
    segments = unflatten(
        ids, np.r_[0, np.column_stack([starts, stops]).ravel(), len(ids)]
    )
    return flatten(
        pc.replace_with_mask(segments, np.arange(len(segments)) % 2 == 1, replacements),
        TOKEN_ID,
    )[0]


def _find_shared_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return every occurrence of a chunk that appears in more than one document.

    ``holder`` is the document hash and ``chunk`` is the chunk fingerprint. ``lends`` flags the one
    document assigned to encode the chunk.
    """

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = flatten(batch["text"])
            boundaries = chunk_offsets(data, offsets, chunk_bytes)
            doc_hashes = batch["holder"].take(
                np.searchsorted(offsets, boundaries[:-1], "right") - 1
            )
            yield pa.record_batch(
                {"holder": doc_hashes, "chunk": _fingerprint_chunks(data, boundaries)}
            )

    chunk_refs = texts.select("holder", "text").mapInArrow(
        list_chunks, "holder long, chunk binary"
    )
    chunk_refs = materialise(chunk_refs, "chunks")
    shared = chunk_refs.groupBy("chunk").agg(
        F.min("holder").alias("lender"), F.max("holder").alias("last")
    )
    shared = materialise(shared.where("lender != last").drop("last"), "shared-chunks")
    chunk_refs = chunk_refs.join(shared, "chunk").selectExpr(
        "holder", "chunk", "holder = lender AS lends"
    )
    return materialise(chunk_refs, "chunk-uses")


def _fingerprint_chunks(data: np.ndarray, boundaries: np.ndarray) -> pa.BinaryArray:
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[start:stop])
        for start, stop in pairwise(boundaries.tolist())
    ]
    return pa.array(digests, pa.binary())


def _encode_assigned_chunks(
    tokenizer: Broadcast, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=_SUB_BATCH_BYTES):
        data, offsets = flatten(batch["text"])
        boundaries = chunk_offsets(data, offsets, chunk_bytes)
        fingerprints = _fingerprint_chunks(data, boundaries)
        assigned = pc.index_in(
            batch["chunks"].flatten().unique(), fingerprints
        ).drop_null()
        encoded = get_vocabulary(tokenizer).encode(
            *flatten(unflatten(data, boundaries).take(assigned))
        )
        yield pa.record_batch(
            {"chunk": fingerprints.take(assigned), "ids": unflatten(*encoded)}
        )


def _assemble_documents(
    tokenizer: Broadcast,
    chunk_bytes: int,
    with_decoded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=_SUB_BATCH_BYTES):
        vocabulary = get_vocabulary(tokenizer)
        data, offsets = flatten(batch["text"])
        boundaries = chunk_offsets(data, offsets, chunk_bytes)
        shared_chunks = batch["loans"].flatten()
        shared_indices = pc.index_in(
            _fingerprint_chunks(data, boundaries), shared_chunks.field("chunk")
        )
        chunk_ids = shared_chunks.field("ids").take(shared_indices)
        needs_encoding = chunk_ids.is_null()
        encoded = vocabulary.encode(
            *flatten(unflatten(data, boundaries).filter(needs_encoding))
        )
        ids, _ = flatten(
            pc.replace_with_mask(chunk_ids, needs_encoding, unflatten(*encoded)),
            TOKEN_ID,
        )

        ids = repair_chunk_boundaries(
            vocabulary, data, offsets, ids, np.setdiff1d(boundaries, offsets)
        )
        id_offsets = np.searchsorted(vocabulary.byte_offsets(ids), offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(id_offsets),
            "token_ids": unflatten(ids, id_offsets),
        }
        if with_decoded:
            columns["decoded"] = vocabulary.decode(ids, id_offsets)
        yield pa.record_batch(columns)
