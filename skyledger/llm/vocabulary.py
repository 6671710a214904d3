"""Vectorised byte-level BPE tokenization, built on the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from skyledger.llm.arrays import search_sorted, flatten, lengths_to_offsets, unflatten

# Token ids are passed around and stored as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_DEFAULT_FILE = "byte_bpe_50k.json"

_CACHE_BYTES = 24 * 2**20
_CACHE_SLOTS = 2**22
_WORDS_PER_TEXT = 128

# Matches words that the pre-tokenizer regex never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"
# This byte never occurs in UTF-8, so no BPE merge spans it.
_SEPARATOR = 0xFF

# A byte-level vocabulary maps visible bytes to themselves, and the rest to U+0100 and above.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")

# Code points treated as whitespace by at least one Unicode version or regex engine.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    *(0x85, 0xA0, 0x1680, 0x180E),
    *range(0x2000, 0x200C),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_LATIN_LETTERS = [code for code in range(0x180) if chr(code).isalpha()]


def _utf8_suffix_mask(code_points: Iterable[int]) -> np.ndarray:
    """Return a mask of the possible last two bytes of UTF-8 ending in one of ``code_points``."""
    mask = np.zeros((256, 256), bool)
    for *prefix, last_byte in (chr(code).encode() for code in code_points):
        mask[prefix[-1] if prefix else slice(None), last_byte] = True
    return mask.ravel()


_ENDS_SPACE = _utf8_suffix_mask(_WHITESPACE_CODE_POINTS)
_ENDS_LETTER = _utf8_suffix_mask(_LATIN_LETTERS)


def sanitise_text(text: Column | str) -> Column:
    """Convert ``text`` to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file for :func:`get_vocabulary` to load on the executors.

    Defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Tokens must decode to
    exactly the input bytes, so a tokenizer that alters text is rejected.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    ).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or any(token["lstrip"] or token["rstrip"] for token in config["added_tokens"])
    )
    if alters_text:
        raise ValueError(
            "a byte-level tokenizer that leaves texts unchanged is required"
        )
    by_words = pre_tokenizer.get("use_regex", True) and not any(
        re.search(r"[\s.,]|^\w+$", token["content"]) for token in config["added_tokens"]
    )
    return spark.sparkContext.broadcast(
        {"definition": definition, "by_words": by_words}
    )


def get_vocabulary(tokenizer: Broadcast) -> "Vocabulary":
    """Return the worker's vocabulary, cached in the broadcast value for reuse across tasks."""
    state = tokenizer.value
    if "vocabulary" not in state:
        state["vocabulary"] = Vocabulary(state["definition"], state["by_words"])
    return state["vocabulary"]


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 offsets where the byte-level pre-tokenizer splits regardless of context.

    Boundaries lie between non-whitespace and a space or line feed, and between a Latin letter and a
    full stop or comma. The text on each side of a boundary can be encoded independently.
    """
    next_bytes = data[2:]
    is_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    indices = np.flatnonzero(
        is_space | (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    suffixes = data[indices].astype(np.intp) << 8 | data[1:][indices]
    return (
        indices[
            np.where(is_space[indices], ~_ENDS_SPACE[suffixes], _ENDS_LETTER[suffixes])
        ]
        + 2
    )


class _TokenCache:
    """A size-bounded, direct-mapped cache from words to their token ids."""

    def __init__(self) -> None:
        self._words = self._ids = pa.array([None], pa.binary())
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Look up the token ids of distinct ``words``, encoding and caching any misses."""
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, words.to_numpy(False)), np.int64
        )
        slots = hashes & (_CACHE_SLOTS - 1)
        indices = np.minimum(self._slots.take(slots), len(self._words) - 1)
        is_miss = pc.not_equal(self._words.take(indices), words).fill_null(True)
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        ids = pc.replace_with_mask(self._ids.take(indices), is_miss, new_ids)

        # Evict the newest entries first, since frequent words tend to be seen early.
        usage = (self._words.nbytes + self._ids.nbytes) / _CACHE_BYTES
        num_retained = (
            len(self._words) if usage < 1 else 1 + int(0.9 * len(self._words) / usage)
        )
        self._slots[slots[is_miss.to_numpy(False)]] = num_retained + np.arange(
            len(new_words)
        )
        self._words = pa.concat_arrays([self._words[:num_retained], new_words])
        self._ids = pa.concat_arrays([self._ids[:num_retained], new_ids])
        return ids


class Vocabulary:
    """Converts between flattened text buffers and flattened token ids."""

    def __init__(self, definition: str, by_words: bool) -> None:
        # Spark gives a task one core, so the library's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = by_words
        self._merges_alone = Tokenizer(self._tokenizer.model)
        self._memo = _TokenCache()

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        byte_decoder = {
            code: byte for byte, code in enumerate(_BYTE_TO_UNICODE.tolist())
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()

        def token_to_bytes(token_id: int) -> bytes:
            if token_id in added_tokens:
                return added_tokens[token_id].content.encode()
            return (
                self._tokenizer.id_to_token(token_id)
                .translate(byte_decoder)
                .encode("latin-1")
            )

        return pa.array(
            map(token_to_bytes, range(self._tokenizer.get_vocab_size())), pa.binary()
        )

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.diff(flatten(self._spellings)[1])

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's byte offset in the decoded text, followed by the total length."""
        return lengths_to_offsets(self._widths.take(ids))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text independently, tokenizing each distinct word only once."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_words:
            is_boundary[find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten(data, boundaries).dictionary_encode()
        encoded = self._memo.recall(words.dictionary, self._ask)
        ids, id_offsets = flatten(encoded.take(words.indices), TOKEN_ID)
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each id sequence. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        known_ids = pa.array(ids, mask=ids >= len(self._spellings))
        data, byte_offsets = flatten(self._spellings.take(known_ids))
        byte_strings = unflatten(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _ask(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each word with the underlying tokenizer."""
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        is_plain &= self._by_words
        ids = pa.nulls(len(words), pa.binary())
        for mask, encode in (
            (is_plain, self._merge),
            (~is_plain, self._split_and_merge),
        ):
            ids = pc.replace_with_mask(ids, mask, encode(*flatten(words.filter(mask))))
        return ids

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Encode plain words without the pre-tokenizer, which takes half of the encoding time."""
        text = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], _SEPARATOR)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_TEXT]
        ids = _encode_texts(
            self._merges_alone, (text[a:b] for a, b in pairwise([*starts, len(text)]))
        )
        separator_id = self._tokenizer.token_to_id(chr(_BYTE_TO_UNICODE[_SEPARATOR]))
        return self._by_word(ids[ids != separator_id], offsets)

    def _split_and_merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Encode words with the full tokenizer, concatenating those it will split again."""
        is_joinable, _ = search_sorted(find_word_boundaries(data), offsets)
        is_joinable[:: _WORDS_PER_TEXT if self._by_words else 1] = False
        texts = unflatten(data, offsets[~is_joinable]).cast(pa.string())
        return self._by_word(
            _encode_texts(self._tokenizer, texts.to_numpy(False)), offsets
        )

    def _by_word(self, ids: np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
        return unflatten(ids, np.searchsorted(self.byte_offsets(ids), byte_offsets))


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> np.ndarray:
    ids = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID)
