"""Language identification with bit-sliced Bloom filters of byte 4-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters use the same hash
functions and are interleaved, one bit per language in each slot, so one lookup returns all
languages that contain an n-gram. The predicted language is the one matching the largest fraction
of a text's n-grams, after correcting for its filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    shiftright,
)

from skyledger.llm.arrays import flatten, slices_by_size, split_batches, value_counts
from skyledger.scratch import materialise

UNDETERMINED = "und"

# One multiplier per hash function. They are below 2**31 so that products fit in a SQL long.
_HASH_MULTIPLIERS = (0x61C88647, 0x2C1B3C6D, 0x7FEB352D)
# An n-gram joins a language's filter if its frequency is at least 1/4 of its maximum across languages.
_HOME_SHARE = 0.25
# N-grams below this frequency within a language are noise and would only saturate its filter.
_MIN_NGRAM_FREQUENCY = 2e-7
_MAX_LANGUAGES = 512
_MAX_PENDING_COUNTS = 1_000_000

# Lowercase ASCII letters, map other ASCII bytes to spaces, and leave non-ASCII bytes unchanged.
_BYTE_FOLD_TABLE = np.array(
    [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)], np.uint8
)
_BYTE_FOLD_TABLE = np.append(_BYTE_FOLD_TABLE, np.arange(128, 256, dtype=np.uint8))


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages`` (most common first), packed eight languages per byte plane."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, the fraction of n-grams matched.

        Ties go to the more common language. Returns ``und`` with a score of 0 if the text is null
        or has no letters, or if no languages were fitted.
        """

        @arrow_udf("lang string, score double")
        def identify_language(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            fp_rates = self.false_positive_rates()
            for texts in text_batches:
                yield pa.concat_arrays(
                    [
                        self._decide(texts[rows], fp_rates)
                        for rows in slices_by_size(texts)
                    ]
                )

        return identify_language(text)

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        set_bits = [
            np.count_nonzero(plane & 1 << bit)
            for plane in self.planes
            for bit in range(8)
        ]
        return (
            np.array(set_bits[: len(self.languages)]) / self.planes.shape[1]
        ) ** len(_HASH_MULTIPLIERS)

    def _decide(self, texts: pa.Array, fp_rates: np.ndarray) -> pa.StructArray:
        ngrams, is_valid, starts = _extract_ngrams(texts)
        shift = 33 - self.planes.shape[1].bit_length()
        slots = [ngrams * multiplier >> shift for multiplier in _HASH_MULTIPLIERS]
        hits = np.zeros((len(texts), len(self.languages)))
        for lang_index in range(len(self.languages)):
            plane, bit = divmod(lang_index, 8)
            if bit == 0:
                masks = (
                    np.bitwise_and.reduce([self.planes[plane].take(s) for s in slots])
                    * is_valid
                )
            hits[:, lang_index] = np.add.reduceat(
                masks >> bit & 1, starts, dtype=np.uint32
            )
        totals = np.maximum(np.add.reduceat(is_valid, starts, dtype=np.uint32), 1)
        hit_rates = (hits / totals[:, None] - fp_rates) / np.maximum(1 - fp_rates, 1e-9)

        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        hit_rates = np.column_stack([hit_rates.clip(0, 1), np.where(has_letter, -1, 2)])
        best = hit_rates.argmax(axis=1)
        scores = np.where(best == len(self.languages), 0, hit_rates.max(axis=1))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def fit_language_filters(examples: DataFrame, slot_bits: int = 20) -> LanguageFilters:
    """Fit the filters on every ``text`` with a non-null ``lang``. Rows are not deduplicated.

    The filters have ``2**slot_bits`` slots of one bit per language, regardless of corpus size.
    """
    labelled = examples.select("lang", "text").where("lang IS NOT NULL")
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram long, count long")
    counts = materialise(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")), "grams"
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").limit(_MAX_LANGUAGES + 1).collect()
    if len(totals) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    languages = tuple(row.lang for row in totals)
    planes = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    if not languages:
        return LanguageFilters(languages, planes)

    lang_index = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    frequency = col("count") / lit([float(row.total) for row in totals])[lang_index]
    frequencies = counts.select(
        "gram", lang_index.alias("index"), frequency.alias("share")
    )
    min_frequency = greatest(
        _HOME_SHARE * F.max("share").over(Window.partitionBy("gram")),
        lit(_MIN_NGRAM_FREQUENCY),
    )
    hashes = [
        shiftright(col("gram") * m % 2**32, 32 - slot_bits) for m in _HASH_MULTIPLIERS
    ]
    slots = frequencies.withColumn("floor", min_frequency).where("share >= floor")
    slots = slots.select("index", explode(array(*hashes)).alias("slot"))
    # Pack eight slots per 64-bit word so the collected result is at most twice the filters' size.
    words = (
        slots.groupBy(expr(f"(index DIV 8 * {2**slot_bits} + slot) DIV 8 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + index % 8))) AS bits"))
        .toArrow()
    )
    planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return LanguageFilters(languages, planes)


def filter_by_language_score(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose ``text`` scores above ``min_score`` in any fitted language."""
    return documents.where(filters.identify("text")["score"] > min_score)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all byte 4-grams, a mask of those with a non-space middle byte, and each text's offset."""
    data, offsets = flatten(texts)
    # Separate the texts with three spaces so that no 4-gram spans two of them.
    normalised = np.insert(_BYTE_FOLD_TABLE.take(data), np.repeat(offsets, 3), ord(" "))
    ngrams = np.ndarray(len(normalised) - 3, "<u4", normalised, strides=1).copy()
    is_valid = (normalised[1:-2] != ord(" ")) | (normalised[2:-1] != ord(" "))
    return ngrams, is_valid, offsets[:-1] + 3 * np.arange(len(texts))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        sums = groups.aggregate([("count", "sum")])
        return sums.rename_columns({"count_sum": "count"}).to_batches()

    pending = []
    for batch in split_batches(batches):
        for lang in batch["lang"].unique():
            ngrams, is_valid, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            ngrams, counts = value_counts(ngrams[is_valid])
            columns = {
                "lang": pa.repeat(lang, len(ngrams)),
                "gram": ngrams.astype(np.int64),
            }
            pending.append(pa.table({**columns, "count": counts}))
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield from aggregate_counts(pending)
            pending = []
    if pending:
        yield from aggregate_counts(pending)
