"""Named queries that run the corpus operators on a data directory with production settings."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, expr

from skyledger.llm.chunked_bpe import encode_documents
from skyledger.llm.frames import limit_arrow_batch_size, word_count
from skyledger.llm.html_text import extract_text
from skyledger.llm.jaccard import cluster_similar_documents
from skyledger.llm.language import fit_language_filters
from skyledger.llm.mixing import plan_mix
from skyledger.llm.nearest import find_nearest_neighbours
from skyledger.llm.quality_model import fit_quality_model, compute_text_statistics
from skyledger.llm.quality_rules import (
    BASE_RULES,
    MEASURES,
    evaluate_documents,
    passes_rules,
)
from skyledger.llm.token_store import read_token_store, write_token_store
from skyledger.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from skyledger.scratch import materialise, scratch_path
from skyledger.sources.datasets import dataset_path

END_OF_DOCUMENT_ID = 2
GOOD_SCORE_THRESHOLD = 0.7

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Keywords that label a URL as spam: gambling, pornography, drug sales and link spam.
SPAM_WORDS = "adult bets betting casino pills poker porn spam viagra warez xxx".split()

# DuckDB SQL equivalent of quality_verdicts, run against a view of the documents.
QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase
    FROM places
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + ahead) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(5) AS steps (ahead)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 4 * n_symbols <= n_words
        AND 5 * length(regexp_replace(body, '\P{Lu}', '', 'g')) <= 2 * word_chars
        AND word_chars <= 20 * n_words AS kept
FROM texts LEFT JOIN repeated USING (doc_id)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def plan_standard_mix(documents: DataFrame, size: Column) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus size, with at most two copies of any document.

    Source weights cycle through 5, 2, 1 in order of source name.
    """

    def assign_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
        return dict(zip(sources, cycle((5, 2, 1))))

    return plan_mix(
        documents, array("source"), size, assign_weights, budget=1.5, max_copies=2
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 75% Jaccard similarity on five-word shingles."""
    limit_arrow_batch_size(spark)
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"), threshold=0.75, width=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, fitting on the training split."""
    statistics = compute_text_statistics(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality_model(statistics.join(labels.where(~_is_held_out()), "doc_id"))
    scored = statistics.select(
        "doc_id", _is_held_out(), model.score("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    )


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and checksum each document."""
    path = scratch_path(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"), path, END_OF_DOCUMENT_ID
    )
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target in :func:`plan_standard_mix`."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return plan_standard_mix(materialise(doc_sizes, "sizes"), col("size")).selectExpr(
        "document.doc_id",
        "size",
        "shares[0].source_size AS source_size",
        "shares[0].target AS target",
        "size * copies AS taken",
        "document.source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    prediction = fit_language_filters(documents.where(~_is_held_out())).identify("text")
    classified = documents.select("doc_id", _is_held_out(), prediction.alias("guess"))
    return classified.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures, with flags for failing a base rule and passing all rules."""
    evaluated = evaluate_documents(read_table(spark, data_dir, "documents"))
    base_failed = ~passes_rules(BASE_RULES, {name: col(name) for name in MEASURES})
    base_measures = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *base_measures, base_failed.alias("base_failed"), "kept"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using :data:`URL_RULES`, falling back to its path template."""
    is_spam = col("url").rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, unwanted=is_spam
    )


def _is_held_out() -> Column:
    """Flag the 25% of documents that form the test split and are excluded from training."""
    return expr("crc32(string(doc_id)) % 4 = 2").alias("held_out")
