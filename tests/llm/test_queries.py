"""Tests for the named corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.scratch import materialise
from skyledger.sources.datasets import dataset_path
from tests.building import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    replace_random_words,
    generate_prose,
)
from tests.llm.test_jaccard import brute_force_groups
from tests.llm.test_nearest import compute_recall
from tests.llm.test_quality import base_measures
from tests.llm.test_tokens import reference_token_ids, packed


@pytest.fixture(scope="module")
def documents(sample_dir):
    return {row["doc_id"]: row for row in read_table(sample_dir, "documents")}


@pytest.fixture(scope="module")
def texts(documents):
    return {doc_id: documents[doc_id]["text"] for doc_id in sorted(documents)}


@pytest.fixture(scope="module")
def quality(sample_dir):
    return {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}


def test_near_duplicate_groups(spark, sample_dir, texts):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_same_rows(groups_df.drop("original_id"), brute_force_groups(texts))


def test_quality_scores_on_held_out_labels(spark, sample_dir, texts, quality):
    rows = queries.quality_scores(spark, sample_dir).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts
    ]
    assert sorted(row[:2] for row in rows) == expected_split
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in quality]
    assert (
        np.mean([row.predicted == quality[row.doc_id] for row in held_out_rows]) >= 0.96
    )


def test_token_digests(spark, sample_dir, texts, tokenizer):
    token_ids = {
        doc_id: reference_token_ids(tokenizer, text) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed(token_ids[doc_id]), text.encode())
            ),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)

    offsets = accumulate(
        (len(sequence) + 1 for sequence in token_ids.values()), initial=0
    )
    expected = [
        (
            doc_id,
            offset,
            len(token_ids[doc_id]) + 1,
            zlib.crc32(packed([*token_ids[doc_id], 2])),
        )
        for doc_id, offset in zip(token_ids, offsets, strict=False)
    ]
    assert_same_rows(queries.token_store_digests(spark, sample_dir), expected)


def test_embedding_neighbours(spark, sample_dir):
    rows = sorted(read_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbours_df = queries.embedding_neighbours(spark, sample_dir)
    assert compute_recall(neighbours_df, vectors, range(0, len(rows), 20), 20) >= 0.9


def test_source_mix(spark, sample_dir, texts):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    word_counts = {
        doc_id: len(WORD_PATTERN.findall(text)) for doc_id, text in texts.items()
    }
    assert dict(zip(mix.doc_id, mix["size"], strict=True)) == word_counts
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    assert set(mix.taken / mix["size"]) == {0, 1, 2}
    for _, group in mix.groupby("source"):
        assert set(group.source_size) == {group["size"].sum()}
        assert (
            abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2 + 1
        )


def test_page_texts(spark, sample_dir):
    pages = queries.page_texts(spark, sample_dir).collect()
    assert len(pages) == len(read_table(sample_dir, "pages"))
    assert all(row.text and "</" not in row.text for row in pages)


def test_language_accuracy_on_held_out_documents(spark, sample_dir, documents):
    rows = queries.document_languages(spark, sample_dir).where("held_out").collect()
    assert (
        np.mean([row.lang_pred == documents[row.doc_id]["lang"] for row in rows])
        >= 0.97
    )


def test_quality_verdicts(spark, sample_dir, texts):
    verdicts = queries.quality_verdicts(spark, sample_dir).collect()
    assert sorted(row[:6] for row in verdicts) == [
        (doc_id, *base_measures(texts[doc_id])) for doc_id in texts
    ]
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(dataset_path(sample_dir, "documents"))
        )
        assert_same_rows(
            verdicts, connection.sql(queries.QUALITY_VERDICTS_SQL).fetchall()
        )


def test_url_verdicts(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(read_table(sample_dir, "pages"))
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert all(row.verdict == verdict_by_rule[row.rule] for row in rows if row.rule)


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, texts, quality, tokenizer
):
    docs_df, ids_by_stage = queries.read_table(spark, sample_dir, "documents"), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, sample_dir), name)
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])
    quality_ids, language_ids, deduped_ids, mixed_ids, _ = ids_by_stage

    assert (
        np.mean([doc_id in quality_ids for doc_id in quality if quality[doc_id]]) > 0.95
    )
    assert (
        np.mean([doc_id in quality_ids for doc_id in quality if not quality[doc_id]])
        < 0.05
    )
    assert set(language_ids) <= set(quality_ids) and len(language_ids) > 0.99 * len(
        quality_ids
    )
    groups = brute_force_groups({doc_id: texts[doc_id] for doc_id in language_ids})
    assert sorted(deduped_ids) == sorted({group_id for *_, group_id in groups})
    assert set(mixed_ids) < set(deduped_ids) and len(mixed_ids) > len(deduped_ids)
    expected = [
        (doc_id, packed(reference_token_ids(tokenizer, texts[doc_id])))
        for doc_id in mixed_ids
    ]
    assert_same_rows(docs_df.select("doc_id", "token_ids"), expected)


def test_each_pipeline_stage_handles_edge_cases(spark, documents_of, tokenizer):
    clean_text = generate_prose(150, 0)
    long_text = generate_prose(30_000, 1)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, replace_random_words(clean_text, 1, 0)),
        (3, long_text),
        (None, generate_prose(150, 2)),
    ]
    rows += [(4, None), (5, ""), *enumerate(EDGE_CASE_TEXTS, 10)]
    doc_ids, doc_texts = zip(*rows, strict=True)
    labels = [None if i % 3 == 2 else "en" for i in range(len(rows))]
    docs_df = materialise(
        documents_of(doc_texts, doc_id=doc_ids, lang=labels, source=labels), "odd"
    )

    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, "") for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    quality_counts, language_counts, deduped_counts, mixed_counts = (
        Counter(row.doc_id for row in df.collect()) for df in filtered_dfs
    )
    for counts in (quality_counts, language_counts):
        assert [counts[doc_id] for doc_id in (1, 2, None, 4, 5)] == [2, 1, 1, 0, 0]
    assert [deduped_counts[doc_id] for doc_id in (1, 2, 3, None, 4, 5)] == [
        1,
        0,
        1,
        1,
        1,
        1,
    ]
    assert mixed_counts[3] in (1, 2) and mixed_counts[4] == mixed_counts[5] == 0
    expected = [
        (doc_id, packed(reference_token_ids(tokenizer, text))) for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.select("doc_id", "token_ids"), expected)


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    empty_table = pq.read_schema(dataset_path(sample_dir, "documents")).empty_table()
    pq.write_table(empty_table, dataset_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
