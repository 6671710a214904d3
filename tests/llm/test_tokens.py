"""Tests for BPE encoding and the token store, using the tokenizers library as the reference."""

import json
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm.arrays import flatten
from skyledger.llm.chunked_bpe import (
    chunk_offsets,
    decode_documents,
    encode_documents,
    repair_chunk_boundaries,
)
from skyledger.llm.grammar import compress
from skyledger.llm.token_store import read_token_store, write_token_store
from skyledger.llm.vocabulary import TOKEN_ID, Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_prose

TEXT_FRAGMENTS = [
    *"ab's'dtéß日1 .,!\n\t\r\x0b\x1c\x85\xa0\u2003\u180e\u200b\u3000🌬",
    *("  ", " the", "'ll", "tion", "<|endoftext|>", "\n\n"),
]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, TOKEN_ID).tobytes()


@pytest.mark.parametrize("splits_words", [True, False])
def test_repairs_chunk_boundaries_at_any_character(tokenizer_path, splits_words):
    config = json.loads(tokenizer_path.read_text())
    config["pre_tokenizer"]["use_regex"] = splits_words
    config_json = json.dumps(config)
    rng = random.Random(0)
    vocabulary = Vocabulary(config_json, splits_words)
    tokenizer = Tokenizer.from_str(config_json)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    expected = [
        token for text in texts for token in reference_token_ids(tokenizer, text)
    ]
    data, offsets = flatten(pa.array(texts))
    assert vocabulary.encode(data, offsets)[0].tolist() == expected

    for split_rate in (0.01, 0.1, 0.6):
        is_boundary = (np.random.default_rng(1).random(len(data)) < split_rate) & (
            data >> 6 != 0b10
        )
        boundaries = np.setdiff1d(np.flatnonzero(is_boundary), offsets)
        chunked_tokens, _ = vocabulary.encode(data, np.union1d(boundaries, offsets))
        assert chunked_tokens.tolist() != expected
        assert (
            repair_chunk_boundaries(
                vocabulary, data, offsets, chunked_tokens, boundaries
            ).tolist()
            == expected
        )


def test_chunk_boundaries_are_content_defined():
    def split_into_chunks(*texts):
        data, offsets = flatten(pa.array(texts))
        return set(map(bytes, np.split(data, chunk_offsets(data, offsets, 128)[1:-1])))

    passage = generate_prose(2000, 0)
    assert (
        len(
            split_into_chunks(passage)
            - split_into_chunks("before", generate_prose(50, 1) + passage + "after")
        )
        <= 3
    )
    assert len(split_into_chunks(passage)) > 40


def test_encode_and_decode_match_reference_tokenizer(documents_of, tokenizer):
    passage = generate_prose(800, 0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(400_000, 1)]
    texts += [
        generate_prose(n, n) + replace_random_words(passage, n % 3, n)
        for n in range(40)
    ]
    doc_ids = [*range(len(texts)), None, 99, 99, 99]
    texts += [passage, passage, passage, "other"]
    docs_df = documents_of(texts, doc_id=doc_ids)
    encoded_df = encode_documents(docs_df, chunk_bytes=64, with_decoded=True).cache()
    token_ids = [reference_token_ids(tokenizer, text) for text in texts]
    expected_texts = [text or "" for text in texts]
    assert_same_rows(
        encoded_df,
        zip(
            doc_ids,
            map(len, token_ids),
            map(packed, token_ids),
            expected_texts,
            strict=True,
        ),
    )
    assert_same_rows(
        decode_documents(encoded_df), zip(doc_ids, expected_texts, strict=True)
    )
    encoded_df.unpersist()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(90, 260), 50256, 50257, 2**31], k=n) for n in range(60)
    ]
    rows = [
        (doc_id, packed(ids) if ids else None) for doc_id, ids in enumerate(sequences)
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids binary")
    )
    assert_same_rows(
        decoded_df,
        enumerate(tokenizer.decode_batch(sequences, skip_special_tokens=False)),
    )


def test_rejects_lossy_tokenizer(documents_of, tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents_of(["a"]), str(tokenizer_path.with_name("word_bpe_49k.json"))
        )


@pytest.mark.parametrize(
    ("ids", "most_symbols"),
    [
        ([7], 1),
        ([5] * 10_001, 20),
        ([*range(500)] * 20, 200),
        (random.Random(3).choices(range(4), k=20_000), 8000),
        ([*range(70_000), *[1, 2, 3] * 9000], 71_500),
    ],
    ids=["single", "run", "passages", "noise", "large alphabet"],
)
def test_grammar_compresses_and_supports_random_access(ids, most_symbols):
    grammar = compress(np.array(ids, TOKEN_ID))
    rng = random.Random(4)
    assert len(grammar.sequence) <= most_symbols
    assert grammar.expand(0, len(ids)).tolist() == ids
    for _ in range(50):
        start = rng.randrange(len(ids))
        stop = rng.randrange(start, len(ids)) + 1
        assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_token_store_round_trips_documents_with_offsets(
    spark, configure, tmp_path, documents_of, tokenizer
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(400_000, 0),
        *(generate_prose(200, n % 7) for n in range(60)),
    ]
    text_by_id = dict(
        zip(random.Random(5).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    duplicate_id = next(iter(text_by_id))
    docs_df = documents_of(
        [*texts, "no id", "b", "a"],
        doc_id=[*text_by_id, None, duplicate_id, duplicate_id],
    )
    path = str(tmp_path / "store")
    write_token_store(docs_df, path, end_id=2, shard_tokens=1000)

    token_ids = {
        doc_id: [*reference_token_ids(tokenizer, text), 2]
        for doc_id, text in sorted((text_by_id | {duplicate_id: "b"}).items())
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(token_ids[doc_id]), packed(token_ids[doc_id]))
        for doc_id, offset in zip(token_ids, offsets, strict=False)
    ]
    assert_same_rows(read_token_store(spark, path), expected)
    expected_in_range = [row for row in expected if -100 <= row[0] <= 150]
    assert_same_rows(read_token_store(spark, path, (-100, 150)), expected_in_range)
    assert spark.read.parquet(path).select("part").distinct().count() > 1


def test_empty_input_produces_no_tokens(spark, tmp_path, documents_of):
    write_token_store(documents_of([]), str(tmp_path / "store"), end_id=2)
    assert read_token_store(spark, str(tmp_path / "store")).isEmpty()
    assert encode_documents(documents_of([])).isEmpty()
