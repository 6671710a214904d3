"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import jaccard, shingles
from skyledger.llm.signatures import compute_block_signatures
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_prose


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_pairs(sets, threshold=Fraction(3, 4)):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    scored = ((a, b, Fraction(n, len(sets[a] | sets[b]))) for a, b, n in overlaps if n)
    return {
        (a, b): float(similarity)
        for a, b, similarity in scored
        if similarity >= threshold
    }


def brute_force_groups(texts):
    sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in sets}
    for pair in brute_force_pairs(sets):
        low, high = sorted(map(group_ids.get, pair))
        group_ids.update(
            {doc_id: low for doc_id in group_ids if low != high == group_ids[doc_id]}
        )
    return [(doc_id, len(sets[doc_id]), group_ids[doc_id]) for doc_id in sets]


@pytest.fixture(scope="module")
def texts():
    """Build exact and near duplicates, transitive matches and distinct texts sharing a passage."""
    base_text = generate_prose(150, 0)
    passage = generate_prose(60, 1)
    long_text = generate_prose(30_000, 2)
    words = [f"w{n}" for n in range(400)]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_random_words(base_text, 1 + n % 5, n) for n in range(120)),
        *(generate_prose(n % 25, 10 + n) + passage for n in range(100)),
        *(
            " ".join(words[start : start + 74])
            for start in (0, 10, 20, 30, 41, 51, 200, 211)
        ),
        *(f"a b c d e f g {suffix}" for suffix in ("", "h", "i j")),
        long_text,
        replace_random_words(long_text, 500, 3),
    ]
    return dict(
        zip(
            random.Random(0).sample(range(-999, 10**12), len(corpus)),
            corpus,
            strict=True,
        )
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
@pytest.mark.parametrize("levels", [(1, 2), (8,), (20,), (1, 7, 8, 15, 30)])
def test_similar_sets_share_signature_that_bounds_their_overlap(threshold, levels):
    rng, sets = random.Random(1), {}
    for size in (1, 2, 3, 5, 8, 13, 24, 50, 95, 200):
        pool = [
            rng.choice(levels) << shingles.LEVEL_SHIFT | rng.getrandbits(40)
            for _ in range(size)
        ]
        for _ in range(25):
            sets[len(sets)] = frozenset(
                rng.sample(pool, rng.randint(-(-size * 2 // 3), size))
            )
    sizes = pa.table(
        {"doc_id": list(sets), "n_shingles": [len(tokens) for tokens in sets.values()]}
    )
    doc_ids, ranked = np.array(
        [(n, token) for n, tokens in sets.items() for token in tokens]
    ).T
    postings = pa.table({"doc_ids": [doc_ids.tobytes()], "ranked": [ranked.tobytes()]})
    overlap_bounds = {
        row["doc_id"]: Counter(
            {entry["signature"]: entry["reach"] for entry in row["prefix"]}
        )
        for row in compute_block_signatures(threshold, sizes, postings).to_pylist()
    }
    for a, b in brute_force_pairs(sets, threshold):
        assert max((overlap_bounds[a] & overlap_bounds[b]).values()) >= len(
            sets[a] & sets[b]
        )


def test_clusters_match_brute_force(documents_of, texts, monkeypatch):
    # Lower the limits so this small corpus exercises many ranges, hot shingles and multiple passes.
    monkeypatch.setattr(shingles, "_RANGE_SHINGLES", 10_000)
    monkeypatch.setattr(shingles, "_HOT_DOCUMENTS", 100)
    monkeypatch.setattr(jaccard, "_TURNS", 8)
    clusters = jaccard.cluster_similar_documents(
        documents_of(list(texts.values()), doc_id=list(texts))
    )
    assert_same_rows(clusters.drop("original_id"), brute_force_groups(texts))


def test_similar_pairs_match_brute_force_on_distinct_shingle_sets(documents_of, texts):
    documents = documents_of(list(texts.values()), doc_id=list(texts))
    pairs, members = jaccard.find_similar_pairs(documents, threshold=0.6, width=3)
    sets = {doc_id: shingle_set(text, 3) for doc_id, text in texts.items()}
    canonical_ids = {
        tokens: doc_id
        for doc_id, tokens in sorted(sets.items(), reverse=True)
        if tokens
    }
    expected = brute_force_pairs(
        {doc_id: tokens for tokens, doc_id in canonical_ids.items()}, Fraction(3, 5)
    )
    assert_same_rows(
        pairs, [(*pair, similarity) for pair, similarity in expected.items()]
    )
    assert_same_rows(
        members,
        [(n, len(tokens), canonical_ids.get(tokens, n)) for n, tokens in sets.items()],
    )


def test_large_near_duplicate_cluster_needs_linear_comparisons(
    documents_of, monkeypatch
):
    pair_counts = []
    original_verify = jaccard._Index.verify

    def verify_spy(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard._Index, "verify", verify_spy)
    base_text = generate_prose(200, 0)
    clusters = jaccard.cluster_similar_documents(
        documents_of([replace_random_words(base_text, 2, n) for n in range(1500)])
    )
    assert_same_rows(clusters.groupBy("component_id").count(), [(0, 1500)])
    assert sum(pair_counts) < 2 * 1500


def test_deduplication_keeps_one_full_row_per_cluster_and_all_null_ids(documents_of):
    text = generate_prose(100, 0)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 0)),
        (None, text),
        (5, None),
        (6, None),
    ]
    rows += [(None, text), (7, "one text"), (7, None), (7, "another text")]
    documents = documents_of(
        [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    deduplicated_df = jaccard.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [
        (3, text),
        (None, text),
        (None, text),
        (5, None),
        (6, None),
        (7, "one text"),
    ]
    assert_same_rows(
        deduplicated_df, [(*row, *documents.first()[2:]) for row in expected]
    )


@pytest.mark.parametrize("corpus", [[], [None, ""]])
def test_clustering_handles_empty_corpus_and_empty_texts(documents_of, corpus):
    clusters = jaccard.cluster_similar_documents(documents_of(corpus))
    assert_same_rows(clusters, [(n, 0, n, n) for n in range(len(corpus))])
