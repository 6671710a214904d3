"""Tests for Hilbert curves and for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from skyledger.llm import nearest
from skyledger.llm.hilbert import Curves, hilbert_index
from tests.comparing import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, rank string, block string"
BLOCKED_VECTOR_SCHEMA = (
    "vec_id long, is_query boolean, curve int, block long, embedding array<double>"
)


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], SCHEMA
    ).coalesce(2)


def compute_recall(neighbours, vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    ground_truth = {
        (q, n)
        for q, row in zip(query_ids, scores, strict=True)
        for n in np.argsort(-row)[:k]
    }
    rows = sorted(neighbours.collect())
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert all(
        math.isclose(row.score, vectors[row.query_id] @ vectors[row.vec_id])
        for row in rows
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes, np.uint8).reshape(axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(2 ** (axes * bits)))
    assert (
        np.abs(np.diff(cells[:, np.argsort(index)].astype(int))).sum(axis=0) == 1
    ).all()


def test_clustered_vectors_reach_target_recall_with_narrow_window(spark, monkeypatch):
    windows = []
    original_search = nearest._search_windows

    def search_spy(blocked_df, window, k):
        windows.append(window)
        return original_search(blocked_df, window, k)

    monkeypatch.setattr(nearest, "_search_windows", search_spy)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 32))[rng.integers(150, size=6000)]
    vectors = (vectors + rng.normal(0, 0.15, vectors.shape)) * rng.uniform(
        0.9, 1.1, (6000, 1)
    )
    df = table(spark, enumerate(vectors.tolist()))
    neighbours = nearest.find_nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), 10, block_rows=32
    )
    assert compute_recall(neighbours, vectors, range(0, 6000, 10), 10) >= 0.9
    assert windows[0] <= 6


def test_block_assignments_are_stored_without_embeddings(spark):
    vectors_df = nearest._prepare_vectors(
        table(spark, [(n, [1.0, n / 2]) for n in range(4)]), is_query=False
    )
    blocked_df = nearest._assign_blocks(
        vectors_df, Curves.draw(2, 2, seed=0), block_rows=3
    )
    assert "embedding" not in spark.read.parquet(*blocked_df.inputFiles()).columns
    assert_same_rows(blocked_df.groupBy("block").count(), [(0, 6), (1, 2)])


def test_query_is_not_replicated_to_every_block_in_window(spark, monkeypatch):
    blocked_df = spark.createDataFrame(
        [(0, True, 0, 100, [1.0])], BLOCKED_VECTOR_SCHEMA
    )
    row_counts = []
    original_map_in_arrow = type(blocked_df).mapInArrow

    def map_in_arrow_spy(df, *args):
        row_counts.append(df.count())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(blocked_df), "mapInArrow", map_in_arrow_spy)
    assert nearest._search_windows(blocked_df, 40, 1).isEmpty()
    assert row_counts[0] <= 81 / nearest._BLOCKS_PER_SPAN + 2


@pytest.mark.parametrize("window", [0, 3, 11])
def test_searches_exactly_the_blocks_in_window(spark, configure, window):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(window)
    # Small integers keep the scores exact and produce many ties.
    vectors = rng.integers(-2, 3, (90, 4)).astype(float)
    blocks = rng.integers(40, size=(2, 2, 90))
    rows = [
        (n, bool(is_query), curve, int(block), vectors[n].tolist())
        for (is_query, curve, n), block in np.ndenumerate(blocks)
    ]
    expected = []
    for query_id, scores in enumerate(vectors @ vectors.T):
        in_window = (abs(blocks[0] - blocks[1, :, query_id, None]) <= window).any(
            axis=0
        )
        top_k = sorted(
            (-scores[n], n) for n in np.flatnonzero(in_window) if n != query_id
        )[:5]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, start=1)
        ]
    blocked_df = spark.createDataFrame(rows, BLOCKED_VECTOR_SCHEMA)
    assert_same_rows(nearest._search_windows(blocked_df, window, 5), expected)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [9.0]), (2, [-1.0, 0.0])]
    duplicates = [(n, [0.1, 0.7]) for n in range(10, 2000)]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    df = table(
        spark, [*valid, *duplicates, *enumerate(invalid, start=3), (None, [5.0, 5.0])]
    )
    neighbours = nearest.find_nearest_neighbours(
        df, df.where("vec_id < 10 AND vec_id != 1"), 3, recall=1
    )
    expected = [(0, 1, 1, 9.0), (0, 2, 10, 1.5), (0, 3, 11, 1.5)]
    assert_same_rows(
        neighbours, [*expected, *((2, 1 + n, 10 + n, -0.1) for n in range(3))]
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    df = table(spark, [(n, [1.0 + n]) for n in range(count)])
    assert nearest.find_nearest_neighbours(df, df, 20).count() == count * (count - 1)
