"""Approximate maximum inner product search using multiple Hilbert curves.

Vectors and queries are sorted together along each curve, and each ordering is split into
equal-sized blocks regardless of local density. A query is scored against a window of blocks around
its own, and the top hits from all curves are merged. The window is calibrated as the narrowest one
that reaches the target recall on a sample of the queries. The curves order vectors by direction
only, so the window grows when norms vary widely or the data is not clustered.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from skyledger.llm.arrays import rank_in_run, run_offsets
from skyledger.llm.frames import deduplicate_by_key
from skyledger.llm.hilbert import Curves
from skyledger.operators.numbering import make_rank_consecutive, with_sparse_rank
from skyledger.scratch import materialise

# An array of ids and a matrix with one vector per row.
_Points = tuple[np.ndarray, np.ndarray]

# Hits sort best first, since ``loss`` is the negated score.
_HITS_SCHEMA = "query_id long, hits array<struct<loss:double,vec_id:long>>"
_MAX_PENDING_HITS = 500_000
_ROW_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 64
_MERGE_GROUPS = 1024
# Number of consecutive blocks on a curve that are searched together as one span.
_BLOCKS_PER_SPAN = 8


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    num_curves: int = 6,
    block_rows: int = 512,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. The score
    is the double-precision inner product, and ties go to the smaller id. Every vector is indexed;
    only the window is calibrated, on at most ``sample_size`` queries, to reach ``recall``.

    Null ids are dropped, as are vectors that are null, all zero or contain a null or non-finite
    value. Duplicate ids keep the maximum vector. Shorter vectors are zero-padded.
    """
    points = _prepare_vectors(vectors, is_query=False).union(
        _prepare_vectors(queries, is_query=True)
    )
    points = materialise(points, "points")
    dimension = points.selectExpr("max(size(embedding))").first()[0] or 1
    padding = array_repeat(lit(0).cast("float"), dimension - size("embedding"))
    points = points.select(
        "vec_id", "is_query", concat("embedding", padding).alias("embedding")
    )

    placed = _assign_blocks(
        points, Curves.draw(num_curves, dimension, seed), block_rows
    )
    shuffled_queries = points.where("is_query").orderBy(xxhash64(lit(seed), "vec_id"))
    ground_truth = _brute_force_search(
        points.where("NOT is_query"), shuffled_queries.limit(sample_size), k
    )
    window = _calibrate_window(placed, ground_truth, recall)
    return _search_windows(placed.join(points, ["vec_id", "is_query"]), window, k)


def _prepare_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = df.select("vec_id", "embedding").where(
        f"{is_finite} AND exists(embedding, x -> x != 0)"
    )
    return deduplicate_by_key(df, "vec_id", "embedding").withColumn(
        "is_query", lit(is_query)
    )


def _assign_blocks(points: DataFrame, curves: Curves, block_rows: int) -> DataFrame:
    """Assign each point a ``block`` on each ``curve``. The result omits the embeddings."""

    @arrow_udf("array<long>")
    def curve_keys(embeddings: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(embeddings)).T
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    # Materialise the keys: a sort reads its input twice, first to sample range partition bounds.
    keyed = points.select("vec_id", "is_query", curve_keys("embedding").alias("keys"))
    keyed = materialise(keyed, "keys")
    keyed = keyed.select("vec_id", "is_query", posexplode("keys").alias("curve", "key"))
    ranked = with_sparse_rank(keyed, "rank", "curve", "key", "vec_id", "is_query")
    ranked = make_rank_consecutive(
        materialise(ranked.drop("key"), "curves"), "rank", first=0
    )
    block = expr(f"(rank - bigint(curve) * {points.count()}) DIV {block_rows}")
    return ranked.withColumn("block", block).drop("rank")


def _calibrate_window(placed: DataFrame, ground_truth: DataFrame, recall: float) -> int:
    """Return the number of blocks to search on each side of a query's block to reach ``recall``."""
    query_blocks = placed.where("is_query").selectExpr(
        "vec_id AS query_id", "curve", "block AS home"
    )
    vector_blocks = placed.where("NOT is_query").select("vec_id", "curve", "block")
    gaps = ground_truth.join(query_blocks, "query_id").join(
        vector_blocks, ["vec_id", "curve"]
    )
    gaps = gaps.groupBy("query_id", "vec_id").agg(expr("min(abs(block - home)) AS gap"))
    (window,) = gaps.selectExpr(
        f"percentile_disc({recall}) WITHIN GROUP (ORDER BY gap)"
    ).first()
    return int(window or 0)


def _brute_force_search(
    vectors: DataFrame, query_sample: DataFrame, k: int
) -> DataFrame:
    query_batches = query_sample.toArrow().combine_chunks().to_batches()
    query_batches = [_to_points(batch) for batch in query_batches if batch.num_rows]

    def iter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[_Points, _Points]]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                for queries in query_batches:
                    yield queries, _to_points(batch.slice(start, _ROW_BATCH_SIZE))

    hits = vectors.mapInArrow(
        lambda batches: _compute_top_k_hits(iter_candidates(batches), k), _HITS_SCHEMA
    )
    # Every task emits hits for every query, so merge them in two stages.
    return _rank_hits(_merge(hits, k, pmod(xxhash64("hits"), _MERGE_GROUPS)), k)


def _search_windows(placed: DataFrame, window: int, k: int) -> DataFrame:
    """Partition by curve and span and search, replicating each query to all spans its window overlaps."""
    radius = f"if(is_query, {window}, 0)"
    first = f"greatest(block - {radius}, 0)"
    last = f"(block + {radius})"
    spans = f"explode(sequence({first} DIV {_BLOCKS_PER_SPAN}, {last} DIV {_BLOCKS_PER_SPAN})) AS span"
    partitioned = placed.selectExpr("*", spans).repartition("curve", "span")
    partitioned = partitioned.sortWithinPartitions("span", "curve", "is_query", "block")
    return _rank_hits(
        partitioned.mapInArrow(partial(_search_blocks, window, k), _HITS_SCHEMA), k
    )


def _search_blocks(
    window: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a sorted partition, buffering one span's vectors at a time and streaming its queries."""

    def iter_runs() -> Iterator[tuple]:
        for batch in batches:
            group_keys = np.column_stack(
                [batch[name] for name in ("curve", "span", "is_query")]
            )
            starts = np.flatnonzero(np.diff(group_keys, axis=0, prepend=-1).any(axis=1))
            for start, stop in pairwise([*starts, len(batch)]):
                yield *group_keys[start], batch[start:stop]

    def iter_candidates() -> Iterator[tuple[_Points, _Points]]:
        for _, span_runs in groupby(iter_runs(), itemgetter(0, 1)):
            span_vectors = None
            for is_query, runs in groupby(span_runs, itemgetter(2)):
                run_batches = map(itemgetter(3), runs)
                if not is_query:
                    (span_vectors,) = (
                        pa.Table.from_batches(run_batches).combine_chunks().to_batches()
                    )
                elif span_vectors is not None:
                    yield from _iter_span_candidates(run_batches, span_vectors, window)

    return _compute_top_k_hits(iter_candidates(), k)


def _iter_span_candidates(
    query_batches: Iterable[pa.RecordBatch], span_vectors: pa.RecordBatch, window: int
) -> Iterator[tuple[_Points, _Points]]:
    """Yield query batches with the vectors in their window. Both inputs must be sorted by block."""
    vector_blocks, (vec_ids, vector_matrix) = span_vectors[
        "block"
    ].to_numpy(), _to_points(span_vectors)
    for queries in query_batches:
        query_blocks = queries["block"].to_numpy()
        lows, highs = vector_blocks.searchsorted(
            [query_blocks - window, query_blocks + window + 1]
        )
        # Both bounds are non-decreasing, so queries with the same sum have the same candidates.
        for run_start, run_end in pairwise(run_offsets(lows + highs)):
            window_slice = slice(lows[run_start], highs[run_start])
            if window_slice.start == window_slice.stop:
                continue
            for start in range(run_start, run_end, _QUERY_BATCH_SIZE):
                query_chunk = queries[start : min(start + _QUERY_BATCH_SIZE, run_end)]
                yield _to_points(query_chunk), (
                    vec_ids[window_slice],
                    vector_matrix[window_slice],
                )


def _compute_top_k_hits(
    candidates: Iterable[tuple[_Points, _Points]], k: int
) -> Iterator[pa.RecordBatch]:
    """Score queries against candidate vectors and pre-aggregate each query's hits before the shuffle."""
    pending, num_pending = [], 0
    for queries, vectors in candidates:
        pending.append(_score_candidates(queries, vectors, k))
        num_pending += len(pending[-1][0])
        if num_pending > _MAX_PENDING_HITS:
            yield _select_top_k(pending, k)
            pending, num_pending = [], 0
    if num_pending:
        yield _select_top_k(pending, k)


def _score_candidates(
    queries: _Points, vectors: _Points, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, vector ids and scores for pairs that may be in a query's local top ``k``.

    A matrix product shortlists the candidates. Its rounding depends on a vector's position in the
    matrix, so scores are recomputed with a fixed summation order to make equal vectors tie exactly.
    """
    (query_ids, query_matrix), (vec_ids, vector_matrix) = queries, vectors
    approx_scores = query_matrix @ vector_matrix.T
    # Keep k + 1 candidates, since the query itself may be among them.
    cutoff_index = max(len(vector_matrix) - k - 1, 0)
    tolerance = (
        1e-12
        * np.abs(query_matrix).sum(axis=1)
        * max(vector_matrix.max(), -vector_matrix.min())
    )
    min_scores = (
        np.partition(approx_scores, cutoff_index, axis=1)[:, cutoff_index] - tolerance
    )
    rows, columns = np.divmod(
        np.flatnonzero(approx_scores >= min_scores[:, None]), len(vector_matrix)
    )
    is_not_self = query_ids[rows] != vec_ids[columns]
    rows = rows[is_not_self]
    columns = columns[is_not_self]
    scores = np.zeros(len(rows))
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        chunk = slice(start, start + _ROW_BATCH_SIZE)
        scores[chunk] += (
            query_matrix[rows[chunk]] * vector_matrix[columns[chunk]]
        ).cumsum(axis=1)[:, -1]
    return query_ids[rows], vec_ids[columns], scores


def _select_top_k(scored: list[tuple[np.ndarray, ...]], k: int) -> pa.RecordBatch:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*scored, strict=True))
    order = np.lexsort([vec_ids, -scores, query_ids])
    order = order[
        (rank_in_run(query_ids[order]) == 0) | (rank_in_run(vec_ids[order]) == 0)
    ]
    order = order[rank_in_run(query_ids[order]) < k]
    offsets = run_offsets(query_ids[order])
    hits = pa.StructArray.from_arrays(
        [-scores[order], vec_ids[order]], ["loss", "vec_id"]
    )
    hits = pa.ListArray.from_arrays(offsets, hits)
    return pa.record_batch({"query_id": query_ids[order[offsets[:-1]]], "hits": hits})


def _merge(hits: DataFrame, k: int, *extra_keys: Column) -> DataFrame:
    sorted_hits = sort_array(flatten(collect_list("hits"))).alias("hits")
    top_k = f"slice(filter(hits, (hit, at) -> NOT hit <=> get(hits, at - 1)), 1, {k}) AS hits"
    return (
        hits.groupBy("query_id", *extra_keys)
        .agg(sorted_hits)
        .selectExpr("query_id", top_k)
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    ranked = _merge(hits, k).select("query_id", posexplode("hits").alias("at", "hit"))
    return ranked.selectExpr(
        "query_id", "at + 1 AS rank", "hit.vec_id", "0 - hit.loss AS score"
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)


def _to_points(batch: pa.RecordBatch | pa.StructArray) -> _Points:
    if isinstance(batch, pa.StructArray):
        batch = pa.RecordBatch.from_struct_array(batch)
    return batch["vec_id"].to_numpy(), _to_matrix(batch["embedding"])
