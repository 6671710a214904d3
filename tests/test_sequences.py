"""Test the block-partitioned sequence operators against plain Python at several block sizes."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from skyledger.operators.numbering import make_rank_consecutive, with_sparse_rank
from skyledger.operators.sequences import (
    merge_runs,
    with_previous,
    with_running_extreme,
)
from skyledger.scratch import persisted
from tests.comparing import assert_same_rows

BLOCK_SIZES = [1, 7, 10_000]


@pytest.fixture(scope="module")
def rows():
    """Build rows skewed to key 0, which has one very long run. Positions have gaps and can be negative."""
    rng, rows = random.Random(3), []
    for key, count in enumerate([600, 40, 1]):
        value = 0
        for position in sorted(rng.sample(range(-300, 900), count)):
            if rng.random() < 0.3 and not 100 < position < 400:
                value = rng.randrange(3)
            rows.append((key, position, value))
    return rows


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "key int, position long, value int")


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_previous_row_is_found_across_blocks(frame, rows, block_size):
    value_changed = expr("value != previous.value")
    result = with_previous(
        frame, ["key"], "position", block_size, ["value"], value_changed
    )
    pairs = zip(rows, rows[1:], strict=False)
    expected = [
        (*row, prev[1])
        for prev, row in pairs
        if prev[0] == row[0] and prev[2] != row[2]
    ]
    assert_same_rows(result.select(*frame.columns, "previous.position"), expected)


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_running_extreme_propagates_across_blocks(frame, rows, block_size):
    sparse = frame.withColumn(
        "value", expr("if(position % 11 = 0, position * value, NULL)")
    )
    block = floor(col("position") / block_size)

    def get_running_max(key, position):
        values = (
            p * v for k, p, v in rows if k == key and p <= position and p % 11 == 0
        )
        return max(values, default=None)

    assert_same_rows(
        with_running_extreme(sparse, ["key"], "position", block, "value"),
        [(key, position, get_running_max(key, position)) for key, position, _ in rows],
    )


@pytest.mark.parametrize("sizes", [[], [1], [7], [5, 40]])
def test_runs_are_merged_across_blocks(frame, rows, sizes):
    runs = merge_runs(
        frame.withColumn("length", lit(1)),
        keys=["key"],
        start="position",
        blocks=[floor(col("position") / size) for size in sizes],
        continues=expr("value = previous.value"),
        measures={"value": F.min, "length": F.sum},
        keep=expr("length >= 3"),
    )
    groups = [list(run) for _, run in groupby(rows, key=lambda row: (row[0], row[2]))]
    assert_same_rows(runs, [(*run[0], len(run)) for run in groups if len(run) >= 3])


def test_rows_are_numbered_consecutively_across_range_partitions(frame, rows):
    with persisted(with_sparse_rank(frame, "number", "key", "position")) as ranked:
        assert ranked.agg(F.max("number")).first()[0] > len(rows)
        expected = [(*row, number) for number, row in enumerate(rows, start=-5)]
        assert_same_rows(make_rank_consecutive(ranked, "number", -5), expected)
