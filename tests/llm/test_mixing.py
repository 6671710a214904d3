"""Tests for data mixing: target allocation, min-cost flow and document sampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import split

from skyledger.llm.flow import allocate_capped_shares, solve_min_cost_flow
from skyledger.llm.frames import word_count
from skyledger.llm.mixing import apply_mix_plan, plan_mix
from tests.comparing import assert_same_rows


def plan(documents, weights, **settings):
    return plan_mix(
        documents, split("source", ","), word_count("text"), weights, **settings
    )


def test_excess_over_cap_is_redistributed():
    weights = {"a": 5, "b": 2, "c": 1, "d": 0}
    caps = {"a": 20, "b": 30, "c": 500, "d": 9}
    assert allocate_capped_shares(Fraction(50), weights, caps) == {
        "a": 20,
        "b": 20,
        "c": 10,
        "d": 0,
    }
    assert allocate_capped_shares(Fraction(80), weights, caps) == {
        "a": 20,
        "b": 30,
        "c": 30,
        "d": 0,
    }
    assert allocate_capped_shares(Fraction(999), weights, caps) == {
        "a": 20,
        "b": 30,
        "c": 500,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.choice([0, 1, 2, 4]) for pattern in patterns}
    quotas = {source: rng.randrange(5) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        if not inflow <= Counter(quotas) or any(
            outflow[p] > 2 * sizes[p] for p in patterns
        ):
            return -1, 0
        return inflow.total(), -sum(
            Fraction(n, sizes[p]) for p in patterns for n in range(outflow[p])
        )

    flow = solve_min_cost_flow(sizes, quotas, max_passes=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == best_score


def test_multi_source_documents_are_assigned_to_minimise_repeats(documents_of):
    rng = random.Random(0)
    sources = ["web"] * 600 + ["web,news"] * 200 + ["news"] * 100
    documents = documents_of(
        ["w " * rng.randint(5, 15) for _ in sources], source=sources
    )
    mix_plan = plan(documents, {"web": 1, "news": 1})
    shares = mix_plan.selectExpr(
        "document.source AS pattern", "size", "inline(shares)"
    ).collect()
    word_counts = Counter()
    for row in shares:
        word_counts[row.pattern, row.source] += row.size * row.copies

    target = shares[0].target
    assert word_counts["web,news", "web"] == 0
    assert abs(word_counts["web", "web"] - target) <= 15
    assert (
        abs(word_counts["web,news", "news"] + word_counts["news", "news"] - target)
        <= 30
    )
    assert {
        (row.pattern, row.copies) for row in shares if row.source == row.pattern
    } == {*(("web", 0), ("web", 1), ("news", 1), ("news", 2))}
    repartitioned_plan = plan(documents.repartition(5), {"web": 1, "news": 1})
    assert_same_rows(apply_mix_plan(repartitioned_plan), apply_mix_plan(mix_plan))


def test_edge_case_rows_have_expected_copy_counts(documents_of):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 99_999, "x,x"),
        (2, None, "x"),
    ]
    rows += [(3, "no source", None), (4, "no weight", "y"), (5, "", "empty")]
    doc_ids, texts, sources = zip(*rows, strict=True)
    documents = documents_of(texts, doc_id=doc_ids, source=sources)
    mixed_df = apply_mix_plan(
        plan(documents, {"x": 1, "empty": 1}, budget=9, max_copies=3)
    )
    assert mixed_df.dtypes == documents.dtypes
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), rows[:3] * 3)
    with pytest.raises(ValueError, match="max_patterns"):
        plan(documents, {}, max_patterns=2)


def test_empty_input_produces_empty_plan(documents_of):
    assert plan(documents_of([], source=[]), {}).isEmpty()
