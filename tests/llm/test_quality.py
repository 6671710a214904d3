"""Tests for the quality rules against a Python reference, and the classifier on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from skyledger.llm import quality_rules
from skyledger.llm.quality_model import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    compute_text_statistics,
)
from skyledger.llm.quality_rules import QualityRule
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, generate_prose

# Maps each rule name to a transformation that makes clean text fail that rule.
TEXT_CORRUPTIONS = {
    "too_short": lambda text: text[:20],
    "repeated_phrases": lambda text: text[:300] * 3,
    "repeated_lines": lambda text: "\n".join(
        f"menu\nhome\nitem{n}" for n in range(len(text) // 20)
    ),
    "symbols": lambda text: text.replace(" ", " | "),
    "shouting": str.upper,
    "long_words": lambda text: " ".join(word * 9 for word in text.split()),
}


def text_passes_rules(rules):
    return quality_rules.passes_rules(rules, {"text": col("text")})


def base_measures(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(documents_of):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "é#", "🌬<", "\xa0", "\t"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        generate_prose(60_000, 1) + generate_prose(500, 1),
        "y " * 50_000,
    ]
    evaluated_df = quality_rules.evaluate_documents(documents_of(texts))
    expected = [(n, *base_measures(text)) for n, text in enumerate(texts)]
    assert_same_rows(evaluated_df.select(evaluated_df.columns[:6]), expected)


def test_rules_reject_corrupted_texts_and_keep_clean_rows(documents_of):
    clean_text = generate_prose(200, 0)
    corrupted_df = documents_of(
        [corrupt(clean_text) for corrupt in TEXT_CORRUPTIONS.values()],
        rule=list(TEXT_CORRUPTIONS),
    )
    pass_flags = [
        text_passes_rules([rule]).alias(rule.name) for rule in quality_rules.RULES
    ]
    assert not any(
        row[row.rule] for row in corrupted_df.select("rule", *pass_flags).collect()
    )

    clean_df = documents_of([clean_text] * 3, doc_id=[7, 7, None], rule=[None] * 3)
    empty_text_df = documents_of([None, ""], rule=[None] * 2)
    filtered_df = quality_rules.filter_by_rules(
        corrupted_df.union(clean_df).union(empty_text_df)
    )
    assert_same_rows(filtered_df, clean_df)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    outcomes = {
        (True, True, False, False): 50,
        (False, False, True, False): 10,
        (False,) * 4: 40,
    }
    costs = {"a": 20, "b": 10, "c": 100, "d": 5}
    rank = quality_rules.rank_by_rejection_per_cost
    assert rank(outcomes, [{"a"}, {"b"}, {"c"}, {"d"}], costs) == [1, 2, 3, 0]
    assert rank(outcomes, [{"b", "c"}, {"b"}, {"c"}, {"d"}], costs) == [1, 2, 0, 3]


def test_equally_selective_rules_are_ordered_by_cost(documents_of):
    expensive = QualityRule(
        "dear", lambda n_repeat_words, n_dup_lines: n_repeat_words + n_dup_lines >= 0
    )
    cheap = QualityRule("cheap", lambda n_symbols: n_symbols >= 0)
    documents = documents_of([generate_prose(3000, n) for n in range(60)])
    assert quality_rules.order_rules(documents, [expensive, cheap]) == [
        cheap,
        expensive,
    ]


def test_rules_short_circuit_on_first_rejection(documents_of):
    rules = [
        QualityRule("empty", lambda n_words: n_words == 0),
        QualityRule("sparse", lambda n_words: 1 / n_words > 1),
    ]
    passes = text_passes_rules(rules)
    assert_same_rows(
        documents_of(["", "a b"]).select("doc_id", passes), [(0, False), (1, True)]
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000)))(
        points
    )[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_curve_pools_violators():
    knots, values = fit_isotonic_curve(
        [(4, 1.0, 1), (1, 0.0, 1), (2, 0.8, 1), (3, 0.4, 3)]
    )
    assert (knots.tolist(), values.tolist()) == ([1, 2.75, 4], [0, 0.5, 1])


def test_classifier_generalises_to_held_out_texts(documents_of):
    corruptions = list(TEXT_CORRUPTIONS.values())
    texts = [generate_prose(60 + n, n) for n in range(600)]
    texts = [
        text if n % 2 else corruptions[n // 2 % len(corruptions)](text)
        for n, text in enumerate(texts)
    ]
    edge_case_df = documents_of(
        [*EDGE_CASE_TEXTS, generate_prose(200_000, 0)],
        doc_id=[None] * (len(EDGE_CASE_TEXTS) + 1),
    )
    statistics = compute_text_statistics(documents_of(texts).union(edge_case_df))
    model = fit_quality_model(
        statistics.withColumn("label", expr("if(doc_id % 5 > 0, doc_id % 2, NULL)"))
    )
    scores = statistics.select("doc_id", model.score("statistics")).collect()

    held_out_correct = [
        (score >= 0.7) == n % 2 for n, score in scores if n is not None and n % 5 == 0
    ]
    assert np.mean(held_out_correct) >= 0.97
    edge_case_scores = [score for n, score in scores if n is None]
    assert edge_case_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


def test_handles_unlabelled_and_empty_input(documents_of):
    statistics = compute_text_statistics(documents_of(["some words", None]))
    model = fit_quality_model(statistics.withColumn("label", lit(None).cast("int")))
    assert_same_rows(
        statistics.select("doc_id", model.score("statistics")), [(0, 0.5), (1, 0.0)]
    )
    assert quality_rules.evaluate_documents(documents_of([])).isEmpty()
