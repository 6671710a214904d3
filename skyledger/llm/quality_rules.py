"""Heuristic text quality rules, applied as a cascade that short-circuits on the first rejection.

All rules use built-in SQL functions. Null text is treated as empty.
"""

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    get,
    greatest,
    inline,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skyledger.llm.frames import WORD_PATTERN

# Columns by name: the input "text" and the measures computed so far.
_MeasureColumns = Mapping[str, Column]

_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. The parameter names of ``rejects`` are :data:`MEASURES` keys."""

    name: str
    rejects: Callable[..., Column]


BASE_RULES = (
    QualityRule("too_short", lambda n_words: n_words < 10),
    QualityRule(
        "repeated_phrases",
        lambda n_repeat_words, n_words: 100 * n_repeat_words > 20 * n_words,
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "repeated_lines", lambda n_dup_lines, lines: 2 * n_dup_lines > size(lines)
    ),
    QualityRule("symbols", lambda n_symbols, n_words: 100 * n_symbols > 25 * n_words),
    QualityRule(
        "shouting", lambda n_capitals, word_chars: 100 * n_capitals > 40 * word_chars
    ),
    QualityRule("long_words", lambda word_chars, n_words: word_chars > 20 * n_words),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once up front even if it is read in a loop."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def _count_duplicates(values: Column) -> Column:
    return _let(values, lambda bound: size(bound) - size(array_distinct(bound)))


def _word_ngrams(words: Column) -> Column:
    # Look words up by index, because slicing copies the whole array each time.
    def build_ngram(first_word: Column, index: Column) -> Column:
        return concat_ws(
            " ", first_word, *(get(words, index + n) for n in range(1, _WINDOW_WORDS))
        )

    num_ngrams = greatest(size(words) - _WINDOW_WORDS + 1, lit(0))
    return transform(F.slice(words, 1, num_ngrams), build_ngram)


def _repeated_ngram_positions(ngrams: Column) -> Column:
    """Return the positions of n-grams that occur more than once, in ascending order."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                [get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    indexed_ngrams = transform(
        ngrams, lambda ngram, index: struct(ngram.alias("window"), index.alias("at"))
    )
    return _let(sort_array(indexed_ngrams), find_duplicate_positions)


def _count_covered_words(places: Column) -> Column:
    """Count the words covered by any n-gram starting at the ascending positions in ``places``."""
    increments = transform(
        places,
        lambda position, index: least(
            position - get(places, index - 1), lit(_WINDOW_WORDS)
        ),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    def count_from_ngrams(ngrams: Column) -> Column:
        covered_count = _let(_repeated_ngram_positions(ngrams), _count_covered_words)
        return when(_count_duplicates(ngrams) == 0, 0).otherwise(covered_count)

    return _let(_word_ngrams(words), count_from_ngrams).cast("long")


# Each measure's parameter names declare its dependencies: the text or earlier measures.
MEASURES: Mapping[str, Callable[..., Column]] = {
    "words": lambda text: array_remove(
        split(regexp_replace(text, r"[\t-\r]", " "), " "), ""
    ),
    "lines": lambda text: F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    ),
    "n_words": lambda words: size(words).cast("long"),
    "word_chars": lambda words: length(concat_ws("", words)).cast("long"),
    "n_symbols": lambda text: regexp_count(text, lit("[#*$%&|<>]")).cast("long"),
    "n_capitals": lambda text: regexp_count(text, lit(r"\p{Lu}")).cast("long"),
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": lambda lines: _count_duplicates(lines).cast("long"),
    # Words covered by repeated 5-grams, including the first occurrence.
    "n_repeat_words": _count_repeated_words,
}
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def filter_by_rules(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Filter ``documents`` to rows whose ``text`` passes every rule, without shuffling them."""
    return documents.where(
        passes_rules(order_rules(documents, rules), _initial_measures())
    )


def evaluate_documents(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    output_measures: Sequence[str] = BASE_MEASURES,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``output_measures`` and a boolean ``kept`` flag."""
    ordered_rules = order_rules(documents, rules, free=output_measures)

    def build_result(measures: _MeasureColumns) -> Column:
        is_kept = passes_rules(ordered_rules, measures).alias("kept")
        return array(
            struct(*(measures[name].alias(name) for name in output_measures), is_kept)
        )

    return documents.select(
        "doc_id",
        inline(_bind_measures(output_measures, _initial_measures(), build_result)),
    )


def passes_rules(rules: Sequence[QualityRule], measures: _MeasureColumns) -> Column:
    """Return whether all rules pass. Each measure is evaluated lazily and at most once."""
    if not rules:
        return lit(True)

    def apply_first_rule(bound_measures: _MeasureColumns) -> Column:
        return when(
            _call_with_measures(rules[0].rejects, bound_measures), False
        ).otherwise(passes_rules(rules[1:], bound_measures))

    return _bind_measures(
        _parameter_names(rules[0].rejects), measures, apply_first_rule
    )


def order_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    free: Sequence[str] = (),
    sample_rows: int = 1000,
    seed: int = 0,
) -> list[QualityRule]:
    """Profile the rules on about ``sample_rows`` texts and return them in evaluation order.

    A rule's cost is the time its measures take on the sample, excluding those in ``free``, which
    are computed regardless. The order affects only performance, never which texts are kept.
    """
    sample_fraction = min(1.0, sample_rows / max(documents.count(), 1))
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def profile_measures(
        names: list[str], timestamps: list[Column], measures: _MeasureColumns
    ) -> Column:
        """Evaluate the measures sequentially, recording the elapsed time of each."""

        def profile_next(now: Column) -> Column:
            if names:
                return _bind_measures(
                    names[:1],
                    measures,
                    partial(profile_measures, names[1:], [*timestamps, now]),
                )
            rejections = array(
                *(_call_with_measures(rule.rejects, measures) for rule in rules)
            ).alias("verdicts")
            intervals = zip(MEASURES, timestamps, [*timestamps[1:], now], strict=True)
            return struct(
                rejections,
                *((end - start).alias(name) for name, start, end in intervals),
            )

        return _let(nano_time, profile_next)

    sample = documents.select("text").sample(sample_fraction, seed)
    profiles = sample.select(
        profile_measures(list(MEASURES), [], _initial_measures()).alias("trial")
    )
    total_durations = (F.sum(f"trial.{name}").alias(name) for name in MEASURES)
    outcomes = (
        profiles.groupBy("trial.verdicts")
        .agg(F.count("*").alias("texts"), *total_durations)
        .collect()
    )
    extra_measures = MEASURES.keys() - _resolve_dependencies(free)
    order = rank_by_rejection_per_cost(
        {tuple(row.verdicts): row.texts for row in outcomes},
        [_resolve_dependencies(_parameter_names(rule.rejects)) for rule in rules],
        {name: sum(row[name] for row in outcomes) for name in extra_measures},
    )
    return [rules[index] for index in order]


def rank_by_rejection_per_cost(
    outcomes: Mapping[tuple[bool, ...], int],
    needs: Sequence[set[str]],
    costs: Mapping[str, float],
) -> list[int]:
    """Rank rules given the text count per rejection pattern and each rule's required measures.

    Each step greedily picks the rule that rejects the most remaining texts per unit cost, counting
    only the cost of measures not yet computed.
    """

    def score_rule(rule_index: int) -> tuple[float, float]:
        cost = 1 + sum(costs.get(name, 0) for name in needs[rule_index])
        return (
            sum(
                count
                for rejections, count in outcomes.items()
                if rejections[rule_index]
            )
            / cost,
            -cost,
        )

    order, remaining = [], list(range(len(needs)))
    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        order.append(best)
        outcomes = {
            rejections: count
            for rejections, count in outcomes.items()
            if not rejections[best]
        }
        costs = {name: cost for name, cost in costs.items() if name not in needs[best]}
    return order


def _initial_measures() -> _MeasureColumns:
    return {"text": coalesce("text", lit(""))}


def _parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _call_with_measures(
    function: Callable[..., Column], measures: _MeasureColumns
) -> Column:
    return function(*(measures[name] for name in _parameter_names(function)))


def _resolve_dependencies(names: Iterable[str]) -> set[str]:
    """Return the named measures and their transitive dependencies."""
    measures = MEASURES.keys() & names
    return measures.union(
        *(_resolve_dependencies(_parameter_names(MEASURES[name])) for name in measures)
    )


def _bind_measures(
    names: Iterable[str],
    measures: _MeasureColumns,
    body: Callable[[_MeasureColumns], Column],
) -> Column:
    """Bind any of ``names`` missing from ``measures``, then call ``body`` with the result."""
    if measures.keys() >= {*names}:
        return body(measures)
    missing = _resolve_dependencies(names) - measures.keys()
    name = next(name for name in MEASURES if name in missing)
    value = _call_with_measures(MEASURES[name], measures)
    return _let(
        value, lambda bound: _bind_measures(names, {**measures, name: bound}, body)
    )
