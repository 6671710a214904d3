"""Tests for language identification, using synthetic languages."""

import random

import pytest

from skyledger.llm.language import filter_by_language_score, fit_language_filters
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

ALPHABETS = [
    *(
        "aeioutnsrhl",
        "aeioutnsrhk",
        "aeiouptkmnw",
        "aeäöüchsngt",
        "aeéèçolrmnu",
        "aiuqxzjvbdf",
    ),
    *("абвгдеиклмн", "αβγδεικλμνο", "日本語文字漢字海山川空", "aeiyocszwrp"),
]


@pytest.fixture
def examples(documents_of):
    langs = [*ALPHABETS * 8, ALPHABETS[0]]
    texts = [generate_prose(400, n, alphabet) for n, alphabet in enumerate(langs)]
    # Add one mislabelled row, one with a null label and one with null text.
    return documents_of(
        [*texts, generate_prose(20, 0), "zz", None],
        lang=[*langs, langs[1], None, langs[0]],
    )


def test_identifies_unseen_texts_and_handles_edge_cases(documents_of, examples):
    filters = fit_language_filters(examples)
    langs = ALPHABETS * 5
    texts = [generate_prose(12, 1000 + n, alphabet) for n, alphabet in enumerate(langs)]
    # The long text starts in a language other than its dominant one.
    texts += [
        generate_prose(5000, 0) + generate_prose(400_000, 1, ALPHABETS[2]),
        *EDGE_CASE_TEXTS,
    ]
    predictions = [
        row[0] for row in documents_of(texts).select(filters.identify("text")).collect()
    ]
    assert [prediction.lang for prediction in predictions[: len(langs) + 1]] == [
        *langs,
        ALPHABETS[2],
    ]
    for text, prediction in zip(texts, predictions, strict=True):
        has_letter = any(character.isalpha() for character in text or "")
        assert prediction.lang in ALPHABETS if has_letter else prediction == ("und", 0)
        assert 0 <= prediction.score <= 1

    documents = documents_of(
        [generate_prose(50, 9), generate_prose(50, 9), "שפה אחרת לגמרי", "12345", None]
    )
    assert_same_rows(
        filter_by_language_score(documents, filters), documents.where("doc_id < 2")
    )


def test_score_corrects_for_filter_false_positives(documents_of, examples):
    filters = fit_language_filters(examples, slot_bits=13)
    unknown_lang_text = "".join(
        random.Random(0).choices("אבגדהוזחטיכלמנסעפצקרשת ", k=20_000)
    )
    prediction = (
        documents_of([unknown_lang_text]).select(filters.identify("text")).first()[0]
    )
    assert filters.false_positive_rates().max() > 0.3 and prediction.score < 0.15


def test_language_is_undetermined_without_training_examples(documents_of):
    filters = fit_language_filters(documents_of([], lang=[]))
    assert documents_of(["words"]).select(filters.identify("text")).first()[0] == (
        "und",
        0,
    )
