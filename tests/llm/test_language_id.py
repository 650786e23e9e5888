from __future__ import annotations

import zlib
from string import ascii_lowercase

import numpy as np
import pytest

from tallyward.llm.language_id import fit_language_filters
from tallyward.llm.queries import document_languages
from tallyward.llm.tables import DOCUMENTS
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, text
from tests.support.tables import to_tuples

EXAMPLES_DDL = "text string, lang string"
# Twelve synthetic languages, so that the filters need more than one byte per slot.
SYLLABLES = {c: " ".join(c + vowel for vowel in "aeiouy") for c in "bcdfghjklmnp"}


def predict_languages(filters, frame, texts):
    texts_df = frame("text string", *([body] for body in texts))
    return to_tuples(
        texts_df.select(filters.predict("text").alias("guess")).select("guess.*")
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_distinguishes_many_languages_using_full_text(frame):
    examples = [
        (text(generate_words(0, 500, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    filters = fit_language_filters(frame(EXAMPLES_DDL, *examples))
    texts = [
        text(
            generate_words(1, 3000, SYLLABLES["b"]), generate_words(2, 5000, syllables)
        ).upper()
        for syllables in SYLLABLES.values()
    ]
    assert [lang for lang, _ in predict_languages(filters, frame, texts)] == list(
        SYLLABLES
    )


def test_prediction_corrects_for_filter_false_positive_rate(frame):
    known_words = generate_words(1, 100, "α β γ δ ε ζ η θ")
    unknown_words = generate_words(2, 900, "κ λ μ ν ξ ο π ρ")
    train_df = frame(
        EXAMPLES_DDL,
        (text(generate_words(0, 4000, " ".join(ascii_lowercase))), "big"),
        (text(known_words), "small"),
    )
    filters = fit_language_filters(train_df, slot_bits=15)
    assert filters.false_rates[filters.languages.index("big")] > 0.25
    assert predict_languages(filters, frame, [text(known_words, unknown_words)]) == [
        ("small", pytest.approx(0.1, abs=0.02))
    ]


def test_rare_ngrams_do_not_saturate_filter(frame):
    train_df = frame(
        EXAMPLES_DDL,
        (
            text(
                generate_words(0, 20_000, " ".join(ascii_lowercase)), ["usual"] * 2000
            ),
            "big",
        ),
    )
    filters = fit_language_filters(train_df, slot_bits=10)
    assert filters.false_rates[0] < 0.4
    assert predict_languages(filters, frame, ["Usual!"]) == [("big", 1.0)]


def test_handles_edge_case_rows(frame):
    examples = [
        ("same words", "rare"),
        *[("same words", "common")] * 2,
        (None, "rare"),
        (None, "common"),
    ]
    train_df = frame(EXAMPLES_DDL, *examples, ("other", None)).selectExpr(
        "*", "1 AS language", "1 AS gram"
    )
    predictions = predict_languages(
        fit_language_filters(train_df),
        frame,
        ["same words", "12 \u0301 !?", *EDGE_CASE_TEXTS],
    )
    assert predictions[0] == ("common", 1.0)
    assert predictions[1:5] == [("und", 0.0)] * 4
    assert set(predictions[5:]) == {("common", 0.0)}


def test_empty_training_set_predicts_undetermined_language(frame):
    filters = fit_language_filters(frame(EXAMPLES_DDL))
    assert predict_languages(filters, frame, ["some words"]) == [("und", 0.0)]
    assert predict_languages(filters, frame, []) == []
