from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyward.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic,
    filter_by_quality,
)
from tallyward.llm.queries import quality_scores
from tallyward.llm.tables import DOCUMENTS, LABELS
from tallyward.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_TEXTS, generate_words, text
from tests.support.tables import assert_rows_equal, to_tuples

QUALITY_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents(spark, sample_dir):
    rows = (
        quality_scores(spark, sample_dir)
        .join(LABELS.read(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in {0: 0.85, 1: 0.97}.items():
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )


def test_scores_do_not_depend_on_partitions_or_broadcasts(
    spark, shuffling_spark, tiny_dir
):
    def compute_scores(session, num_partitions):
        docs_df = DOCUMENTS.read(session, tiny_dir).repartition(num_partitions)
        return docs_df.select(
            "doc_id",
            fit_quality_model(docs_df, LABELS.read(session, tiny_dir)).score("text"),
        )

    assert_rows_equal(
        compute_scores(spark, 1), to_tuples(compute_scores(shuffling_spark, 5))
    )


def test_model_learns_nonlinear_decision_boundary(frame):
    lengths = [8, 120, 1500] * 40
    docs_df = frame(
        DOCS_DDL,
        *(
            (n, text(generate_words(n, num_words)))
            for n, num_words in enumerate(lengths)
        ),
    )
    labels_df = frame(
        QUALITY_SCHEMA,
        *((n, int(num_words == 120)) for n, num_words in enumerate(lengths[:90])),
    )
    assert_rows_equal(
        filter_by_quality(docs_df, fit_quality_model(docs_df, labels_df)).select(
            "doc_id"
        ),
        zip(range(1, 120, 3)),
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 20_000, 2.0, seed=0)(
        points
    )[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.03


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=8))
def test_isotonic_fit_matches_max_min_formula(points):
    values, weights = np.array(points).T

    def weighted_mean(first, last):
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    indices = range(len(points))
    expected = [
        max(min(weighted_mean(i, j) for j in indices[n:]) for i in indices[: n + 1])
        for n in indices
    ]
    assert fit_isotonic(values, weights) == pytest.approx(expected)


def test_text_statistics_are_independent_of_other_rows_in_batch():
    batch_stats = text_statistics(pa.array(["go", "Go go GO now!", ""]))
    assert np.array_equal(
        batch_stats[1], text_statistics(pa.array(["Go go GO now!"]))[0]
    )
    ratios = dict(zip(STATISTIC_NAMES, np.square(batch_stats[1]), strict=True))
    expected = {
        "stutters": 2 / 4,
        "repeated_pairs": 1 / 3,
        "capitals": 3 / 14,
        "symbols": 1 / 14,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 1.0),
        ([(3, 1), (4, None), (None, 0), (5, 7), (0, 0), (99, 0)], 1.0),
        ([(3, 0), (3, 1)], 0.0),
    ],
)
def test_handles_edge_case_rows_and_labels(frame, labels, score):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    docs_df = frame(DOCS_DDL, *docs).selectExpr(
        "*", "0 AS quality", "0 AS label", "0 AS statistics"
    )
    model = fit_quality_model(docs_df, frame(QUALITY_SCHEMA, *labels))
    expected = [
        (doc_id, score if body and body.strip() else 0.0) for doc_id, body in docs
    ]
    assert_rows_equal(docs_df.select("doc_id", model.score("text")), expected)


def test_empty_input_returns_empty_result(frame):
    assert filter_by_quality(
        frame(DOCS_DDL), fit_quality_model(frame(DOCS_DDL), frame(QUALITY_SCHEMA))
    ).isEmpty()
