"""Tests for generic operators, using inputs small enough to verify manually or by brute force."""

from __future__ import annotations

import random
from datetime import date, datetime
from itertools import combinations, pairwise, product

import pytest

from tallyward.operators import calendars
from tallyward.operators.components import connected_components
from tallyward.operators.effects import AdditiveModel
from tallyward.operators.similarity import find_pairs_within_one_edit
from tallyward.session import create_small_df
from tests.support.tables import assert_rows_equal

NAN, INFINITY = float("nan"), float("inf")


def test_filter_by_day_falls_back_to_first_date_column(frame):
    day = date(2025, 11, 20)
    df = frame(
        "n int, Update string, at timestamp_ntz",
        (1, "2025-11-20", None),
        (2, "", datetime(2025, 11, 20, 9)),
    )
    assert_rows_equal(calendars.filter_by_day(df, day, "at").select("n"), [(2,)])
    assert_rows_equal(calendars.filter_by_day(df, day, "absent").select("n"), [(1,)])
    with pytest.raises(ValueError, match="date column"):
        calendars.filter_by_day(df.drop("Update"), day)


def test_connected_components_resolves_long_chains_across_partitions(shuffling_spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-5_000, 5_000), 900)
    chain = nodes[:600]
    ring = nodes[600:700]
    star = nodes[700:]
    pairs = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((max(star), node) for node in star),
    ]
    edges = [(a, b, rng.randrange(100)) for a, b in pairs]
    result_df = connected_components(
        create_small_df(shuffling_spark, edges, "node bigint, root bigint, at int"),
        "at",
    )
    assert_rows_equal(
        result_df,
        [
            (n, min(group))
            for group in (chain, ring, star)
            for n in group
            if n != min(group)
        ],
    )


def test_pairs_within_one_edit_match_brute_force(shuffling_spark):
    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        if a[0] == b[0]:
            return edit_distance(a[1:], b[1:])
        return 1 + min(
            edit_distance(a[1:], b),
            edit_distance(a, b[1:]),
            edit_distance(a[1:], b[1:]),
        )

    texts = [
        "".join(letters)
        for size in range(4)
        for letters in product("a\xe9\U0001f600", repeat=size)
    ]
    rows = [(key, key % 2, text, key % 7) for key, text in enumerate(texts * 3)]
    expected = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and a[3] != b[3] and edit_distance(a[2], b[2]) <= 1
    ]
    df = create_small_df(
        shuffling_spark, rows, "key int, part int, word string, person int"
    )
    assert_rows_equal(
        find_pairs_within_one_edit(df, "key", "part", "word", "person"), expected
    )


def test_additive_model_recovers_effects_and_ignores_unseen_levels(spark, frame):
    train_df = spark.range(6_000).selectExpr(
        "id % 2 AS a", "id % 3 AS b", "10 * (id % 2) + id % 3 AS y"
    )
    model = AdditiveModel.fit(train_df, "y", ["a", "b"])
    predictions_df = model.predict(
        frame("a bigint, b bigint", (1, 2), (5, None)), "y"
    ).orderBy("a")
    assert [row.y for row in predictions_df.collect()] == pytest.approx(
        [12, 6], abs=0.01
    )
    assert model.spread < 0.01
