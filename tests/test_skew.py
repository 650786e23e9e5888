"""Tests that joins and row numbering stay correct and balance partitions when one key holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    input_file_name,
    row_number,
    spark_partition_id,
)

from tallyward.operators.numbering import (
    canonicalize_order,
    get_first_per_key,
    add_row_number,
    add_row_number_by_key,
)
from tallyward.operators.skew import (
    salted_join,
    find_hot_keys,
    lookup_join,
    sample_for_skew,
)
from tests.support.tables import assert_rows_equal, get_physical_plan, to_tuples

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def wide_spark(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def skewed(session, hot_key="7") -> DataFrame:
    key_expr = f"CAST(if(id % 3 = 0, {hot_key}, id % 1000) AS bigint) AS key"
    return session.range(NUM_ROWS, numPartitions=16).selectExpr(
        key_expr, "nullif(id % 2, 1) AS value"
    )


def get_max_partition_size(df: DataFrame) -> int:
    sizes_df = df.select(spark_partition_id().alias("task")).groupBy("task").count()
    return sizes_df.agg(F.max("count")).first()[0]


def test_find_hot_keys_detects_only_skewed_keys(wide_spark):
    assert (
        len(find_hot_keys(sample_for_skew(skewed(wide_spark)), ["key"]).pieces_by_hash)
        == 1
    )
    assert not find_hot_keys(sample_for_skew(wide_spark.range(NUM_ROWS)), ["id"])
    assert not find_hot_keys(wide_spark.range(0), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_matches_standard_join(wide_spark, how, hot_key):
    df = skewed(wide_spark, hot_key)
    lookup_df = wide_spark.range(600).selectExpr("id % 500 AS key", "id AS payload")
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how),
        to_tuples(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_distributes_hot_key_across_partitions(wide_spark):
    df = skewed(wide_spark)
    lookup_df = wide_spark.range(1000).toDF("key")
    assert get_max_partition_size(df.join(lookup_df, "key")) > NUM_ROWS / 3
    assert get_max_partition_size(lookup_join(df, lookup_df, ["key"])) < NUM_ROWS / 6


def test_lookup_join_broadcasts_only_within_threshold(spark, wide_spark):
    for session, is_broadcast in ((spark, True), (wide_spark, False)):
        joined_df = lookup_join(
            skewed(session), session.range(1000).toDF("key"), ["key"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_lookup_join_rejects_joins_that_are_unsafe_to_salt(wide_spark):
    df = skewed(wide_spark)
    with pytest.raises(TypeError, match="same type"):
        lookup_join(
            df, wide_spark.range(9).selectExpr("CAST(id AS int) AS key"), ["key"]
        )
    with pytest.raises(ValueError, match="full"):
        lookup_join(df, df, ["key"], "full")


def test_salted_join_distributes_hot_keys_from_both_sides(wide_spark):
    def make_skewed_df(hot_key, value_column):
        df = wide_spark.range(NUM_ROWS, numPartitions=16)
        return df.selectExpr(
            f"if(id % 3 = 0, {hot_key}, id) AS key", f"id AS {value_column}"
        )

    left_df = make_skewed_df(7, "a")
    right_df = make_skewed_df(8, "b")
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, to_tuples(left_df.join(right_df, "key")))
    assert get_max_partition_size(joined_df) < NUM_ROWS / 4


def test_add_row_number_is_consecutive_across_partitions(wide_spark):
    df = skewed(wide_spark)
    numbered_df = add_row_number(df, [desc("key"), "value"], "n", start=10)
    sorted_rows = sorted(to_tuples(df), key=lambda row: (-row[0], row[1] is None))
    assert_rows_equal(
        numbered_df, [(n, *row) for n, row in enumerate(sorted_rows, start=10)]
    )


def test_add_row_number_distributes_duplicate_rows(wide_spark):
    numbered_df = add_row_number(
        wide_spark.range(NUM_ROWS, numPartitions=16).selectExpr("id * 0 AS x"),
        ["x"],
        "n",
    )
    assert (
        numbered_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 4
    )
    assert_rows_equal(numbered_df, [(n + 1, 0) for n in range(NUM_ROWS)])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_add_row_number_by_key_matches_window_function(wide_spark, hot_key):
    df = skewed(wide_spark, hot_key)
    window = Window.partitionBy("key").orderBy(asc_nulls_last("value"))
    numbered_df = add_row_number_by_key(df, ["key"], ["value"], "n")
    assert_rows_equal(
        numbered_df, to_tuples(df.withColumn("n", row_number().over(window)))
    )
    assert get_max_partition_size(numbered_df) < NUM_ROWS / 4


def test_duplicates_in_single_input_partition_are_redistributed(wide_spark):
    df = wide_spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        f"if(id < {NUM_ROWS // 3}, 0, id) AS key"
    )
    assert find_hot_keys(sample_for_skew(df), ["key"]).is_crowded
    assert not find_hot_keys(sample_for_skew(skewed(wide_spark)), ["key"]).is_crowded

    joined_df = lookup_join(df, wide_spark.range(NUM_ROWS).toDF("key"), ["key"])
    assert_rows_equal(joined_df, to_tuples(df))
    ordered_df = canonicalize_order(df)
    assert_rows_equal(
        ordered_df, [(n, key) for n, (key,) in enumerate(to_tuples(df), start=1)]
    )
    for result_df in (
        joined_df,
        ordered_df,
        add_row_number_by_key(df, ["key"], ["key"], "n"),
    ):
        assert get_max_partition_size(result_df) < NUM_ROWS / 4


def test_get_first_per_key_sorts_nulls_last(frame):
    df = frame(
        "k int, a int, b string",
        (1, None, "a"),
        (1, 2, None),
        (1, 2, "z"),
        (None, None, None),
    )
    assert_rows_equal(
        get_first_per_key(df, ["k"], ["a", "b"], "n"),
        [(1, 2, "z", 3), (None, None, None, 1)],
    )
