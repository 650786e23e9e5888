"""Tests for file, directory and database sources."""

from __future__ import annotations

import random
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col
from tallyward.plans.layers import normalized_layer
from tallyward.plans.marts.catalog import COST_MART, MIN_MART
from tallyward.session import run_concurrently
from tallyward.sources import folders
from tallyward.sources.csv_files import read_csv, write_csv
from tallyward.sources.csv_lines import read_lines
from tallyward.sources.specs import Partitioning, TableSpec
from tallyward.sources.tables import BatchTable, PartitionedTable
from tests.support.tables import assert_rows_equal, get_file_mtimes


def test_materialize_writes_under_session_checkpoint_dir(spark):
    (file,) = folders.materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(folders.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_replace_partitions_leaves_other_partitions_unchanged(spark, frame, tmp_path):
    spec = TableSpec(
        "t",
        {"day": "date", "n": "int"},
        partitioning=Partitioning("month", "day", "month"),
    )
    table = PartitionedTable(spark, str(tmp_path), spec)
    october = date(2025, 10, 1)
    november = date(2025, 11, 1)
    table.replace_partitions(frame(spec.ddl, (october, 1), (november, 1)))
    mtimes_before = get_file_mtimes(tmp_path / "t" / "month=2025-10")
    table.replace_partitions(frame(spec.ddl, (november, 2)))
    assert_rows_equal(table.read(), [(october, 1, "2025-10"), (november, 2, "2025-11")])
    assert get_file_mtimes(tmp_path / "t" / "month=2025-10") == mtimes_before


def test_batch_append_resolves_columns_by_name_and_is_atomic(spark, frame, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), TableSpec("t", {"a": "bigint", "b": "string"})
    )
    table.create_if_absent()
    assert spark.read.parquet(table.path).dtypes[:2] == [
        ("a", "bigint"),
        ("b", "string"),
    ]
    table.append(frame("b string, extra int, a int", ("x", 0, 1)), "first")
    table.append(frame("a int, b string", (2, "y")), "second")
    table.append(frame("a int, b string", (3, "z")), "second")
    with pytest.raises(Exception, match="half way"):
        table.append(
            spark.range(8).selectExpr(
                "id AS a", "if(id = 7, raise_error('half way'), '') AS b"
            ),
            "third",
        )
    table.create_if_absent()
    assert_rows_equal(table.read(), [(1, "x", "first"), (3, "z", "second")])


def test_csv_round_trip_preserves_special_characters(spark, frame, tmp_path):
    rng = random.Random(2)
    tokens = [*"a,\"\\\n\r \t#'\0\N{BYTE ORDER MARK}\x85\U0001f600", "\r\n"]

    def make_random_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 4)))

    rows = [(make_random_text(), number, make_random_text()) for number in range(3_000)]
    ddl = "first string, n int, last string"
    assert_rows_equal(
        read_csv(spark, write_csv(frame(ddl, *rows), str(tmp_path), "t"), ddl), rows
    )


def test_read_csv_infers_types_and_validates_header_against_schema(
    spark, frame, tmp_path
):
    path = write_csv(frame("a int, b boolean", (1, True)), str(tmp_path), "t")
    assert read_csv(spark, path).dtypes == [("a", "int"), ("b", "boolean")]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, path, "a int, c boolean").collect()


def test_read_lines_numbers_lines_in_order_across_file_splits(
    shuffling_spark, tmp_path
):
    (tmp_path / "big one.csv").write_text(
        "".join(f"{n},{'x' * 20}\r\n" for n in range(1, 30_001))
    )
    (tmp_path / "empty.csv").write_text("")
    lines_df = read_lines(shuffling_spark, str(tmp_path))
    assert lines_df.select("file_id").distinct().count() == 2
    non_empty_df = lines_df.where(col("line_text") != "").select("line_no", "line_text")
    assert_rows_equal(non_empty_df, [(n, f"{n},{'x' * 20}") for n in range(1, 30_001)])
