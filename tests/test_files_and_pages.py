"""Tests for roster and page jobs: malformed input and written output. All people and pages are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tallyward.plans.pages import extraction, reconciliation
from tallyward.plans.rosters import validation
from tests.support.awkward import PAGES, ROSTERS
from tests.support.tables import (
    assert_matches_sql_definition,
    assert_rows_equal,
    run_duckdb_query,
    to_tuples,
    write_tables,
)


def read_sorted_records(output_dir: Path, header_lines: int) -> list[list[str]]:
    records = []
    for path in output_dir.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += list(csv.reader(csv_file))[header_lines:]
    return sorted(records)


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory, awkward_dir) -> str:
    """Write input tables with fuzzed CSV lines and a subset of pages truncated at every offset."""
    rng = random.Random(5)
    fragments = [
        *',,,,""',
        '""',
        "id",
        "email",
        "age",
        "1",
        "-",
        ".",
        "true",
        "a@b.c",
        " ",
        "\r",
        "\xe9",
    ]
    lines = ("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(20_000))
    truncated_pages = [
        (snapshot_id, html[:end])
        for snapshot_id, html in PAGES[2::8]
        for end in range(len(html) + 1)
    ]
    captured_at = datetime(2025, 11, 21, tzinfo=UTC)
    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        roster_lines=[
            (line_no // 10, line_no, line) for line_no, line in enumerate(lines)
        ],
        report_pages=[
            (page_id, snapshot_id, captured_at, html)
            for page_id, (snapshot_id, html) in enumerate(truncated_pages)
        ],
        mart_snapshots=to_tuples(run_duckdb_query(awkward_dir, "FROM mart_snapshots")),
    )


@pytest.mark.parametrize(
    "job",
    [
        validation.read_roster_csv,
        validation.infer_roster_types,
        validation.check_exact_columns,
        validation.validate_roster_files,
        extraction.extract_cell_texts,
        extraction.extract_report_tables,
        extraction.extract_chart_tables,
        reconciliation.reconcile_report,
        reconciliation.diff_report_structure,
    ],
)
def test_job_matches_sql_definition_on_malformed_input(spark, damaged_dir, job):
    assert_matches_sql_definition(job(spark, damaged_dir), damaged_dir, job.__name__)


def test_malformed_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    validation.read_roster_csv(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected_roster_lines")).drop("line_no"),
        [
            (1, "4,too,5,many@x.example,true,fields", "too_many_fields"),
            (1, '5,bad"quote,5,d@x.example,true', "bad_quoting"),
            (1, '6,"open,5,d@x.example,true', "bad_quoting"),
            (1, '7,"closed"early,5,d@x.example,true', "bad_quoting"),
            (2, 'bro"ken', "bad_quoting"),
            (4, '"', "bad_quoting"),
        ],
    )


def test_csv_file_validation_matches_roster_lines_table(spark, awkward_dir, tmp_path):
    for file_id, lines in enumerate(ROSTERS):
        (tmp_path / f"{file_id}.csv").write_text(
            "\r\n".join(lines), encoding="utf-8-sig"
        )
    file_results = to_tuples(
        validation.validate_roster_path(spark, str(tmp_path / "*.csv"))
    )
    assert_rows_equal(
        validation.validate_roster_files(spark, awkward_dir),
        [(int(Path(uri).stem), *result) for uri, *result in file_results],
    )


def test_reconciliation_verdicts_for_edge_case_pages(spark, awkward_dir, tmp_path):
    verdicts_df = reconciliation.reconcile_report(spark, awkward_dir, str(tmp_path))
    page_ids_by_verdict = {
        "equal": [0, 1, 2, 10, 12, 13],
        "values_differ": [3, 4, 11],
        "count_differs": [5, 6, 14, 15],
        "columns_differ": [7, 8],
        "uneven": [9, 18],
        "no_cells": [16, 17, 19],
    }
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"),
        [
            (page_id, verdict)
            for verdict, page_ids in page_ids_by_verdict.items()
            for page_id in page_ids
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_pages"))
    assert_rows_equal(
        rejected_df,
        [
            (page_id, verdict)
            for verdict in reconciliation.UNUSABLE_VERDICTS
            for page_id in page_ids_by_verdict[verdict]
        ],
    )


def test_exports_report_tables_and_lists_pages_without_table(
    spark, awkward_dir, tmp_path
):
    rows = to_tuples(
        extraction.extract_report_tables(spark, awkward_dir, str(tmp_path))
    )
    assert read_sorted_records(tmp_path / "report_tables", 1) == sorted(
        list(map(str, row)) for row in rows
    )
    cell_counts = dict(read_sorted_records(tmp_path / "pages_without_table", 1))
    assert cell_counts == {"16": "0", "17": "0", "18": "1", "19": "0"}


def test_exported_chart_rows_start_with_page_id_and_row_number(
    spark, awkward_dir, tmp_path
):
    extraction.extract_chart_tables(spark, awkward_dir, str(tmp_path))
    assert read_sorted_records(tmp_path / "chart_tables", 0) == [
        ["2", "1"],
        ["2", "2", "A&lt;B", "", '"1,5"\n2'],
        ["2", "3"],
    ]
