"""Tests for CLI commands and their exit codes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward.cli import BAD_DATA, BROKEN_RUN, SUCCESS, main
from tallyward.plans.audits.configured import DEFAULT_MARKERS, run_configured_suite
from tallyward.plans.marts.publishing import avg_time_by_type_day
from tests.support.tables import (
    assert_rows_equal,
    run_duckdb_query,
    to_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_generate_build_and_nightly_succeed_end_to_end(spark, tmp_path):
    input_dir = tmp_path / "in"
    path_args = ["--input", tmp_path / "in", "--warehouse", tmp_path / "out"]
    date_args = ["--first-day", "2001-01-01", "--last-day", "2001-02-28"]
    assert run("generate", "--output", input_dir, *date_args) == SUCCESS
    assert run("build", *path_args, "--cutoff", "2001-01-31") == SUCCESS
    assert run("nightly", *path_args) == SUCCESS
    assert (
        spark.read.parquet(str(tmp_path / "out" / "audits" / "nightly")).count() == 36
    )
    assert (
        "2001-02-28"
        in next(
            (tmp_path / "out" / "reports" / "weekly_table").glob("*.csv")
        ).read_text()
    )


def test_nightly_exit_code_distinguishes_bad_data_from_run_failure(tiny_dir, tmp_path):
    assert (
        run("nightly", "--input", tiny_dir, "--warehouse", tmp_path / "a") == BAD_DATA
    )
    assert (
        run("nightly", "--input", tmp_path / "absent", "--warehouse", tmp_path / "b")
        == BROKEN_RUN
    )
    assert not (tmp_path / "b" / "audits").exists()


def test_missing_column_in_stored_layer_fails_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    visits_without_duration = run_duckdb_query(
        data_dir, "SELECT * EXCLUDE (duration_minutes) FROM nf3_visits"
    )
    pq.write_table(visits_without_duration, f"{data_dir}/nf3_visits.parquet")
    assert (
        run("nightly", "--input", data_dir, "--warehouse", tmp_path / "out")
        == BROKEN_RUN
    )
    with pytest.raises(ValueError, match="duration_minutes"):
        avg_time_by_type_day(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_quarantined_row_counts_match_rule_violation_counts(spark, tiny_dir, tmp_path):
    assert (
        run("quarantine", "src_visits", "--input", tiny_dir, "--output", tmp_path)
        == BAD_DATA
    )
    output_df = spark.read.parquet(str(tmp_path / "src_visits"))
    assert_rows_equal(
        output_df.drop("failed_rules", "is_quarantined"),
        to_tuples(run_duckdb_query(tiny_dir, "FROM src_visits")),
    )
    results_df = run_configured_suite(spark, tiny_dir, str(tmp_path), DEFAULT_MARKERS)
    failed_df = results_df.filter(
        "dataset = 'src_visits' AND status = 'failed'"
    ).select("rule_id", "violations")
    assert_rows_equal(
        output_df.selectExpr("explode(failed_rules) AS rule").groupBy("rule").count(),
        to_tuples(failed_df),
    )


def test_rules_are_selected_by_marker(tiny_dir, tmp_path):
    path_args = ["--input", tiny_dir, "--output", tmp_path]
    assert run("checks", *path_args, "--marker", "smoke") == SUCCESS
    assert run("checks", *path_args, "--marker", "weekly") == BAD_DATA
    assert run("checks", *path_args) == BROKEN_RUN


def test_rosters_command_validates_csv_from_path(tmp_path):
    # The name and email address are synthetic.
    (tmp_path / "a.csv").write_text("id,name,age,email\n1,Ann,30,ann.example\n")
    assert (
        run("rosters", "--csv", tmp_path / "a.csv", "--output", tmp_path / "out")
        == BAD_DATA
    )
    assert (tmp_path / "out" / "roster_results").exists()


def test_reports_command_reconciles_specified_day(spark, awkward_dir, tmp_path):
    assert (
        run(
            "reports",
            "--input",
            awkward_dir,
            "--output",
            tmp_path,
            "--day",
            "2025-11-13",
        )
        == BAD_DATA
    )
    verdicts_df = spark.read.parquet(str(tmp_path / "page_verdicts"))
    assert_rows_equal(verdicts_df.filter("page_id = 0"), [(0, "count_differs", 0, 1)])


def test_audits_published_mart_with_column_mapping(tiny_dir, tmp_path):
    path_args = ["--input", tiny_dir, "--output", tmp_path]
    mart = "min_time_by_facility_day"
    assert run("job", mart, *path_args) == SUCCESS
    assert run("audit-mart", mart, tmp_path / "marts" / mart, *path_args) == SUCCESS
    mapping_path = tmp_path / "mapping.yaml"
    mapping_path.write_text(
        f"datasets: {{{mart}: {{columns: [{{target_column: absent}}]}}}}"
    )
    assert (
        run(
            "audit-mart",
            mart,
            tmp_path / "marts" / mart,
            *path_args,
            "--mapping",
            mapping_path,
        )
        == BAD_DATA
    )


def test_diff(frame, tmp_path):
    def write_parquet(name, *rows) -> Path:
        frame("k string, v double", *rows).write.parquet(str(tmp_path / name))
        return tmp_path / name

    exact_path = write_parquet("exact", ("a", 1.0))
    approx_path = write_parquet("close", (" a", 1.000001))
    empty_path = write_parquet("short")
    assert (
        run("diff", exact_path, approx_path, "--key", "k", "--output", tmp_path)
        == SUCCESS
    )
    assert run("diff", exact_path, approx_path, "--output", tmp_path) == BAD_DATA
    assert (
        run("diff", exact_path, empty_path, "--key", "k", "--output", tmp_path)
        == BAD_DATA
    )
