"""Read and validate roster files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, size

from tallyward.quality.checks import (
    Between,
    ExactColumns,
    KeyHasValue,
    NotEmpty,
    Pattern,
    Unique,
)
from tallyward.quality.results import Outcome, explode_outcomes, passed_if, run_checks
from tallyward.schemas import ROSTER_LINES
from tallyward.session import run_concurrently
from tallyward.sources.csv_lines import CsvFiles, read_lines
from tallyward.sources.folders import resolve_job_folder, save_result

ROSTER_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "age": "int",
    "email": "string",
    "is_active": "boolean",
}

# The agreed header predates is_active, so files that include that column fail the header check.
EXPECTED_HEADER = ("id", "name", "age", "email")

# Letters, digits and the underscore are listed explicitly because Java's \w also matches
# combining marks.
EMAIL_CHECK = Pattern(
    "email",
    r"[\p{L}\p{N}_.-]++@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]++",
    whole=True,
    label="email",
)
ROW_CHECKS = (
    NotEmpty(),
    Unique(tuple(ROSTER_COLUMNS), label="duplicates", known_issue=True),
    Between("age", 0, 100, label="age_range", skip=True),
    EMAIL_CHECK,
    KeyHasValue("id", 1, "is_active", False, order="line_no", label="id_1_inactive"),
    KeyHasValue("id", 2, "is_active", True, order="line_no", label="id_2_active"),
)


def validate_rosters(lines: DataFrame, folder: str) -> DataFrame:
    """Run all roster checks on every file, write the results and quarantine malformed lines."""
    files = CsvFiles.of(lines)
    row_results = run_checks(
        files.rows(ROSTER_COLUMNS),
        ROW_CHECKS,
        ["file_id"],
        groups=files.headers.select("file_id"),
    )
    header_check = Outcome(
        ExactColumns.kind, col("header") != lit(list(EXPECTED_HEADER))
    )
    header_results = explode_outcomes(files.headers, [header_check], ["file_id"])
    results = (
        row_results.drop("total_rows").unionByName(header_results).drop("column_name")
    )
    stored_results, _ = run_concurrently(
        lines.sparkSession,
        [
            partial(save_result, results, folder, "roster_results"),
            partial(_quarantine, files, folder),
        ],
    )
    return stored_results


def validate_roster_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file in the roster table: row count, duplicates, header, emails and expected values."""
    return validate_rosters(
        ROSTER_LINES.read(spark, data_dir),
        resolve_job_folder(spark, output_dir, "rosters"),
    )


def validate_roster_path(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Run the roster checks on the CSV files in a folder or matching a glob."""
    return validate_rosters(
        read_lines(spark, csv_path), resolve_job_folder(spark, output_dir, "rosters")
    )


def read_roster_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all roster files into one typed DataFrame and quarantine malformed lines."""
    files = _read_roster_files(spark, data_dir)
    _quarantine(files, resolve_job_folder(spark, output_dir, "rosters"))
    return files.rows(ROSTER_COLUMNS)


def infer_roster_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values to detect schema drift between files."""
    return _read_roster_files(spark, data_dir).inferred_types()


def check_email_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster rows whose email address is missing or malformed."""
    rows = _read_roster_files(spark, data_dir).rows(ROSTER_COLUMNS)
    return EMAIL_CHECK.offenders(rows).select("file_id", "line_no", "id", "email")


def check_exact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each roster file's missing, extra and misplaced columns against the expected header."""
    deviations = _read_roster_files(spark, data_dir).header_deviations(EXPECTED_HEADER)
    diff_columns = ["missing_columns", "extra_columns", "misplaced_columns"]
    return deviations.select(
        "file_id",
        passed_if(size(concat(*diff_columns)) == 0).alias("status"),
        *diff_columns,
    )


def _read_roster_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.of(ROSTER_LINES.read(spark, data_dir))


def _quarantine(files: CsvFiles, folder: str) -> None:
    save_result(files.rejects(), folder, "rejected_roster_lines")
