"""Tests for data quality checks, configured rules and rule suggestions."""

from __future__ import annotations

import re
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyward.plans.audits.configured import (
    AUDITED_TABLES,
    run_check_suite,
    suggest_check_rules,
)
from tallyward.quality import checks
from tallyward.quality.mappings import get_mapped_target_columns, compare_mapped_values
from tallyward.quality.results import run_checks
from tallyward.quality.rules import run_rules
from tallyward.quality.suggestions import suggest_rules
from tallyward.schemas import CHECK_RULES, COLUMN_MAPPINGS, FACILITY_TYPES, VISIT_KEY
from tallyward.sources.specs import Partitioning
from tests.support.tables import assert_rows_equal, get_physical_plan, run_duckdb_query

NAN = float("nan")


@pytest.fixture
def table(frame):
    return frame(
        "n int, x double, s string",
        (1, 1.0, "a1"),
        (2, NAN, "1a"),
        (2, None, None),
        (None, 10.0, ""),
        (None, 10.5, "a1"),
    )


@pytest.mark.parametrize(
    ("check", "violations"),
    [
        (checks.NotEmpty(), 0),
        (checks.NotNull(["x"]), 2),
        (checks.NotNull(), 4),
        (checks.Unique(["n", "x"]), 1),
        (checks.Unique(["n"]), 2),
        (checks.Unique(), 0),
        (checks.PrimaryKey("n"), 3),
        (checks.ValueRange("x", 1, 10), 1),
        (checks.ValueRange("x"), 0),
        (checks.Between("x", high=10), 3),
        (checks.AllowedValues("s", ["a1", ""]), 2),
        (checks.AllowedValues("s", ["a1", "", None]), 1),
        (checks.AllowedValues("s", []), 5),
        (checks.Pattern("s", "[a-z]"), 3),
        (checks.Pattern("s", "[a-z]", whole=True), 5),
        (checks.MaxLength("s", 1), 3),
        (checks.KeyHasValue("s", "a1", "n", 1, order="x"), 0),
        (checks.KeyHasValue("s", "a1", "n", None, order="x"), 1),
        (checks.KeyHasValue("s", "absent", "n", None, order="x"), 1),
        (checks.RequiredColumns(["s", "N", "y"]), 2),
        (checks.ExactColumns(["n", "x", "s"]), 0),
        (checks.ExactColumns(["x", "n", "s"]), 1),
    ],
    ids=lambda value: getattr(value, "kind", value),
)
def test_violations_are_counted(table, check, violations):
    result_df = run_checks(table, [check]).select("status", "violations", "total_rows")
    assert_rows_equal(
        result_df, [("failed" if violations else "passed", violations, 5)]
    )


def test_skipped_checks_and_known_issues_have_distinct_statuses(table):
    suite = [
        checks.NotNull(["absent"], label="off", skip=True),
        checks.Unique(["n"], label="known", known_issue=True),
        checks.NotEmpty(label="mended", known_issue=True),
    ]
    result_df = run_checks(table, suite).select("check_name", "status", "violations")
    assert_rows_equal(
        result_df,
        [("off", "skipped", None), ("known", "xfailed", 2), ("mended", "xpassed", 0)],
    )


@pytest.mark.parametrize(
    "check",
    [
        checks.NotNull(["N"]),
        checks.ValueRange("s", 0),
        checks.Pattern("n", "."),
        checks.Pattern("s", "a)(b"),
        checks.InExpectedPartition(Partitioning("absent", "s", "underscore")),
    ],
    ids=lambda check: check.kind,
)
def test_invalid_check_raises(table, check):
    with pytest.raises(checks.InvalidCheck):
        run_checks(table, [check])
    with pytest.raises(checks.InvalidCheck):
        check.offenders(table)


def test_partition_values_and_formats_are_validated(frame):
    df = frame("kind string, folder string", ("a b", "a_b"), ("a b", "a b"), ("", None))
    check = checks.InExpectedPartition(Partitioning("folder", "kind", "underscore"))
    assert_rows_equal(check.offenders(df), [("a b", "a b")])
    with pytest.raises(ValueError, match="Unknown partition form"):
        Partitioning("folder", "kind", "week")


def test_checks_on_same_table_share_one_scan(spark, tiny_dir):
    visits_df = AUDITED_TABLES["src_visits"].read(spark, tiny_dir)
    suite = [
        checks.NotEmpty(),
        checks.NotNull(),
        checks.Unique(),
        checks.Unique(["patient_id"]),
    ]
    assert get_physical_plan(run_checks(visits_df, suite)).count("FileScan") == 1


def test_invalid_rules_do_not_block_other_rules(frame, table):
    def make_rule(
        rule_id,
        check_type,
        columns=None,
        values=None,
        pattern=None,
        dataset="t",
        markers=("dq",),
    ):
        return (
            rule_id,
            dataset,
            check_type,
            columns,
            None,
            None,
            values,
            pattern,
            markers,
        )

    rules_df = frame(
        CHECK_RULES.ddl,
        make_rule(1, "unique", ["n", "n"], markers=[None, "dq"]),
        make_rule(2, "not_empty", ["absent"]),
        make_rule(3, "not_null", [None]),
        make_rule(4, "allowed_values", ["n"], values=["1"]),
        make_rule(5, "between", []),
        make_rule(6, "pattern", ["s"]),
        make_rule(7, "nonsense", markers=["dq", "skip"]),
        make_rule(8, "nonsense", dataset="absent"),
        make_rule(9, "pattern", ["s"], pattern="", markers=["dq", "xfail"]),
        make_rule(10, "not_empty", markers=["DQ", None]),
        make_rule(11, "not_empty", markers=None),
    )
    assert_rows_equal(
        run_rules(rules_df, {"t": table}.get, ["dq"]).select(
            "rule_id", "status", "violations"
        ),
        [
            (1, "failed", 2),
            *((rule_id, "error", None) for rule_id in range(2, 7)),
            *((rule_id, "skipped", None) for rule_id in (7, 8)),
            (9, "xfailed", 1),
        ],
    )


def count_violations_brute_force(rule: dict, table: pa.Table) -> int | None:
    """Count a rule's violations row by row in Python, or return None if the rule is invalid."""
    check_type = rule["check_type"]
    columns = rule["column_names"] or []
    if not set(columns) <= set(table.column_names):
        return None
    rows = [
        tuple(None if value != value else value for value in row.values())
        for row in table.select(columns or table.column_names).to_pylist()
    ]
    table_level_violations = {
        "not_empty": int(not rows),
        "not_null": sum(None in row for row in rows),
        "unique": len(rows) - len(set(rows)),
    }
    if check_type in table_level_violations or len(columns) != 1:
        return table_level_violations.get(check_type)
    values = [value for (value,) in rows if value is not None]
    null_count = len(rows) - len(values)
    if check_type in ("value_range", "between") and isinstance(
        values[0], (int, float, Decimal)
    ):
        low, high = rule["min_value"], rule["max_value"]
        out_of_range_count = sum(
            (low is not None and v < low) or (high is not None and v > high)
            for v in values
        )
        return out_of_range_count + null_count * (check_type == "between")
    if check_type == "allowed_values" and rule["allowed_values"] is not None:
        return sum(value not in rule["allowed_values"] for (value,) in rows)
    if check_type == "pattern":
        try:
            return null_count + sum(
                not re.match(rule["regex_pattern"], value) for value in values
            )
        except re.error:
            return None
    return None


def test_configured_suite_matches_brute_force(spark, sample_dir, tmp_path):
    expected = []
    for rule in run_duckdb_query(sample_dir, "FROM check_rules").to_pylist():
        markers = set(rule["markers"] or ())
        if not markers & {"dq", "parquet_data"}:
            continue
        if "skip" in markers or rule["dataset"] not in AUDITED_TABLES:
            expected.append((rule["rule_id"], "skipped", None))
            continue
        violations = count_violations_brute_force(
            rule, run_duckdb_query(sample_dir, f"FROM {rule['dataset']}")
        )
        status = "x" * ("xfail" in markers) + ("failed" if violations else "passed")
        expected.append(
            (rule["rule_id"], "error" if violations is None else status, violations)
        )
    assert_rows_equal(run_check_suite(spark, sample_dir, str(tmp_path)), expected)
    assert spark.read.parquet(str(tmp_path / "rule_results")).count() == len(expected)


def test_compare_mapped_values_counts_hot_key_pairs_without_materializing_them(
    spark, frame
):
    skewed_df = spark.range(300_000).selectExpr("1 AS key", "id % 3 AS value")
    mappings_df = frame(COLUMN_MAPPINGS.ddl, (1, "s", "t", "value", "value", None))
    assert_rows_equal(
        compare_mapped_values(mappings_df, skewed_df, "key", skewed_df, "key"),
        [(1, "failed", 6 * 10**10, 9 * 10**10)],
    )


def test_mapping_document_supports_nested_datasets():
    document = {"mart": {"columns": [{"source_column": "a", "target_column": "b"}]}}
    assert get_mapped_target_columns(document, "mart") == ["b"]
    assert get_mapped_target_columns({"datasets": document}, "mart") == ["b"]
    assert get_mapped_target_columns(document, "other") == []


def test_suggested_rules_accept_similar_data_and_reject_invalid_data(spark, frame):
    def make_orders(start_id):
        return spark.range(start_id, start_id + 2_000).selectExpr(
            "id",
            "10 + id % 10 AS size",
            "if(id % 2 = 0, 'even', 'odd') AS kind",
            "concat('A.', id) AS code",
        )

    rules_df = suggest_rules({"orders": make_orders(0)}, frame(CHECK_RULES.ddl))

    def get_failed_rules(df):
        failed_df = run_rules(rules_df, {"orders": df}.get).filter(
            col("status") != "passed"
        )
        return {
            (r.check_type, *(r.column_names or ()))
            for r in rules_df.join(failed_df, "rule_id").collect()
        }

    assert get_failed_rules(make_orders(5_000)) == set()
    invalid_rows = [(1, 99, "new", "Ax1"), (1, None, "odd", "A.2")]
    assert get_failed_rules(
        frame("id bigint, size bigint, kind string, code string", *invalid_rows)
    ) == {
        ("unique", "id"),
        ("value_range", "size"),
        ("not_null",),
        ("allowed_values", "kind"),
        ("pattern", "code"),
    }


def test_pattern_rules_handle_regexes_that_cannot_be_wrapped_in_group(frame):
    df = frame("s string", ("abc",), ("abcd",), ("xabc",), ("1abc",), (None,))
    patterns = ["(?x) [a-z]+ # letters", r"\Qabc", "a)(b", "x|1"]
    rules_df = frame(
        CHECK_RULES.ddl,
        *(
            (n, "t", "pattern", ["s"], *[None] * 3, p, [])
            for n, p in enumerate(patterns)
        ),
    )
    assert_rows_equal(
        run_rules(rules_df, {"t": df}.get).select("rule_id", "status", "violations"),
        [(0, "failed", 2), (1, "failed", 3), (2, "error", None), (3, "failed", 3)],
    )


def test_suggested_allowed_values_include_common_categories_and_exclude_outliers(
    spark, frame
):
    exprs = {"nine": "id % 9", "thirty": "id % 30", "uneven": "int(sqrt(id % 900))"}
    columns = (
        f"if(id % 6000 = 899, 'stray', concat('kind ', {expr})) AS {name}"
        for name, expr in exprs.items()
    )
    rules_df = suggest_rules(
        {"t": spark.range(18_000).selectExpr(*columns)}, frame(CHECK_RULES.ddl)
    )
    allowed_values_df = rules_df.filter("check_type = 'allowed_values'")
    sizes_df = allowed_values_df.selectExpr(
        "column_names[0]", "size(allowed_values)", "violations"
    )
    assert_rows_equal(sizes_df, [("nine", 9, 3), ("thirty", 30, 3), ("uneven", 30, 3)])


def test_suggests_rules_for_normalized_layer(spark, sample_dir):
    suggestions = suggest_check_rules(spark, sample_dir).collect()
    rules = {(r.dataset, r.check_type, *(r.column_names or ())): r for r in suggestions}
    assert rules[
        "nf3_facilities", "allowed_values", "facility_type"
    ].allowed_values == sorted(FACILITY_TYPES)
    duration_rule = rules["nf3_visits", "value_range", "duration_minutes"]
    durations = run_duckdb_query(sample_dir, "FROM nf3_visits")[
        "duration_minutes"
    ].to_pylist()
    rejected = [
        minutes
        for minutes in durations
        if not duration_rule.min_value <= minutes <= duration_rule.max_value
    ]
    implausible = [minutes for minutes in durations if not 15 <= minutes <= 60]
    assert set(rejected) <= set(implausible) and len(rejected) > len(implausible) / 2
    assert ("nf3_visits", "unique", *VISIT_KEY) in rules
    assert rules["nf3_patients", "unique", "id"].existing_rule_id is not None
    assert rules["nf3_visits", "unique", "id"].existing_rule_id is None
