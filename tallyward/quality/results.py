"""Run checks and report their results as a DataFrame.

A result row has ``check_name``, ``column_name``, ``status``, ``violations`` and ``total_rows``.
The status is ``passed`` or ``failed``; ``xpassed`` or ``xfailed`` for a known issue; ``skipped``
for a check that was not run; and, for configured rules only, ``error``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from tallyward.functions.columns import column
from tallyward.operators.compare import tally_rows
from tallyward.quality.checks import Check

RESULT_COLUMNS = {
    "check_name": "string",
    "column_name": "string",
    "status": "string",
    "violations": "bigint",
    "total_rows": "bigint",
}
COMPARISON_CHECKS = ("row_count", "accuracy")

_OUTCOME_TYPE = "struct<check_name: string, violations: bigint, column_name: string, known_issue: boolean>"
_STATUS = """CASE
    WHEN violations IS NULL THEN 'skipped'
    WHEN violations = 0 THEN if(known_issue, 'xpassed', 'passed')
    ELSE if(known_issue, 'xfailed', 'failed')
END AS status"""


class Outcome(NamedTuple):
    """A check result defined over a metrics DataFrame. A null violation count means skipped."""

    name: str
    violations: Column
    subject: str | None = None
    known_issue: bool = False


def passed_if(condition: Column) -> Column:
    """Return ``passed`` where the condition is true, otherwise ``failed``."""
    return when(condition, "passed").otherwise("failed")


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Run all checks in a single scan and return one result each. Failures do not stop other checks.

    If ``by`` is given, each group is checked independently. ``groups`` lists the groups that must
    appear in the results even if they have no rows.
    """
    checks_by_alias = {f"_violations_{i}": check for i, check in enumerate(checks)}
    active_checks = {
        alias: check for alias, check in checks_by_alias.items() if not check.skip
    }
    for check in active_checks.values():
        check.validate(df)
    metrics_df = df.groupBy(*map(column, by)).agg(
        count("*").alias("total_rows"),
        *(check.violations(df).alias(alias) for alias, check in active_checks.items()),
    )
    if groups is not None:
        empty_defaults = {
            alias: check.violations_without_rows
            for alias, check in active_checks.items()
        }
        metrics_df = groups.join(metrics_df, list(by), "left").fillna(
            {"total_rows": 0, **empty_defaults}
        )
    outcomes = [
        Outcome(c.name, lit(None) if c.skip else col(alias), c.subject, c.known_issue)
        for alias, c in checks_by_alias.items()
    ]
    return explode_outcomes(metrics_df, outcomes, by)


def explode_outcomes(
    metrics_df: DataFrame, outcomes: Sequence[Outcome], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each metrics row into one result row per outcome, with the ``keep`` columns first.

    ``total_rows`` is included as the last column if ``metrics_df`` has it.
    """
    outcome_structs = [
        struct(
            lit(o.name), o.violations.cast("bigint"), lit(o.subject), lit(o.known_issue)
        )
        for o in outcomes
    ]
    keep_columns = [column(name) for name in keep]
    totals = [name for name in metrics_df.columns if name == "total_rows"]
    exploded_df = metrics_df.select(
        *keep_columns,
        inline(array(*outcome_structs).cast(f"array<{_OUTCOME_TYPE}>")),
        *totals,
    )
    return exploded_df.select(
        *keep_columns, "check_name", "column_name", expr(_STATUS), "violations", *totals
    )


def compare_with_expected(
    actual_df: DataFrame, expected_df: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Reconcile a table with its expected contents, returning ``row_count`` and ``accuracy`` results.

    Only the columns of ``expected_df`` are compared. ``accuracy`` counts the rows on either side
    left without an exact one-to-one match. If ``groups``, a DataFrame with a subset of those
    columns, is given, results are reported separately for each of its rows.
    """
    by = [] if groups is None else groups.columns
    counts_df = tally_rows(
        expected_df, actual_df.select(*map(column, expected_df.columns))
    )
    metrics_df = counts_df.groupBy(*map(column, by)).agg(
        expr("sum(target_rows) AS total_rows"),
        expr("abs(sum(target_rows - source_rows)) AS row_count"),
        expr("sum(abs(target_rows - source_rows)) AS accuracy"),
    )
    if groups is not None:
        metrics_df = groups.join(metrics_df, by, "left")
    metrics_df = metrics_df.fillna(0, ["total_rows", *COMPARISON_CHECKS])
    return explode_outcomes(
        metrics_df, [Outcome(name, col(name)) for name in COMPARISON_CHECKS], by
    )


def build_skipped_results(
    spark: SparkSession, check_names: Sequence[str], groups: DataFrame | None = None
) -> DataFrame:
    """Build ``skipped`` results for checks whose table is missing, per group if ``groups`` is given."""
    base_df = spark.range(1).select() if groups is None else groups
    null_metrics_df = base_df.withColumn("total_rows", lit(None).cast("bigint"))
    return explode_outcomes(
        null_metrics_df,
        [Outcome(name, lit(None)) for name in check_names],
        base_df.columns,
    )


def verdict(results_df: DataFrame) -> str:
    """Return ``success`` if no check failed, otherwise ``unstable``."""
    return (
        "success"
        if results_df.filter(col("status") == "failed").isEmpty()
        else "unstable"
    )
