"""Check suites configured in a rules table rather than in code.

A rule has a ``rule_id``, a ``dataset``, a ``check_type`` with its arguments, and ``markers``.
Markers are used to select rules; ``skip`` disables a rule and ``xfail`` marks a known failure.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    col,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tallyward.functions.columns import column, unique_column_name
from tallyward.operators.numbering import add_row_number_by_key
from tallyward.operators.skew import sample_for_skew
from tallyward.operators.stacking import labelled, union_all
from tallyward.quality.checks import (
    AllowedValues,
    Between,
    Check,
    InvalidCheck,
    NotEmpty,
    NotNull,
    Pattern,
    RowCheck,
    Unique,
    ValueRange,
    require_column,
)
from tallyward.quality.results import run_checks
from tallyward.session import collect_settings, run_concurrently, create_small_df

log = logging.getLogger(__name__)

DatasetOpener = Callable[[str], DataFrame | None]

_RESULT_DDL = (
    "rule_id bigint, dataset string, status string, violations bigint, detail string"
)


def run_rules(
    rules: DataFrame, open_dataset: DatasetOpener, markers: Sequence[str] = ()
) -> DataFrame:
    """Run the rules that have any of the given markers, or all rules if no markers are given.

    ``open_dataset`` loads a table by name, or returns None if it is missing, which skips its rules.
    An invalid rule gets the status ``error`` without stopping the others. ``detail`` explains why a
    rule was not run. A dataset's rules share one scan, except for ``unique`` rules after the first.
    """
    rules_by_dataset = defaultdict(list)
    for rule in _select_rules(rules, markers):
        rules_by_dataset[rule.dataset].append(rule)

    spark = rules.sparkSession
    steps = (
        partial(_run_dataset_rules, spark, n, open_dataset, r)
        for n, r in rules_by_dataset.items()
    )
    return union_all(
        [create_small_df(spark, [], _RESULT_DDL), *run_concurrently(spark, steps)]
    )


def mark_failed_rules(
    df: DataFrame,
    rules: DataFrame,
    markers: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the IDs of the rules each row violates, in ascending order.

    Rules are selected as in :func:`run_rules`; skipped, invalid and ``xfail`` rules are ignored.
    A ``unique`` rule flags every duplicate after the first row by ``order_by``, which should list
    all columns. Ties between identical rows are broken consistently across rules.
    """
    checks = {}
    for rule in _select_rules(rules, markers):
        if not (_has_marker(rule, "skip") or _has_marker(rule, "xfail")):
            try:
                checks[rule.rule_id] = build_check(rule, df)
            except InvalidCheck as error:
                log.warning("Rule %s holds nothing back: %s", rule.rule_id, error)

    numbered_df = df
    tie_breakers = []
    violation_exprs = []
    for rule_id, check in sorted(checks.items()):
        if isinstance(check, RowCheck):
            violation_exprs.append(when(check.is_violated(df), rule_id))
        elif isinstance(check, Unique):
            key_column = unique_column_name(df, "key")
            row_number_column = unique_column_name(
                df, f"copy_no_{len(violation_exprs)}"
            )
            add_key = partial(
                DataFrame.withColumn,
                colName=key_column,
                col=struct(*check.values(df).values()),
            )
            sample_df = add_key(sample_for_skew(df))
            numbered_df = add_row_number_by_key(
                add_key(numbered_df),
                [key_column],
                [*order_by, *tie_breakers],
                row_number_column,
                sample=sample_df,
            )
            tie_breakers = [row_number_column]
            violation_exprs.append(when(col(row_number_column) > 1, rule_id))
    failed_rule_ids = array_compact(array(*violation_exprs).cast("array<bigint>"))
    return numbered_df.select(
        *map(column, df.columns), failed_rule_ids.alias(output_column)
    )


def build_check(rule: Row, df: DataFrame) -> Check:
    """Build a rule's check, labelled with its ID. Raise :class:`InvalidCheck` if it cannot run on ``df``."""
    column_names = rule.column_names or []
    for name in column_names:
        require_column(df, name)
    match rule.check_type, column_names:
        case "not_empty", _:
            check = NotEmpty()
        case "not_null", _:
            check = NotNull(column_names)
        case "unique", _:
            check = Unique(column_names)
        case "value_range", [name]:
            check = ValueRange(name, rule.min_value, rule.max_value)
        case "between", [name]:
            check = Between(name, rule.min_value, rule.max_value)
        case "allowed_values", [name] if rule.allowed_values is not None:
            require_column(df, name, StringType)
            check = AllowedValues(name, rule.allowed_values)
        case "pattern", [name] if rule.regex_pattern is not None:
            check = Pattern(name, rule.regex_pattern)
        case _:
            raise InvalidCheck(
                f"There is no check {rule.check_type!r} with these arguments."
            )
    check.validate(df)
    return replace(
        check, label=str(rule.rule_id), known_issue=_has_marker(rule, "xfail")
    )


def _select_rules(rules: DataFrame, markers: Sequence[str]) -> list[Row]:
    return collect_settings(
        rules.filter(arrays_overlap("markers", lit(list(markers))))
        if markers
        else rules
    )


def _has_marker(rule: Row, marker: str) -> bool:
    return marker in (rule.markers or ())


def _run_dataset_rules(
    spark: SparkSession, dataset: str, open_dataset: DatasetOpener, rules: Sequence[Row]
) -> DataFrame:
    df = open_dataset(dataset)
    checks, not_run_results = [], []
    for rule in rules:
        if df is None or _has_marker(rule, "skip"):
            detail = (
                "There is no such dataset."
                if df is None
                else "The rule is marked skip."
            )
            not_run_results.append((rule.rule_id, dataset, "skipped", None, detail))
            continue
        try:
            checks.append(build_check(rule, df))
        except InvalidCheck as error:
            not_run_results.append((rule.rule_id, dataset, "error", None, str(error)))

    not_run_df = create_small_df(spark, not_run_results, _RESULT_DDL)
    if not checks:
        return not_run_df
    rule_id = col("check_name").cast("bigint").alias("rule_id")
    # Run extra unique checks separately: Spark replicates each row per distinct count in an aggregate.
    extra_unique_checks = [check for check in checks if isinstance(check, Unique)][1:]
    batches = [
        [check for check in checks if check not in extra_unique_checks],
        *([check] for check in extra_unique_checks),
    ]
    results_df = union_all(run_checks(df, batch) for batch in batches).select(
        rule_id, "status", "violations"
    )
    return not_run_df.unionByName(
        labelled(results_df, dataset=dataset), allowMissingColumns=True
    )
