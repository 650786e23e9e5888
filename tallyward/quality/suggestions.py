"""Suggest data quality rules by profiling trusted tables.

The first pass over each table computes fixed-size sketches to infer candidate rules. A second pass
runs the candidates, so every suggestion includes an exact violation count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tallyward.functions.columns import missing_as_null
from tallyward.functions.sketches import MAX_SKETCHING_TASKS, frequent_items
from tallyward.quality.rules import run_rules
from tallyward.schemas import CHECK_RULES
from tallyward.session import run_concurrently, create_small_df

# Minimum fraction of rows that must satisfy a rule for it to be suggested.
MIN_SUPPORT = 0.9

# Lower-tail quantiles, from the 10th percentile down to the minimum; mirrored for the upper tail.
_TAIL_QUANTILES = (0.1, 0.01, 0.005, 0.002, 0.001, 0.0)

# A column is categorical if values with at least this frequency together cover half its rows.
_MAJOR_SHARE = 0.01
# Less frequent values are also allowed if they meet both thresholds; the rest are treated as noise.
_MINOR_SHARE = 0.001
_MINOR_ROWS = 10

# A string's shape (format mask) replaces each run of letters with "a" and each run of digits with "9".
_PATTERN_CHAR_CLASSES = {"a": r"[\p{L}\p{M}]+", "9": "[0-9]+"}


class CandidateRule(NamedTuple):
    """A candidate rule's check type and arguments, in the column order of the rules table."""

    check_type: str
    column_names: Sequence[str] | None = None
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: Sequence[str] | None = None
    regex_pattern: str | None = None


def suggest_rules(
    datasets: Mapping[str, DataFrame], existing_rules_df: DataFrame
) -> DataFrame:
    """Suggest rules with at least ``MIN_SUPPORT`` in the datasets, using the rules table schema.

    IDs continue from the highest existing ID. ``violations`` and ``support`` measure how well the
    current data satisfies a rule. ``existing_rule_id`` identifies any existing rule with the same
    check type and columns.
    """
    spark = existing_rules_df.sparkSession
    inference_results = run_concurrently(
        spark, (partial(_infer_candidate_rules, df) for df in datasets.values())
    )
    first_id = (existing_rules_df.agg(F.max("rule_id")).first()[0] or 0) + 1
    rule_records = [
        (dataset, *candidate, ["suggested"], total_rows)
        for dataset, (total_rows, candidates) in zip(
            datasets, inference_results, strict=True
        )
        for candidate in candidates
    ]
    rules_df = create_small_df(
        spark,
        [(rule_id, *rule) for rule_id, rule in enumerate(rule_records, first_id)],
        f"{CHECK_RULES.ddl}, total_rows bigint",
    )
    results_df = run_rules(rules_df, datasets.get).select("rule_id", "violations")
    join_key = struct(
        "dataset",
        "check_type",
        sort_array(coalesce("column_names", array())).alias("columns"),
    ).alias("subject")
    existing_ids_df = existing_rules_df.groupBy(join_key).agg(
        F.min("rule_id").alias("existing_rule_id")
    )
    support = (1 - col("violations") / col("total_rows")).alias("support")
    return (
        rules_df.select("*", join_key)
        .join(results_df, "rule_id")
        .join(existing_ids_df, "subject", "left")
        .select(*CHECK_RULES.columns, "violations", support, "existing_rule_id")
        .filter(col("support") >= MIN_SUPPORT)
    )


def _infer_candidate_rules(rows: DataFrame) -> tuple[int, list[CandidateRule]]:
    """Return a table's row count and its candidate rules."""
    sketch_exprs = (_column_sketch(rows, field) for field in rows.schema)
    total_rows, *sketches = (
        rows.coalesce(MAX_SKETCHING_TASKS).agg(count("*"), *sketch_exprs).first()
    )
    if total_rows == 0:
        return 0, []
    sketches = dict(zip(rows.columns, sketches, strict=True))
    candidates = [CandidateRule("not_empty")]
    if non_null_columns := [
        name for name, sketch in sketches.items() if sketch.filled == total_rows
    ]:
        candidates.append(
            CandidateRule(
                "not_null",
                None if non_null_columns == rows.columns else non_null_columns,
            )
        )
    candidates += [
        CandidateRule("unique", key)
        for key in _find_candidate_keys(rows.schema, sketches, total_rows)
    ]
    for name, sketch in sketches.items():
        candidates += _suggest_value_rules(name, sketch, total_rows)
    return total_rows, candidates


def _is_identifier(field: StructField) -> bool:
    return field.name == "id" or field.name.endswith("_id")


def _is_measure(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType) and not _is_identifier(field)


def _column_sketch(rows: DataFrame, field: StructField) -> Column:
    value = missing_as_null(rows, field.name)
    is_string = isinstance(field.dataType, StringType)
    agg_exprs = [count(value).alias("filled")]
    if is_string or _is_identifier(field):
        agg_exprs.append(
            hll_sketch_estimate(hll_sketch_agg(xxhash64(value))).alias("distinct")
        )
    if _is_measure(field):
        quantiles = [*_TAIL_QUANTILES, *(1 - quantile for quantile in _TAIL_QUANTILES)]
        agg_exprs.append(
            percentile_approx(value.cast("double"), quantiles).alias("tails")
        )
    if is_string:
        shape = value
        for symbol, char_class in _PATTERN_CHAR_CLASSES.items():
            shape = regexp_replace(shape, char_class, symbol)
        for name, expr in {"values": value, "shapes": shape}.items():
            # At most 1 / _MINOR_SHARE values can reach that frequency; reserve one extra slot for null.
            agg_exprs.append(
                frequent_items(expr, round(1 / _MINOR_SHARE) + 1).alias(name)
            )
    return struct(*agg_exprs)


def _find_candidate_keys(
    schema: StructType, sketches: Mapping[str, Row], total_rows: int
) -> list[list[str]]:
    """Return each nearly unique ID or string column, plus a composite key of the other non-measure columns."""
    single_keys = [
        n
        for n, s in sketches.items()
        if "distinct" in s and s.distinct >= MIN_SUPPORT * total_rows
    ]
    composite_key = [
        field.name
        for field in schema
        if field.name not in single_keys and not _is_measure(field)
    ]
    return [[name] for name in single_keys] + ([composite_key] if composite_key else [])


def _suggest_value_rules(
    name: str, sketch: Row, total_rows: int
) -> Iterator[CandidateRule]:
    if "tails" in sketch and sketch.tails:
        lower_tail = sketch.tails[: len(_TAIL_QUANTILES)]
        upper_tail = sketch.tails[len(_TAIL_QUANTILES) :]
        yield CandidateRule(
            "value_range",
            [name],
            _find_outlier_bound(lower_tail),
            _find_outlier_bound(upper_tail),
        )
    if "values" not in sketch:
        return
    if values := _find_covering_categories(sketch["values"], total_rows):
        yield CandidateRule("allowed_values", [name], allowed_values=values)
    elif shapes := _find_covering_categories(sketch.shapes, total_rows):
        patterns = (
            "".join(_PATTERN_CHAR_CLASSES.get(c, re.escape(c)) for c in shape)
            for shape in shapes
        )
        yield CandidateRule(
            "pattern", [name], regex_pattern=f"(?:{'|'.join(patterns)})$"
        )


def _find_outlier_bound(tail: Sequence[float]) -> float:
    """Return the most extreme tail quantile within ``abs(p1 - p10)`` of p1 (mirrored for the upper tail)."""
    p10, p1, *extremes = tail
    return [p1, *(value for value in extremes if abs(value - p1) <= abs(p1 - p10))][-1]


def _find_covering_categories(top_items: Sequence[Row], total_rows: int) -> list[str]:
    """Return a sketch's frequent items if they are categorical and cover enough rows, else an empty list."""
    counts = {item: n for item, n in top_items if item is not None}
    major_counts = {
        item: n for item, n in counts.items() if n >= _MAJOR_SHARE * total_rows
    }
    minor_threshold = max(_MINOR_SHARE * total_rows, _MINOR_ROWS)
    category_counts = major_counts | {
        item: n for item, n in counts.items() if n >= minor_threshold
    }
    is_categorical = 2 * sum(major_counts.values()) >= total_rows
    return (
        sorted(category_counts)
        if is_categorical and sum(category_counts.values()) >= MIN_SUPPORT * total_rows
        else []
    )
