"""Source-to-target checks driven by column mappings or a table of expected values.

A mapping declares that ``target_column`` of ``target_table`` is derived from ``source_column`` of
``source_table``. Its ``transformation`` is only a label; null or ``none`` means a direct copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    create_map,
    lit,
    try_element_at,
    when,
)

from tallyward.functions.columns import column, missing_as_null
from tallyward.operators.numbering import get_first_per_key
from tallyward.operators.skew import lookup_join
from tallyward.operators.stacking import count_by_side, union_all
from tallyward.quality.results import Outcome, explode_outcomes, passed_if
from tallyward.session import collect_settings, create_small_df

_PLAIN_COPY = (None, "none")
_VALUES_DDL = (
    "mapping_id bigint, status string, mismatches bigint, compared_pairs bigint"
)


def get_mapped_target_columns(document: Mapping[str, Any], dataset: str) -> list[str]:
    """Return a dataset's target columns from a mapping document, such as parsed YAML.

    The expected format is ``{dataset: {"columns": [{"target_column": ...}]}}``, optionally nested
    under ``datasets``. Entries without a target column are ignored.
    """
    entry = document.get("datasets", document).get(dataset) or {}
    targets = (mapping.get("target_column") for mapping in entry.get("columns") or ())
    return [target for target in targets if target is not None]


def validate_mapped_columns(
    mappings_df: DataFrame, table_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Check that each mapping's source and target columns exist in ``table_columns``.

    If a table is not listed, its flag is null and the mapping is skipped.
    """
    entries = ((lit(table), lit(list(names))) for table, names in table_columns.items())
    catalog = create_map(*chain.from_iterable(entries)).cast(
        "map<string, array<string>>"
    )

    def column_exists(side: str) -> Column:
        names = try_element_at(catalog, f"{side}_table")
        has_column = coalesce(array_contains(names, col(f"{side}_column")), lit(False))
        return when(names.isNotNull(), has_column).alias(f"{side}_found")

    in_source = col("source_found")
    in_target = col("target_found")
    status = when(in_source.isNull() | in_target.isNull(), "skipped").otherwise(
        passed_if(in_source & in_target)
    )
    return mappings_df.select(
        "mapping_id", column_exists("source"), column_exists("target")
    ).withColumn("status", status)


def compare_mapped_values(
    mappings_df: DataFrame,
    source_df: DataFrame,
    source_key: str,
    target_df: DataFrame,
    target_key: str,
) -> DataFrame:
    """For each direct-copy mapping, count value mismatches among row pairs with matching keys.

    Other mappings are ``ignored``; a missing column or type mismatch is an ``error``. The join is
    never materialised: a key with s source rows and t target rows has s * t pairs, and the same
    product grouped by key and value gives the number of matching pairs.
    """
    source_types = dict(source_df.dtypes)
    target_types = dict(target_df.dtypes)
    comparable_mappings, not_run_results = [], []
    for mapping in collect_settings(mappings_df):
        source_type = source_types.get(mapping.source_column)
        if mapping.transformation not in _PLAIN_COPY:
            not_run_results.append((mapping.mapping_id, "ignored", None, None))
        elif source_type is None or source_type != target_types.get(
            mapping.target_column
        ):
            not_run_results.append((mapping.mapping_id, "error", None, None))
        else:
            comparable_mappings.append(mapping)

    def count_matching_pairs(
        label: str, source_column: str, target_column: str
    ) -> DataFrame:
        sides = {
            "source_rows": _select_key_values(source_df, source_key, source_column),
            "target_rows": _select_key_values(target_df, target_key, target_column),
        }
        pair_count = col("source_rows") * col("target_rows")
        return count_by_side(sides, ["key", "value"]).select(
            lit(label).alias("label"), pair_count.alias("pairs")
        )

    def sum_pairs(label: str) -> Column:
        return coalesce(F.sum(when(col("label") == label, col("pairs"))), lit(0)).alias(
            label
        )

    mapped_columns = {
        str(m.mapping_id): (m.source_column, m.target_column)
        for m in comparable_mappings
    }
    comparisons = {"total_rows": (source_key, target_key), **mapped_columns}
    pair_counts_df = union_all(
        count_matching_pairs(label, *names) for label, names in comparisons.items()
    )
    outcomes = [
        Outcome(label, col("total_rows") - column(label)) for label in mapped_columns
    ]
    results_df = explode_outcomes(
        pair_counts_df.agg(*map(sum_pairs, comparisons)), outcomes
    ).selectExpr(
        "CAST(check_name AS bigint) AS mapping_id",
        "status",
        "violations AS mismatches",
        "total_rows AS compared_pairs",
    )
    return results_df.unionByName(
        create_small_df(mappings_df.sparkSession, not_run_results, _VALUES_DDL)
    )


def compare_first_matches(
    expected_df: DataFrame,
    actual_df: DataFrame,
    key_column: str,
    value_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Check that each expected key exists and that its first matching row has the expected value.

    Both DataFrames must contain ``key_column`` and ``value_column``. Ties in ``order_by`` are
    broken by the lowest value. The values are returned as ``expected_NAME`` and ``actual_NAME``,
    with a status of ``passed``, ``mismatch`` or ``no_row``.
    """
    expected_column = f"expected_{value_column}"
    actual_column = f"actual_{value_column}"
    first_rows_df = get_first_per_key(
        actual_df, [key_column], [*order_by, value_column], count_as="_matches"
    )
    joined_df = lookup_join(
        expected_df.withColumnRenamed(value_column, expected_column),
        first_rows_df.select(
            column(key_column), column(value_column).alias(actual_column), "_matches"
        ),
        [key_column],
        "left",
    )
    status = (
        when(col("_matches").isNull(), "no_row")
        .when(column(expected_column).eqNullSafe(column(actual_column)), "passed")
        .otherwise("mismatch")
    )
    return joined_df.withColumn("status", status).drop("_matches")


def _select_key_values(df: DataFrame, key_column: str, value_column: str) -> DataFrame:
    key_values_df = df.select(
        column(key_column).alias("key"),
        missing_as_null(df, value_column).alias("value"),
    )
    return key_values_df.filter(col("key").isNotNull())
