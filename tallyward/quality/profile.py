"""Column profiling with exact statistics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, stack

from tallyward.functions.columns import column
from tallyward.operators.stacking import union_all
from tallyward.session import create_small_df

_COUNTS = ("total_rows", "null_rows", "distinct_values", "top_value_rows")


def profile_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, distinct and top-value counts and maximum string length per dataset column.

    Columns of the same type are unpivoted together and share a shuffle, without casting. Each column
    is read once, and partial aggregation collapses frequent values before the shuffle.
    """
    profiled_columns = []
    dfs_by_type = defaultdict(list)
    for dataset, df in datasets.items():
        stack_args_by_type = defaultdict(list)
        for name, data_type in df.dtypes:
            stack_args_by_type[data_type] += [lit(len(profiled_columns)), column(name)]
            profiled_columns.append((len(profiled_columns), dataset, name))
        for data_type, stack_args in stack_args_by_type.items():
            stack_expr = stack(lit(len(stack_args) // 2), *stack_args).alias(
                "column_no", "value"
            )
            dfs_by_type[data_type].append(df.select(stack_expr))

    frequencies_df = union_all(
        _count_value_frequencies(union_all(dfs), t) for t, dfs in dfs_by_type.items()
    )
    stats_df = frequencies_df.groupBy("column_no").agg(
        expr("sum(row_count) AS total_rows"),
        expr("sum(row_count) FILTER (WHERE is_null) AS null_rows"),
        expr("count_if(NOT is_null) AS distinct_values"),
        expr("max(row_count) FILTER (WHERE NOT is_null) AS top_value_rows"),
        expr("max(length) AS max_length"),
    )
    spark = stats_df.sparkSession
    columns_df = create_small_df(
        spark, profiled_columns, "column_no int, dataset string, column_name string"
    )
    return (
        columns_df.join(stats_df, "column_no", "left")
        .fillna(0, _COUNTS)
        .drop("column_no")
    )


def _count_value_frequencies(values_df: DataFrame, data_type: str) -> DataFrame:
    """Count rows per column and distinct value, keeping only the value's null flag and length."""
    length = F.length("value") if data_type == "string" else lit(None).cast("int")
    counts_df = values_df.groupBy("column_no", "value").agg(
        count("*").alias("row_count")
    )
    return counts_df.select(
        "column_no",
        "row_count",
        isnull("value").alias("is_null"),
        length.alias("length"),
    )
