"""Consecutive row numbering, globally or per group, without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from tallyward.functions.columns import ColumnOrName, column
from tallyward.operators.skew import find_hot_keys, sample_for_skew
from tallyward.sources.folders import materialize

# monotonically_increasing_id() stores the row index in its low 33 bits and the partition id above them.
_ROW_BITS = 33

_PARTITION_ID = "_origin"
_LOCAL_INDEX = "_place"
_GROUP = "_group"
_GROUP_OFFSET = "_group_start"


def to_sort_keys(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Convert column names to ascending, nulls-last sort keys, leaving expressions unchanged."""
    return [
        column(key).asc_nulls_last() if isinstance(key, str) else key
        for key in order_by
    ]


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a global row number column that counts from ``start`` in the given order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. Ties get consecutive numbers. The input partition id acts as a
    tiebreaker so that heavily duplicated rows can span partitions. The sorted rows are materialized
    before counting, which keeps the numbers stable if an executor is lost.
    """
    order_by = to_sort_keys(order_by)
    indexed_df = materialize(
        df.withColumn(_PARTITION_ID, spark_partition_id())
        .repartitionByRange(*order_by, _PARTITION_ID)
        .sortWithinPartitions(*order_by)
        .withColumn(_LOCAL_INDEX, monotonically_increasing_id())
        .drop(_PARTITION_ID)
    )
    range_id = shiftright(_LOCAL_INDEX, _ROW_BITS).cast("int")
    # Collect one count per partition. The first partition always writes a file, so one file means one partition.
    has_multiple_partitions = len(indexed_df.inputFiles()) > 1
    partition_sizes = (
        dict(indexed_df.groupBy(range_id).count().collect())
        if has_multiple_partitions
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), range_id
    )
    row_number = partition_offset + col(_LOCAL_INDEX).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.select(row_number.alias(output_column), *map(column, df.columns))


def add_row_number_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
    *,
    subgroup_by: Sequence[str] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key, treating null keys as equal.

    Regular keys are numbered with a window function. Hot keys would create straggler tasks, so their
    rows use :func:`add_row_number` instead. See ``lookup_join`` for ``sample``.

    ``subgroup_by`` names low-cardinality columns, such as the side of a comparison, whose values are
    numbered separately within a key. The key's rows still share a partition, so grouping by the
    key afterwards needs no second shuffle.
    """
    group_columns = [*map(column, keys), *map(column, subgroup_by)]
    window = Window.partitionBy(*group_columns).orderBy(*to_sort_keys(order_by))

    def number_with_window(regular_df: DataFrame) -> DataFrame:
        partitioned_df = regular_df.repartition(*map(column, keys))
        return partitioned_df.withColumn(
            output_column, F.row_number().over(window).cast("bigint")
        )

    hot_keys = find_hot_keys(sample_for_skew(df) if sample is None else sample, keys)
    if not hot_keys:
        return number_with_window(df)

    is_hot = hot_keys.pieces() > 1
    numbered_df = add_row_number(
        hot_keys.uncrowd(df.filter(is_hot)),
        [*keys, *subgroup_by, *order_by],
        output_column,
    )
    numbered_df = numbered_df.withColumn(_GROUP, struct(*group_columns))
    offsets_df = numbered_df.groupBy(_GROUP).agg(
        F.min(output_column).alias(_GROUP_OFFSET)
    )
    # Safe to broadcast: one row per hot group, and the partition count bounds the number of hot keys.
    renumbered_df = numbered_df.join(broadcast(offsets_df), _GROUP).select(
        *map(column, df.columns),
        (col(output_column) - col(_GROUP_OFFSET) + 1).alias(output_column),
    )
    return number_with_window(df.filter(~is_hot)).unionByName(renumbered_df)


def get_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the key and ``order_by`` columns of each key's first row, sorted ascending with nulls last.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the
    shuffle. ``count_as`` names an optional output column for each key's row count.
    """
    sort_fields = []
    for position, name in enumerate(order_by):
        sort_fields += [column(name).isNull().alias(f"_null_{position}"), column(name)]
    grouped_df = df.groupBy(*map(column, keys)).agg(
        F.min(struct(*sort_fields)).alias("_first"), count("*").alias("_count")
    )
    return grouped_df.select(
        *map(column, keys),
        *(col("_first")[name].alias(name) for name in order_by),
        *([col("_count").alias(count_as)] if count_as else []),
    )


def canonicalize_order(df: DataFrame, output_column: str = "row_no") -> DataFrame:
    """Sort columns by name and number rows by all columns, so exports can be compared by position."""
    columns = sorted(df.columns)
    hot_keys = find_hot_keys(sample_for_skew(df), columns)
    return add_row_number(
        hot_keys.uncrowd(df.select(*map(column, columns))), columns, output_column
    )
