"""Helpers for unioning DataFrames so that they can share a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit

from tallyward.functions.columns import column

SIDE = "_side"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def labelled(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal label columns, such as the dataset name."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_with_side(sides: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union the selected columns, tagging each row with its input index for :func:`is_side`."""
    return union_all(
        df.select(*map(column, columns), lit(index).alias(SIDE))
        for index, df in enumerate(sides)
    )


def is_side(index: int) -> Column:
    """Return whether a :func:`union_with_side` row came from the input at ``index``."""
    return col(SIDE) == index


def count_by_side(sides: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Count each input's rows per group in one aggregation, naming each count by its key in ``sides``."""
    counts = [count_if(is_side(index)).alias(name) for index, name in enumerate(sides)]
    return union_with_side(sides.values(), by).groupBy(*map(column, by)).agg(*counts)


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Compute all aggregate structs in a single pass and return one row per struct."""
    return df.agg(array(*structs).alias("results")).select(inline("results"))
