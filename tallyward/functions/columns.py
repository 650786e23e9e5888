"""Helpers for naming columns safely, combining conditions and handling missing values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType

ColumnOrName = Column | str


def column(name: ColumnOrName) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    if isinstance(name, Column):
        return name
    return expr("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name based on ``candidate`` that collides with no column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def any_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(column(col)) for col in columns)


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(column(value), lit(None))


def missing_as_null(df: DataFrame, name: str) -> Column:
    """Return the named column, replacing NaN with null if it has a floating-point type.

    Spark orders NaN above every number, so it would otherwise pass a null check and violate an
    upper bound. Checks treat it as missing instead.
    """
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return nan_as_null(name)
    return column(name)
