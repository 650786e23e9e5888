"""Database-style column constraints, enforced before rows are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from tallyward.functions.columns import any_of
from tallyward.quality.checks import MaxLength, NotNull, RowCheck
from tallyward.sources.specs import TableSpec

REJECT_REASON_COLUMN = "reject_reason"


def row_constraints(spec: TableSpec) -> list[RowCheck]:
    """Return a not-null check for every column, plus the spec's maximum length checks."""
    return [
        *(NotNull([name]) for name in spec.columns),
        *(MaxLength(name, limit) for name, limit in spec.max_lengths.items()),
    ]


def first_violated_constraint(df: DataFrame, spec: TableSpec) -> Column:
    """Return each row's first violated constraint, e.g. ``not_null: city``, or null if it is valid."""
    return coalesce(
        *(
            when(c.is_violated(df), f"{c.name}: {c.subject}")
            for c in row_constraints(spec)
        )
    )


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that satisfy all of the table's constraints."""
    return df.filter(~_violates_any_constraint(df, spec))


def filter_rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that violate a constraint, with a ``reject_reason`` column."""
    return df.filter(_violates_any_constraint(df, spec)).withColumn(
        REJECT_REASON_COLUMN, first_violated_constraint(df, spec)
    )


def _violates_any_constraint(df: DataFrame, spec: TableSpec) -> Column:
    return any_of(check.is_violated(df) for check in row_constraints(spec))
