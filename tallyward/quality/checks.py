"""Single-table data quality checks.

Each check is a value object that builds one aggregate expression counting its violations, so any
number of checks on a table can share one scan; see ``results.run_checks``. Both null and NaN are
treated as missing. Column names must match exactly and are case-sensitive.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    isnull,
    length,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from tallyward.functions.columns import any_null, column, missing_as_null
from tallyward.functions.numbers import SIGNED_NUMBER_PATTERN
from tallyward.functions.text import (
    matches_start,
    matches_whole,
    strip,
    unicode_regex,
    whole_text_regex,
)
from tallyward.operators.numbering import add_row_number_by_key
from tallyward.sources.specs import Partitioning


class InvalidCheck(ValueError):
    """Raised when a check cannot run on a table, e.g. because a required column is missing."""


def require_column(
    df: DataFrame, name: str, expected_type: type[DataType] = DataType
) -> None:
    """Raise :class:`InvalidCheck` unless the column exists and has the expected type."""
    if name not in df.columns:
        raise InvalidCheck(f"There is no column {name!r} among {df.columns}.")
    data_type = df.schema[name].dataType
    if not isinstance(data_type, expected_type):
        raise InvalidCheck(
            f"{name} is {data_type.simpleString()}, not a {expected_type.__name__}."
        )


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """Base class for data quality checks.

    ``label`` overrides ``kind`` as the check's name in the results, ``skip`` disables the check,
    and ``known_issue`` reports it as ``xfailed`` or ``xpassed`` so that it does not fail a run.
    """

    kind: ClassVar[str]
    input_type: ClassVar[type[DataType]] = DataType
    violations_without_rows: ClassVar[int] = 0

    label: str | None = None
    skip: bool = False
    known_issue: bool = False

    @property
    def name(self) -> str:
        """The check's name in the results."""
        return self.label or self.kind

    @property
    def inputs(self) -> Sequence[str]:
        """The names of the required input columns."""
        return ()

    @property
    def subject(self) -> str | None:
        """The input columns as shown in the results, or None for a table-level check."""
        return ", ".join(self.inputs) or None

    def validate(self, df: DataFrame) -> None:
        """Raise :class:`InvalidCheck` unless the check can run on this DataFrame."""
        for name in self.inputs:
            require_column(df, name, self.input_type)

    @abstractmethod
    def violations(self, df: DataFrame) -> Column:
        """Return an aggregate expression that counts violations."""


class RowCheck(Check):
    """Base class for checks that evaluate each row independently."""

    @abstractmethod
    def is_violated(self, df: DataFrame) -> Column:
        """Return a predicate that is true for failing rows; false and null both pass."""

    def violations(self, df: DataFrame) -> Column:
        return count_if(self.is_violated(df))

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        self.validate(df)
        return df.filter(self.is_violated(df))


@dataclass(frozen=True)
class _OnColumn(Check, ABC):
    column: str

    @property
    def inputs(self) -> Sequence[str]:
        return [self.column]


@dataclass(frozen=True)
class _OnColumns(Check, ABC):
    columns: Sequence[str] = ()

    @property
    def inputs(self) -> Sequence[str]:
        return self.columns

    def values(self, df: DataFrame) -> dict[str, Column]:
        """Return the checked columns by name, with missing values converted to null."""
        return {name: missing_as_null(df, name) for name in self.columns or df.columns}


@dataclass(frozen=True)
class NotEmpty(Check):
    """Check that the table has at least one row."""

    kind = "not_empty"
    violations_without_rows = 1

    def violations(self, df: DataFrame) -> Column:
        return expr("if(count(*) = 0, 1, 0)")


@dataclass(frozen=True)
class NotNull(_OnColumns, RowCheck):
    """Check that the given columns (default: all) have no missing values."""

    kind = "not_null"

    def is_violated(self, df: DataFrame) -> Column:
        return any_null(self.values(df).values())


@dataclass(frozen=True)
class Unique(_OnColumns):
    """Check for duplicates on the given columns (default: all). Missing values compare equal."""

    kind = "unique"

    def violations(self, df: DataFrame) -> Column:
        # A struct is never null, so keys containing nulls are included in the distinct count.
        return count("*") - count_distinct(struct(*self.values(df).values()))

    def offenders(self, df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Return duplicates after each key's first row, with ``copy_no``. Orders by all columns by default."""
        self.validate(df)
        keys = self.values(df)
        numbered_df = add_row_number_by_key(
            df.withColumns(keys), list(keys), order_by or df.columns, "copy_no"
        )
        return numbered_df.filter(col("copy_no") > 1)


@dataclass(frozen=True)
class PrimaryKey(_OnColumn):
    """Check a primary key. Missing values and duplicates after the first occurrence are violations."""

    kind = "primary_key"

    def violations(self, df: DataFrame) -> Column:
        return count("*") - count_distinct(missing_as_null(df, self.column))


@dataclass(frozen=True)
class ValueRange(_OnColumn, RowCheck):
    """Check that values are within inclusive bounds, each of which is optional. Missing values pass."""

    kind = "value_range"
    input_type = NumericType
    low: float | None = None
    high: float | None = None

    def is_too_low(self, df: DataFrame) -> Column:
        """Return a predicate for values below the lower bound."""
        return missing_as_null(df, self.column) < lit(self.low)

    def is_too_high(self, df: DataFrame) -> Column:
        """Return a predicate for values above the upper bound."""
        return missing_as_null(df, self.column) > lit(self.high)

    def is_violated(self, df: DataFrame) -> Column:
        return self.is_too_low(df) | self.is_too_high(df)


@dataclass(frozen=True)
class Between(ValueRange):
    """Same as :class:`ValueRange`, except that missing values fail."""

    kind = "between"

    def is_violated(self, df: DataFrame) -> Column:
        return super().is_violated(df) | isnull(missing_as_null(df, self.column))


@dataclass(frozen=True)
class AllowedValues(_OnColumn, RowCheck):
    """Check that every value is in ``values``. Missing values fail unless it contains None."""

    kind = "allowed_values"
    values: Sequence[Any]

    def is_violated(self, df: DataFrame) -> Column:
        value = missing_as_null(df, self.column)
        is_allowed = value.isin(
            [allowed for allowed in self.values if allowed is not None]
        )
        return when(isnull(value), None not in self.values).otherwise(~is_allowed)

    def unexpected_values(self, df: DataFrame) -> DataFrame:
        """Return each distinct ``unexpected_value`` with its ``row_count``."""
        value = missing_as_null(df, self.column).alias("unexpected_value")
        return self.offenders(df).groupBy(value).agg(count("*").alias("row_count"))


@dataclass(frozen=True)
class Pattern(_OnColumn, RowCheck):
    """Check that strings match a Java regex from the start, or in full if ``whole`` is set. Nulls fail."""

    kind = "pattern"
    input_type = StringType
    pattern: str
    whole: bool = False

    def validate(self, df: DataFrame) -> None:
        super().validate(df)
        build_regex = whole_text_regex if self.whole else unicode_regex
        try:
            for regex in (self.pattern, build_regex(self.pattern)):
                df.sparkSession._jvm.java.util.regex.Pattern.compile(regex)
        except IllegalArgumentException as error:
            raise InvalidCheck(f"{self.pattern!r} is no regular expression.") from error

    def is_violated(self, df: DataFrame) -> Column:
        matches = matches_whole if self.whole else matches_start
        return ~coalesce(matches(self.column, self.pattern), lit(False))


@dataclass(frozen=True)
class MaxLength(_OnColumn, RowCheck):
    """Check that strings have at most ``limit`` code points, including whitespace."""

    kind = "max_length"
    input_type = StringType
    limit: int

    def is_violated(self, df: DataFrame) -> Column:
        return length(column(self.column)) > self.limit


@dataclass(frozen=True)
class Precision(_OnColumn, RowCheck):
    """Check that numeric strings fit ``decimal_type``. Non-numeric strings are ignored."""

    kind = "precision"
    input_type = StringType
    decimal_type: str

    def is_violated(self, df: DataFrame) -> Column:
        text = strip(self.column)
        return matches_whole(text, SIGNED_NUMBER_PATTERN) & isnull(
            text.try_cast(self.decimal_type)
        )


@dataclass(frozen=True)
class InExpectedPartition(RowCheck):
    """Check that the partition column matches the value derived from its source column."""

    kind = "partition"
    partitioning: Partitioning

    @property
    def inputs(self) -> Sequence[str]:
        return [self.partitioning.column, self.partitioning.source]

    def is_violated(self, df: DataFrame) -> Column:
        actual = column(self.partitioning.column).cast("string")
        return ~equal_null(actual, self.partitioning.value())


@dataclass(frozen=True)
class KeyHasValue(Check):
    """Check that a row with ``key_column = key`` exists and the first by ``order`` has the expected value."""

    kind = "key_has_value"
    violations_without_rows = 1
    key_column: str
    key: Any
    column: str
    expected: Any
    order: str

    @property
    def inputs(self) -> Sequence[str]:
        return [self.key_column, self.column, self.order]

    def violations(self, df: DataFrame) -> Column:
        is_mismatch = ~equal_null(missing_as_null(df, self.column), lit(self.expected))
        sort_key = when(column(self.key_column) == self.key, column(self.order))
        return coalesce(min_by(is_mismatch, sort_key), lit(True)).cast("bigint")


@dataclass(frozen=True)
class RequiredColumns(Check):
    """Check that the required columns exist. Each missing column is a violation; extras are allowed.

    If columns have since been added to the table, pass its original columns as ``present``.
    """

    kind = "required_columns"
    columns: Sequence[str]
    present: Sequence[str] | None = None

    def violations(self, df: DataFrame) -> Column:
        return lit(len(set(self.columns) - set(self.present or df.columns)))


@dataclass(frozen=True)
class ExactColumns(Check):
    """Check that the table has exactly the given columns, in order."""

    kind = "columns"
    columns: Sequence[str]

    def violations(self, df: DataFrame) -> Column:
        return lit(int(list(self.columns) != df.columns))
