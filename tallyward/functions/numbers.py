"""Exact means, and strict number parsing and formatting.

Spark's casts accept values that a feed should not contain (``NaN``, ``1e3``, ``5d``), so strings
are validated against a pattern before casting. Nothing here depends on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    left,
    length,
    lit,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    sequence,
    substr,
    substring_index,
    transform,
    try_divide,
    when,
)

from tallyward.functions.columns import ColumnOrName, column
from tallyward.functions.text import matches_whole

SIGNED_NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
PLAIN_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
PLAIN_INTEGER_PATTERN = r"-?[0-9]++"

_WHOLE_NUMBER_PATTERN = r"\A([+-]?[0-9]++)(?:\.0++)?\z"
_DOUBLE_DIGITS = 17
_ALWAYS_SHORTEST_LENGTH = 16


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide integer ``total`` by ``count`` to two decimal places; return null if there are no values.

    Ties round away from zero. The division uses decimals because, as a double, a mean such as
    1.005 is just below the midpoint and would be rounded down.
    """
    mean = try_divide(
        column(total).cast("decimal(20,0)"), column(count).cast("decimal(20,0)")
    )
    return F.round(mean, 2).cast("double")


def parse_number(
    text: ColumnOrName, data_type: str, pattern: str = SIGNED_NUMBER_PATTERN
) -> Column:
    """Parse a string as a number; return null unless it matches the pattern and fits the type.

    Decimals are rounded to the type's scale, with ties rounding away from zero.
    """
    return when(matches_whole(text, pattern), column(text).try_cast(data_type))


def parse_whole_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as an integer; ``30.0`` is accepted, while ``30.5`` and overflows return null."""
    return regexp_extract(column(text), _WHOLE_NUMBER_PATTERN, 1).try_cast(data_type)


def format_shortest_decimal(value: ColumnOrName) -> Column:
    """Format a double as the shortest decimal string that round-trips: ``58``, ``37.5``, ``0.0001``.

    Never uses scientific notation. Returns null for NaN and infinities.
    """
    value = column(value)
    value_str = value.cast("string")
    is_short = ~value_str.contains("E") & (length(value_str) <= _ALWAYS_SHORTEST_LENGTH)
    sign = when(value < 0, "-").otherwise("")
    return when(
        F.abs(value) < float("inf"),
        when(is_short, regexp_replace(value_str, r"\.0\z", "")).otherwise(
            concat(
                sign, _scientific_to_decimal(_format_shortest_scientific(F.abs(value)))
            )
        ),
    )


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Format a double as ``d.ddde+xx`` with the fewest digits that round-trip.

    The JVM's default formatting is sometimes longer: Java 17 prints 2e23 as 1.9999999999999998E23.
    """
    candidates = transform(
        sequence(lit(0), lit(_DOUBLE_DIGITS - 1)),
        lambda precision: printf(format_string("%%.%de", precision), magnitude),
    )
    return get(F.filter(candidates, lambda text: text.cast("double") == magnitude), 0)


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|e.*", "")
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(
            concat(left(digits, decimal_pos), lit("."), substr(digits, decimal_pos + 1))
        )
    )
