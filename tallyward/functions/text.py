"""Expressions for string trimming, concatenation and regex matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_instr,
    replace,
)

from tallyward.functions.columns import ColumnOrName, column

# Every character with the Unicode White_Space property. Spark's trim() only removes spaces.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(column(text), lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase a string to normalize it for name and address matching."""
    return lower(strip(text))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(column(text), lit(""))


def full_name(
    first_name: ColumnOrName, last_name: ColumnOrName, *, stripped: bool = True
) -> Column:
    """Join the first and last name with a space, treating nulls as empty strings."""
    joined = concat_ws("", column(first_name), lit(" "), column(last_name))
    return strip(joined) if stripped else joined


def underscore_key(text: ColumnOrName) -> Column:
    """Replace spaces with underscores for use as a directory name; empty strings become null."""
    return empty_as_null(replace(column(text), lit(" "), lit("_")))


def whole_text_regex(pattern: str) -> str:
    """Build the anchored regex used by :func:`matches_whole`."""
    return rf"\A(?:{pattern})\z"


def unicode_regex(pattern: str) -> str:
    """Build the Unicode-aware regex used by :func:`matches_start`."""
    return f"(?Ud){pattern}"


def matches_whole(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a Java regex."""
    return column(text).rlike(whole_text_regex(pattern))


def matches_start(text: ColumnOrName, pattern: str) -> Column:
    r"""Check whether the string starts with a match; ``\w``, ``\d`` and ``\s`` are Unicode-aware.

    The pattern is not wrapped in a group: a trailing comment or unclosed ``\Q`` would consume the ``)``.
    """
    return regexp_instr(column(text), lit(unicode_regex(pattern))) == 1
