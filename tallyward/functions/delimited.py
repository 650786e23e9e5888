"""Expressions for parsing and formatting the fields of a CSV record.

A field either contains no quotes or is fully double-quoted, with inner quotes doubled. Unlike
Spark's ``from_csv``, these expressions neither require one schema for all rows nor silently repair
malformed quoting. The patterns never backtrack, so they run in time linear in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tallyward.functions.columns import ColumnOrName, column
from tallyward.functions.text import matches_whole

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_CONTENT_AFTER_COMMA_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^",]*+)'


def has_valid_quoting(line: ColumnOrName) -> Column:
    """Check whether every field in the line has valid quoting."""
    return ~column(line).contains('"') | matches_whole(
        line, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a well-formed line into fields, removing outer quotes but leaving inner ones escaped.

    Callers apply :func:`unescape` to the few fields they select, which avoids a higher-order
    function over the array and so preserves whole-stage code generation.
    """
    line = column(line)
    return when(
        line.contains('"'),
        regexp_extract_all(
            concat(lit(","), line), lit(_CONTENT_AFTER_COMMA_PATTERN), 1
        ),
    ).otherwise(split(line, ","))


def unescape(field: ColumnOrName) -> Column:
    """Unescape the doubled quotes in a field returned by :func:`split_raw_fields`."""
    return replace(column(field), lit('""'), lit('"'))


def join_fields(fields: ColumnOrName) -> Column:
    """Join an array of strings into a CSV record, quoting fields where needed."""

    def quote(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)

    return array_join(transform(column(fields), quote), ",", "")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` case-insensitively; return null for anything else."""
    return when(matches_whole(text, "(?i)true|false"), column(text).try_cast("boolean"))
