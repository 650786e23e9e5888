"""Tests for column expressions, using plain Python as the reference where possible."""

from __future__ import annotations

import csv
import io
import math
import random
import struct
import sys
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, transform, when

from tallyward.functions import dates, delimited, markup, numbers, text
from tallyward.functions.columns import column
from tallyward.functions.grids import Grid
from tests.support.markup import cell

BATCH_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def apply(frame):
    """Return a function that evaluates an expression for each value, passed as column ``x``."""

    def evaluate(expression, values, data_type="string"):
        df = frame(f"x {data_type}", *((value,) for value in values))
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate


def test_whitespace_matches_unicode_property():
    # Python also treats the four information separators as whitespace; Unicode does not.
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_strip_removes_only_leading_and_trailing_whitespace(apply):
    padded = f"{text.WHITE_SPACE}a \t b{text.WHITE_SPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    assert apply(text.strip("x"), [padded, zero_width, " ", None]) == [
        "a \t b",
        zero_width,
        "",
        None,
    ]


def test_full_name_treats_null_part_as_empty(apply):
    assert apply(text.full_name("x", lit("Lee")), ["Ann", None]) == ["Ann Lee", "Lee"]
    assert apply(text.full_name("x", lit("Lee"), stripped=False), [None]) == [" Lee"]


def test_patterns_are_anchored(apply):
    values = ["ab", "ab\n", "abc", "cab"]
    assert apply(text.matches_whole("x", "a|ab"), values) == [True, False, False, False]
    assert apply(text.matches_start("x", "x|ab"), values) == [True, True, True, False]
    assert apply(text.matches_start("x", r"\w"), ["\xe9"]) == [True]


def test_column_escapes_dots_and_backticks(frame):
    assert frame("`a.b` int, `c``d` int", (1, 2)).select(
        column("a.b"), column("c`d")
    ).first() == (1, 2)


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [(297, 8, 37.13), (-297, 8, -37.13), (201, 200, 1.01), (1, 0, None)],
)
def test_rounded_mean_rounds_half_away_from_zero(apply, total, count, mean):
    assert apply(numbers.rounded_mean("x", lit(count)), [total], "bigint") == [mean]


def test_shortest_decimal_round_trips_and_matches_numpy_length(apply):
    rng = random.Random(1)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000))
    values = [
        *filter(math.isfinite, random_doubles),
        *(rng.uniform(0, 100) for _ in range(500)),
    ]
    for value, formatted in zip(
        values,
        apply(numbers.format_shortest_decimal("x"), values, "double"),
        strict=True,
    ):
        shortest = np.format_float_positional(value, trim="-")
        assert float(formatted) == value
        assert len(formatted.rstrip("0")) == len(shortest.rstrip("0"))


def test_utc_conversion_handles_ambiguous_dst_hour(apply):
    instants = [datetime(2001, 10, 28, hour, 30, 0, 1, UTC) for hour in (5, 6)]
    naive_times = [instant.replace(tzinfo=None) for instant in instants]
    assert apply(dates.to_utc_ntz("x"), instants, "timestamp") == naive_times
    assert apply(dates.truncate_to_utc_hour("x"), instants, "timestamp") == [
        datetime(2001, 10, 28, h) for h in (5, 6)
    ]


def test_from_epoch_nanos_floors_negative_values(apply):
    assert apply(dates.from_epoch_nanos("x"), [-1], "bigint") == [
        datetime(1969, 12, 31, 23, 59, 59, 999999)
    ]


def test_is_in_month_includes_first_and_last_day(apply):
    days = [date(2000, 1, 31), date(2000, 2, 1), date(2000, 2, 29), date(2000, 3, 1)]
    assert apply(dates.is_in_month("x", "2000-02"), days, "date") == [
        False,
        True,
        True,
        False,
    ]


@BATCH_SETTINGS
@given(records=st.lists(st.lists(st.text('a," \\\xe9'), min_size=1), min_size=100))
def test_parses_fields_written_by_python_csv(apply, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    fields = transform(
        delimited.split_raw_fields("x"), lambda field: delimited.unescape(field)
    )
    assert (
        apply(when(delimited.has_valid_quoting("x"), fields), map(to_csv_line, records))
        == records
    )


@BATCH_SETTINGS
@given(records=st.lists(st.lists(st.text('a,"\r\n '), min_size=2), min_size=100))
def test_python_csv_reads_joined_fields(apply, records):
    lines = apply(delimited.join_fields("x"), records, "array<string>")
    assert list(csv.reader(io.StringIO("\n".join(lines), newline=""))) == records


def test_long_csv_lines_and_html_pages_do_not_cause_stack_overflow(apply):
    line = '"' + 'a""' * 200_000 + '"' + ",b" * 200_000
    field_count = when(
        delimited.has_valid_quoting("x"), size(delimited.split_raw_fields("x"))
    )
    assert apply(field_count, [line]) == [200_001]
    html = f"<!--{'-x' * 200_000}-->" + cell("<b>a</b>" * 200_000) + cell("b") * 50_000
    cells = markup.extract_element_contents(
        markup.strip_comments("x"), "text", "cell-text"
    )
    assert apply(size(cells), [html]) == [50_001]
    assert apply(markup.extract_visible_text(cells[0]), [html]) == ["a" * 200_000]


def test_grid_requires_at_least_one_column():
    with pytest.raises(ValueError, match="at least one column"):
        Grid("cells", 0)
