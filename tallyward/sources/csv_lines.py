"""Parse many CSV files at once, each using its own header.

The input is a DataFrame of ``file_id``, ``line_no`` and ``line_text``, one record per line. Empty
lines are skipped, a file's header is its first line with valid quoting, and nothing is trimmed. No
step needs a whole file in a single task, so files may be of any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    every,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from tallyward.functions.delimited import (
    has_valid_quoting,
    parse_boolean,
    split_raw_fields,
    unescape,
)
from tallyward.functions.numbers import (
    PLAIN_INTEGER_PATTERN,
    PLAIN_NUMBER_PATTERN,
    parse_number,
)
from tallyward.functions.text import empty_as_null
from tallyward.operators.numbering import add_row_number_by_key
from tallyward.operators.skew import lookup_join, sample_for_skew
from tallyward.sources.folders import list_scan_files, materialize

# Field parsers by data type; each returns null for a value that is invalid for its type.
_PARSERS = {
    "int": lambda field: parse_number(field, "int", PLAIN_INTEGER_PATTERN),
    "bigint": lambda field: parse_number(field, "bigint", PLAIN_INTEGER_PATTERN),
    "double": lambda field: parse_number(field, "double", PLAIN_NUMBER_PATTERN),
    "boolean": parse_boolean,
    "string": lambda field: empty_as_null(unescape(field)),
}
# Candidate types for inference, narrowest first; the fallback is string.
_INFERRED_TYPES = ("bigint", "double", "boolean")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame of lines, with each file's URI as its ``file_id``.

    Every file also gets an empty placeholder line 0, so that empty files appear in the result.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    numbered = add_row_number_by_key(lines, ["file_id"], ["block", "place"], "line_no")
    placeholders = list_scan_files(lines).selectExpr(
        "uri AS file_id", "0L AS line_no", "'' AS line_text"
    )
    return materialize(placeholders.unionByName(numbered.drop("block", "place")))


@dataclass(frozen=True)
class CsvFiles:
    """The lines of many CSV files, plus each file's ``header`` and its line number, ``header_no``."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> CsvFiles:
        """Detect each file's header; a file without a usable line gets an empty header.

        The headers are materialized so they are computed once and joins are planned with their actual size.
        """
        usable_line_no = when(_is_usable(), col("line_no"))
        header_lines = lines.groupBy("file_id").agg(
            F.min(usable_line_no).alias("header_no"),
            min_by("line_text", usable_line_no).alias("line_text"),
        )
        names = coalesce(
            transform(split_raw_fields("line_text"), lambda f: unescape(f)), array()
        )
        return cls(
            lines,
            materialize(
                header_lines.select("file_id", "header_no", names.alias("header"))
            ),
        )

    def rows(self, columns: Mapping[str, str]) -> DataFrame:
        """Parse the accepted data lines into the given columns and types.

        Each column maps to the first header field with exactly the same name. It is null if the file
        has no such field, or if the line's value is missing, empty or invalid for the type.
        """
        positions = {
            f"_at_{i}": array_position("header", name).cast("int") - 1
            for i, name in enumerate(columns)
        }
        values = [
            _PARSERS[data_type](get("fields", position)).alias(name)
            for position, (name, data_type) in zip(
                positions, columns.items(), strict=True
            )
        ]
        return self._accepted(positions).select("file_id", "line_no", *values)

    def rejects(self) -> DataFrame:
        """Return the malformed lines, with ``bad_quoting`` or ``too_many_fields`` as the reason."""
        reason = when(~has_valid_quoting("line_text"), "bad_quoting").when(
            size(split_raw_fields("line_text")) > col("width"), "too_many_fields"
        )
        non_empty_lines = self._with_header(
            self.lines.filter(col("line_text") != ""), {}
        )
        return non_empty_lines.select(
            *self.lines.columns, reason.alias("reject_reason")
        ).filter(col("reject_reason").isNotNull())

    def inferred_types(self) -> DataFrame:
        """Infer the narrowest type that fits all non-empty values, per file and column position."""
        fields = self._accepted({}).select(
            "file_id", posexplode_outer("fields").alias("at", "field")
        )
        column_stats = (
            fields.filter(col("field") != "")
            .groupBy("file_id", "at")
            .agg(
                count("*").alias("filled_values"),
                *(
                    every(_PARSERS[t]("field").isNotNull()).alias(t)
                    for t in _INFERRED_TYPES
                ),
            )
        )
        inferred = when(col("filled_values").isNull(), "empty")
        for data_type in _INFERRED_TYPES:
            inferred = inferred.when(col(data_type), data_type)
        header_columns = self.headers.select(
            "file_id", posexplode("header").alias("at", "column_name")
        )
        return header_columns.join(column_stats, ["file_id", "at"], "left").select(
            "file_id",
            (col("at") + 1).alias("column_no"),
            "column_name",
            inferred.otherwise("string").alias("inferred_type"),
            coalesce("filled_values", lit(0)).alias("filled_values"),
        )

    def header_deviations(self, expected: Sequence[str]) -> DataFrame:
        """Return the missing, extra and misplaced columns in each file's header."""
        header = col("header")
        expected_header = lit(list(expected))

        def index_of(name: Column) -> Column:
            return array_position(header, name) - 1

        extra = F.filter(
            header, lambda name, i: ~name.isin(*expected) | (index_of(name) != i)
        )
        misplaced = F.filter(
            expected_header,
            lambda name, i: (index_of(name) >= 0) & (index_of(name) != i),
        )
        return self.headers.select(
            "file_id",
            array_except(expected_header, header).alias("missing_columns"),
            extra.alias("extra_columns"),
            misplaced.alias("misplaced_columns"),
        )

    def _accepted(self, header_exprs: Mapping[str, Column]) -> DataFrame:
        lines = self._with_header(self.lines.filter(_is_usable()), header_exprs)
        data = lines.filter(col("line_no") > col("header_no"))
        return data.withColumn("fields", split_raw_fields("line_text")).filter(
            size("fields") <= col("width")
        )

    def _with_header(
        self, lines: DataFrame, header_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Join each line to its file's header metadata, excluding the header array itself."""
        metadata = self.headers.withColumns(
            {"width": size("header"), **header_exprs}
        ).drop("header")
        return lookup_join(
            lines, metadata, ["file_id"], sample=sample_for_skew(self.lines)
        )


def _is_usable() -> Column:
    return (col("line_text") != "") & has_valid_quoting("line_text")
