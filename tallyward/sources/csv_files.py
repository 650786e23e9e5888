"""Read and write CSV folders, preserving commas, quotes, line breaks and whitespace in values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.functions.columns import ColumnOrName
from tallyward.functions.delimited import join_fields

# Spark's defaults escape quotes with a backslash, trim values and drop a NUL before a quote.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write the rows to the CSV folder ``name``, with a header in each file, and return its path."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").options(
        **_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    return path


def write_ragged_csv(
    rows: DataFrame, fields: ColumnOrName, folder: str, name: str
) -> str:
    """Write a string array column as headerless CSV; the field count may vary between rows."""
    path = f"{folder}/{name}"
    rows.select(join_fields(fields)).write.mode("overwrite").text(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV files that share a header; without a schema, types are inferred from all values.

    The job fails if a header does not match the schema or a value cannot be parsed as its type.
    Empty strings are read as null. The line separator is set explicitly because line breaks inside
    values make auto-detection unreliable.
    """
    reader = spark.read.options(
        **_DIALECT,
        lineSep=line_sep,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)
