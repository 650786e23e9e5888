"""Table specifications: schema, constraints and partition layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyward.functions.columns import column
from tallyward.functions.dates import month_key
from tallyward.functions.text import underscore_key

PARTITION_FORMS = ("month", "underscore", "bucket")


@dataclass(frozen=True)
class Partitioning:
    """A string partition column derived from a ``source`` column.

    ``form`` selects the transform: ``month`` (``yyyy-MM``), ``underscore`` (spaces become
    underscores) or ``bucket`` (a hash, for keys that have no natural ranges).

    Each write task creates one file per partition it has rows for. For tables with many small
    partitions, ``gathered`` adds a shuffle before the write to reduce the number of small files.
    """

    column: str
    source: str
    form: str
    buckets: int = 1
    gathered: bool = False

    def __post_init__(self) -> None:
        if self.form not in PARTITION_FORMS:
            raise ValueError(
                f"Unknown partition form {self.form!r}; use one of {PARTITION_FORMS}."
            )

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        if self.form == "month":
            return month_key(self.source)
        if self.form == "underscore":
            return underscore_key(self.source)
        return pmod(xxhash64(column(self.source)), lit(self.buckets)).cast("string")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, its data columns with their SQL types, and its maximum string lengths.

    The storage layout is set by ``partitioning`` (partition folders) or ``dated_by`` (each file
    sorted by the date of a ``timestamp_ntz`` column).
    """

    name: str
    columns: Mapping[str, str]
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    dated_by: str | None = None

    @property
    def ddl(self) -> str:
        """The data columns as a DDL schema string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def input_path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``, either one Parquet file or a folder of them."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from an input folder using its declared schema."""
        return spark.read.schema(self.ddl).parquet(self.input_path(data_dir))

    def require_columns(self, spark: SparkSession, data_dir: str) -> None:
        """Raise if the table's files lack a declared column, which :meth:`read` would fill with nulls."""
        actual_columns = {
            name.lower()
            for name in spark.read.parquet(self.input_path(data_dir)).columns
        }
        missing_columns = [
            name for name in self.columns if name.lower() not in actual_columns
        ]
        if missing_columns:
            raise ValueError(
                f"{self.input_path(data_dir)} lacks the columns {missing_columns}."
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, in schema order, and cast them; drop all others."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )
