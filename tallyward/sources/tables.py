"""Parquet tables that persist across job runs. Each table supports one writer at a time."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallyward.functions.dates import to_calendar_date
from tallyward.sources import folders
from tallyward.sources.specs import TableSpec

BATCH = "batch"
DAY = "day"

_HIGH_WATERMARK = "_highest"


def generate_batch_name(label: str) -> str:
    """Generate a unique batch name from the label, the UTC time and a random suffix."""
    return f"{label}.{datetime.now(UTC):%Y%m%dT%H%M%S}.{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class _ParquetTable:
    spark: SparkSession
    folder: str
    spec: TableSpec

    @property
    def path(self) -> str:
        """The table's root folder, named after the table."""
        return f"{self.folder}/{self.spec.name}"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return folders.exists(self.spark, self.path)

    def _read(self, extra_columns: Iterable[str], *paths: str) -> DataFrame:
        return self.spark.read.schema(
            ", ".join([self.spec.ddl, *extra_columns])
        ).parquet(*paths)

    def _overwrite(
        self, df: DataFrame, partition_column: str, overwrite_mode: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(partition_column).parquet(self.path)


class PartitionedTable(_ParquetTable):
    """A table that is updated by overwriting partitions, such as a mart."""

    def read(self) -> DataFrame:
        """Read the current rows, with the partition column as a string, never a number or date."""
        return self._read([f"{self.spec.partitioning.column} string"], self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        self._publish(df, "dynamic")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(df, "static")

    def _publish(self, df: DataFrame, overwrite_mode: str) -> None:
        partitioning = self.spec.partitioning
        df = self.spec.conform(df).withColumn(partitioning.column, partitioning.value())
        if partitioning.gathered:
            # Unlike repartitioning, rebalancing splits a partition that is too big for one task.
            df = df.hint("rebalance", partitioning.column)
        self._overwrite(df, partitioning.column, overwrite_mode)


class BatchTable(_ParquetTable):
    """A table that is appended to in named batches, each in a ``batch=NAME`` partition.

    Spark stages a batch and renames its folder into place, so the write is atomic even if the job
    is interrupted. Reusing a batch name overwrites that batch instead of duplicating it.

    If ``dated_by`` names a ``timestamp_ntz`` column, the table also stores its date as ``day``.
    Parquet predicate pushdown works for dates but not for ``timestamp_ntz``.
    """

    def create_if_absent(self) -> None:
        """Create the table as one empty file with its schema, unless it already exists."""
        if not self.exists():
            empty_df = self.spark.range(0).selectExpr(
                *(f"NULL AS `{n}`" for n in self.spec.columns)
            )
            self._arrange(empty_df).write.mode("ignore").parquet(
                self._batch_path("none")
            )

    def read(self) -> DataFrame:
        """Read the current rows with their ``batch``; batches written later are not included."""
        return self._read([*self._derived_columns, f"{BATCH} string"], self.path)

    def batches(self) -> list[str]:
        """List the names of the stored batches."""
        entries = (
            entry.partition("=")
            for entry in folders.list_entry_names(self.spark, self.path)
        )
        return [batch for prefix, _, batch in entries if prefix == BATCH]

    def read_batches(self, batches: Iterable[str]) -> DataFrame:
        """Read the given batches without listing or scanning the others."""
        return self._read(self._derived_columns, *map(self._batch_path, batches))

    def highest(self, *columns: str) -> dict[str, int]:
        """Return the maximum of each given integer column, or 0 if it has no values.

        Each batch is scanned only once. Its maximums are cached in the names of empty marker files
        in its folder, so overwriting the batch also invalidates the cache.
        """
        cache = {batch: self._noted_highest(batch) for batch in self.batches()}
        if uncached := [
            batch
            for batch, values in cache.items()
            if not values.keys() >= set(columns)
        ]:
            max_df = (
                self.read()
                .filter(col(BATCH).isin(uncached))
                .groupBy(BATCH)
                .max(*columns)
            )
            max_by_batch = {batch: values for batch, *values in max_df.collect()}
            for batch in uncached:
                for name, value in zip(
                    columns, max_by_batch.get(batch, repeat(None)), strict=False
                ):
                    marker = (
                        f"{_HIGH_WATERMARK}.{name}.{'' if value is None else value}"
                    )
                    folders.touch(self.spark, f"{self._batch_path(batch)}/{marker}")
                    cache[batch][name] = value
        return {
            name: max(
                (values[name] for values in cache.values() if values[name] is not None),
                default=0,
            )
            for name in columns
        }

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the rows as a batch, matching columns by name."""
        self._overwrite(
            self._arrange(df).withColumn(BATCH, lit(batch)), BATCH, "dynamic"
        )

    def append_with_ids(self, df: DataFrame, batch: str, above: int) -> None:
        """Append the rows, assigning each a unique ``id`` greater than ``above``. The ids have gaps.

        They are generated in the write tasks, after the last shuffle. This avoids a global sort,
        and a retried task cannot reuse an id that another task has written.
        """
        self.append(
            df.withColumn("id", monotonically_increasing_id() + (above + 1)), batch
        )

    @property
    def _derived_columns(self) -> list[str]:
        return [f"{DAY} date"] if self.spec.dated_by else []

    def _arrange(self, df: DataFrame) -> DataFrame:
        df = self.spec.conform(df)
        if self.spec.dated_by is None:
            return df
        return df.withColumn(
            DAY, to_calendar_date(self.spec.dated_by)
        ).sortWithinPartitions(DAY)

    def _noted_highest(self, batch: str) -> dict[str, int | None]:
        files = folders.list_entry_names(
            self.spark, self._batch_path(batch), f"{_HIGH_WATERMARK}.*"
        )
        marker_parts = (file.split(".") for file in files)
        return {name: int(value) if value else None for _, name, value in marker_parts}

    def _batch_path(self, batch: str) -> str:
        return f"{self.path}/{BATCH}={batch}"
