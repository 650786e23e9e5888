"""Merge micro-batches into a Parquet table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyward.plans.warehouse.store import Warehouse
from tallyward.sources import folders
from tallyward.sources.specs import TableSpec
from tallyward.sources.tables import PartitionedTable
from tallyward.streaming.runner import TriggerConfig, run_stream

Transform = Callable[[DataFrame], DataFrame]


class RunningTable:
    """A partitioned table in a warehouse area, updated after every micro-batch.

    ``combine`` reduces existing rows and changes to one row per key. The new contents of the
    affected partitions are fully staged before those partitions are overwritten. A batch replayed
    after a restart reuses its staged rows and only repeats the overwrite, so nothing is counted
    twice. Each batch overwrites the previous batch's staged data, so it does not accumulate.
    """

    def __init__(
        self, warehouse: Warehouse, area: str, spec: TableSpec, combine: Transform
    ) -> None:
        self._spark = warehouse.spark
        self._combine = combine
        self._progress = f"{warehouse.folder('progress')}/{spec.name}"
        self._table = PartitionedTable(warehouse.spark, warehouse.folder(area), spec)

    def follow(
        self, stream: DataFrame, compute_changes: Transform, trigger: TriggerConfig
    ) -> DataFrame:
        """Run the stream, merging each micro-batch's changes, and return the resulting table.

        Raise if another writer populated the table, since its rows would be double-counted, or if
        the bucket count has changed, since keys would no longer map to their existing partitions.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.merge(compute_changes(batch_df), batch_id)

        if self._has_rows() and not folders.exists(
            self._spark, f"{self._progress}/checkpoint"
        ):
            raise FileExistsError(
                f"{self._table.path} holds rows that this stream did not write."
            )
        buckets_marker = (
            f"{self._table.path}/_buckets-{self._table.spec.partitioning.buckets}"
        )
        if self._has_rows() and not folders.exists(self._spark, buckets_marker):
            raise ValueError(
                f"{self._table.path} was started with another number of buckets."
            )
        folders.touch(self._spark, buckets_marker)
        run_stream(stream, write_batch, f"{self._progress}/checkpoint", trigger)
        return self._table.read()

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge the next batch's changes into the table. Retrying the same batch is idempotent."""
        spec = self._table.spec
        staging_path = f"{self._progress}/staged"
        staged_marker = f"{staging_path}/_batch-{batch_id}"
        if folders.exists(self._spark, staged_marker):
            # Force evaluation: a stateful stream commits a batch's state only when it is computed.
            changes.write.format("noop").mode("append").save()
        else:
            df = spec.conform(changes)
            if self._has_rows():
                df = folders.save_result(df, self._progress, "changes")
                df = df.unionByName(self._stored_beside(df))
            folders.save_result(
                spec.conform(self._combine(df)), self._progress, "staged"
            )
            folders.touch(self._spark, staged_marker)
        self._table.replace_partitions(
            self._spark.read.schema(spec.ddl).parquet(staging_path)
        )

    def _has_rows(self) -> bool:
        return any(
            "=" in name
            for name in folders.list_entry_names(self._spark, self._table.path)
        )

    def _stored_beside(self, changes: DataFrame) -> DataFrame:
        """Read the partitions affected by ``changes``, collecting one value per partition to the driver."""
        partitioning = self._table.spec.partitioning
        values = [
            value
            for (value,) in changes.select(partitioning.value()).distinct().collect()
        ]
        partition = col(partitioning.column)
        is_changed = partition.isin(values) | (partition.isNull() & lit(None in values))
        return self._table.read().filter(is_changed).drop(partitioning.column)


def sum_by(*keys: str) -> Transform:
    """Return a ``combine`` function that groups by ``keys`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in df.dtypes
            if name not in keys
        )
        return df.groupBy(*keys).agg(*totals)

    return combine
