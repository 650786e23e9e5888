"""Checkpoint tables on shared storage, for steps whose shuffles are as large as the corpus."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources import folders

CheckpointFn = Callable[..., DataFrame]

# Each Arrow batch sent to Python has several off-heap copies, in the JVM and in the worker.
BATCH_BYTES = 4 << 20
_CHECKPOINT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def write_checkpoint(
    rows: DataFrame, bucketed_by: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir``, clean up the shuffle files and read the result back.

    A later join on the ``bucketed_by`` column shuffles only the other side. Upstream Python UDFs
    receive batches of at most about ``batch_bytes``; rows are never split.
    """
    with folders.scratch_folder(rows.sparkSession) as folder:
        return _store_in(folder, rows, bucketed_by, batch_bytes)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like :func:`write_checkpoint` whose tables are deleted when the context exits."""
    with folders.scratch_folder(spark, keep=False) as folder:
        yield partial(_store_in, folder)


def _store_in(
    folder: str,
    rows: DataFrame,
    bucketed_by: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    spark = rows.sparkSession
    name = f"intermediate_{uuid.uuid4().hex}"
    with _override_checkpoint_conf(spark, batch_bytes):
        if bucketed_by is None:
            return folders.save_result(rows, folder, name)
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(num_buckets, bucketed_by).saveAsTable(
            name, "parquet", path=f"{folder}/{name}"
        )
    checkpoint = spark.table(name)
    # The catalog entry was needed only for the bucketing metadata. The table is external, so its files remain.
    spark.sql(f"DROP TABLE {name}")
    return checkpoint


@contextmanager
def _override_checkpoint_conf(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    overrides = {
        **_CHECKPOINT_CONF,
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
