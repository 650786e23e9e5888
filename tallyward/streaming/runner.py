"""Read tables as file streams and run streaming queries."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyward.session import is_local
from tallyward.sources.specs import TableSpec

# State is unbounded without a watermark, so it must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops. If ``every`` is set to an interval
    such as ``"5 minutes"``, it polls for new files until it is stopped.
    """

    files_per_batch: int = 10_000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, spec: TableSpec, data_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    # A plain path must be a folder, so use a glob, which also matches single-file tables.
    escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(spec.ddl).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    # By default Spark ignores new files last modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{escaped_dir}/{{{spec.name}.parquet}}"
    )


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: TriggerConfig,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``, propagating any errors.

    After a restart, an unfinished batch is replayed with the same batch id.
    """
    trigger_args = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger_args)
    )
    spark = stream.sparkSession
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Stateful stages are never coalesced, and a single machine does not need 200 state stores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _apply_default_settings(spark, settings):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session; a query copies them at startup."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
