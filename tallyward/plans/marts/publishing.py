"""Publish marts as partitioned Parquet. Each job reads its result back from the written output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyward.functions.columns import any_of
from tallyward.functions.dates import is_in_month, month_key
from tallyward.operators.stacking import union_all
from tallyward.plans.layers import (
    VISITS,
    Layer,
    read_validated_source_layer,
    normalized_layer,
)
from tallyward.plans.marts import catalog
from tallyward.plans.marts.catalog import Mart
from tallyward.plans.warehouse.loading import BatchLoad
from tallyward.plans.warehouse.store import ADOPTED_BATCH, Warehouse
from tallyward.schemas import BY_MONTH, LOAD_CUTOFF
from tallyward.session import run_concurrently
from tallyward.sources import folders
from tallyward.sources.tables import BATCH, DAY

# Months from the stored layer's cutoff through the next load's cutoff.
RECENT_MONTHS = ("2001-06", "2001-07", "2001-08", "2001-09")


def publish(warehouse: Warehouse, layer: Layer, marts: Sequence[Mart]) -> None:
    """Compute the marts from a layer and overwrite only the partitions present in the results."""
    mart_dfs = zip(marts, catalog.compute_marts(layer, marts), strict=True)
    write_tasks = (
        partial(warehouse.mart(mart.spec).replace_partitions, df)
        for mart, df in mart_dfs
    )
    run_concurrently(warehouse.spark, write_tasks)


def republish_months(
    warehouse: Warehouse, marts: Sequence[Mart], months: Sequence[str]
) -> None:
    """Recompute the given months of the daily marts, reading only those months of stored visits."""
    if any(mart.spec.partitioning != BY_MONTH for mart in marts):
        raise ValueError(
            "Only a mart that is partitioned by month can be refreshed by month."
        )
    visits = (
        warehouse.normalized(VISITS)
        .read()
        .filter(any_of(is_in_month(DAY, month) for month in months))
    )
    publish(warehouse, warehouse.normalized_layer().with_visits(visits), marts)


def refresh_incrementally(warehouse: Warehouse, marts: Sequence[Mart]) -> list[str]:
    """Republish the daily marts for months with unprocessed visit batches and return those months.

    A batch is marked as processed only after the mart has been republished with it, so the next
    call picks up any batches left by an interrupted run or loaded by another job.
    """
    spark = warehouse.spark
    visits = warehouse.normalized(VISITS)
    marker_folders = [
        f"{warehouse.folder('progress')}/{mart.spec.name}/reflects" for mart in marts
    ]
    processed_batches = set.intersection(
        *(set(folders.list_entry_names(spark, folder)) for folder in marker_folders)
    )
    pending_batches = [
        batch for batch in visits.batches() if batch not in processed_batches
    ]
    new_visits = visits.read().filter(col(BATCH).isin(pending_batches))
    months = [
        month for (month,) in new_visits.select(month_key(DAY)).distinct().collect()
    ]
    if months or not all(warehouse.mart(mart.spec).exists() for mart in marts):
        republish_months(warehouse, marts, months)
    for folder, batch in product(marker_folders, pending_batches):
        folders.touch(spark, f"{folder}/{batch}")
    return months


def describe_partitions(warehouse: Warehouse, marts: Sequence[Mart]) -> DataFrame:
    """Return the row count and exact measure total for each partition of each stored mart."""
    measures = union_all(
        warehouse.mart(mart.spec)
        .read()
        .select(
            lit(mart.spec.name).alias("mart"),
            col(mart.spec.partitioning.column).alias("partition_value"),
            col(mart.measure).cast("decimal(20,2)").alias("value"),
        )
        for mart in marts
    )
    return measures.groupBy("mart", "partition_value").agg(
        count("*").alias("row_count"), F.sum("value").alias("value_total")
    )


def publish_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all three marts and return per-partition statistics."""
    warehouse = Warehouse.at(spark, output_dir)
    publish(warehouse, normalized_layer(spark, data_dir), catalog.MARTS)
    return describe_partitions(warehouse, catalog.MARTS)


def avg_time_by_type_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean visit length per facility type and day, one folder per month."""
    return _publish_and_read(spark, data_dir, output_dir, catalog.AVG_MART)


def cost_by_type_patient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the total cost per facility type and patient name, one folder per type."""
    return _publish_and_read(spark, data_dir, output_dir, catalog.COST_MART)


def min_time_by_facility_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the minimum visit duration per facility name and day, partitioned by month."""
    return _publish_and_read(spark, data_dir, output_dir, catalog.MIN_MART)


def avg_time_as_shipped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the faulty average mart, which lacks early visits and some facility types."""
    return _publish_and_read(spark, data_dir, output_dir, catalog.SHIPPED_AVG_MART)


def cost_as_shipped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the faulty cost mart, with masked names and negated clinic totals."""
    return _publish_and_read(spark, data_dir, output_dir, catalog.SHIPPED_COST_MART)


def min_time_as_shipped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the faulty minimum mart, which duplicates the clinic rows."""
    return _publish_and_read(spark, data_dir, output_dir, catalog.SHIPPED_MIN_MART)


def refresh_mart_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
    months: Sequence[str] = RECENT_MONTHS,
) -> DataFrame:
    """Publish the minimum mart, load new visits, and republish only the given months.

    Other partitions are not rewritten, even if the load added late-arriving visits for them.
    """
    warehouse = Warehouse.at(spark, output_dir)
    load = BatchLoad(warehouse, read_validated_source_layer(spark, data_dir), cutoff)
    warehouse.adopt(normalized_layer(spark, data_dir))
    is_first_load = warehouse.normalized(VISITS).batches() == [ADOPTED_BATCH]
    if is_first_load or not warehouse.mart(catalog.MIN_MART.spec).exists():
        publish(warehouse, warehouse.normalized_layer(), [catalog.MIN_MART])
    load.run()
    republish_months(warehouse, [catalog.MIN_MART], months)
    return warehouse.mart(catalog.MIN_MART.spec).read()


def refresh_stale_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Publish the daily marts, load new visits, and republish only the affected months.

    The result matches a full rebuild regardless of late-arriving visits, reruns or interruptions.
    Returns each stored partition's row count and total, and whether it was
    ``republished`` for this run's load.
    """
    warehouse = Warehouse.at(spark, output_dir)
    marts = [catalog.AVG_MART, catalog.MIN_MART]
    load = BatchLoad(warehouse, read_validated_source_layer(spark, data_dir), cutoff)
    warehouse.adopt(normalized_layer(spark, data_dir))
    refresh_incrementally(warehouse, marts)
    load.run()
    months = refresh_incrementally(warehouse, marts)
    partitions = describe_partitions(warehouse, marts)
    return partitions.withColumn("republished", col("partition_value").isin(months))


def _publish_and_read(
    spark: SparkSession, data_dir: str, output_dir: str | None, mart: Mart
) -> DataFrame:
    warehouse = Warehouse.at(spark, output_dir)
    publish(warehouse, normalized_layer(spark, data_dir), [mart])
    return warehouse.mart(mart.spec).read()
