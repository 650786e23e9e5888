"""Marts that are updated incrementally from the stored visits.

Counts and totals are additive, so the mart itself is the only state needed: each micro-batch goes
through the same aggregation as a full build and is added to the stored rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.numbers import rounded_mean
from tallyward.plans.layers import normalized_layer
from tallyward.plans.marts.aggregates import aggregate_time_totals
from tallyward.plans.marts.catalog import AVG_MART, COST_MART
from tallyward.plans.warehouse.store import Warehouse
from tallyward.schemas import NF3_VISITS
from tallyward.sources.specs import Partitioning
from tallyward.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_stream
from tallyward.streaming.running_table import RunningTable, sum_by

# A rounded average cannot be updated incrementally, so the exact total is stored with it.
RUNNING_AVG_MART = replace(
    AVG_MART.spec,
    columns={
        "facility_type": "string",
        "visit_date": "date",
        "visit_count": "bigint",
        "total_minutes": "bigint",
        "avg_time_spent": "double",
    },
)


def stream_avg_time_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the average time mart as visits arrive, restating past days for late-arriving rows."""
    layer = normalized_layer(spark, data_dir)

    def with_average(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "avg_time_spent", rounded_mean("total_minutes", "visit_count")
        )

    def combine(df: DataFrame) -> DataFrame:
        return with_average(sum_by(*AVG_MART.keys)(df.drop("avg_time_spent")))

    mart = RunningTable(
        Warehouse.at(spark, output_dir), "marts", RUNNING_AVG_MART, combine
    )
    visits = read_stream(spark, NF3_VISITS, data_dir, pace)
    mart_df = mart.follow(
        visits,
        lambda df: with_average(aggregate_time_totals(layer.with_visits(df))),
        pace,
    )
    return mart_df.drop("total_minutes")


def stream_cost_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    buckets: int = 64,
) -> DataFrame:
    """Update the cost mart as visits arrive, counting each visit's cost exactly once.

    Nearly every batch has visits of every facility type, so this mart is instead hash-partitioned
    by name, and a batch rewrites only the affected buckets. Set ``buckets`` well above the number of
    patients per batch. The facility type's partition value is kept as a column for downstream readers.
    """
    layer = normalized_layer(spark, data_dir)
    by_type = COST_MART.spec.partitioning
    spec = replace(
        COST_MART.spec,
        columns={**COST_MART.spec.columns, by_type.column: "string"},
        partitioning=Partitioning(
            "bucket", "full_name", "bucket", buckets, gathered=True
        ),
    )

    def aggregate_costs(batch_df: DataFrame) -> DataFrame:
        return COST_MART.compute(layer.with_visits(batch_df)).withColumn(
            by_type.column, by_type.value()
        )

    combine = sum_by(*COST_MART.keys, by_type.column)
    mart = RunningTable(Warehouse.at(spark, output_dir), "marts", spec, combine)
    mart_df = mart.follow(
        read_stream(spark, NF3_VISITS, data_dir, pace), aggregate_costs, pace
    )
    return mart_df.select(*COST_MART.spec.columns)
