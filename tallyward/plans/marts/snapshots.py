"""Audit snapshots of the average mart submitted by other sites and publish those that pass."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_sort, col, collect_set, count

from tallyward.functions.dates import to_calendar_date
from tallyward.operators.calendars import filter_by_day
from tallyward.operators.conversion import as_display_text, require_columns
from tallyward.operators.skew import lookup_join
from tallyward.plans.marts.catalog import AVG_MART
from tallyward.plans.warehouse.store import Warehouse
from tallyward.quality.checks import InExpectedPartition
from tallyward.quality.results import run_checks
from tallyward.schemas import BY_MONTH, MART_SNAPSHOTS, REPORT_LABELS, SPOT_CHECK_DAY
from tallyward.session import run_concurrently
from tallyward.sources.folders import save_result

# Snapshots are concentrated in a few months, so output files are large enough without repartitioning.
PUBLISHED_SNAPSHOTS = replace(
    MART_SNAPSHOTS,
    columns={
        name: dtype
        for name, dtype in MART_SNAPSHOTS.columns.items()
        if name != BY_MONTH.column
    },
    partitioning=replace(BY_MONTH, gathered=False),
)


def audit_snapshots(snapshots: DataFrame) -> DataFrame:
    """Run the average mart's row-level checks on all snapshots, grouped by snapshot."""
    return run_checks(snapshots, AVG_MART.row_contract, by=["snapshot_id"]).drop(
        "column_name"
    )


def format_report_text(
    mart: DataFrame, day: date | None = None, date_column: str | None = None
) -> DataFrame:
    """Format the mart's three report columns as display text, optionally filtering to one day."""
    if day is not None:
        mart = filter_by_day(mart, day, date_column)
    require_columns(mart, list(REPORT_LABELS))
    return as_display_text(
        mart.withColumn("visit_date", to_calendar_date("visit_date")),
        list(REPORT_LABELS),
    )


def audit_mart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot for missing values, duplicates, invalid facility types and wrong partitions."""
    return audit_snapshots(MART_SNAPSHOTS.read(spark, data_dir))


def check_partition_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each snapshot whose month partition does not match their visit date."""
    misplaced_rows = InExpectedPartition(BY_MONTH).offenders(
        MART_SNAPSHOTS.read(spark, data_dir)
    )
    expected = BY_MONTH.value().alias("expected_partition")
    return misplaced_rows.groupBy("snapshot_id", BY_MONTH.column, expected).agg(
        count("*").alias("row_count")
    )


def gated_mart_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the snapshots that pass the audit and quarantine all rows of those that fail.

    Quarantined rows include their snapshot's ``failed_checks``. Returns the published rows.
    """
    warehouse = Warehouse.at(spark, output_dir)
    snapshots = MART_SNAPSHOTS.read(spark, data_dir)
    failures = audit_snapshots(snapshots).filter(col("status") == "failed")
    failed_checks = array_sort(collect_set("check_name")).alias("failed_checks")
    failed_snapshots = save_result(
        failures.groupBy("snapshot_id").agg(failed_checks),
        warehouse.folder("audits"),
        "failing_snapshots",
    )
    target_table = warehouse.mart(PUBLISHED_SNAPSHOTS)
    valid_rows = lookup_join(snapshots, failed_snapshots, ["snapshot_id"], "left_anti")
    quarantined_rows = lookup_join(snapshots, failed_snapshots, ["snapshot_id"])
    run_concurrently(
        spark,
        [
            partial(target_table.replace_all, valid_rows),
            partial(
                save_result,
                quarantined_rows,
                warehouse.folder("quarantine"),
                MART_SNAPSHOTS.name,
            ),
        ],
    )
    return target_table.read()


def mart_as_report_text(
    spark: SparkSession, data_dir: str, day: date = SPOT_CHECK_DAY
) -> DataFrame:
    """Format one day of the submitted snapshots as report text, for text-only comparisons."""
    return format_report_text(MART_SNAPSHOTS.read(spark, data_dir), day).select(
        "snapshot_id", *REPORT_LABELS
    )
