"""Build the weekly report: the average mart's latest seven days and their minimum per facility type."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyward.functions.dates import format_date
from tallyward.operators.calendars import explode_trailing_windows, filter_trailing_days
from tallyward.operators.conversion import as_display_text, relabel
from tallyward.operators.numbering import add_row_number
from tallyward.plans.layers import normalized_layer
from tallyward.plans.marts.catalog import AVG_MART
from tallyward.plans.marts.publishing import publish
from tallyward.plans.warehouse.store import Warehouse
from tallyward.schemas import BY_MONTH, REPORT_DAYS, REPORT_LABELS
from tallyward.session import run_concurrently
from tallyward.sources.csv_files import write_csv
from tallyward.sources.folders import materialize


def build_report_table(stored_mart: DataFrame) -> DataFrame:
    """Return the stored average mart's latest week, numbered by date and facility type, both descending."""
    latest_week = filter_trailing_days(
        stored_mart, "visit_date", REPORT_DAYS, BY_MONTH.column
    )
    sort_order = [desc("visit_date"), desc("facility_type")]
    numbered = add_row_number(latest_week.select(*REPORT_LABELS), sort_order, "row_no")
    return numbered.withColumn("row_no", col("row_no").cast("int"))


def build_chart_data(week_rows: DataFrame) -> DataFrame:
    """Each facility type's lowest daily average."""
    return week_rows.groupBy("facility_type").agg(
        F.min("avg_time_spent").alias("min_avg_time_spent")
    )


def write_report(warehouse: Warehouse) -> DataFrame:
    """Write the table and the chart data as CSV; return the table with ``week_min`` per facility type."""
    table = build_report_table(warehouse.mart(AVG_MART.spec).read())
    display_table = relabel(
        as_display_text(table.orderBy("row_no"), list(REPORT_LABELS)), REPORT_LABELS
    )
    folder = warehouse.folder("reports")
    run_concurrently(
        warehouse.spark,
        [
            partial(write_csv, display_table, folder, "weekly_table"),
            partial(write_csv, build_chart_data(table), folder, "weekly_chart"),
        ],
    )
    return table.withColumn(
        "week_min", F.min("avg_time_spent").over(Window.partitionBy("facility_type"))
    )


def weekly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the average mart, write the report from it and return the report table."""
    warehouse = Warehouse.at(spark, output_dir)
    publish(warehouse, normalized_layer(spark, data_dir), [AVG_MART])
    return (
        write_report(warehouse)
        .withColumn("visit_date", format_date("visit_date"))
        .drop("week_min")
    )


def weekly_min_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility type's lowest daily average in the latest week: the data behind the chart."""
    mart = materialize(AVG_MART.compute(normalized_layer(spark, data_dir)))
    return build_chart_data(filter_trailing_days(mart, "visit_date", REPORT_DAYS))


def weekly_min_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the chart data as of every date in the mart's date range."""
    mart = materialize(AVG_MART.compute(normalized_layer(spark, data_dir)))
    trailing_weeks = explode_trailing_windows(
        mart, "visit_date", REPORT_DAYS, end_as="report_date"
    )
    return trailing_weeks.groupBy("report_date", "facility_type").agg(
        F.min("avg_time_spent").alias("min_avg_time_spent"),
        count("*").cast("int").alias("days_with_visits"),
    )
