"""Consistency audits for records that are individually valid but conflict with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, timestamp_add

from tallyward.operators.calendars import find_overlapping_starts
from tallyward.operators.skew import lookup_join
from tallyward.quality.constraints import filter_valid_rows
from tallyward.schemas import NF3_PATIENTS, NF3_VISITS, PATIENT_ATTRIBUTES, SRC_PATIENTS


def find_unapplied_patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored patient values that differ from the latest valid source record.

    Loads are insert-only, so these are updates that have not been applied to the warehouse.
    Ties on arrival date are broken by the highest attribute values.
    """
    valid_df = filter_valid_rows(SRC_PATIENTS.read(spark, data_dir), SRC_PATIENTS)
    latest_df = valid_df.groupBy(col("patient_id").alias("external_id")).agg(
        F.max(struct("landed_on", *PATIENT_ATTRIBUTES)).alias("latest")
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("stored_value"),
            col(f"latest.{name}").cast("string").alias("source_value"),
        )
        for name in PATIENT_ATTRIBUTES
    ]
    joined_df = lookup_join(
        NF3_PATIENTS.read(spark, data_dir), latest_df, ["external_id"]
    )
    unpivoted_df = joined_df.select(
        "id", "external_id", inline(array(*comparisons)), "latest.landed_on"
    )
    return unpivoted_df.filter(col("stored_value") != col("source_value"))


def find_overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which a patient started a visit while an earlier one was in progress.

    Overlaps suggest a shared ID, an incorrect clock or an incorrect duration. Visits of any duration
    are included. Visits with the same start time do not count as overlapping each other; the
    uniqueness check covers those.
    """
    visits = NF3_VISITS.read(spark, data_dir)
    end_time = timestamp_add("MINUTE", col("duration_minutes"), col("visit_timestamp"))
    return find_overlapping_starts(
        visits.withColumn("end", end_time), "patient_id", "visit_timestamp", "end"
    )
