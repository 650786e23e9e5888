"""Visit completeness audits: load outcomes, data quality by facility and late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    when,
)

from tallyward.functions.columns import any_null, any_of
from tallyward.functions.dates import is_on_or_before, to_calendar_date, month_key
from tallyward.functions.numbers import rounded_mean
from tallyward.operators.calendars import find_calendar_gaps
from tallyward.operators.skew import lookup_join, sample_for_skew
from tallyward.plans.audits.tables import VISIT_RANGES
from tallyward.plans.layers import (
    DIMENSIONS,
    FACILITIES,
    PATIENTS,
    Layer,
    normalized_layer,
    source_layer,
    visit_date,
    with_attributes,
    with_natural_ids,
    with_unknown_id_reason,
)
from tallyward.plans.marts.aggregates import sum_money, patient_name
from tallyward.schemas import STORED_CUTOFF, VISIT_KEY, VISIT_MEASURES

LATE_AFTER_DAYS = 7


def enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add facility details and the patient name to each stored visit, keeping orphan visits."""
    layer = normalized_layer(spark, data_dir)
    facility_cols = ("facility_name", "facility_type")
    visits = with_attributes(
        layer.visits, layer, FACILITIES, *facility_cols, how="left"
    )
    visits = with_attributes(visits, layer, PATIENTS, patient_name(), how="left")
    enriched_df = visits.fillna({"full_name": ""})
    return enriched_df.select(
        "id", visit_date(), *facility_cols, "full_name", *VISIT_MEASURES
    )


def reconcile_load_outcomes(
    spark: SparkSession, data_dir: str, cutoff: date = STORED_CUTOFF
) -> DataFrame:
    """Count all source visits and sum their cost by month and load outcome (``fate``).

    Each visit gets the first matching outcome: ``incomplete``, ``after_cutoff``, ``unknown_facility``,
    ``unknown_patient``, ``loaded`` or, if the next load would insert it, ``pending``.
    """
    source_visits = source_layer(spark, data_dir).visits
    target = normalized_layer(spark, data_dir)
    # A loaded key implies that both IDs exist, so only rows without an outcome need dimension lookups.
    unresolved_ids = (
        when(col("fate").isNull(), col(d.key)).alias(d.key) for d in DIMENSIONS
    )
    aggregated_df = (
        _aggregate_outcomes_by_key(source_visits, target, cutoff)
        .groupBy(
            month_key("visit_timestamp").alias("visit_month"), "fate", *unresolved_ids
        )
        .agg(F.sum("row_count").alias("row_count"), F.sum("cost").alias("cost"))
    )
    outcome = coalesce("fate", "unknown", lit("pending")).alias("fate")
    return (
        with_unknown_id_reason(
            aggregated_df, target, "unknown", sample=sample_for_skew(source_visits)
        )
        .groupBy("visit_month", outcome)
        .agg(
            F.sum("row_count").alias("row_count"), sum_money("cost").alias("total_cost")
        )
    )


def facility_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visit rows with each type of data quality issue by facility and arrival month."""
    source = source_layer(spark, data_dir)
    visits = source.visits
    group_cols = ("facility_id", month_key("landed_on").alias("landed_month"))
    patients = (
        source.patients.select("patient_id")
        .distinct()
        .withColumn("is_known", lit(True))
    )
    conditions = {
        "total_rows": lit(True),
        "incomplete_rows": any_null(visits.columns),
        "out_of_range_rows": any_of(
            check.is_violated(visits) for check in VISIT_RANGES
        ),
        "orphan_rows": col("patient_id").isNotNull() & col("is_known").isNull(),
        "late_rows": datediff("landed_on", to_calendar_date("visit_timestamp"))
        > LATE_AFTER_DAYS,
    }
    flagged_df = lookup_join(visits, patients, ["patient_id"], "left").select(
        *group_cols, *(condition.alias(name) for name, condition in conditions.items())
    )
    # All but one row per key are duplicates. The original counts toward the key's first arrival month.
    first_arrivals_df = visits.groupBy(*VISIT_KEY).agg(
        F.min("landed_on").alias("landed_on")
    )
    return (
        flagged_df.unionByName(
            first_arrivals_df.select(*group_cols, lit(True).alias("is_first")),
            allowMissingColumns=True,
        )
        .groupBy("facility_id", "landed_month")
        .agg(
            *(count_if(name).alias(name) for name in conditions),
            (count_if("total_rows") - count_if("is_first")).alias("repeated_rows"),
        )
    )


def late_arrival_restatements(
    spark: SparkSession, data_dir: str, cutoff: date = STORED_CUTOFF
) -> DataFrame:
    """Compare daily averages through the cutoff with and without the visits that arrived after it."""
    facilities = normalized_layer(spark, data_dir).facilities
    facility_types_df = facilities.groupBy(col("external_id").alias("facility_id")).agg(
        min_by("facility_type", "id").alias("facility_type")
    )
    visits = source_layer(spark, data_dir).through(cutoff).visits.dropna()
    minutes = col("duration_minutes")
    on_time_minutes = when(col("landed_on") <= cutoff, minutes)
    daily_groups = lookup_join(visits, facility_types_df, ["facility_id"]).groupBy(
        "facility_type", visit_date()
    )
    return daily_groups.agg(
        count_if(col("landed_on") > cutoff).alias("late_visits"),
        rounded_mean(F.sum(on_time_minutes), count(on_time_minutes)).alias(
            "avg_before"
        ),
        rounded_mean(F.sum(minutes), count(minutes)).alias("avg_after"),
    ).filter(col("late_visits") > 0)


def find_visit_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's date ranges with no visits, which may indicate missed loads."""
    layer = normalized_layer(spark, data_dir)
    facilities = layer.facilities.select(col("id").alias("facility_id"))
    return find_calendar_gaps(
        layer.visits, facilities, "facility_id", "visit_timestamp"
    )


def _aggregate_outcomes_by_key(
    source_visits: DataFrame, target: Layer, cutoff: date
) -> DataFrame:
    """Aggregate ``row_count`` and ``cost`` by source key and ``fate`` (null if an ID lookup is needed)."""
    is_incomplete = any_null(source_visits.columns)
    is_within_cutoff = is_on_or_before("visit_timestamp", cutoff)
    skip_reason = when(is_incomplete, "incomplete").when(
        ~is_within_cutoff, "after_cutoff"
    )
    tagged_df = source_visits.withColumns({"fate": skip_reason, "is_offer": lit(True)})
    target_keys_df = with_natural_ids(target.visits.select(*VISIT_KEY), target)
    return (
        tagged_df.unionByName(
            target_keys_df.withColumn("is_offer", lit(False)), allowMissingColumns=True
        )
        .groupBy(*VISIT_KEY, "fate")
        .agg(
            count_if("is_offer").alias("row_count"),
            coalesce(F.sum("treatment_cost"), lit(0)).alias("cost"),
            bool_or(~col("is_offer")).alias("is_stored"),
        )
        .filter(col("row_count") > 0)
        .withColumn("fate", coalesce("fate", when(col("is_stored"), "loaded")))
    )
