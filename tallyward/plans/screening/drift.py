"""Detect distribution drift in a facility's costs or durations that static range checks miss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, when

from tallyward.functions.dates import is_on_or_before
from tallyward.operators.distributions import distribution_distance
from tallyward.plans.layers import (
    FACILITIES,
    normalized_layer,
    source_layer,
    with_attributes,
)
from tallyward.quality.results import passed_if
from tallyward.schemas import STORED_CUTOFF, VISIT_MEASURES

# Kolmogorov-Smirnov critical value coefficient for a significance level of 0.001.
_CRITICAL_FACTOR = 1.95


def check_measure_drift(
    spark: SparkSession, data_dir: str, cutoff: date = STORED_CUTOFF
) -> DataFrame:
    """Test each facility's cost and duration distributions for drift after the cutoff.

    New source visits are compared with the stored visits as a baseline, matched on the facility's
    natural key. A measure with values on only one side is ``skipped``.
    """
    layer = normalized_layer(spark, data_dir)
    baseline_visits = with_attributes(layer.visits, layer, FACILITIES, "external_id")
    new_visits = source_layer(spark, data_dir).visits.filter(
        ~is_on_or_before("visit_timestamp", cutoff)
    )
    distances = distribution_distance(
        _unpivot_measures(baseline_visits, "external_id"),
        _unpivot_measures(new_visits.dropna(subset="facility_id"), "facility_id"),
        ["facility_id", "measure_name"],
        "value",
    ).withColumnsRenamed(
        {"source_values": "history_values", "target_values": "new_values"}
    )
    threshold = _CRITICAL_FACTOR * sqrt(
        1 / col("history_values") + 1 / col("new_values")
    )
    status = when(col("distance").isNull(), "skipped").otherwise(
        passed_if(col("distance") <= threshold)
    )
    return distances.withColumn("status", status)


def _unpivot_measures(visits: DataFrame, facility_key: str) -> DataFrame:
    return visits.unpivot(
        col(facility_key).alias("facility_id"),
        list(VISIT_MEASURES),
        "measure_name",
        "value",
    )
