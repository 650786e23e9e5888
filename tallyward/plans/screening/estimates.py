"""Compute cheap approximations to decide where an exact check is worth running."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
    unix_date,
    xxhash64,
)

from tallyward.functions.columns import any_null
from tallyward.functions.dates import month_key
from tallyward.functions.sketches import (
    FREQUENCY_ERROR,
    MAX_SKETCHING_TASKS,
    frequent_items,
)
from tallyward.operators.key_screen import count_unmatched
from tallyward.operators.sampling import stratified_sample
from tallyward.operators.stacking import aggregate_to_rows
from tallyward.plans.audits.layers import open_layers, visit_sides
from tallyward.plans.layers import (
    DIMENSIONS,
    FACILITIES,
    normalized_layer,
    with_attributes,
)
from tallyward.schemas import SRC_VISITS, STORED_CUTOFF, VISIT_KEY, VISIT_MEASURES

PERCENTILES = (1, 25, 50, 75, 99)
HEAVY_HITTER_SHARE = 0.01
VISITS_PER_STRATUM = 25

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and visit keys per month, plus an overall row with a null month.

    The overall row merges the monthly HyperLogLog sketches, so the visits are read once.
    """
    sketch_inputs = {
        "distinct_patients": col("patient_id"),
        "distinct_keys": xxhash64(*VISIT_KEY),
    }
    visits = (
        SRC_VISITS.read(spark, data_dir)
        .filter(~any_null(VISIT_KEY))
        .coalesce(MAX_SKETCHING_TASKS)
    )
    monthly = visits.groupBy(_visit_month()).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    overall = monthly.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name, True).alias(name) for name in sketch_inputs),
    )
    return monthly.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: least(hll_sketch_estimate(name), "row_count") for name in sketch_inputs}
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost and duration percentiles per facility type; each is a value that occurs."""
    fractions = [pct / 100 for pct in PERCENTILES]
    # Scale to integer hundredths, which the sketch's doubles represent exactly.
    scaled_measures = {
        n: (col(n).cast("decimal(12,2)") * 100).cast("bigint") for n in VISIT_MEASURES
    }
    visits = (
        _read_visits_with_facility_type(spark, data_dir)
        .withColumns(scaled_measures)
        .coalesce(MAX_SKETCHING_TASKS)
    )
    per_type = visits.groupBy("facility_type").agg(
        count("*").alias("value_count"),
        *(
            percentile_approx(n, fractions, _QUANTILE_ACCURACY).alias(n)
            for n in VISIT_MEASURES
        ),
    )
    per_measure = per_type.unpivot(
        ["facility_type", "value_count"],
        list(VISIT_MEASURES),
        "measure_name",
        "hundredths",
    )
    quantiles = explode(map_from_arrays(lit(list(PERCENTILES)), "hundredths")).alias(
        "pct", "value"
    )
    estimate = (col("value") * expr("0.01")).cast("decimal(12,2)").alias("estimate")
    return per_measure.select("*", quantiles).select(
        "facility_type", "measure_name", "pct", "value_count", estimate
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patient and facility ids that account for at least 1% of source visits, in one pass."""
    visits = SRC_VISITS.read(spark, data_dir).coalesce(MAX_SKETCHING_TASKS)
    min_share = HEAVY_HITTER_SHARE - FREQUENCY_ERROR
    # At most 1 / min_share ids can reach the threshold; reserve one extra slot for null.
    top_k = int(1 / min_share) + 1
    aggregations = [
        struct(
            lit(dimension.key).alias("column_name"),
            frequent_items(dimension.key, top_k).alias("top"),
            count(dimension.key).alias("total_rows"),
        )
        for dimension in DIMENSIONS
    ]
    sketch_results = aggregate_to_rows(visits, aggregations)
    candidates = sketch_results.select(
        "column_name", inline("top").alias("key_value", "estimated_rows"), "total_rows"
    )
    is_heavy_hitter = col("estimated_rows") >= min_share * col("total_rows")
    return candidates.filter(col("key_value").isNotNull() & is_heavy_hitter)


def approx_missing_visit_keys(
    spark: SparkSession, data_dir: str, cutoff: date = STORED_CUTOFF
) -> DataFrame:
    """Estimate the monthly count of source visits missing from the warehouse, using short key hashes.

    Hash collisions can hide a missing visit (under 0.1%) but never cause a false positive.
    """
    source, target = open_layers(spark, data_dir, cutoff)
    month = unix_date(trunc("visit_timestamp", "month")).alias("group")
    source_keys, target_keys = (
        visits.filter(~any_null(VISIT_KEY)).select(
            month, xxhash64(*VISIT_KEY).alias("key")
        )
        for visits in visit_sides(source, target, VISIT_KEY)
    )
    unmatched_counts = count_unmatched(source_keys, target_keys, target.visits.count())
    return unmatched_counts.withColumn(
        "group", month_key(date_from_unix_date("group"))
    ).toDF("visit_month", "source_rows", "missing_rows")


def sample_visits_for_audit(
    spark: SparkSession, data_dir: str, size: int = VISITS_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Draw visits for manual review from every facility type and month."""
    visits = _read_visits_with_facility_type(spark, data_dir).select(
        "facility_type", _visit_month(), col("id").alias("visit_id")
    )
    strata = ["facility_type", "visit_month"]
    sample = stratified_sample(visits, strata, "visit_id", size, seed)
    return sample.select(*strata, "pick_no", "stratum_rows", "visit_id")


def _visit_month() -> Column:
    return month_key("visit_timestamp").alias("visit_month")


def _read_visits_with_facility_type(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = normalized_layer(spark, data_dir)
    return with_attributes(layer.visits, layer, FACILITIES, "facility_type")
