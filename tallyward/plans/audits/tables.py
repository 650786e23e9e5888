"""Single-table data quality checks and profiling, using warehouse-specific thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from tallyward import schemas
from tallyward.operators.keys import find_orphan_ids
from tallyward.operators.stacking import aggregate_to_rows, labelled, union_all
from tallyward.plans.layers import (
    DIMENSIONS,
    ENTITIES,
    VISITS,
    normalized_layer,
    source_layer,
)
from tallyward.quality.checks import (
    AllowedValues,
    Between,
    Check,
    NotNull,
    Precision,
    PrimaryKey,
    Unique,
    ValueRange,
)
from tallyward.quality.constraints import row_constraints
from tallyward.quality.profile import profile_datasets
from tallyward.quality.results import Outcome, explode_outcomes, run_checks
from tallyward.sources.specs import TableSpec

VISIT_RANGES = (
    ValueRange("treatment_cost", *schemas.COST_RANGE),
    ValueRange("duration_minutes", *schemas.DURATION_RANGE),
)
SNAPSHOT_RANGES = (ValueRange("avg_time_spent", high=schemas.DURATION_RANGE[1]),)

_SOURCES = tuple(entity.source for entity in ENTITIES)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate source visits with their ``copy_no``, excluding the first arrival per key."""
    visits = schemas.SRC_VISITS.read(spark, data_dir)
    duplicates_df = Unique(schemas.VISIT_KEY).offenders(
        visits, ["landed_on", *schemas.VISIT_MEASURES]
    )
    return duplicates_df.select(
        *schemas.VISIT_KEY, "copy_no", *schemas.VISIT_MEASURES, "landed_on"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in every column of the source tables and mart snapshots."""
    specs = (*_SOURCES, schemas.MART_SNAPSHOTS)
    checks = {spec: [NotNull([name]) for name in spec.columns] for spec in specs}
    return _run_checks_per_table(spark, data_dir, checks).drop("check_name")


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check measures against their bounds, both with and without missing values as violations."""
    range_checks = {
        schemas.SRC_VISITS: VISIT_RANGES,
        schemas.MART_SNAPSHOTS: SNAPSHOT_RANGES,
    }
    counts_df = union_all(
        _count_range_violations(s.read(spark, data_dir), checks)
        for s, checks in range_checks.items()
    )
    out_of_range = col("too_low") + col("too_high")
    outcomes = [
        Outcome(ValueRange.kind, out_of_range),
        Outcome(Between.kind, out_of_range + col("missing")),
    ]
    detail_cols = ["too_low", "too_high", "missing"]
    return explode_outcomes(counts_df, outcomes, keep=["measure", *detail_cols]).select(
        col("measure").alias("column_name"),
        "check_name",
        *detail_cols,
        "violations",
        "status",
    )


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facility types in the source and the handed-in marts that are not recognised."""
    check = AllowedValues("facility_type", schemas.FACILITY_TYPES)
    return union_all(
        labelled(check.unexpected_values(spec.read(spark, data_dir)), dataset=spec.name)
        for spec in (schemas.SRC_FACILITIES, schemas.MART_SNAPSHOTS)
    )


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input violations of the warehouse's nullability, length, key and precision constraints."""
    checks: dict[TableSpec, list[Check]] = {
        spec: [check for check in row_constraints(spec) if check.subject != "landed_on"]
        for spec in _SOURCES
    }
    for dimension in DIMENSIONS:
        checks[dimension.source].append(PrimaryKey(dimension.key))
    checks[schemas.VISIT_FEED] = [
        Precision("treatment_cost", schemas.VISIT_COLUMNS["treatment_cost"])
    ]
    return _run_checks_per_table(spark, data_dir, checks).select(
        "dataset",
        "column_name",
        col("check_name").alias("constraint_name"),
        "status",
        "violations",
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility and patient IDs that visits reference but that do not exist, for both layers."""
    source = source_layer(spark, data_dir)
    target = normalized_layer(spark, data_dir)
    return union_all(
        labelled(
            find_orphan_ids(layer.visits, d.key, layer[d], key),
            dataset=spec.name,
            column_name=d.key,
        )
        for d in DIMENSIONS
        for layer, spec, key in (
            (source, VISITS.source, d.key),
            (target, VISITS.normalized, "id"),
        )
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every source column, as a basis for choosing checks."""
    return profile_datasets(
        {spec.name: spec.read(spark, data_dir) for spec in _SOURCES}
    )


def _run_checks_per_table(
    spark: SparkSession, data_dir: str, checks: dict[TableSpec, list[Check]]
) -> DataFrame:
    return union_all(
        labelled(
            run_checks(spec.read(spark, data_dir), table_checks), dataset=spec.name
        )
        for spec, table_checks in checks.items()
    )


def _count_range_violations(
    df: DataFrame, range_checks: tuple[ValueRange, ...]
) -> DataFrame:
    """Return one row per measure with counts of values that are too low, too high or missing."""
    count_structs = [
        struct(
            lit(check.column).alias("measure"),
            count_if(check.is_too_low(df)).alias("too_low"),
            count_if(check.is_too_high(df)).alias("too_high"),
            NotNull([check.column]).violations(df).alias("missing"),
        )
        for check in range_checks
    ]
    return aggregate_to_rows(df, count_structs)
