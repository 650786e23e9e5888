"""Audits driven by tables of rules, column mappings or expectations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tallyward.plans.layers import ENTITIES, PATIENTS
from tallyward.quality.mappings import (
    compare_first_matches,
    validate_mapped_columns,
    compare_mapped_values,
)
from tallyward.quality.rules import mark_failed_rules, run_rules
from tallyward.quality.suggestions import suggest_rules
from tallyward.schemas import CHECK_RULES, COLUMN_MAPPINGS, MART_SNAPSHOTS, SRC_VISITS
from tallyward.session import run_concurrently
from tallyward.sources import folders

DEFAULT_MARKERS = ("dq", "parquet_data")

# Tables that rules and mappings can reference.
AUDITED_TABLES = {
    spec.name: spec
    for spec in (
        *(e.source for e in ENTITIES),
        *(e.normalized for e in ENTITIES),
        MART_SNAPSHOTS,
    )
}


def open_audited_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an audited table by name, or return None if it is unknown or missing from ``data_dir``.

    The schema is inferred from the files instead of using the declared schema, because these
    audits need to detect missing columns.
    """
    if name not in AUDITED_TABLES:
        return None
    path = AUDITED_TABLES[name].input_path(data_dir)
    return spark.read.parquet(path) if folders.exists(spark, path) else None


def run_configured_suite(
    spark: SparkSession, data_dir: str, job_dir: str, markers: Sequence[str]
) -> DataFrame:
    """Run the rules matching any marker, write the results to ``job_dir`` and return them."""
    rules_df = CHECK_RULES.read(spark, data_dir)
    results_df = run_rules(
        rules_df, partial(open_audited_table, spark, data_dir), markers
    )
    return folders.save_result(results_df, job_dir, "rule_results")


def run_check_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markers: Sequence[str] = DEFAULT_MARKERS,
) -> DataFrame:
    """Run the configured rules matching any marker and return each rule's outcome."""
    job_dir = folders.resolve_job_folder(spark, output_dir, "audit")
    return run_configured_suite(spark, data_dir, job_dir, markers).select(
        "rule_id", "status", "violations"
    )


def quarantine_by_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = SRC_VISITS.name,
    markers: Sequence[str] = DEFAULT_MARKERS,
) -> DataFrame:
    """Split a table into valid and quarantined rows by its configured rules; return both as written.

    Rows are written under the table name to the ``is_quarantined=false`` and ``=true`` partitions,
    each with its ``failed_rules``. Among rows sharing a key, all but the first to arrive count as
    duplicates.
    """
    df = open_audited_table(spark, data_dir, dataset)
    if df is None:
        raise ValueError(f"There is no dataset {dataset!r} in {data_dir}.")
    rules_df = CHECK_RULES.read(spark, data_dir).filter(col("dataset") == dataset)
    order_cols = sorted(df.columns, key=lambda name: name != "landed_on")
    flagged_df = mark_failed_rules(df, rules_df, markers, order_cols, "failed_rules")
    flagged_df = flagged_df.withColumn("is_quarantined", size("failed_rules") > 0)
    job_dir = folders.resolve_job_folder(spark, output_dir, "quarantine")
    return folders.save_result(
        flagged_df, job_dir, dataset, partition_by=["is_quarantined"]
    )


def suggest_check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest range, allowed-value, pattern and key rules inferred from the normalized layer."""
    tables = {e.normalized.name: e.normalized.read(spark, data_dir) for e in ENTITIES}
    return suggest_rules(tables, CHECK_RULES.read(spark, data_dir))


def check_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the columns named by each mapping exist in its source and target table."""
    tables = run_concurrently(
        spark, (partial(open_audited_table, spark, data_dir, n) for n in AUDITED_TABLES)
    )
    columns_by_table = {
        n: t.columns
        for n, t in zip(AUDITED_TABLES, tables, strict=True)
        if t is not None
    }
    return validate_mapped_columns(
        COLUMN_MAPPINGS.read(spark, data_dir), columns_by_table
    )


def check_mapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that patient columns mapped as direct copies match between source and warehouse.

    Loads are insert-only, so later changes to a patient's name or address show up as mismatches.
    """
    source = PATIENTS.source
    target = PATIENTS.normalized
    mappings_df = COLUMN_MAPPINGS.read(spark, data_dir).filter(
        (col("source_table") == source.name) & (col("target_table") == target.name)
    )
    return compare_mapped_values(
        mappings_df,
        source.read(spark, data_dir),
        PATIENTS.key,
        target.read(spark, data_dir),
        "external_id",
    )


def check_keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored patient's address matches their earliest source record."""
    expected_df = PATIENTS.normalized.read(spark, data_dir).select(
        "id", "external_id", "address"
    )
    source_df = PATIENTS.source.read(spark, data_dir).withColumnRenamed(
        PATIENTS.key, "external_id"
    )
    results_df = compare_first_matches(
        expected_df, source_df, "external_id", "address", ["landed_on"]
    )
    return results_df.select(
        "id", "external_id", "expected_address", "actual_address", "status"
    )
