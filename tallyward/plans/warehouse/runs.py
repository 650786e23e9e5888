"""End-to-end pipelines. A failed stage raises and aborts the run; reruns do not duplicate data."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyward.operators.stacking import labelled, union_all
from tallyward.plans.audits.layers import audit_layers
from tallyward.plans.audits.marts import audit_published
from tallyward.plans.layers import Layer, read_validated_source_layer, normalized_layer
from tallyward.plans.marts.catalog import MART_SUITES, MARTS, compute_marts
from tallyward.plans.marts.publishing import publish
from tallyward.plans.marts.weekly import write_report
from tallyward.plans.warehouse.landing import LandingSeeder
from tallyward.plans.warehouse.loading import BatchLoad
from tallyward.plans.warehouse.store import Warehouse
from tallyward.quality.results import RESULT_COLUMNS, verdict
from tallyward.schemas import LOAD_CUTOFF
from tallyward.session import run_concurrently
from tallyward.sources.specs import TableSpec
from tallyward.sources.tables import BatchTable, generate_batch_name

log = logging.getLogger(__name__)

AUDIT_ARCHIVE = TableSpec(
    "nightly", {"suite": "string", "dataset": "string", **RESULT_COLUMNS}
)


def build_warehouse(warehouse: Warehouse, source: Layer, cutoff: date) -> DataFrame:
    """Land a source layer, normalize it, publish the marts and return the weekly report."""
    log.info("Landing the source tables in %s", warehouse.root)
    LandingSeeder(warehouse, source).run()
    log.info("Loading visits through %s", cutoff)
    BatchLoad(warehouse, warehouse.landed_layer(), cutoff).merge()
    log.info("Publishing the marts and the report")
    publish(warehouse, warehouse.normalized_layer(), MARTS)
    return write_report(warehouse)


def audit_warehouse(warehouse: Warehouse, source: Layer, cutoff: date) -> DataFrame:
    """Run the layer suite and the three mart suites, archive the results and return them."""
    target = warehouse.normalized_layer()

    def run_layer_suite() -> DataFrame:
        results = audit_layers(
            source.through(cutoff), target, warehouse.folder("audits")
        )
        return labelled(results, suite="layers")

    def run_mart_suites() -> DataFrame:
        expected_marts = compute_marts(target, list(MART_SUITES.values()))
        return union_all(
            labelled(
                audit_published(warehouse, mart, expected),
                suite=suite,
                dataset=mart.spec.name,
            )
            for (suite, mart), expected in zip(
                MART_SUITES.items(), expected_marts, strict=True
            )
        )

    suites = [run_layer_suite, run_mart_suites]
    archive = BatchTable(warehouse.spark, warehouse.folder("audits"), AUDIT_ARCHIVE)
    batch = generate_batch_name("audit")
    archive.append(union_all(run_concurrently(warehouse.spark, suites)), batch)
    return archive.read_batches([batch])


def summarize_suites(results: DataFrame) -> DataFrame:
    """Count passed, failed and skipped checks per suite and add the overall verdict."""
    counts = (
        count_if(col("status") == status).cast("int").alias(status)
        for status in ("passed", "failed", "skipped")
    )
    return (
        results.groupBy("suite")
        .agg(*counts)
        .withColumn("verdict", lit(verdict(results)))
    )


def warehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Build a warehouse from the source tables and return its weekly report."""
    return build_warehouse(
        Warehouse.at(spark, output_dir),
        read_validated_source_layer(spark, data_dir),
        cutoff,
    )


def nightly_load_and_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Refresh the warehouse, audit every layer and mart, and return a summary per suite.

    Data quality failures produce the verdict ``unstable``. Pipeline errors raise without a verdict.
    """
    warehouse = Warehouse.at(spark, output_dir)
    source = read_validated_source_layer(spark, data_dir)
    log.info("Loading visits through %s into %s", cutoff, warehouse.root)
    warehouse.adopt(normalized_layer(spark, data_dir))
    BatchLoad(warehouse, source, cutoff).run()
    log.info("Publishing the marts")
    publish(warehouse, warehouse.normalized_layer(), MARTS)
    log.info("Writing the report and auditing")
    _, results = run_concurrently(
        spark,
        [
            partial(write_report, warehouse),
            partial(audit_warehouse, warehouse, source, cutoff),
        ],
    )
    return summarize_suites(results)
