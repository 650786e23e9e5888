"""Cascading deletes for facilities and patients that no longer exist in the source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.operators.keys import apply_cascade_delete
from tallyward.operators.skew import lookup_join
from tallyward.plans.layers import (
    DIMENSIONS,
    ENTITIES,
    Dimension,
    Layer,
    normalized_layer,
    source_layer,
)
from tallyward.session import run_concurrently
from tallyward.sources.folders import resolve_job_folder, save_result


def surviving_layer(target: Layer, source: Layer) -> Layer:
    """Return ``target`` with dimension rows missing from ``source`` removed, along with their visits.

    Visits that were already orphaned are not deleted because of that missing parent.
    """

    def join_source_keys(dimension: Dimension, how: str) -> DataFrame:
        source_keys = source[dimension].select(col(dimension.key).alias("external_id"))
        return lookup_join(target[dimension], source_keys, ["external_id"], how)

    deleted_ids = {
        d.key: join_source_keys(d, "left_anti").select("id") for d in DIMENSIONS
    }
    retained_layer = Layer(partial(join_source_keys, how="left_semi"))
    return retained_layer.with_visits(apply_cascade_delete(target.visits, deleted_ids))


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a cascading delete, write the three resulting tables and return the remaining visits.

    Inputs are not modified. The ``survivors`` output subfolder can be reused as an input folder.
    """
    retained_layer = surviving_layer(
        normalized_layer(spark, data_dir), source_layer(spark, data_dir)
    )
    folder = f"{resolve_job_folder(spark, output_dir, 'cascade')}/survivors"
    specs = {entity: entity.normalized for entity in ENTITIES}
    *_, visits = run_concurrently(
        spark,
        (
            partial(
                save_result,
                spec.conform(retained_layer[entity]),
                folder,
                f"{spec.name}.parquet",
            )
            for entity, spec in specs.items()
        ),
    )
    return visits
