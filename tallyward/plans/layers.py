"""Access to a layer's three tables, and mapping of visits between natural and surrogate keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyward import schemas
from tallyward.functions.columns import ColumnOrName
from tallyward.functions.dates import is_on_or_before, to_calendar_date
from tallyward.operators.keys import replace_ids
from tallyward.operators.skew import lookup_join, sample_for_skew
from tallyward.session import run_concurrently
from tallyward.sources.specs import TableSpec


@dataclass(frozen=True)
class Entity:
    """A record type with its table specs in the source and normalized layers."""

    name: str
    source: TableSpec
    normalized: TableSpec


@dataclass(frozen=True)
class Dimension(Entity):
    """An entity referenced by visits; ``key`` is its ID column in visits and in its source table."""

    key: str


FACILITIES = Dimension(
    "facilities", schemas.SRC_FACILITIES, schemas.NF3_FACILITIES, "facility_id"
)
PATIENTS = Dimension(
    "patients", schemas.SRC_PATIENTS, schemas.NF3_PATIENTS, "patient_id"
)
VISITS = Entity("visits", schemas.SRC_VISITS, schemas.NF3_VISITS)

DIMENSIONS = (FACILITIES, PATIENTS)
ENTITIES = (*DIMENSIONS, VISITS)


class Layer:
    """Facilities, patients and visits, loaded lazily so a job requires only the tables it uses."""

    def __init__(self, read_table: Callable[[Entity], DataFrame]) -> None:
        self._open_table = cache(read_table)

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._open_table(entity)

    @property
    def facilities(self) -> DataFrame:
        """The layer's facilities."""
        return self[FACILITIES]

    @property
    def patients(self) -> DataFrame:
        """The layer's patients."""
        return self[PATIENTS]

    @property
    def visits(self) -> DataFrame:
        """The layer's visits."""
        return self[VISITS]

    def with_visits(self, visits: DataFrame) -> Layer:
        """Return a layer with the same dimensions and the given visits, such as a month or micro-batch."""
        return Layer(lambda entity: visits if entity is VISITS else self[entity])

    def through(self, cutoff: date) -> Layer:
        """Return a layer with only the visits dated on or before ``cutoff``."""
        return self.with_visits(
            self.visits.filter(is_on_or_before("visit_timestamp", cutoff))
        )


def source_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Return the ``src`` tables in an input directory."""
    return Layer(lambda entity: entity.source.read(spark, data_dir))


def read_validated_source_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Return :func:`source_layer` for load jobs, failing on a missing column instead of rejecting rows."""
    run_concurrently(
        spark,
        (
            partial(entity.source.require_columns, spark, data_dir)
            for entity in ENTITIES
        ),
    )
    return source_layer(spark, data_dir)


def normalized_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Return the ``nf3`` tables in an input directory. Accessing one with a missing column raises."""

    def read_table(entity: Entity) -> DataFrame:
        entity.normalized.require_columns(spark, data_dir)
        return entity.normalized.read(spark, data_dir)

    return Layer(read_table)


def visit_date() -> Column:
    """Return the visit's calendar date, aliased to the column name that marts and audits use."""
    return to_calendar_date("visit_timestamp").alias("visit_date")


def with_attributes(
    visits: DataFrame,
    layer: Layer,
    dimension: Dimension,
    *attributes: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join facility or patient attributes to stored visits; a ``left`` join keeps orphan visits."""
    dimension_df = layer[dimension].select(col("id").alias(dimension.key), *attributes)
    return lookup_join(visits, dimension_df, [dimension.key], how)


def with_natural_ids(
    visits: DataFrame, layer: Layer, sample: DataFrame | None = None
) -> DataFrame:
    """Map stored visits to the source's natural keys; a key is null if its dimension row is missing."""
    id_mappings = {d.key: layer[d].select("id", "external_id") for d in DIMENSIONS}
    return replace_ids(visits, id_mappings, "left", sample)


def with_surrogate_ids(
    visits: DataFrame,
    layer: Layer,
    *,
    lowest_only: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Map source visits to the layer's surrogate keys, dropping visits with an unknown ID.

    If a natural key matches multiple dimension rows, the visit is returned once per pair of facility
    and patient rows. With ``lowest_only``, it is returned once, with the lowest surrogate keys.
    """
    id_mappings = {d.key: layer[d].select("external_id", "id") for d in DIMENSIONS}
    if lowest_only:
        id_mappings = {
            key: df.groupBy("external_id").min("id") for key, df in id_mappings.items()
        }
    return replace_ids(visits, id_mappings, "inner", sample)


def with_unknown_id_reason(
    visits: DataFrame, layer: Layer, reason_col: str, sample: DataFrame | None = None
) -> DataFrame:
    """Add ``reason_col`` to source visits, indicating which ID is missing from the layer.

    The value is ``unknown_facility``, ``unknown_patient`` or null, in that order of precedence.
    Each input row is returned exactly once.
    """
    sample = sample_for_skew(visits) if sample is None else sample
    flagged_df, reasons = visits, []
    for dimension in DIMENSIONS:
        flag_col = f"_known_{dimension.name}"
        known_ids_df = (
            layer[dimension].select(col("external_id").alias(dimension.key)).distinct()
        )
        flagged_df = lookup_join(
            flagged_df,
            known_ids_df.withColumn(flag_col, lit(True)),
            [dimension.key],
            "left",
            sample,
        )
        reasons.append(
            when(col(flag_col).isNull(), f"unknown_{dimension.key.removesuffix('_id')}")
        )
    return flagged_df.select(*visits.columns, coalesce(*reasons).alias(reason_col))
