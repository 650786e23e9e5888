"""Warehouse storage layout.

::

    landing/      source rows that passed constraint checks
    quarantine/   rejected source rows, each with a reject reason
    normalized/   facilities, patients and visits with surrogate keys
    marts/        partitioned aggregates
    reports/      the weekly table and chart data as CSV
    audits/       check results
    progress/     checkpoints for streams and mart refreshes
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans.layers import ENTITIES, Entity, Layer
from tallyward.quality.constraints import REJECT_REASON_COLUMN, filter_rejected_rows
from tallyward.session import run_concurrently
from tallyward.sources import folders
from tallyward.sources.specs import TableSpec
from tallyward.sources.tables import BatchTable, PartitionedTable

ADOPTED_BATCH = "adopted"


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the warehouse tables under a root folder.

    There are no multi-table transactions, so readers may see a partially loaded layer with dimensions
    ahead of visits. Instead, every step is safe to rerun. Only one job may write at a time.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Warehouse:
        """Return the warehouse at ``output_dir``, or a new one in shared scratch space if unset."""
        return cls(spark, folders.resolve_job_folder(spark, output_dir, "warehouse"))

    def folder(self, zone: str) -> str:
        """Return the path of one of the zones listed in the module docstring."""
        return f"{self.root}/{zone}"

    def landing(self, entity: Entity) -> BatchTable:
        """Return the entity's landing table."""
        return BatchTable(self.spark, self.folder("landing"), entity.source)

    def normalized(self, entity: Entity) -> BatchTable:
        """Return the entity's normalized table."""
        return BatchTable(self.spark, self.folder("normalized"), entity.normalized)

    def quarantined(self, entity: Entity) -> DataFrame:
        """Read the rows rejected from the entity's latest source snapshot, with their reject reasons."""
        reader = self.spark.read.schema(
            f"{entity.source.ddl}, {REJECT_REASON_COLUMN} string"
        )
        return reader.parquet(f"{self.folder('quarantine')}/{entity.source.name}")

    def mart(self, spec: TableSpec) -> PartitionedTable:
        """Return the table for a published mart."""
        return PartitionedTable(self.spark, self.folder("marts"), spec)

    def landed_layer(self) -> Layer:
        """Return the landing tables as a layer, with data columns only."""
        return Layer(lambda entity: _read_data_columns(self.landing(entity)))

    def normalized_layer(self) -> Layer:
        """Return the normalized tables as a layer, with data columns only."""
        return Layer(lambda entity: _read_data_columns(self.normalized(entity)))

    def set_aside(self, source: Layer, entity: Entity) -> None:
        """Quarantine source rows that violate a constraint.

        The source is always a full snapshot, so its rejected rows overwrite the previous snapshot's.
        """
        rejected_rows = filter_rejected_rows(source[entity], entity.source)
        folders.save_result(
            rejected_rows, self.folder("quarantine"), entity.source.name
        )

    def adopt(self, layer: Layer, entities: Sequence[Entity] = ENTITIES) -> None:
        """Bootstrap the normalized tables by copying an existing layer.

        Tables that are already initialized, even if empty, are skipped because they have their own ids.
        """
        tables = {entity: self.normalized(entity) for entity in entities}
        copy_steps = (
            partial(t.append, layer[e], ADOPTED_BATCH)
            for e, t in tables.items()
            if not t.batches()
        )
        run_concurrently(self.spark, copy_steps)


def _read_data_columns(table: BatchTable) -> DataFrame:
    return table.read().select(*table.spec.columns)
