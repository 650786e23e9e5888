"""Idempotent seeding of the landing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.stacking import labelled, count_by_side, union_all
from tallyward.plans.layers import (
    DIMENSIONS,
    ENTITIES,
    VISITS,
    Entity,
    Layer,
    read_validated_source_layer,
)
from tallyward.plans.warehouse.store import Warehouse
from tallyward.quality.constraints import filter_valid_rows
from tallyward.session import run_concurrently

# All attempts share this batch name, so a restart overwrites the output of an interrupted run.
SEED_BATCH = "seed"


class LandingSeeder:
    """Seeds the landing tables. Visits are written last and act as the completion marker."""

    def __init__(self, warehouse: Warehouse, source: Layer) -> None:
        self._warehouse = warehouse
        self._source = source

    def run(self) -> bool:
        """Create the tables and seed them unless visits already exist. Return whether seeding ran."""
        if not self.prepare():
            return False
        self._land(VISITS)
        return True

    def prepare(self) -> bool:
        """Run all steps that precede landing the visits. Return whether visits still need loading."""
        warehouse = self._warehouse
        visits_table = warehouse.landing(VISITS)
        is_seeded = visits_table.exists() and not visits_table.read().isEmpty()
        run_concurrently(
            warehouse.spark, (warehouse.landing(e).create_if_absent for e in ENTITIES)
        )
        if is_seeded:
            return False
        steps = [partial(self._land, dimension) for dimension in DIMENSIONS]
        steps += [
            partial(warehouse.set_aside, self._source, entity) for entity in ENTITIES
        ]
        run_concurrently(warehouse.spark, steps)
        return True

    def _land(self, entity: Entity) -> None:
        valid_rows = filter_valid_rows(self._source[entity], entity.source)
        self._warehouse.landing(entity).append(valid_rows, SEED_BATCH)


def count_landing_rows(warehouse: Warehouse, source: Layer) -> DataFrame:
    """Return the source, landed and quarantined row counts for each source table."""

    def count_entity_rows(entity: Entity) -> DataFrame:
        datasets = {
            "offered_rows": source[entity],
            "landed_rows": warehouse.landing(entity).read(),
            "quarantined_rows": warehouse.quarantined(entity),
        }
        return labelled(count_by_side(datasets), table_name=entity.source.name)

    return union_all(map(count_entity_rows, ENTITIES))


def seed_landing_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the landing tables, simulating an interruption, restart and rerun, and return row counts.

    The first attempt stops before the visits, the second completes and the third is a no-op.
    Landed and quarantined row counts still sum to the source row count.
    """
    warehouse = Warehouse.at(spark, output_dir)
    source = read_validated_source_layer(spark, data_dir)
    LandingSeeder(warehouse, source).prepare()
    LandingSeeder(warehouse, source).run()
    LandingSeeder(warehouse, source).run()
    return count_landing_rows(warehouse, source)
