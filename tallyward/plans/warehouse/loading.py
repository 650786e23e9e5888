"""Insert-only merges of the source layer into the normalized layer.

Every load scans all source rows up to its cutoff, with no lower bound, so late-arriving visits of
any age are picked up by the first load that sees them. Existing rows are never updated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from tallyward.operators.keys import find_rows_to_insert
from tallyward.operators.numbering import get_first_per_key, add_row_number
from tallyward.operators.skew import shared_sample
from tallyward.operators.stacking import aggregate_to_rows, union_all
from tallyward.plans.layers import (
    DIMENSIONS,
    ENTITIES,
    PATIENTS,
    VISITS,
    Dimension,
    Entity,
    Layer,
    read_validated_source_layer,
    normalized_layer,
    source_layer,
    with_natural_ids,
    with_surrogate_ids,
)
from tallyward.plans.warehouse.store import Warehouse
from tallyward.quality.constraints import filter_valid_rows
from tallyward.schemas import LOAD_CUTOFF, VISIT_COLUMNS, VISIT_KEY, VISIT_MEASURES
from tallyward.session import run_concurrently
from tallyward.sources.folders import materialize
from tallyward.sources.tables import BATCH, BatchTable, generate_batch_name

# The default schedule to replay. The last run repeats a date, so it inserts nothing.
RUN_DAYS = (date(2000, 6, 30), date(2001, 3, 31), LOAD_CUTOFF, LOAD_CUTOFF)


class BatchLoad:
    """A single attempt to load a source layer up to a cutoff. Rows are written under ``batch``."""

    def __init__(
        self, warehouse: Warehouse, source: Layer, cutoff: date, label: str = "load"
    ) -> None:
        self.batch = generate_batch_name(label)
        self._warehouse = warehouse
        self._source = source
        self._cutoff = cutoff

    def run(self) -> None:
        """Quarantine rows that violate constraints and merge the valid rows."""
        quarantine_steps = [
            partial(self._warehouse.set_aside, self._source, e) for e in ENTITIES
        ]
        run_concurrently(self._warehouse.spark, [self.merge, *quarantine_steps])

    def merge(self) -> None:
        """Merge the valid rows, loading dimensions first so that visit foreign keys resolve."""
        self.merge_dimensions()
        self._merge_visits()

    def merge_dimensions(self) -> None:
        """Create the three tables if absent and insert new facilities and patients."""
        spark = self._warehouse.spark
        get_table = self._warehouse.normalized
        run_concurrently(
            spark, (get_table(entity).create_if_absent for entity in ENTITIES)
        )
        merge_steps = (
            partial(
                merge_dimension,
                get_table(d),
                d,
                self._source[d],
                self._last_ids[d],
                self.batch,
            )
            for d in DIMENSIONS
        )
        run_concurrently(spark, merge_steps)

    def _merge_visits(self) -> None:
        valid_visits = filter_valid_rows(
            self._source.through(self._cutoff).visits, VISITS.source
        )
        new_visits = find_new_visits(valid_visits, self._warehouse.normalized_layer())
        append_visits(self._warehouse, new_visits, self.batch, self._last_ids[VISITS])

    @cached_property
    def _last_ids(self) -> dict[Entity, int]:
        """The maximum surrogate id of each entity before this load.

        Includes orphaned foreign keys, since reusing one would link its visits to an unrelated row.
        """
        id_columns = {
            VISITS: ["id", *(d.key for d in DIMENSIONS)],
            **dict.fromkeys(DIMENSIONS, ["id"]),
        }
        steps = (
            partial(self._warehouse.normalized(e).highest, *names)
            for e, names in id_columns.items()
        )
        max_ids = dict(
            zip(id_columns, run_concurrently(self._warehouse.spark, steps), strict=True)
        )
        dimension_max_ids = {
            d: max(max_ids[d]["id"], max_ids[VISITS][d.key]) for d in DIMENSIONS
        }
        return {VISITS: max_ids[VISITS]["id"], **dimension_max_ids}


def append_visits(
    warehouse: Warehouse, visits: DataFrame, batch: str, last_id: int
) -> None:
    """Append visits with new surrogate ids greater than ``last_id``."""
    visits = visits.select(*VISIT_COLUMNS)
    if last_id:
        # After the initial load, each partition contains only a few new visits. Rebalance to
        # avoid writing one small file per source split on every load.
        visits = visits.hint("rebalance")
    warehouse.normalized(VISITS).append_with_ids(visits, batch, above=last_id)


def merge_dimension(
    table: BatchTable,
    dimension: Dimension,
    source_rows: DataFrame,
    last_id: int,
    batch: str,
) -> None:
    """Insert valid source rows with a new natural key, assigning consecutive ids after ``last_id``.

    Rows are ordered by natural key and then by attributes, so id assignment is deterministic.
    """
    columns = [name for name in table.spec.columns if name != "id"]
    valid_rows = filter_valid_rows(source_rows, dimension.source)
    valid_rows = valid_rows.withColumnRenamed(dimension.key, "external_id").select(
        *columns
    )
    new_rows = find_rows_to_insert(valid_rows, table.read(), ["external_id"])
    table.append(add_row_number(new_rows, columns, "id", start=last_id + 1), batch)


def find_new_visits(
    source_visits: DataFrame, target: Layer, *, lowest_only: bool = False
) -> DataFrame:
    """Map source visits to surrogate keys and return those whose visit key is not in ``target``.

    ``lowest_only`` is passed through to ``with_surrogate_ids``.
    """
    resolve_keys = partial(with_surrogate_ids, layer=target, lowest_only=lowest_only)
    with shared_sample(source_visits.select(*VISIT_KEY)) as sample:
        resolved_sample = resolve_keys(sample, sample=sample.limit(0))
        return find_rows_to_insert(
            resolve_keys(source_visits, sample=sample),
            target.visits,
            VISIT_KEY,
            resolved_sample,
        )


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Keep the earliest-landed visit per key, breaking ties by lowest cost and then duration.

    ``copies`` is the number of rows per key before deduplication.
    """
    deduplicated = get_first_per_key(
        visits, VISIT_KEY, ["landed_on", *VISIT_MEASURES], count_as="copies"
    )
    return deduplicated.select(*VISIT_COLUMNS, "copies")


def load_normalized(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Merge the source layer into a copy of the normalized layer and return the resulting visits.

    Visits are returned with their dimensions' natural keys; ``is_new`` flags rows this run inserted.
    """
    warehouse = Warehouse.at(spark, output_dir)
    load = BatchLoad(warehouse, read_validated_source_layer(spark, data_dir), cutoff)
    warehouse.adopt(normalized_layer(spark, data_dir))
    load.run()
    return with_natural_ids(
        warehouse.normalized(VISITS).read(), warehouse.normalized_layer()
    ).select(
        "id",
        col("facility_id").alias("facility_external_id"),
        col("patient_id").alias("patient_external_id"),
        "visit_timestamp",
        *VISIT_MEASURES,
        (col(BATCH) == load.batch).alias("is_new"),
    )


def load_normalized_in_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_days: Sequence[date] = RUN_DAYS,
    stopped_run: int | None = 2,
) -> DataFrame:
    """Replay scheduled loads into an empty layer and return inserted row counts per run and table.

    Each run reads the rows landed by its run date, which is also its cutoff. Run number
    ``stopped_run`` is interrupted after merging its dimensions and then restarted.
    """
    warehouse = Warehouse.at(spark, output_dir)
    source = read_validated_source_layer(spark, data_dir)
    batches_by_run = {}
    for run_no, run_date in enumerate(run_days, start=1):
        create_load = partial(
            BatchLoad,
            warehouse,
            _source_as_of(source, run_date),
            run_date,
            f"run-{run_no}",
        )
        batches_by_run[run_no] = []
        if run_no == stopped_run:
            interrupted_load = create_load()
            interrupted_load.merge_dimensions()
            batches_by_run[run_no].append(interrupted_load.batch)
        load = create_load()
        load.run()
        batches_by_run[run_no].append(load.batch)
    return union_all(
        _count_inserts_by_run(warehouse, entity, batches_by_run) for entity in ENTITIES
    )


def merge_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new patients into a copy of the patient dimension and return it with an ``is_new`` flag."""
    warehouse = Warehouse.at(spark, output_dir)
    warehouse.adopt(normalized_layer(spark, data_dir), [PATIENTS])
    table = warehouse.normalized(PATIENTS)
    batch = generate_batch_name("patients")
    source_patients = source_layer(spark, data_dir).patients
    merge_dimension(table, PATIENTS, source_patients, table.highest("id")["id"], batch)
    return table.read().select(
        *table.spec.columns, (col(BATCH) == batch).alias("is_new")
    )


def merge_visits_deduplicated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Merge deduplicated new visits into a copy of the visits table and return the inserted rows.

    Dimensions are not modified. ``copies`` is the number of source rows with that visit key.
    """
    warehouse = Warehouse.at(spark, output_dir)
    layer = normalized_layer(spark, data_dir)
    warehouse.adopt(layer, [VISITS])
    target = layer.with_visits(warehouse.normalized(VISITS).read())
    valid_visits = filter_valid_rows(
        source_layer(spark, data_dir).through(cutoff).visits, VISITS.source
    )
    new_visits = materialize(
        deduplicate_visits(find_new_visits(valid_visits, target, lowest_only=True))
    )
    last_id = warehouse.normalized(VISITS).highest("id")["id"]
    append_visits(warehouse, new_visits, generate_batch_name("visits"), last_id)
    return new_visits


def _source_as_of(source: Layer, as_of_date: date) -> Layer:
    return Layer(lambda entity: source[entity].filter(col("landed_on") <= as_of_date))


def _count_inserts_by_run(
    warehouse: Warehouse, entity: Entity, batches_by_run: dict[int, list[str]]
) -> DataFrame:
    run_stats = []
    for run_no, batches in batches_by_run.items():
        later_batches = [
            name for n, names in batches_by_run.items() if n > run_no for name in names
        ]
        run_stats.append(
            struct(
                lit(run_no).alias("run_no"),
                lit(entity.name).alias("table_name"),
                count_if(col(BATCH).isin(batches)).alias("inserted_rows"),
                count_if(~col(BATCH).isin(later_batches)).alias("total_rows"),
            )
        )
    return aggregate_to_rows(warehouse.normalized(entity).read(), run_stats)
