"""Merge visits into the warehouse as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyward.operators.calendars import get_date_range
from tallyward.operators.skew import fits_broadcast, lookup_join
from tallyward.plans.layers import (
    VISITS,
    Layer,
    normalized_layer,
    with_unknown_id_reason,
)
from tallyward.plans.warehouse.loading import (
    append_visits,
    deduplicate_visits,
    find_new_visits,
)
from tallyward.plans.warehouse.store import Warehouse
from tallyward.quality.constraints import (
    REJECT_REASON_COLUMN,
    filter_valid_rows,
    first_violated_constraint,
)
from tallyward.schemas import SRC_VISITS, VISIT_COLUMNS
from tallyward.session import run_concurrently
from tallyward.sources.specs import TableSpec
from tallyward.sources.tables import BATCH, DAY, BatchTable, generate_batch_name
from tallyward.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

STREAM_LABEL = "stream"
REJECTED_VISITS = TableSpec(
    "streamed_visits", {**SRC_VISITS.columns, REJECT_REASON_COLUMN: "string"}
)


class VisitLoader:
    """Inserts each micro-batch's new visit keys once and quarantines its invalid rows.

    Incoming visits are deduplicated against the stored table, so a batch that is replayed after a
    restart inserts only the rows that its first attempt did not.
    """

    def __init__(self, warehouse: Warehouse, dimensions: Layer) -> None:
        self._warehouse = warehouse
        self._dimensions = dimensions
        self._visits = warehouse.normalized(VISITS)
        self._rejects = BatchTable(
            warehouse.spark, warehouse.folder("quarantine"), REJECTED_VISITS
        )
        self._last_id = 0
        self._last_batch: str | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        steps = [
            partial(self._quarantine, batch_df, batch_id),
            partial(self._insert, batch_df),
        ]
        run_concurrently(self._warehouse.spark, steps)

    def _quarantine(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = coalesce(first_violated_constraint(batch_df, SRC_VISITS), "unknown")
        checked_df = with_unknown_id_reason(
            batch_df, self._dimensions, "unknown"
        ).withColumn(REJECT_REASON_COLUMN, reason)
        self._rejects.append(
            checked_df.filter(col(REJECT_REASON_COLUMN).isNotNull()), str(batch_id)
        )

    def _insert(self, batch_df: DataFrame) -> None:
        batch_df = filter_valid_rows(batch_df, SRC_VISITS)
        stored_df = self._visits.read()
        pruned_layer = self._dimensions.with_visits(
            _prune_to_batch_times(stored_df, batch_df)
        )
        new_visits = deduplicate_visits(find_new_visits(batch_df, pruned_layer))
        batch_name = generate_batch_name(STREAM_LABEL)
        append_visits(
            self._warehouse, new_visits, batch_name, self._highest_id(stored_df)
        )
        self._last_batch = batch_name

    def _highest_id(self, stored_df: DataFrame) -> int:
        """Return the maximum id. Ids only increase, so later calls scan just the previous batch."""
        unscanned_df = (
            stored_df.filter(col(BATCH) == self._last_batch)
            if self._last_batch
            else stored_df
        )
        self._last_id = max(
            self._last_id, unscanned_df.agg(F.max("id")).first()[0] or 0
        )
        return self._last_id


def stream_load_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge incoming source visits into a copy of the stored visits and return all inserted rows."""
    warehouse = Warehouse.at(spark, output_dir)
    layer = normalized_layer(spark, data_dir)
    warehouse.adopt(layer, [VISITS])
    run_stream(
        read_stream(spark, SRC_VISITS, data_dir, pace),
        VisitLoader(warehouse, layer),
        f"{warehouse.folder('progress')}/{VISITS.normalized.name}/checkpoint",
        pace,
    )
    stored_df = warehouse.normalized(VISITS).read()
    return stored_df.filter(col(BATCH).startswith(STREAM_LABEL)).select(*VISIT_COLUMNS)


def _prune_to_batch_times(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter stored visits to those the batch could duplicate, to avoid shuffling the full history."""
    date_range = get_date_range(batch_df, "visit_timestamp")
    if date_range is None:
        return stored_df.filter(lit(False))
    in_range_df = stored_df.filter(col(DAY).between(*date_range))
    timestamps = batch_df.select("visit_timestamp")
    if fits_broadcast(timestamps) and not fits_broadcast(stored_df):
        return lookup_join(in_range_df, timestamps, ["visit_timestamp"], "left_semi")
    return in_range_df
