"""Fixed-size sketches for approximate column statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from tallyward.functions.columns import ColumnOrName, column

# Every scan task emits sketches to be merged, so the task count must not grow with the data size.
MAX_SKETCHING_TASKS = 20_000

# With this many tracked items, the count error is below FREQUENCY_ERROR as a fraction of all rows.
_MAX_TRACKED_ITEMS = 1_500
FREQUENCY_ERROR = 0.002


def frequent_items(value: ColumnOrName, k: int) -> Column:
    """Aggregate the approximate top ``k`` values, including null, as ``item``/``count`` structs."""
    return call_function("approx_top_k", column(value), lit(k), lit(_MAX_TRACKED_ITEMS))
