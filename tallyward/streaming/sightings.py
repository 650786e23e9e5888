"""Stateful tracking of key occurrences across micro-batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when

_SEEN_AT = "_seen_at"


def track_key_occurrences(
    stream_df: DataFrame, key_cols: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key in each micro-batch, flagging the conditions its rows have matched.

    For each named condition, ``had_<name>`` covers earlier batches and ``has_<name>`` also
    includes the current one. Comparing the two shows what the batch changed.

    An aggregation combines duplicates before the shuffle, whereas ``dropDuplicates`` sends them
    all to one task. Batches are identified by their timestamp, which Spark preserves when it
    replays a batch.
    """
    timestamped_df = stream_df.withColumn(_SEEN_AT, current_timestamp())
    agg_exprs, flags = [], []
    for name, condition in conditions.items():
        seen_at = when(condition, col(_SEEN_AT))
        first_seen_col = f"_first_{name}"
        last_seen_col = f"_last_{name}"
        agg_exprs += [
            F.min(seen_at).alias(first_seen_col),
            F.max(seen_at).alias(last_seen_col),
        ]
        only_in_current_batch = (col(first_seen_col) == current_timestamp()) & (
            col(last_seen_col) == current_timestamp()
        )
        has_matched = col(first_seen_col).isNotNull()
        flags += [
            (has_matched & ~only_in_current_batch).alias(f"had_{name}"),
            has_matched.alias(f"has_{name}"),
        ]
    return timestamped_df.groupBy(*key_cols).agg(*agg_exprs).select(*key_cols, *flags)
