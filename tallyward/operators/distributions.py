"""Comparison of value distributions between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, try_divide

from tallyward.operators.stacking import count_by_side


def distribution_distance(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    band_width: int = 100,
) -> DataFrame:
    """Compute the ``source_values`` and ``target_values`` counts and the exact ``distance`` per key.

    The distance is the Kolmogorov-Smirnov statistic: the maximum absolute difference between the
    two empirical CDFs. It is null if either side has no values. Null values are ignored.

    Cumulative counts are computed in two levels, within bands of ``band_width`` and across bands,
    to avoid sorting all values of a hot key in a single task.
    """
    sides = {"source_values": source_df, "target_values": target_df}
    counts_df = count_by_side(
        {name: df.dropna(subset=value_column) for name, df in sides.items()},
        [*keys, value_column],
    )
    banded_df = counts_df.select(
        struct(*keys).alias("key"),
        floor(col(value_column) / band_width).alias("band"),
        value_column,
        *sides,
    )
    key_window = Window.partitionBy("key")
    band_counts_df = banded_df.groupBy("key", "band").agg(
        *(F.sum(name).alias(name) for name in sides)
    )
    band_offsets_df = band_counts_df.select(
        "key",
        "band",
        *(F.sum(name).over(key_window).alias(f"all_{name}") for name in sides),
        *(
            (F.sum(name).over(key_window.orderBy("band")) - col(name)).alias(
                f"lower_{name}"
            )
            for name in sides
        ),
    )
    band_window = Window.partitionBy("key", "band").orderBy(value_column)
    cdfs = [
        try_divide(col(f"lower_{name}") + F.sum(name).over(band_window), f"all_{name}")
        for name in sides
    ]
    diffs_df = banded_df.join(band_offsets_df, ["key", "band"]).withColumn(
        "gap", F.abs(cdfs[0] - cdfs[1])
    )
    totals = (F.max(f"all_{name}").alias(name) for name in sides)
    return (
        diffs_df.groupBy("key")
        .agg(*totals, F.max("gap").alias("distance"))
        .select("key.*", *sides, "distance")
    )
