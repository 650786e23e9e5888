"""Reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, pmod, row_number, struct, xxhash64

from tallyward.functions.draws import UniformSampler

_STRATUM = "_stratum"


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum uniformly without replacement, keeping smaller strata whole.

    Each stratum keeps the rows with the lowest seeded hash of the unique id. Spark pushes this window
    group limit into each task, so at most ``sample_size`` rows per task and stratum are shuffled. If the
    size exceeds the threshold for that optimization, a salted window prefilters each stratum.
    ``pick_no`` numbers the sampled rows by id, and ``stratum_rows`` is the stratum's total row count.
    """
    stratum_window = Window.partitionBy(*strata)
    order_by = (UniformSampler(seed, id_column).bits("sample"), id_column)
    candidates_df = df
    if sample_size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_window = Window.partitionBy(
            *strata, pmod(xxhash64(id_column), lit(num_partitions))
        ).orderBy(*order_by)
        candidates_df = df.withColumn(
            "pick_no", row_number().over(salted_window)
        ).filter(col("pick_no") <= sample_size)
    sampled_df = candidates_df.withColumn(
        "pick_no", row_number().over(stratum_window.orderBy(*order_by))
    )
    sampled_df = sampled_df.filter(col("pick_no") <= sample_size)
    numbered_df = sampled_df.withColumn(
        "pick_no", row_number().over(stratum_window.orderBy(id_column))
    )
    counts_df = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    # A struct key makes the join null-safe, so strata containing nulls still match.
    join_key = struct(*strata).alias(_STRATUM)
    return (
        numbered_df.select("*", join_key)
        .join(counts_df.select(join_key, "stratum_rows"), _STRATUM)
        .drop(_STRATUM)
    )
