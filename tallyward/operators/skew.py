"""Skew-resistant joins for data in which a single key holds a large share of the rows.

Adaptive Query Execution (AQE) splits a skewed join only when both sides come directly from a
shuffle and no downstream step requires the join's partitioning, and never in a stateful stream.
These joins do not rely on AQE. Sampling affects only how rows are distributed across tasks, never
the join result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tallyward.functions.columns import column
from tallyward.operators.stacking import count_by_side

SAMPLE_FRACTION = 0.01
# Keys below this size cannot overload a task, regardless of their share of the data.
MIN_HOT_ROWS = 5_000
MIN_HOT_PAIRS = 10_000

_SALT_BUCKETS_PER_PARTITION = 2
_SALT = "_salt"
_SALT_TYPES = (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType)
_FILTERING_JOINS = ("left_semi", "left_anti")
_LOOKUP_JOINS = ("inner", "left", *_FILTERING_JOINS)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that are too large for one task, with the salt bucket count for each.

    ``is_crowded`` indicates that a single input partition holds too many duplicates of one row.
    Duplicates compress well enough for a scan to produce such skewed partitions.
    """

    keys: Sequence[str]
    pieces_by_hash: dict[int, int]
    is_crowded: bool

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def pieces(self) -> Column:
        """Return the salt bucket count for a row's key: more than 1 for hot keys, otherwise 1."""
        key_hash = _key_hash(self.keys)
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.pieces_by_hash.items()
        )
        is_hot = key_hash.isin(list(self.pieces_by_hash))
        return when(is_hot, expr(f"map({entries})")[key_hash]).otherwise(1)

    def uncrowd(self, rows: DataFrame) -> DataFrame:
        """Repartition evenly if too many duplicates share a partition and would get the same salt."""
        return (
            rows.repartition(_get_shuffle_partitions(rows)) if self.is_crowded else rows
        )


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample the rows for hot key detection."""
    return rows.sample(fraction=SAMPLE_FRACTION, seed=0)


@contextmanager
def shared_sample(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a :func:`sample_for_skew` result for joins planned in the block, using at most one scan."""
    sample = sample_for_skew(rows).persist()
    try:
        yield sample
    finally:
        sample.unpersist()


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys in a :func:`sample_for_skew` result that would each exceed half a shuffle partition.

    There can be at most twice as many such keys as partitions, which bounds the number of rows
    collected to the driver.
    """
    total_buckets = _SALT_BUCKETS_PER_PARTITION * _get_shuffle_partitions(sample)
    hashed_df = sample.select(
        _key_hash(keys).alias("key"), _salt_seed(sample).alias("seed")
    )
    key_counts_df = (
        hashed_df.groupBy("key", "seed")
        .count()
        .rollup("key")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("inseparable_rows"))
    )
    top_counts = (
        key_counts_df.orderBy(desc("rows"), asc_nulls_first("key"))
        .limit(total_buckets + 1)
        .collect()
    )
    if not top_counts:
        return HotKeys(keys, {}, is_crowded=False)
    totals, *candidates = top_counts
    rows_per_bucket = totals.rows / total_buckets
    threshold = max(rows_per_bucket, MIN_HOT_ROWS * SAMPLE_FRACTION)
    bucket_counts = {
        row.key: math.ceil(row.rows / rows_per_bucket)
        for row in candidates
        if row.rows > threshold
    }
    return HotKeys(
        keys,
        bucket_counts,
        is_crowded=totals.inseparable_rows > _SALT_BUCKETS_PER_PARTITION * threshold,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table. Join key types must match.

    Equivalent to ``rows.join(lookup_df, keys, how)``. A lookup table within the broadcast threshold
    is broadcast, so ``rows`` is not shuffled. Otherwise, hot keys are salted and only their lookup
    rows are replicated.

    Pass ``sample``, a :func:`sample_for_skew` result with the same keys, if ``rows`` is streaming
    or more expensive to compute than a scan.
    """
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"A lookup is one of {_LOOKUP_JOINS}, not {how!r}.")
    keys = list(keys)
    if how in _FILTERING_JOINS:
        lookup_df = lookup_df.select(*map(column, keys)).distinct()
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)

    hot_keys = find_hot_keys(sample_for_skew(rows) if sample is None else sample, keys)
    if not hot_keys:
        return rows.join(lookup_df, keys, how)
    rows, lookup_df = _salt(rows, lookup_df, hot_keys, _SALT)
    return rows.join(lookup_df, [*keys, _SALT], how).drop(_SALT)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two potentially skewed DataFrames, salting each side's hot keys independently."""
    if fits_broadcast(right):
        return lookup_join(left, right, keys)
    left_hot_keys, right_hot_keys = (
        find_hot_keys(sample_for_skew(df), keys) for df in (left, right)
    )
    salt_cols = []
    if left_hot_keys:
        salt_cols.append(f"{_SALT}_left")
        left, right = _salt(left, right, left_hot_keys, salt_cols[-1])
    if right_hot_keys:
        salt_cols.append(f"{_SALT}_right")
        right, left = _salt(right, left, right_hot_keys, salt_cols[-1])
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def pair_balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, balancing tasks by output pairs per key rather than input rows.

    A key with a few thousand rows on each side is not hot for :func:`salted_join`, but produces
    millions of pairs. This join counts both sides exactly and splits such keys across a grid of
    salt buckets. The number of salted keys is capped at the total bucket count, which bounds the
    number of rows collected to the driver.
    """
    num_tasks = _SALT_BUCKETS_PER_PARTITION * max(_get_shuffle_partitions(left), 8)
    total_buckets = 8 * num_tasks
    sides = {"left": left, "right": right}
    key_counts_df = count_by_side(
        {name: df.select(_key_hash(keys).alias("key")) for name, df in sides.items()},
        ["key"],
    )
    pair_count = F.sum(col("left").cast("double") * col("right")).alias("pairs")
    pair_counts_df = key_counts_df.rollup("key").agg(
        pair_count, *(F.sum(name).alias(name) for name in sides)
    )
    top_counts = pair_counts_df.orderBy(desc("pairs"), asc_nulls_first("key")).take(
        total_buckets + 1
    )

    left_buckets, right_buckets = {}, {}
    for row in top_counts[1:]:
        num_buckets = math.ceil(
            row.pairs / max(top_counts[0].pairs / total_buckets, MIN_HOT_PAIRS)
        )
        if num_buckets > 1:
            left_buckets[row.key] = min(
                math.ceil(math.sqrt(num_buckets * row.left / row.right)), num_buckets
            )
            right_buckets[row.key] = math.ceil(num_buckets / left_buckets[row.key])
    if not left_buckets:
        return left.join(right, list(keys))
    join_keys = [*keys, f"{_SALT}_left", f"{_SALT}_right"]
    left, right = _salt(
        left, right, HotKeys(keys, left_buckets, is_crowded=False), join_keys[-2]
    )
    right, left = _salt(
        right, left, HotKeys(keys, right_buckets, is_crowded=False), join_keys[-1]
    )
    # An explicit partition count stops Spark from coalescing partitions because their input is small.
    return (
        left.repartition(num_tasks, *join_keys)
        .join(right.repartition(num_tasks, *join_keys), join_keys)
        .drop(*join_keys[-2:])
    )


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each skewed row a salt bucket and replicate the other side across each key's buckets."""
    mismatched_keys = [
        k
        for k in hot_keys.keys
        if skewed_df.schema[k].dataType != other_df.schema[k].dataType
    ]
    if mismatched_keys:
        # Equal values of different types hash differently, so the two sides' salts would not match.
        raise TypeError(
            f"Cast {mismatched_keys} to the same type on both sides of the join."
        )
    return (
        hot_keys.uncrowd(skewed_df).withColumn(
            salt_col, pmod(_salt_seed(skewed_df), hot_keys.pieces()).cast("int")
        ),
        other_df.withColumn(salt_col, explode(sequence(lit(0), hot_keys.pieces() - 1))),
    )


def _salt_seed(rows: DataFrame) -> Column:
    """Hash a row's exact numeric and datetime values, plus its partition ID to spread duplicates.

    Neither depends on row order, so a retried task assigns the same salts.
    """
    seed_cols = [
        column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _SALT_TYPES)
    ]
    return xxhash64(spark_partition_id(), *seed_cols)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(column, keys))
