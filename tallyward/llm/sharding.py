"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A row's shard depends only on its key and the number of shards; there is no hash ring or lookup
table. Adding a shard to n existing ones moves 1/(n+1) of the rows to it, and no other row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyward.functions.columns import ColumnOrName, column, unique_column_name

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. With 2^31 shards, the probability of exceeding this is below 1e-50.
_MAX_JUMPS = 128
# Bounds the broadcast table of slot offsets, which has fewer than twice this many rows.
MAX_SHARDS = 1 << 18

_LOW_32_MASK = (1 << 32) - 1


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit integer to a zero-based shard using jump consistent hashing."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}."
        )

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state.high, state.low)
        stride = lit(float(1 << 31)) / (shiftright(high, 1) + 1)
        next_state = make_state(
            high, low, state.target, ((state.target + 1) * stride).cast("bigint")
        )
        return when(state.target < num_shards, next_state).otherwise(state)

    zero = lit(0).cast("bigint")
    initial_state = make_state(
        shiftrightunsigned(seed, 32), seed.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    iterations = array_repeat(lit(0), min(num_shards, _MAX_JUMPS))
    return aggregate(
        iterations, initial_state, jump, lambda state: state.shard.cast("int")
    )


def shard_for_key(key: ColumnOrName, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated like any other key."""
    return jump_hash(xxhash64(column(key)), num_shards)


def assign_shards(
    df: DataFrame, key: str, num_shards: int, row_id: str | None = None
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position within the shard.

    Slots are ordered by the hash of ``row_id``, giving each shard a reproducible pseudorandom order.
    Ranges of that hash are numbered in parallel, each offset by the row count of the preceding
    ranges, so no single task has to process a whole shard or key. ``row_id`` defaults to the key;
    set it to another column when many rows share a key, such as their source.

    Rows with equal keys, including null, share a shard. Those that also have equal ids get
    consecutive slots in unspecified order. Existing ``shard`` and ``slot`` columns are replaced.
    Empty input returns an empty result.
    """
    if num_shards > MAX_SHARDS:
        raise ValueError(f"Slots are given out for at most {MAX_SHARDS} shards.")
    hash_col, range_col, offset_col = (
        unique_column_name(df, name) for name in ("hashed", "place", "first_slot")
    )
    shard = shard_for_key(key, num_shards)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(
        (min(16 * num_partitions, MAX_SHARDS) // num_shards).bit_length(), 1
    )
    with_ranges = df.withColumn(hash_col, xxhash64(column(row_id or key))).withColumn(
        range_col,
        struct(
            shard.alias("shard"), shiftright(hash_col, 64 - range_bits).alias("range")
        ),
    )
    shard_window = Window.partitionBy(col(range_col).shard).orderBy(range_col)
    range_counts = with_ranges.groupBy(range_col).count()
    offsets = range_counts.select(
        range_col, (F.sum("count").over(shard_window) - col("count")).alias(offset_col)
    )
    row_number = F.row_number().over(Window.partitionBy(range_col).orderBy(hash_col))
    numbered = with_ranges.join(broadcast(offsets), range_col).withColumns(
        {"shard": col(range_col).shard, "slot": col(offset_col) + row_number - 1}
    )
    return numbered.drop(hash_col, range_col, offset_col)


def write_shards(
    df: DataFrame, key: str, num_shards: int, folder: str, row_id: str | None = None
) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new folder as ``shard=N`` partitions and read it back."""
    assigned = assign_shards(df, key, num_shards, row_id)
    sorted_df = assigned.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return (
        df.sparkSession.read.schema(assigned.schema)
        .parquet(folder)
        .select(*map(column, assigned.columns))
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Return the high and low 32 bits of ``x * _MULTIPLIER + 1`` modulo 2^64, without overflow."""
    # Treating the multiplier's lower half as signed keeps both halves below 2^31.
    mult_high, mult_low = divmod(_MULTIPLIER + (1 << 31), 1 << 32)
    mult_low -= 1 << 31
    next_low = low * mult_low + 1
    next_high = (
        shiftright(next_low, 32)
        + (low * mult_high).bitwiseAND(_LOW_32_MASK)
        + (high * mult_low).bitwiseAND(_LOW_32_MASK)
    )
    return next_high.bitwiseAND(_LOW_32_MASK), next_low.bitwiseAND(_LOW_32_MASK)
