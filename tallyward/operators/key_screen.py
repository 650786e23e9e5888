"""Approximate counts of unmatched keys, shuffling about four bytes per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftright,
    when,
)

from tallyward.operators.stacking import SIDE, is_side, union_with_side

# A bucket with this many target keys occupies about 0.1% of the 32-bit fingerprint space.
_KEYS_PER_BUCKET = 1 << 22
_ROWS_IN_MEMORY = 1_000_000


def count_unmatched(
    source_df: DataFrame, target_df: DataFrame, max_target_keys: int
) -> DataFrame:
    """Per source ``group``, count all ``rows`` and those that are ``unmatched`` in the target.

    Both inputs need an integer ``group`` and a hashed 64-bit ``key``. ``max_target_keys`` is an upper
    bound on the number of target keys. A key's high 32 bits select its bucket and the low 32 bits are
    its fingerprint (``tag``). Tasks deduplicate before the shuffle, sending each bucket an array of
    distinct fingerprints instead of a row per key. Collisions hide fewer than 0.1% of unmatched keys,
    and a matched key is never reported as unmatched.
    """
    num_partitions = int(
        source_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(
        shiftright("key", 32),
        lit(max(4 * num_partitions, max_target_keys // _KEYS_PER_BUCKET + 1)),
    )
    fingerprint = shiftright(shiftleft("key", 32), 32)
    fields = (
        field.cast("int") for field in (bucket, col("group"), col(SIDE), fingerprint)
    )
    packed_df = _pack_buckets(
        union_with_side([source_df, target_df], ["group", "key"]).select(*fields)
    ).repartition("bucket")
    fingerprints_df = packed_df.select(
        "bucket", "group", SIDE, inline(arrays_zip("tag", "copies"))
    )
    counts_df = fingerprints_df.groupBy("bucket", "group", "tag").agg(
        F.sum(when(is_side(0), col("copies"))).alias("rows"),
        bool_or(is_side(1)).alias("is_held"),
    )
    unmatched_count = F.sum(when(col("is_held"), 0).otherwise(col("rows")))
    return (
        counts_df.dropna()
        .groupBy("group")
        .agg(F.sum("rows").alias("rows"), unmatched_count.alias("unmatched"))
    )


def _pack_buckets(fingerprints_df: DataFrame) -> DataFrame:
    """Pack each bounded chunk of (bucket, group, side, tag) rows into one row per bucket, group and side."""
    max_rows = _ROWS_IN_MEMORY
    columns = ["bucket", "group", SIDE, "tag", "copies"]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def pack_partition(batches):
        import pyarrow as pa

        def pack_chunk(chunk):
            counts = (
                pa.Table.from_batches(chunk)
                .group_by(columns[:4], use_threads=False)
                .aggregate([([], "count_all")])
            )
            packed = counts.group_by(columns[:3], use_threads=False).aggregate(
                [("tag", "list"), ("count_all", "list")]
            )
            return packed.rename_columns(columns).to_batches()

        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                yield from pack_chunk(buffer)
                buffer = []
        if buffer:
            yield from pack_chunk(buffer)

    schema = f"bucket int, group int, {SIDE} int, tag array<int>, copies array<bigint>"
    return fingerprints_df.toDF(*columns[:4]).mapInArrow(pack_partition, schema)
