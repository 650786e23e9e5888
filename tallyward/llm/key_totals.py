"""Aggregate hashed keys across a text corpus without exploding to one row per key.

Texts are hash-partitioned into blocks, and keys into shards. Each block pre-aggregates its keys and
emits one row per shard, so a key that occurs in a million texts is shuffled once per block instead of
once per text. The global totals are then cogrouped with the blocks that need them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyward.llm.arrays import serialize_by_row, from_bytes, offsets_to_segment_ids
from tallyward.llm.tasks import apply_to_cogroups, apply_to_groups

_KEYS_PER_GROUP = 1 << 18


@dataclass(frozen=True)
class KeyAggregator:
    """A two-stage aggregation over keys extracted from texts.

    ``entries`` returns a block's keys as NumPy records of dtype ``record``. The ``key`` field is a
    uniformly distributed, unsigned 32- or 64-bit hash, and every other field is reduced by its ufunc in
    ``combine``. ``needed`` takes a block's partial totals and the global totals, and selects the global
    totals to return to that block.
    """

    record: np.dtype
    combine: Mapping[str, np.ufunc]
    entries: Callable[[pa.Table], np.ndarray]
    needed: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def apply(
        self,
        texts_df: DataFrame,
        key_count: Column,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block of texts and the global totals it needs.

        ``key_count`` is the number of keys per text and determines the number of blocks and shards. Texts
        without keys are dropped. ``texts_df`` is scanned more than once, so it should be materialized.
        """
        num_keys = texts_df.agg(F.sum(key_count)).first()[0] or 0
        num_partitions = max(
            math.ceil(num_keys / _KEYS_PER_GROUP),
            int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        blocks_df = texts_df.filter(key_count > 0).withColumn(
            "block", pmod(xxhash64(*texts_df.columns), lit(num_partitions))
        )
        partials_df = apply_to_groups(
            blocks_df,
            ["block"],
            lambda block: self._deal(block, num_partitions),
            "block long, shard long, own binary",
        )
        totals_df = apply_to_groups(
            partials_df, ["shard"], self._answer, "block long, totals binary"
        )

        def process_block(block: pa.Table, serialized_totals: pa.Table) -> pa.Table:
            return func(block, from_bytes(serialized_totals["totals"], self.record)[0])

        return apply_to_cogroups(blocks_df, totals_df, ["block"], process_block, schema)

    def _deal(self, block: pa.Table, shard_count: int) -> pa.Table:
        partials, _ = self._total(self.entries(block))
        upper_bits = partials["key"].astype(np.uint64) >> np.uint64(
            8 * partials["key"].itemsize - 32
        )
        shard_ids = upper_bits.astype(np.int64) * shard_count >> 32
        used_shards = np.flatnonzero(np.bincount(shard_ids))
        payloads = serialize_by_row(shard_ids, shard_count, partials).take(used_shards)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(used_shards)),
                "shard": used_shards,
                "own": payloads,
            }
        )

    def _answer(self, shard: pa.Table) -> pa.Table:
        partials, offsets = from_bytes(shard["own"], self.record)
        totals = np.take(*self._total(partials))
        needed_indices = np.flatnonzero(self.needed(partials, totals))
        payloads = serialize_by_row(
            offsets_to_segment_ids(offsets)[needed_indices],
            len(shard),
            totals.take(needed_indices),
        )
        return pa.table({"block": shard["block"], "totals": payloads}).filter(
            pc.not_equal(payloads, b"")
        )

    def _total(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reduce records by key. Return the totals sorted by key and each input record's index into them."""
        order = np.argsort(records["key"])
        keys = records["key"][order]
        is_first = np.diff(keys, prepend=~keys[:1]) != 0
        totals = records.take(order[is_first])
        duplicate_indices = order[~is_first]
        group_ids = np.empty_like(order)
        group_ids[order] = is_first.cumsum() - 1
        for field, ufunc in self.combine.items():
            values = totals[field].copy()
            ufunc.at(
                values, group_ids[duplicate_indices], records[field][duplicate_indices]
            )
            totals[field] = values
        return totals, group_ids


def lookup_totals(
    keys: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of the keys that have a total, and the matching totals."""
    match_indices = pc.index_in(pa.array(keys), value_set=pa.array(totals["key"]))
    return np.flatnonzero(match_indices.is_valid()), totals.take(
        match_indices.drop_null().to_numpy()
    )
