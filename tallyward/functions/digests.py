"""Order-independent digests for comparing multisets of rows.

Each row's 64-bit hash is split into three lanes (bit ranges) that are summed separately, allowing
2**41 rows before a sum could overflow. Sums support partial aggregation before the shuffle, so a
group of any size needs only a few bytes. Unlike with XOR, duplicate rows do not cancel out.
The probability of an accidental collision is about 1 in 2**64; the digest is not
cryptographically secure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    isnull,
    lit,
    md5,
    shiftrightunsigned,
    xxhash64,
)

from tallyward.functions.columns import ColumnOrName, column

LANE_COLUMNS = ("_lane_0", "_lane_1", "_lane_2")
_LANE_BITS = 22


def row_hash(values: Sequence[ColumnOrName]) -> Column:
    """Compute a 64-bit hash of a row's values."""
    values = [column(value) for value in values]
    # xxhash64 skips nulls; without the null flags, (null, 1) and (1, null) would collide.
    return xxhash64(*values, *(isnull(value) for value in values))


def extract_hash_lane(hash_col: ColumnOrName, lane: str) -> Column:
    """Extract the bits of a :func:`row_hash` that belong to the given lane."""
    shifted = shiftrightunsigned(
        column(hash_col), _LANE_BITS * LANE_COLUMNS.index(lane)
    )
    return shifted.bitwiseAND((1 << _LANE_BITS) - 1)


def digest(row_count: Column, lane_sums: Sequence[Column]) -> Column:
    """Compute a 32-character hex digest from a multiset's row count and lane sums."""
    parts = array(row_count, *lane_sums).cast("array<string>")
    return md5(array_join(parts, ":", null_replacement="0"))


def array_digest(hashes: ColumnOrName) -> Column:
    """Compute the digest of an array of row hashes; it equals that of a group with the same rows."""

    def sum_lane(lane: str) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            column(hashes), zero, lambda acc, x: acc + extract_hash_lane(x, lane)
        )

    return digest(array_size(column(hashes)), [sum_lane(lane) for lane in LANE_COLUMNS])
