"""Seeded random sampling that is deterministic per row key and independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, xxhash64

from tallyward.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class UniformSampler:
    """Uniform sampler for rows identified by ``key``; each field is sampled independently."""

    seed: int
    key: ColumnOrName

    def bits(self, field: str) -> Column:
        """Return 64 pseudorandom bits."""
        return xxhash64(lit(f"{self.seed}/{field}"), column(self.key))

    def between(self, field: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        if high < low:
            raise ValueError(f"{field}: there is no number from {low} to {high}")
        return pmod(self.bits(field), lit(high - low + 1)) + low

    def choice(self, field: str, options: Sequence[str]) -> Column:
        """Sample one of the options."""
        return get(
            lit(list(options)), self.between(field, 0, len(options) - 1).cast("int")
        )
