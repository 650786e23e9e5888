"""Helpers for running vectorised Python functions in Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import ctypes
import os
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tallyward.functions.columns import ColumnOrName, column
from tallyward.llm.arrays import chunk_by_size
from tallyward.session import is_local

# Arrays built from this much text fit in a core's cache. A longer text gets its own chunk.
_CHUNK_BYTES = 1 << 18


def text_or_empty(text: ColumnOrName) -> Column:
    """Sanitise text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(text)), lit(""))


def apply_to_arrays(
    func: Callable[..., pa.Array], return_type: str, *cols: ColumnOrName
) -> Column:
    """Apply a function to columns as an Arrow UDF."""
    wrapped = _MemoryReleasingFunction(func)

    def apply(*arrays: pa.Array) -> pa.Array:
        return wrapped(*arrays)

    _expose_package_to_workers()
    return arrow_udf(apply, return_type)(*cols)


def apply_to_texts(
    func: Callable[[pa.StringArray], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Apply a function to chunks of whole texts. Nulls are passed as empty strings."""

    def apply(texts: pa.StringArray) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + 1
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_by_size(sizes, _CHUNK_BYTES)]
        )

    return apply_to_arrays(apply, return_type, text_or_empty(text))


def apply_to_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to each partition's iterator of Arrow batches."""
    _expose_package_to_workers()
    return df.mapInArrow(_MemoryReleasingFunction(func), schema)


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a function to each group's Arrow table. The grouping keys must bound the group size."""
    wrapped = _MemoryReleasingFunction(func)

    def apply(group: pa.Table) -> pa.Table:
        return wrapped(group)

    _expose_package_to_workers()
    return df.groupBy(*keys).applyInArrow(apply, schema)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`apply_to_groups`, for two DataFrames cogrouped by ``keys``. Either side may be empty."""
    wrapped = _MemoryReleasingFunction(func)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return wrapped(left_group, right_group)

    _expose_package_to_workers()
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


class _MemoryReleasingFunction:
    """Wraps a function so that the worker releases unused memory to the OS when the task ends.

    Spark reuses Python workers and keeps more of them than it has cores. Each would otherwise stay
    at its peak memory usage. Every task unpickles its own copy of this object.
    """

    def __init__(self, func: Callable) -> None:
        self._function = func

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        weakref.finalize(self, _release_memory)

    def __call__(self, *args):
        return self._function(*args)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _expose_package_to_workers() -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. Clusters get it via ``--py-files``."""
    spark = SparkSession.active()
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).parents[2]),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
