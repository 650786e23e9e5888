"""NumPy and Arrow helpers shared by the operators' tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        slice(*bounds)
        for bounds in pairwise(
            [0, *boundaries.tolist(), len(values)] if len(values) else []
        )
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is below ``limit``."""
    return runs(lengths_to_offsets(sizes)[:-1] // limit)


def merge_spans(groups: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per group and return sorted rows of groups, starts and ends."""
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    # Shift each group past the previous one so that a single running maximum works for all groups.
    shift = np.cumsum(np.diff(groups, prepend=groups[:1]) != 0) * (
        int(ends.max(initial=0)) + 1
    )
    max_end = np.maximum.accumulate(ends + shift)
    first = np.flatnonzero(starts + shift > np.append(-1, max_end)[:-1])
    return np.stack([groups[first], starts[first], np.maximum.reduceat(ends, first)])


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def group_records_by_row(
    row_ids: np.ndarray, row_count: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group the field arrays into one list of structs per row; ``row_ids`` gives each element's row."""
    order = np.argsort(row_ids, kind="stable")
    records = pa.StructArray.from_arrays(
        [values[order] for values in fields.values()], list(fields)
    )
    return to_list_array(
        records, lengths_to_offsets(np.bincount(row_ids, minlength=row_count))
    )


def to_structured_array(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a NumPy structured array of ``dtype`` from one array per field."""
    return np.asarray(
        np.rec.fromarrays([fields[name] for name in dtype.names], dtype), dtype
    )


def serialize_by_row(
    row_ids: np.ndarray, row_count: int, values: np.ndarray
) -> pa.BinaryArray:
    """Serialize each row's values to bytes to avoid per-element overhead in Spark. ``row_ids`` must be sorted."""
    offsets = pa.array(
        lengths_to_offsets(np.bincount(row_ids, minlength=row_count)) * values.itemsize,
        pa.int32(),
    )
    return pa.Array.from_buffers(
        pa.binary(),
        row_count,
        [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def from_bytes(
    rows: pa.BinaryArray | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize :func:`serialize_by_row` output into values and row offsets, treating null rows as empty."""
    rows = rows.fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(rows).to_numpy() // dtype.itemsize)
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype), offsets


def compress_uint32(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers, byte-shuffling them first so that small values compress well."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_uint32(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_uint32`."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<u4").ravel()
