"""Exact top-k inner product search using a pivot distance table (LAESA).

By the triangle inequality, the distance between two vectors is at least the difference between their
distances to any pivot. The largest such difference is a lower bound on their distance, and since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` it gives an upper bound on their score. Each query scores its
candidates in descending order of that bound and stops when none of the rest can reach its k-th best score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyward.functions.columns import ColumnOrName
from tallyward.llm.arrays import flatten_lists, matrix_to_list_array
from tallyward.llm.scratch import write_checkpoint
from tallyward.llm.tasks import apply_to_arrays

# Relative tolerance used to loosen the bounds, well above any rounding error.
_BOUND_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 16
_CANDIDATE_BATCH_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float(_INT64_INFO.max), floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    pivots: int = 32,
    pivot_sample: int = 4096,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A candidate with the same id as the query
    is excluded, and ties go to the smaller id. Pivots are selected from a sample of ``pivot_sample``
    candidates; they affect performance but never the result. Both inputs are partitioned into blocks
    of about ``block_rows`` rows, and a task holds one block of each.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores
    are clamped to the int64 range. Rows are deduplicated by id, keeping the smallest vector. If
    either input is empty, the result is empty.
    """
    if min(k, pivots, pivot_sample, block_rows) < 1:
        raise ValueError("The numbers of results, pivots and rows must be positive.")
    queries, candidates = _prepare_vectors(queries), write_checkpoint(
        _prepare_vectors(candidates)
    )
    sample = candidates.orderBy(xxhash64("vec_id")).limit(pivot_sample).toArrow()
    pivot_vectors = choose_pivots(
        _to_padded_matrix(sample["vector"].combine_chunks()).astype(float), pivots
    )
    distances = apply_to_arrays(
        partial(_pivot_distances, pivot_vectors), "array<float>", "vector"
    )
    sides = [side.withColumn("distances", distances) for side in (queries, candidates)]
    block_counts = [max(math.ceil(side.count() / block_rows), 1) for side in sides]

    def group_by_block_pair(side: int):
        block_id = pmod(xxhash64("vec_id"), lit(block_counts[side])).cast("int")
        other_block_ids = explode(sequence(lit(0), lit(block_counts[1 - side] - 1)))
        replicated = (
            sides[side]
            .withColumn(f"block_{side}", block_id)
            .withColumn(f"block_{1 - side}", other_block_ids)
        )
        return replicated.groupBy("block_0", "block_1")

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_block(
            VectorBlock.of(query_block), VectorBlock.of(candidate_block), k
        )[0]

    block_results = (
        group_by_block_pair(0)
        .cogroup(group_by_block_pair(1))
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


@dataclass(frozen=True)
class VectorBlock:
    """A block of vectors with their ids, squared norms and pivot distances (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> VectorBlock:
        """Build a block from rows of the pivot distance table."""
        vectors, distances = (
            _to_padded_matrix(table[name].combine_chunks())
            for name in ("vector", "distances")
        )
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        return cls(
            table["vec_id"].to_numpy(), vectors, squared_norms, distances.T.copy()
        )


def search_block(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` candidates within one block, and the number of scores computed."""
    num_dims = min(queries.vectors.shape[1], candidates.vectors.shape[1])
    exact_dtype = _select_exact_dtype(
        math.sqrt(queries.squares.max(initial=0) * candidates.squares.max(initial=0))
    )
    query_vectors, candidate_vectors = (
        block.vectors[:, :num_dims].astype(exact_dtype)
        for block in (queries, candidates)
    )
    results = [np.empty((3, 0), np.int64)]
    num_scored = 0
    for query_start in range(
        0, len(query_vectors) if len(candidate_vectors) else 0, _QUERY_BATCH_SIZE
    ):
        query_indices = np.arange(
            query_start, min(query_start + _QUERY_BATCH_SIZE, len(query_vectors))
        )
        bounds = _score_upper_bounds(queries, query_indices, candidates)
        order = np.argsort(-bounds, axis=1)
        top_scores = np.full((len(query_indices), k), _INT64_INFO.min)
        active = np.arange(len(query_indices))
        batch_results = []
        for candidate_start in range(0, len(candidate_vectors), _CANDIDATE_BATCH_SIZE):
            active = active[
                bounds[active, order[active, candidate_start]] >= top_scores[active, 0]
            ]
            if not len(active):
                break
            candidate_indices = order[
                active, candidate_start : candidate_start + _CANDIDATE_BATCH_SIZE
            ]
            scores = _to_int64(
                np.matmul(
                    candidate_vectors.take(candidate_indices, axis=0),
                    query_vectors[query_indices[active], :, None],
                )[..., 0]
            )
            is_not_self = (
                candidates.ids[candidate_indices]
                != queries.ids[query_indices[active], None]
            )
            merged_scores = np.hstack(
                [top_scores[active], np.where(is_not_self, scores, _INT64_INFO.min)]
            )
            top_scores[active] = np.partition(merged_scores, -k, axis=1)[:, -k:]
            row, col = np.nonzero(is_not_self & (scores >= top_scores[active, :1]))
            query_ids = queries.ids[query_indices[active[row]]]
            candidate_ids = candidates.ids[candidate_indices[row, col]]
            batch_results.append(np.stack([query_ids, candidate_ids, scores[row, col]]))
            num_scored += scores.size
        results.append(_top_k_per_query(np.hstack(batch_results), k))
    return (
        pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"]),
        num_scored,
    )


def _score_upper_bounds(
    queries: VectorBlock, query_indices: np.ndarray, candidates: VectorBlock
) -> np.ndarray:
    """Compute an upper bound on the score of every candidate for each selected query."""
    distance_bounds = np.zeros((len(query_indices), len(candidates.ids)), np.float32)
    diff = np.empty_like(distance_bounds)
    for query_distances, candidate_distances in zip(
        queries.distances, candidates.distances, strict=True
    ):
        np.subtract(query_distances[query_indices, None], candidate_distances, out=diff)
        np.maximum(distance_bounds, np.abs(diff, out=diff), out=distance_bounds)
    distance_bounds -= _BOUND_TOLERANCE * max(
        queries.distances.max(), candidates.distances.max()
    )
    squared_norm_sums = (queries.squares[query_indices, None] + candidates.squares) * (
        1 + _BOUND_TOLERANCE
    )
    return (
        squared_norm_sums - np.square(np.maximum(distance_bounds, 0), dtype=float)
    ) / 2


def _top_k_per_query(scored_pairs: np.ndarray, k: int) -> np.ndarray:
    query_ids, candidate_ids, scores = scored_pairs
    ranked = scored_pairs[:, np.lexsort((candidate_ids, ~scores, query_ids))]
    return ranked[
        :, np.arange(ranked.shape[1]) - np.searchsorted(ranked[0], ranked[0]) < k
    ]


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents every integer up to ``max_score`` exactly."""
    return (
        np.float32
        if max_score < 1 << 23
        else np.float64 if max_score < 1 << 52 else object
    )


def _to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & forall("vector", isnotnull))
    by_id = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector"))


def _pivot_distances(pivots: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    vectors = _to_padded_matrix(lists).astype(float)
    num_dims = min(vectors.shape[1], pivots.shape[1])
    squared_distances = np.square(vectors).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    squared_distances -= 2 * vectors[:, :num_dims] @ pivots[:, :num_dims].T
    return matrix_to_list_array(
        np.sqrt(np.maximum(squared_distances, 0)).astype(np.float32)
    )


def _to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    values, offsets = flatten_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
