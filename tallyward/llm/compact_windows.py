"""Compact windows (Peng, Wang and Deng, 2023), which represent all min-hashes of a sequence.

In the Cartesian tree of a sequence's hash values, a node is the minimum of its range, and its
children are the minima to its left and right. The node is the min-hash of every subsequence of the
range that contains it. Ranges shorter than t elements are pruned, which leaves about 2n / t nodes
to describe all subsequences of t elements or more.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

# Positions are hashed with this odd multiplier to break ties, so that a run of equal values
# produces a balanced tree rather than a degenerate one.
_HASH_MULTIPLIER = 0x9E3779B1
_LOW_32_MASK = (1 << 32) - 1


def compact_windows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return rows of start, argmin and end positions for all nodes spanning at least ``width`` elements.

    ``offsets`` splits the values into sequences, each with its own tree. The values are unsigned
    64-bit integers, of which only the upper 32 bits are compared.
    """
    tiebreakers = np.arange(len(values), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    keys = np.append(values & ~np.uint64(_LOW_32_MASK) | tiebreakers, np.uint64(0))
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        min_positions = (
            min_keys.astype(np.uint32) * np.uint32(pow(_HASH_MULTIPLIER, -1, 1 << 32))
        ).astype(np.int64)
        levels.append(np.stack([spans[:, 0], min_positions, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], min_positions, min_positions + 1, spans[:, 1]]
        ).reshape(-1, 2)
    return np.hstack(levels)


def find_similar_spans(
    target: np.ndarray, source: np.ndarray, width: int, similarity: float
) -> np.ndarray:
    """Return the start and end of each target span that is a near-duplicate of a source span.

    Elements are matched one-to-one and in order. A span of at least ``width`` elements qualifies if
    it starts and ends with a match and its Jaccard similarity to the matching source span is at
    least ``similarity``. Overlapping or adjacent spans are merged.

    The sequences are aligned on successive pairs of equal elements until every candidate element
    is covered by a span or has been matched with all its source occurrences. Runs of one value are
    aligned at their endpoints, and again wherever a span ends inside them. A shift is not retried
    once all equal pairs on its diagonal have been matched, so a line repeated n times on both sides
    costs about 2n alignments rather than n * n.
    """
    if len(target) >= width and np.array_equal(target, source):
        return np.array([[0, len(target)]])
    source_keys = np.sort(
        source.astype(np.uint64) << np.uint64(32)
        | np.arange(len(source), dtype=np.uint64)
    )
    target_keys = target.astype(np.uint64) << np.uint64(32)
    # Searching in ascending order is several times faster.
    order = (
        np.sort(target_keys | np.arange(len(target), dtype=np.uint64)).view(np.int64)
        & _LOW_32_MASK
    )
    low = np.empty(len(target), np.int64)
    low[order] = source_keys.searchsorted(target_keys[order])
    positions = np.flatnonzero(low < len(source_keys))
    positions = positions[
        source_keys[low[positions]] - target_keys[positions] <= _LOW_32_MASK
    ]
    positions = positions[
        coverage_mask(*find_dense_spans(positions, width, similarity), len(positions))
    ]
    if not len(positions):
        return np.empty((0, 2), np.int64)
    target_keys = target_keys[positions]
    low = low[positions]
    value_ranks = np.cumsum(_run_boundary_mask(source_keys >> np.uint64(32))[:-1])
    high = np.bincount(value_ranks).cumsum()[value_ranks[low]]
    nearest = low.copy()
    ambiguous = np.flatnonzero(high - low > 1)
    source_positions = source_keys.astype(np.uint32).astype(np.int64)
    cursors = low.copy()
    covered = np.zeros(len(target) + 1, bool)
    is_endpoint = _run_endpoint_mask(target)[positions]
    source_endpoints = np.flatnonzero(
        np.append(_run_endpoint_mask(source)[source_positions], True)
    )
    run_ids = _run_boundary_mask(target).cumsum()[positions]
    eligible = is_endpoint
    # Negative shifts index from the end of the array.
    exhausted = np.zeros(len(target) + len(source), bool)

    def advance_to_untried_shift(element: int) -> bool:
        if exhausted[source_positions[cursors[element]] - positions[element]]:
            candidates = source_endpoints[
                slice(*source_endpoints.searchsorted([cursors[element], high[element]]))
            ]
            cursors[element] = candidates[
                ~exhausted[source_positions[candidates] - positions[element]]
            ].min(initial=high[element])
        return cursors[element] < high[element]

    while (
        anchor := next(
            filter(
                advance_to_untried_shift, np.flatnonzero(eligible & (cursors < high))
            ),
            None,
        )
    ) is not None:
        shift = source_positions[cursors[anchor]] - positions[anchor]
        aligned = positions + shift
        if len(ambiguous):
            expected = aligned[ambiguous]
            after = source_keys.searchsorted(
                target_keys[ambiguous] | np.maximum(expected, 0).astype(np.uint64)
            )
            after = np.minimum(after, high[ambiguous] - 1)
            before = np.maximum(after - 1, low[ambiguous])
            nearest[ambiguous] = np.where(
                expected - source_positions[before]
                < source_positions[after] - expected,
                before,
                after,
            )
        partners = source_positions[nearest]
        matched = _in_order(partners, np.abs(partners - aligned), anchor)
        match_positions = positions[matched]
        match_counts = np.arange(len(matched))
        first, last = _find_span_bounds(
            match_positions,
            match_positions + partners[matched] - match_counts,
            width,
            similarity,
        )
        if len(first):
            covered |= coverage_mask(
                match_positions[first], match_positions[last], len(covered)
            )
            uncovered = ~covered[positions]
            if not uncovered.any():
                break
            eligible = np.where(
                is_endpoint,
                np.bincount(run_ids, uncovered)[run_ids] > 0,
                uncovered & covered[positions - 1],
            )
        on_diagonal = partners == aligned
        exhausted[shift] = np.count_nonzero(on_diagonal[matched]) == np.count_nonzero(
            on_diagonal
        )
        tried = matched[nearest[matched] == cursors[matched]]
        # If matches were ambiguous or dropped, an off-diagonal match may do better in its own alignment.
        if len(ambiguous) or len(matched) < len(positions):
            tried = tried[on_diagonal[tried]]
        cursors[tried] = source_endpoints[
            source_endpoints.searchsorted(cursors[tried], "right")
        ]
    return np.flatnonzero(_run_boundary_mask(covered)[:-1])[
        int(not covered[0]) :
    ].reshape(-1, 2)


def find_dense_spans(
    positions: np.ndarray, width: int, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the spans that could reach ``similarity``, given that only the sorted ``positions`` can match.

    Spans are returned as first and last indices into ``positions``, with the longest span per start.
    """
    return _find_span_bounds(positions, positions, width, similarity)


def coverage_mask(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the indices in any inclusive ``first`` to ``last`` range."""
    return (
        np.bincount(first, minlength=size + 1)
        - np.bincount(last + 1, minlength=size + 1)
    ).cumsum()[:-1] > 0


def _run_boundary_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, with a trailing True sentinel."""
    return np.concatenate([[True], values[1:] != values[:-1], [True]])


def _run_endpoint_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first and last element of each run of equal values."""
    boundaries = _run_boundary_mask(values)
    return boundaries[:-1] | boundaries[1:]


def _find_span_bounds(
    positions: np.ndarray, union_sizes: np.ndarray, width: int, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each match that starts a similar span and of the last match that can end it.

    ``union_sizes`` is the cumulative union size at each match. A span's intersection - similarity * union
    is therefore a difference of two prefix scores, and a suffix maximum finds the last qualifying end.
    """
    prefix_scores = np.arange(len(positions)) - similarity * union_sizes
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])
    last = (
        len(positions)
        - 1
        - suffix_max.searchsorted(prefix_scores - (1 - similarity) - 1e-7)
    )
    first = np.flatnonzero(positions[last] - positions + 1 >= width)
    return first, last[first]


def _in_order(partners: np.ndarray, distances: np.ndarray, anchor: int) -> np.ndarray:
    """Keep each partner's closest match, then return the longest increasing subsequence through ``anchor``."""
    if (partners[1:] > partners[:-1]).all():
        return np.arange(len(partners))
    costs = distances * len(partners) + np.arange(len(partners))
    min_costs = np.full(partners.max() + 1, costs.max())
    np.minimum.at(min_costs, partners, costs)
    matches = np.flatnonzero(min_costs[partners] == costs)
    matches = matches[(matches < anchor) == (partners[matches] < partners[anchor])]
    # A match that crosses no other belongs to every longest increasing subsequence.
    source_positions = partners[matches]
    crossing = (
        np.maximum.accumulate(source_positions)
        != np.minimum.accumulate(source_positions[::-1])[::-1]
    )
    if not crossing.any():
        return matches
    tails, tail_matches, predecessors = [], [-1], {}
    for match, partner in zip(
        matches[crossing].tolist(), source_positions[crossing].tolist(), strict=True
    ):
        length = bisect_left(tails, partner)
        predecessors[match] = tail_matches[length]
        tails[length : length + 1], tail_matches[length + 1 : length + 2] = [partner], [
            match
        ]
    chain = [tail_matches[-1]]
    while predecessors[chain[-1]] >= 0:
        chain.append(predecessors[chain[-1]])
    return np.sort(np.concatenate([matches[~crossing], chain]))
