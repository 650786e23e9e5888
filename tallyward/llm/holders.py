"""Search a block of source texts for near-duplicates of a target text's remaining words.

Throughout, ``remaining_counts`` is the cumulative count of target shingles with a word not yet removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tallyward.llm.compact_windows import (
    coverage_mask,
    find_dense_spans,
    find_similar_spans,
)

_CELL_BATCH_SIZE = 1 << 16


def filter_candidate_positions(
    positions: np.ndarray, remaining_counts: np.ndarray, width: int, similarity: float
) -> np.ndarray:
    """Mark the positions that could be in a duplicate span with a remaining word, assuming no others match."""
    first, last = find_dense_spans(positions, width, similarity)
    has_remaining = (
        remaining_counts[positions[last] + 1] > remaining_counts[positions[first]]
    )
    return coverage_mask(first[has_remaining], last[has_remaining], len(positions))


class ShingleIndex:
    """An inverted index of each shingle's first and last position in each text. Text ids start at 0."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, width: int, similarity: float
    ) -> None:
        self._shingles = shingles
        self._offsets = offsets
        self._width = width
        self._similarity = similarity
        text_ids = offsets_to_segment_ids(offsets)
        keys = _keys(shingles, text_ids)
        order = np.argsort(keys)
        keys = keys[order]
        positions = order - offsets[text_ids[order]]
        group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self._keys = keys[group_starts]
        self._owners = text_ids[order[group_starts]]
        self._first = np.minimum.reduceat(positions, group_starts)
        self._last = np.maximum.reduceat(positions, group_starts)

    def holding(self, shingles: np.ndarray, before: int) -> np.ndarray:
        """Return the sorted ids, less than ``before``, of the texts that contain any of the shingles."""
        return np.flatnonzero(
            np.bincount(
                self._owners[concat_ranges(*self._entries(shingles, 0, before))]
            )
        )

    def new_passages(
        self, target: np.ndarray, removed: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (source text id, start word, end word) for each duplicate span with words not yet ``removed``.

        Texts are processed in order. The full comparison is skipped only if a text cannot remove a new word.
        """
        removed, shingle_overlap = removed.copy(), len(removed) - len(target)
        positions = np.arange(len(target))
        while len(text_ids):
            word_counts = lengths_to_offsets(~removed)
            remaining_counts = lengths_to_offsets(
                word_counts[shingle_overlap + 1 :] > word_counts[: len(target)]
            )
            positions = positions[
                self._entries(target[positions], text_ids[0], text_ids[-1] + 1)[1] > 0
            ]
            positions = positions[
                filter_candidate_positions(
                    positions, remaining_counts, self._width, self._similarity
                )
            ]
            if not len(positions):
                return
            batch = text_ids[: max(_CELL_BATCH_SIZE // len(positions), 1)]
            last_processed = batch[-1]
            for text_id in self._promising(target, positions, remaining_counts, batch):
                source = self._shingles[
                    self._offsets[text_id] : self._offsets[text_id + 1]
                ]
                spans = find_similar_spans(
                    target, source, self._width, self._similarity
                ) + [0, shingle_overlap]
                if new_spans := [
                    (start, end) for start, end in spans if not removed[start:end].all()
                ]:
                    for start, end in new_spans:
                        removed[start:end] = True
                        yield text_id, start, end
                    last_processed = text_id
                    break
            text_ids = text_ids[text_ids > last_processed]

    def _entries(
        self, shingles: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and count of each shingle's postings for text ids in ``[start, end)``."""
        low = self._keys.searchsorted(_keys(shingles, start))
        return low, self._keys.searchsorted(_keys(shingles, end)) - low

    def _promising(
        self,
        target: np.ndarray,
        positions: np.ndarray,
        remaining_counts: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the ids of candidate texts that could be similar to a target span with a remaining word.

        At best, a text matches every shingle of the span that it contains anywhere. The source span is
        at least as long as both that match count and the distance between its matches for the two endpoints.
        Under either bound, intersection - similarity * union is a difference of two prefix scores.
        """
        low, counts = self._entries(target[positions], text_ids[0], text_ids[-1] + 1)
        postings = concat_ranges(low, counts)
        # Texts within the id range that were not requested map to an extra row, which is discarded.
        row_by_text = np.full(text_ids[-1] + 1, len(text_ids))
        row_by_text[text_ids] = np.arange(len(text_ids))
        posting_matrix = np.full((len(text_ids) + 1, len(positions)), -1)
        posting_matrix[
            row_by_text[self._owners[postings]],
            np.repeat(np.arange(len(positions)), counts),
        ] = postings
        posting_matrix = posting_matrix[:-1]
        similarity = self._similarity
        next_remaining = (
            remaining_counts.searchsorted(remaining_counts[positions], "right") - 1
        )
        min_end = positions.searchsorted(
            np.maximum(positions + self._width - 1, next_remaining)
        )
        min_end = min_end[min_end < len(positions)]

        def can_meet_threshold(
            has_shingle: np.ndarray, start_scores: np.ndarray, end_scores: np.ndarray
        ) -> np.ndarray:
            suffix_max = np.maximum.accumulate(
                np.where(has_shingle, end_scores, -np.inf)[:, ::-1], axis=1
            )[:, ::-1]
            starts = np.s_[:, : len(min_end)]
            return (
                has_shingle[starts]
                & (
                    suffix_max[:, min_end]
                    >= start_scores[starts] - (1 - similarity + 1e-6)
                )
            ).any(axis=1)

        has_shingle = posting_matrix >= 0
        match_counts = has_shingle.cumsum(axis=1)
        scores = (1 + similarity) * match_counts - similarity * positions
        is_candidate = can_meet_threshold(
            has_shingle,
            scores - similarity * self._last[posting_matrix],
            scores - similarity * self._first[posting_matrix],
        )
        scores = match_counts[is_candidate] - similarity * positions
        return text_ids[is_candidate][
            can_meet_threshold(has_shingle[is_candidate], scores, scores)
        ]


def _keys(shingles: np.ndarray, text_ids: np.ndarray | int) -> np.ndarray:
    return shingles.astype(np.int64) << 31 | text_ids
