"""Statistics that distinguish prose from low-quality text in any language with space-separated words."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import offsets_to_segment_ids
from tallyward.llm.words import NON_SPACE, Characters, character_class

# Each character is assigned to the first class that it matches.
_CHARACTER_CLASSES = {
    "line_feeds": r"\n",
    "spaces": r"\s",
    "capitals": r"\p{Lu}",
    "other_letters": r"[\p{L}\p{M}]",
    "digits": r"\p{N}",
    "stops_and_commas": r"[.,]",
    "symbols": r"\S",
}
_REPEATED_NGRAM_LENGTHS = {
    "repeated_words": 1,
    "repeated_pairs": 2,
    "repeated_phrases": 5,
}
_SHORT_WORD_LENGTH = 3

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "short_words",
    "single_characters",
    "stutters",
    *_REPEATED_NGRAM_LENGTHS,
    *_CHARACTER_CLASSES,
)


def text_statistics(texts: pa.StringArray) -> np.ndarray:
    """Compute one row of ``STATISTIC_NAMES`` per text. ``log_words`` is 0 if and only if it has no words.

    All but the first two are ratios, square-root transformed to spread out small values.
    """
    characters = Characters.of(texts)
    words = characters.words(NON_SPACE)
    text_ids = words.texts()
    word_counts = np.diff(words.offsets)
    lengths = words.ends - words.starts

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(word_counts, 1)

    repeats_previous = np.zeros(len(text_ids), bool)
    repeats_previous[1:] = (np.diff(words.hashes) == 0) & (np.diff(text_ids) == 0)
    duplicate_ratios = [
        _duplicate_ratio(*words.shingles(n)) for n in _REPEATED_NGRAM_LENGTHS.values()
    ]
    ratios = [
        mean_per_text(lengths <= _SHORT_WORD_LENGTH),
        mean_per_text(lengths == 1),
        mean_per_text(repeats_previous),
        *duplicate_ratios,
    ]
    ratios = np.column_stack([*ratios, _character_class_ratios(characters)])
    return np.column_stack(
        [np.log1p(word_counts), np.log1p(mean_per_text(lengths)), np.sqrt(ratios)]
    )


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in that text."""
    text_ids = offsets_to_segment_ids(offsets)
    text_id_bits = np.uint64(len(offsets).bit_length())
    keys = np.sort(
        text_ids.astype(np.uint64) << (np.uint64(64) - text_id_bits)
        | hashes >> text_id_bits
    )
    duplicate_counts = np.bincount(
        text_ids[1:][keys[1:] == keys[:-1]], minlength=len(offsets) - 1
    )
    return duplicate_counts / np.maximum(np.diff(offsets), 1)


def _character_class_ratios(characters: Characters) -> np.ndarray:
    sizes = np.diff(characters.offsets)
    bins = offsets_to_segment_ids(characters.offsets) * len(
        _CHARACTER_CLASSES
    ) + _character_class_lookup().take(characters.codes)
    return (
        np.bincount(bins, minlength=len(sizes) * len(_CHARACTER_CLASSES)).reshape(
            len(sizes), -1
        )
        / sizes[:, None]
    )


@cache
def _character_class_lookup() -> np.ndarray:
    return np.argmax(
        [character_class(pattern) for pattern in _CHARACTER_CLASSES.values()], axis=0
    ).astype(np.uint8)
