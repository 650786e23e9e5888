"""Vectorized conversion of text batches to arrays of code points and word hashes."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from tallyward.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

# Regex character classes that define word characters.
NON_SPACE = r"\S"
LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

# The increment and the two multipliers of the SplitMix64 generator; all are odd.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Characters:
    """Concatenated code points and offsets for a batch of texts, with a newline after each text."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Characters:
        """Decode texts into code points. Texts must be non-null."""
        strings = texts.to_pylist()
        codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
        return cls(
            codes.astype(np.intp),
            lengths_to_offsets([len(text) + 1 for text in strings]),
        )

    def folded(self, alphabet: str) -> np.ndarray:
        """Return a case-folded code per character: nonzero in ``alphabet`` and 0 outside it."""
        return _case_folding_table(alphabet).take(self.codes)

    def words(self, alphabet: str) -> Words:
        """Extract and hash words, defined as maximal runs of ``alphabet`` characters."""
        folded = self.folded(alphabet)
        starts, ends = (
            np.flatnonzero(np.diff(folded > 0, prepend=False)).reshape(-1, 2).T
        )
        sums = np.add.reduceat(folded * _powers(_HASH_BASE, len(folded)), starts)
        hashes = mix64(
            sums * _powers(pow(_HASH_BASE, -1, 1 << 64), len(folded))[starts]
        )
        offsets = np.searchsorted(starts, self.offsets)
        text_starts = np.repeat(self.offsets[:-1], np.diff(offsets))
        return Words(hashes, starts - text_starts, ends - text_starts, offsets)


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, as case-insensitive 64-bit hashes and spans within each text.

    ``offsets`` holds the index at which each text's words begin.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``length``-word shingles and their per-text offsets."""
        return shingle(self.hashes, self.offsets, length)


def shingle(
    values: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``length`` values within a segment; return the hashes and new offsets."""
    hashes = rolling_hashes(values, length)
    cross_boundary_starts = (offsets[1:, None] - np.arange(1, length)).ravel()
    valid_mask = np.ones(len(values), bool)
    valid_mask[cross_boundary_starts[cross_boundary_starts >= 0]] = False
    return hashes[valid_mask[: len(hashes)]], lengths_to_offsets(
        np.maximum(np.diff(offsets) - length + 1, 0)
    )


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every full window ``values[i : i + length]``."""
    num_windows = max(len(values) - length + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for step in range(1, length):
        hashes *= np.uint64(_HASH_BASE)
        hashes += values[step : step + num_windows]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 values, so each output bit depends on every input bit."""
    for multiplier in _MIX_MULTIPLIERS:
        values = values ^ (values >> np.uint64(31))
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a regex character class."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    all_chars = (
        np.arange(len(mask), dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(f"{pattern}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


@cache
def _case_folding_table(alphabet: str) -> np.ndarray:
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    cased = np.flatnonzero(character_class(r"\p{Cased}"))
    lower[cased] = [ord(chr(code).lower()[0]) for code in cased]
    return (lower + 1) * character_class(alphabet)


def _powers(base: int, count: int) -> np.ndarray:
    cached = _precomputed_powers(base)
    return (
        cached[:count]
        if count <= len(cached)
        else np.full(count, base, np.uint64).cumprod()
    )


@cache
def _precomputed_powers(base: int) -> np.ndarray:
    return np.full(1 << 19, base, np.uint64).cumprod()
