"""Detect benchmark contamination in documents using exact and approximate matching.

An item that allows k edits is split into k + 1 n-grams. An edit affects at most one n-gram, so any
occurrence contains at least one of them exactly. Documents are scanned for the n-grams without a
shuffle, and only the words around a hit are verified, with Myers' bit-parallel edit distance (1999).

Edits are counted in words, which are runs of letters and digits. Case, punctuation and whitespace
are ignored.

Short items must match exactly. For these, each character of a script written without spaces is
treated as a separate word, so that they also match in the middle of a sentence.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyward.functions.columns import column, unique_column_name
from tallyward.llm.arrays import (
    to_list_array,
    flatten_lists,
    merge_spans,
    chunk_by_size,
    concat_ranges,
    group_records_by_row,
)
from tallyward.llm.scratch import write_checkpoint
from tallyward.llm.tasks import apply_to_texts, text_or_empty
from tallyward.llm.words import (
    LETTERS_AND_DIGITS,
    Characters,
    Words,
    character_class,
    rolling_hashes,
)
from tallyward.operators.skew import lookup_join

_LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: int, start: int, end: int>>"
_ITEM_SCHEMA = "words array<bigint>, chars bigint, verbatim boolean"
_PREFILTER_SLOTS = 1 << 22
_HIT_BATCH_SIZE = 1 << 20
# Longer n-grams are looked up by prefix, since each distinct length requires a scan of the text.
_MAX_NGRAM_LENGTH = 16
_UNSPACED_SCRIPT_PATTERN = r"[\p{Script_Extensions=Han}\p{Script_Extensions=Hiragana}\p{Script_Extensions=Katakana}\p{Line_Break=SA}]"

_log = logging.getLogger(__name__)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    min_words: int = 8,
    min_chars: int = 12,
    block_words: int = 4_000_000,
    name: str = "leaks",
) -> DataFrame:
    """Add a column ``name`` listing the benchmark items found in each row's ``text``.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item of n words matches if a span of the
    text is within ``floor(error_rate * n)`` edits of it. Each entry holds the ``item_id``, the minimum
    number of ``edits``, and the zero-based ``start`` and ``end`` character offsets of the earliest
    best match. Items with fewer than ``min_words`` words must match exactly. Those that also have fewer
    than ``min_chars`` letters and digits would match by chance, so they are skipped and counted in a warning.

    Items are broadcast in blocks of about ``block_words`` words. A single block needs no shuffle;
    with multiple blocks, the corpus is scanned once per block and the matches are joined back.

    Null and empty texts have no matches, and items without an id or text are ignored. Rows are
    evaluated independently, items are deduplicated, and an empty benchmark produces no matches. An
    existing column called ``name`` is replaced.
    """
    if not 0 <= error_rate < 1 or min_words < 1 or min_chars < 1:
        raise ValueError(
            "The error rate must be from 0 to below 1, and items must have a word."
        )
    item_col = apply_to_texts(
        lambda texts: _tokenize_items(texts, min_words), _ITEM_SCHEMA, "text"
    ).alias("item")
    non_null_items = benchmark.select(col("item_id").cast("bigint"), "text").dropna()
    items = write_checkpoint(
        non_null_items.select("item_id", item_col)
        .select("item_id", "item.*")
        .distinct()
    )
    is_eligible = ~col("verbatim") | (col("chars") >= min_chars)
    total_words, num_skipped = items.agg(
        F.sum(when(is_eligible, size("words"))), count_if(~is_eligible)
    ).first()
    if num_skipped:
        _log.warning(
            "Benchmark items skipped for having under %d letters and digits: %d",
            min_chars,
            num_skipped,
        )
    num_blocks = max(math.ceil((total_words or 0) / block_words), 1)

    def find_block_leaks(block: int) -> Column:
        block_items = items.filter(
            is_eligible & (pmod(xxhash64("item_id", "words"), lit(num_blocks)) == block)
        ).toArrow()
        leaks = search_index(
            NgramIndex.of(block_items.filter(~pc.field("verbatim")), error_rate),
            _tokenize_words,
        )
        if len(short_items := block_items.filter(pc.field("verbatim"))):
            leaks = concat(
                leaks,
                search_index(
                    NgramIndex.of(short_items, 0), _tokenize_words_or_characters
                ),
            )
        return sort_array(leaks)

    def search_index(
        index: NgramIndex, tokenize: Callable[[pa.StringArray], Words]
    ) -> Column:
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        return apply_to_texts(
            lambda texts: index_bc.value.search(tokenize(texts)), _LEAKS_SCHEMA, "text"
        )

    if num_blocks == 1:
        return docs.withColumn(name, find_block_leaks(0))
    join_key = unique_column_name(docs, f"{name}_digest")
    keyed_docs = docs.drop(name).withColumn(join_key, sha2(text_or_empty("text"), 256))
    block_leaks = (
        write_checkpoint(
            keyed_docs.select(join_key, explode(find_block_leaks(n)).alias("leak"))
        )
        for n in range(num_blocks)
    )
    leaks_by_key = (
        reduce(DataFrame.union, block_leaks)
        .groupBy(join_key)
        .agg(collect_set("leak").alias(name))
    )
    sorted_leaks = sort_array(coalesce(column(name), array().cast(_LEAKS_SCHEMA)))
    return (
        lookup_join(keyed_docs, write_checkpoint(leaks_by_key), [join_key], "left")
        .withColumn(name, sorted_leaks)
        .drop(join_key)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that contain a benchmark item. ``options`` are passed to :func:`find_leaks`."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, name=leaks_col, **options)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any span of the text, and the earliest end of such a span.

    Each column of the edit distance matrix is stored as two bit vectors, marking the cells whose
    vertical delta from the cell above is +1 and -1 respectively.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_plus = full_mask
    v_minus = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
        h_plus = v_minus | ~(diag_zero | v_plus) & full_mask
        h_minus = v_plus & diag_zero
        distance += (h_plus >> last_bit) - (h_minus >> last_bit)
        v_plus = (h_minus << 1 | ~(diag_zero | h_plus << 1)) & full_mask
        v_minus = diag_zero & h_plus << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


@dataclass(frozen=True)
class _NgramPostings:
    """Postings for n-grams of one length, sorted by hash, with the item index and position of each."""

    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class NgramIndex:
    """An index of benchmark items, holding their words, edit budgets and n-gram postings by length.

    ``sieve`` is a prefilter on the low bits of the n-gram hashes that quickly rejects most non-matches.
    """

    item_ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    pieces: dict[int, _NgramPostings]
    sieve: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, error_rate: float) -> NgramIndex:
        """Build an index from ``item_id`` and hashed ``words``, splitting each item into near-equal-length n-grams."""
        words, offsets = flatten_lists(items["words"].combine_chunks())
        words = words.view(np.uint64)
        sizes = np.diff(offsets)
        budgets = np.minimum((sizes * error_rate + 1e-9).astype(int), sizes - 1)
        item_idx = np.repeat(np.arange(len(sizes)), budgets + 1)
        ngram_idx = concat_ranges(np.zeros_like(sizes), budgets + 1)
        starts, ends = (
            sizes[item_idx] * boundary // (budgets[item_idx] + 1)
            for boundary in (ngram_idx, ngram_idx + 1)
        )
        ends = np.minimum(ends, starts + _MAX_NGRAM_LENGTH)
        postings = {}
        prefilter = np.zeros(_PREFILTER_SLOTS, bool)
        for length in np.unique(ends - starts).tolist():
            selected = np.flatnonzero(ends - starts == length)
            hashes = rolling_hashes(words, length)[
                offsets[item_idx[selected]] + starts[selected]
            ].view(np.int64)
            order = np.argsort(hashes)
            postings[length] = _NgramPostings(
                hashes[order], item_idx[selected][order], starts[selected][order]
            )
            prefilter[hashes & (_PREFILTER_SLOTS - 1)] = True
        return cls(
            items["item_id"].to_numpy(), words, offsets, budgets, postings, prefilter
        )

    def search(self, words: Words) -> pa.ListArray:
        """Return, for each text, the best match of every item that occurs within its edit budget."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for pair_key, first, last in zip(
            *(values.tolist() for values in self._surroundings(words)), strict=True
        ):
            text_idx, item_idx = divmod(pair_key, len(self.item_ids))
            pattern = self.words[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            span = words.hashes[first:last].tolist()
            edits, end = find_best_match_end(pattern, span)
            if edits < best.get((text_idx, item_idx), [self.budgets[item_idx] + 1])[0]:
                _, length = find_best_match_end(pattern[::-1], span[end - 1 :: -1])
                best[text_idx, item_idx] = (
                    edits,
                    words.starts[first + end - length],
                    words.ends[first + end - 1],
                )
        matches = np.array(
            [(*pair, *match) for pair, match in best.items()], np.int32
        ).reshape(-1, 5)
        text_idx, item_idx, edits, start, end = matches.T
        num_texts = len(words.offsets) - 1
        return group_records_by_row(
            text_idx,
            num_texts,
            item_id=self.item_ids[item_idx],
            edits=edits,
            start=start,
            end=end,
        )

    def _surroundings(self, words: Words) -> np.ndarray:
        """Return the candidate word spans around n-gram hits, as (text-item pair key, start, end)."""
        spans = np.empty((3, 0), np.int64)
        for length, postings in self.pieces.items():
            hashes = rolling_hashes(words.hashes, length).view(np.int64)
            candidates = np.flatnonzero(
                self.sieve.take(hashes & (_PREFILTER_SLOTS - 1))
            )
            low, high = (
                np.searchsorted(postings.hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            for chunk in chunk_by_size(high - low, _HIT_BATCH_SIZE):
                counts = high[chunk] - low[chunk]
                hits = np.repeat(candidates[chunk], counts)
                posting_idx = concat_ranges(low[chunk], counts)
                text_idx = np.searchsorted(words.offsets, hits, "right") - 1
                item_idx = postings.items[posting_idx]
                item_starts = hits - postings.places[posting_idx]
                sizes = self.offsets[item_idx + 1] - self.offsets[item_idx]
                starts = np.maximum(
                    item_starts - self.budgets[item_idx], words.offsets[text_idx]
                )
                ends = np.minimum(
                    item_starts + sizes + self.budgets[item_idx],
                    words.offsets[text_idx + 1],
                )
                spans = merge_spans(
                    *np.hstack(
                        [
                            spans,
                            [text_idx * len(self.item_ids) + item_idx, starts, ends],
                        ]
                    )
                )
        return spans


def _tokenize_items(texts: pa.StringArray, min_words: int) -> pa.StructArray:
    """Return each item's word hashes, its count of letters and digits, and whether it must match exactly."""
    words = _tokenize_words(texts)
    verbatim = pa.array(np.diff(words.offsets) < min_words)
    char_counts = np.bincount(
        words.texts(), words.ends - words.starts, len(texts)
    ).astype(np.int64)
    hashes = (
        to_list_array(tokens.hashes.view(np.int64), tokens.offsets)
        for tokens in (_tokenize_words_or_characters(texts), words)
    )
    return pa.StructArray.from_arrays(
        [pc.if_else(verbatim, *hashes), char_counts, verbatim],
        ["words", "chars", "verbatim"],
    )


def _tokenize_words(texts: pa.StringArray) -> Words:
    return Characters.of(texts).words(LETTERS_AND_DIGITS)


def _tokenize_words_or_characters(texts: pa.StringArray) -> Words:
    """Tokenize into words, treating each character of an unspaced script as a separate word."""
    characters = Characters.of(texts)
    is_unspaced = character_class(_UNSPACED_SCRIPT_PATTERN).take(characters.codes)
    boundaries = np.flatnonzero(is_unspaced[:-1] | is_unspaced[1:]) + 1
    original_positions = np.insert(np.arange(len(is_unspaced)), boundaries, boundaries)
    spaced = Characters(
        np.insert(characters.codes, boundaries, ord(" ")),
        original_positions.searchsorted(characters.offsets),
    )
    words = spaced.words(LETTERS_AND_DIGITS)
    text_idx = words.texts()
    starts, ends = (
        original_positions[spaced.offsets[text_idx] + pos]
        - characters.offsets[text_idx]
        for pos in (words.starts, words.ends)
    )
    return Words(words.hashes, starts, ends, words.offsets)
