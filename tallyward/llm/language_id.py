"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are stored by slot, one bit per language, so ANDing an n-gram's slots gives a bitmask of the
languages that contain it. A text is assigned the language with the most hits, after correcting
for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
)

from tallyward.functions.columns import ColumnOrName
from tallyward.llm.arrays import (
    matrix_to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_by_size,
)
from tallyward.llm.tasks import (
    apply_to_arrays,
    apply_to_partitions,
    apply_to_texts,
    text_or_empty,
)
from tallyward.llm.words import LETTERS, Characters, character_class, shingle

UNDETERMINED = "und"
# Cap the size of the filters (one bit per slot per language) because they are broadcast.
MAX_FILTER_BITS = 1 << 30

_NUM_PROBES = 2
_COUNT_BATCH_BYTES = 1 << 20
_TEXT_BATCH_SIZE = 1024
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered from most to least common language.

    Bit ``b`` of ``slices[p, slot]`` belongs to language ``8 * p + b``. ``false_rates`` holds each
    filter's false positive rate.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_rates: np.ndarray
    gram_length: int

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, the fraction of matching n-grams.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
        no languages. Ties go to the more common language.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_to_texts(
            lambda texts: broadcast_model.value._predict(texts),
            "lang string, score double",
            text,
        )

    def shares(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        slots = _probe_slots(ngrams, self.slices.shape[1])
        bin_offsets = offsets_to_segment_ids(offsets) * 256
        num_bins = (len(offsets) - 1) * 256
        hits = []
        for bit_slice in self.slices:
            masks = np.bitwise_and.reduce(bit_slice.take(slots))
            hits.append(
                np.bincount(bin_offsets + masks, minlength=num_bins).reshape(-1, 256)
                @ _BYTE_TO_BITS
            )
        hit_rates = (
            np.hstack(hits)[:, : len(self.languages)]
            / np.maximum(np.diff(offsets), 1)[:, None]
        )
        return ((hit_rates - self.false_rates) / (1 - self.false_rates)).clip(0, 1)

    def _predict(self, texts: pa.StringArray) -> pa.StructArray:
        if len(texts) > _TEXT_BATCH_SIZE:
            starts = range(0, len(texts), _TEXT_BATCH_SIZE)
            return pa.concat_arrays(
                [
                    self._predict(texts.slice(start, _TEXT_BATCH_SIZE))
                    for start in starts
                ]
            )
        characters = Characters.of(texts)
        scores = self.shares(*_hash_ngrams(characters, self.gram_length))
        is_letter = character_class(r"\p{L}").take(characters.codes)
        is_classifiable = np.logical_or.reduceat(
            is_letter, characters.offsets[:-1]
        ) & bool(self.languages)
        language_ids = np.where(
            is_classifiable,
            scores.argmax(axis=1) if self.languages else 0,
            len(self.languages),
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1, initial=0) * is_classifiable], ["lang", "score"]
        )


def fit_language_filters(
    examples_df: DataFrame,
    *,
    gram_length: int = 4,
    slot_bits: int = 22,
    min_frequency_ratio: float = 0.25,
) -> LanguageFilters:
    """Fit the filters on the ``text`` and ``lang`` columns of all training examples.

    N-grams are built from lowercased letters, with one separator between words. Because texts quote
    other languages, an n-gram is only added to a language's filter if its relative frequency there is
    at least ``min_frequency_ratio`` times its highest in any language. Each filter has
    ``2 ** slot_bits`` slots, and an n-gram's relative frequency must also be at least the fraction of
    slots it occupies. This keeps about a third of the slots unset regardless of corpus size.

    Examples with a null language are ignored, null text is treated as empty, and examples are not
    deduplicated. Empty input produces a model with no languages.
    """
    slot_count = 1 << slot_bits
    examples_df = examples_df.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty("text").alias("text")
    )
    max_languages = MAX_FILTER_BITS // slot_count
    language_counts_df = (
        examples_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    )
    languages = tuple(row.lang for row in language_counts_df.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(
            f"Filters of {slot_count} slots allow {max_languages} languages; lower slot_bits."
        )

    count_ngrams = partial(_count_ngrams, languages, gram_length)
    counts_df = apply_to_partitions(
        examples_df, count_ngrams, "language int, gram bigint, uses bigint"
    )
    counts_df = counts_df.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    totals_df = counts_df.groupBy("language").agg(F.sum("uses").alias("total"))
    frequencies_df = counts_df.join(broadcast(totals_df), "language").withColumn(
        "rate", col("uses") / col("total")
    )
    frequent_ngrams_df = frequencies_df.withColumn(
        "top", F.max("rate").over(Window.partitionBy("gram"))
    ).filter(
        col("rate")
        >= greatest(min_frequency_ratio * col("top"), lit(_NUM_PROBES / slot_count))
    )
    slots = apply_to_arrays(
        lambda ngrams: matrix_to_list_array(
            _probe_slots(ngrams.to_numpy(), slot_count).T
        ),
        "array<bigint>",
        "gram",
    )
    # Pack the bits into 64-bit words, so at most MAX_FILTER_BITS / 64 rows are collected.
    bit_index = (expr("language DIV 8") * slot_count + col("slot")) * 8 + col(
        "language"
    ) % 8
    bits_df = frequent_ngrams_df.select(
        "language", explode(slots).alias("slot")
    ).select(bit_index.alias("bit"))
    packed_words = (
        bits_df.groupBy(expr("bit DIV 64"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        .toArrow()
    )

    slices = np.zeros((max(-(-len(languages) // 8), 1), slot_count), np.uint8)
    slices.reshape(-1).view("<i8")[packed_words[0].to_numpy()] = packed_words[
        1
    ].to_numpy()
    fill_ratios = (
        np.hstack(
            [
                np.bincount(bit_slice, minlength=256) @ _BYTE_TO_BITS
                for bit_slice in slices
            ]
        )
        / slot_count
    )
    return LanguageFilters(
        languages, slices, fill_ratios[: len(languages)] ** _NUM_PROBES, gram_length
    )


def _count_ngrams(
    languages: tuple[str, ...], gram_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_by_size(
                pc.binary_length(texts).to_numpy() + 1, _COUNT_BATCH_BYTES
            ):
                ngrams, counts = np.unique(
                    _hash_ngrams(Characters.of(texts[chunk]), gram_length)[0],
                    return_counts=True,
                )
                language_ids = np.full(len(ngrams), languages.index(language), np.int32)
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "gram": ngrams.view(np.int64),
                        "uses": counts,
                    }
                )


def _hash_ngrams(
    characters: Characters, gram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and per-text offsets. Each text is padded with a separator at both ends."""
    folded = characters.folded(LETTERS)
    is_letter = folded > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    lengths = np.add.reduceat(keep_mask, characters.offsets[:-1], dtype=np.int64)
    return shingle(
        np.insert(folded[keep_mask], lengths_to_offsets(lengths)[:-1], 0),
        lengths_to_offsets(lengths + 1),
        gram_length,
    )


def _probe_slots(ngrams: np.ndarray, slot_count: int) -> np.ndarray:
    """Return the slot indices of the n-grams, with one row per probe."""
    return np.stack(
        [ngrams.view(np.int64) >> (32 * probe) for probe in range(_NUM_PROBES)]
    ) & (slot_count - 1)
