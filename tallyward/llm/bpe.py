"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary table.

A corpus has far fewer distinct words than total words. Spark splits the texts, each distinct word
is tokenized once, and the token ids are joined back by position.

Shuffling one row per word would move several times the corpus size. Instead, documents are grouped
into dictionary-encoded blocks that store their distinct words and a dictionary index (slot) for each
position. Only a block's distinct words are joined with the lookup table; positions are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from tallyward.functions.columns import column, unique_column_name
from tallyward.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    compress_uint32,
    chunk_by_size,
    runs,
    decompress_uint32,
)
from tallyward.llm.scratch import write_checkpoint
from tallyward.llm.tasks import apply_to_arrays, apply_to_partitions, text_or_empty
from tallyward.llm.word_encoder import (
    WORD_DELIMITER_PATTERN,
    WordEncoder,
    broadcast_tokenizer,
)
from tallyward.session import create_small_df

TextPostprocessor = Callable[[pa.StringArray], pa.StringArray]

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, word_counts binary, slots binary, words array<string>"
)
_ENCODED_SLOTS_SCHEMA = "block bigint, slot_steps binary, id_counts binary, ids binary"
# Larger blocks have a lower ratio of distinct words, so fewer rows need to be joined.
_BLOCK_BYTES = 64 << 20
_WORD_BATCH_SIZE = 1 << 18
# Minimum number of words that justifies an additional pass.
_WORDS_PER_PASS = 1 << 21
# Token ids per row when decoding. Exploding to one row per id costs more than the join itself.
_RUN_LENGTH = 8


def encode_documents(
    docs: DataFrame, tokenizer_file: str, *, max_passes: int = 4
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without adding special tokens.

    The distinct-word table is built and joined in up to ``max_passes`` sequential passes, which
    reduces peak shuffle space.

    Null or empty text produces no token ids. Duplicate rows and rows with a null ``doc_id`` are
    encoded normally, and empty input produces empty output.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    split_docs = docs.select(
        col("doc_id").cast("bigint"),
        split(text_or_empty("text"), WORD_DELIMITER_PATTERN).alias("words"),
    )
    packed = apply_to_partitions(split_docs, _pack_blocks, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = write_checkpoint(packed, bucketed_by="block", batch_bytes=_BLOCK_BYTES)

    block_words = blocks.select("block", posexplode("words").alias("slot", "word"))
    num_passes = min(block_words.count() // _WORDS_PER_PASS + 1, max_passes)
    shards = (
        block_words.filter(pmod(xxhash64("word"), lit(num_passes)) == n)
        for n in range(num_passes)
    )
    encoded = reduce(
        DataFrame.union,
        (write_checkpoint(_encode_slots(shard, tokenizer_bc)) for shard in shards),
    )
    by_block = encoded.groupBy("block").agg(
        collect_list(struct("slot_steps", "id_counts", "ids")).alias("encoded")
    )
    joined = blocks.drop("words").join(by_block.hint("merge"), "block")
    return apply_to_partitions(
        joined, _expand_slot_ids, "doc_id bigint, ids array<int>"
    )


def build_word_table(words: DataFrame, tokenizer_bc: Broadcast[str]) -> DataFrame:
    """Build a lookup table from each distinct ``word`` to its token ``ids``."""
    ids = apply_to_arrays(_TaskEncoder(tokenizer_bc), "array<int>", "word")
    return words.select("word").distinct().withColumn("ids", ids)


def decode_documents(
    encoded: DataFrame, tokenizer_file: str, then: TextPostprocessor | None = None
) -> DataFrame:
    """Replace each row's token ``ids`` with the decoded ``text``.

    Ids are joined with the broadcast vocabulary table, whose size is independent of the corpus. The
    join keeps each row's tokens contiguous and in order, so they are reassembled without a shuffle.
    ``then`` post-processes the texts within that step, which avoids transferring full texts when
    only their hashes are needed.

    Special tokens are kept, null and unknown ids are skipped, and a null or empty array decodes to
    an empty string. Other columns are preserved, except that an existing ``text`` is replaced.
    """
    spark = encoded.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocab = write_checkpoint(
        create_small_df(spark, tokenizer.get_vocab().items(), "piece string, id int")
    )
    passthrough_schema = encoded.drop("ids", "text").schema
    run_starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(_RUN_LENGTH))
    header = struct(
        lit(True).alias(unique_column_name(encoded, "begins")),
        *map(column, passthrough_schema.names),
    )
    exploded = encoded.select(
        header.alias("head"), "ids", explode(run_starts).alias("start")
    )
    # Only a row's first run carries the passthrough columns, which also marks the row boundary.
    id_runs = exploded.select(
        when(col("start") == 1, col("head")).alias("head"),
        *(
            try_element_at("ids", col("start") + n).alias(f"id_{n}")
            for n in range(_RUN_LENGTH)
        ),
    )
    for n in range(_RUN_LENGTH):
        id_runs = id_runs.join(
            broadcast(vocab.toDF(f"piece_{n}", f"id_{n}")), f"id_{n}", "left"
        )
    token_runs = id_runs.select(
        "head",
        concat_ws(" ", *(f"piece_{n}" for n in range(_RUN_LENGTH))).alias("pieces"),
    )
    schema = StructType(passthrough_schema.fields[:]).add("text", StringType())
    return apply_to_partitions(
        token_runs,
        partial(_concat_decoded_runs, tokenizer.decoder, then, schema.names),
        schema,
    )


@dataclass
class _TaskEncoder:
    """Encodes words with a task-scoped tokenizer, so that it is not retained for later jobs."""

    definition: Broadcast[str]

    @cached_property
    def _encoder(self) -> WordEncoder:
        return WordEncoder(self.definition.value)

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        return self._encoder.encode_words(words)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each batch into one block. Spark's batch size limit bounds the block size."""
    for batch in batches:
        words = batch["words"].flatten().dictionary_encode()
        slots = words.indices.to_numpy()
        # Assign the lowest slots to the most frequent words, since small values compress well.
        frequency_order = np.argsort(-np.bincount(slots), kind="stable")
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(batch["doc_id"], [0, len(batch)]),
                "word_counts": [
                    compress_uint32(pc.list_value_length(batch["words"]).to_numpy())
                ],
                "slots": [
                    compress_uint32(
                        np.argsort(frequency_order).astype(np.uint32)[slots]
                    )
                ],
                "words": to_list_array(
                    words.dictionary.take(frequency_order), [0, len(frequency_order)]
                ),
            }
        )


def _encode_slots(uses: DataFrame, tokenizer_bc: Broadcast[str]) -> DataFrame:
    """Look up the token ids for each slot and pack them by block."""
    joined = uses.join(build_word_table(uses, tokenizer_bc), "word").select(
        "block", "slot", "ids"
    )
    return apply_to_partitions(
        joined.sortWithinPartitions("block"), _pack_slots, _ENCODED_SLOTS_SCHEMA
    )


def _pack_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for run in runs(batch["block"].to_numpy()):
            block_rows = batch[run].sort_by("slot")
            ids, offsets = flatten_lists(block_rows["ids"])
            deltas = np.diff(block_rows["slot"].to_numpy(), prepend=0)
            rows.append(
                (
                    block_rows["block"][0].as_py(),
                    compress_uint32(deltas),
                    compress_uint32(np.diff(offsets)),
                    compress_uint32(ids),
                )
            )
        yield pa.record_batch(
            list(zip(*rows, strict=True)),
            names=["block", "slot_steps", "id_counts", "ids"],
        )


def _expand_slot_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble each document's token ids by looking up the slot at each word position."""
    for block in (row for batch in batches for row in batch.to_struct_array()):
        parts = block["encoded"].as_py()
        slot_indices = np.concatenate(
            [decompress_uint32(part["slot_steps"]).cumsum() for part in parts]
        )
        counts, ids = (
            np.concatenate([decompress_uint32(part[name]) for part in parts])
            for name in ("id_counts", "ids")
        )
        ids_by_slot = to_list_array(
            ids.view(np.int32), lengths_to_offsets(counts)
        ).take(np.argsort(slot_indices))
        slots = decompress_uint32(block["slots"].as_py())
        word_counts = decompress_uint32(block["word_counts"].as_py())
        word_offsets = lengths_to_offsets(word_counts)
        for chunk in chunk_by_size(word_counts, _WORD_BATCH_SIZE):
            chunk_offsets = word_offsets[chunk.start : chunk.stop + 1]
            ids_by_word = ids_by_slot.take(slots[chunk_offsets[0] : chunk_offsets[-1]])
            ids_by_doc = to_list_array(
                ids_by_word.values,
                ids_by_word.offsets.to_numpy()[chunk_offsets - chunk_offsets[0]],
            )
            yield pa.record_batch(
                {"doc_id": block["doc_ids"].values[chunk], "ids": ids_by_doc}
            )


def _concat_decoded_runs(
    decoder: Decoder | None,
    then: TextPostprocessor | None,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_rows(batches):
        row_offsets = np.append(np.flatnonzero(batch["head"].is_valid()), len(batch))
        has_tokens = pc.not_equal(batch["pieces"], "")
        texts = pc.binary_join(
            to_list_array(
                batch["pieces"].filter(has_tokens),
                lengths_to_offsets(has_tokens)[row_offsets],
            ),
            " ",
        )
        if decoder:
            texts = pa.array(
                [decoder.decode(tokens.split(" ")) for tokens in texts.to_pylist()]
            )
        _, *passthrough_columns = batch["head"].drop_null().flatten()
        yield pa.record_batch(
            [*passthrough_columns, then(texts) if then else texts], names=names
        )


def _align_batches_to_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the stream so that all token runs of an input row are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if buffered and batch["head"].null_count < len(batch):
            boundary = np.argmax(batch["head"].is_valid())
            yield pa.concat_batches([*buffered, batch[:boundary]])
            buffered, batch = [], batch[boundary:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)
