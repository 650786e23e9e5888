from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.arrays import (
    merge_spans,
    compress_uint32,
    chunk_by_size,
    decompress_uint32,
)
from tallyward.llm.scratch import write_checkpoint, working_tables
from tallyward.llm.tasks import apply_to_arrays
from tallyward.llm.words import NON_SPACE, Characters
from tallyward.sources import folders
from tests.support.tables import get_physical_plan


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_uint32_compression_round_trip(numbers):
    assert (
        decompress_uint32(compress_uint32(np.array(numbers, np.int64))).tolist()
        == numbers
    )


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_items_within_size_limit(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in chunk_by_size(np.array(sizes, np.int64), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    spans = [(group, start, start + size) for group, start, size in spans]
    merged = merge_spans(*np.array(spans, np.int64).reshape(-1, 3).T).T.tolist()
    points = [
        {(group, n) for group, start, end in span_list for n in range(start, end)}
        for span_list in (spans, merged)
    ]
    assert points[0] == points[1]
    assert all((group, end) not in points[0] for group, _, end in merged)


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉ🙂 \n\u00a0\0", max_size=12), min_size=1, max_size=4))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    words = Characters.of(pa.array(texts)).words(NON_SPACE)
    tokens = [
        texts[n][start:end]
        for n, start, end in zip(words.texts(), words.starts, words.ends, strict=True)
    ]
    assert tokens == [word for text in texts for word in regex.findall(r"\S+", text)]
    pairs = set(zip(map(str.lower, tokens), words.hashes, strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))
    assert np.diff(words.shingles(2)[1]).tolist() == [
        max(len(text.split()) - 1, 0) for text in texts
    ]


def test_working_tables_are_removed_and_config_is_restored(spark):
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    with working_tables(spark) as checkpoint:
        files = checkpoint(spark.range(5)).inputFiles()
        assert all(folders.exists(spark, file) for file in files)
    assert not any(folders.exists(spark, file) for file in files)
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec


def test_join_does_not_shuffle_bucketed_table(shuffling_spark):
    joined_df = write_checkpoint(shuffling_spark.range(100), bucketed_by="id").join(
        shuffling_spark.range(50), "id"
    )
    assert get_physical_plan(joined_df).count("Exchange") == 1
    assert joined_df.count() == 50
    assert not shuffling_spark.catalog.listTables()


def test_checkpoint_limits_arrow_batch_size_without_truncating_rows(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "repeat('x', if(id = 0, 50000, 1000)) AS text"
    )
    batch_rows = apply_to_arrays(
        lambda batch: pa.array([len(batch)] * len(batch)), "bigint", "text"
    )
    checkpoint_df = write_checkpoint(
        texts_df.withColumn("batch_rows", batch_rows), batch_bytes=10_000
    )
    max_batch_rows, total_chars = checkpoint_df.selectExpr(
        "max(batch_rows)", "sum(length(text))"
    ).first()
    assert max_batch_rows <= 11 and total_chars == 249_000
    assert spark.conf.get(config_key) == original_value
