from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyward.llm.arrays import lengths_to_offsets
from tallyward.llm.compact_windows import _in_order, compact_windows, find_similar_spans
from tallyward.llm.holders import ShingleIndex
from tallyward.llm.passages import (
    PassageMatchConfig,
    cut_repeated_passages,
    repeated_passages,
)
from tallyward.llm.queries import deduplicated_passages
from tallyward.llm.scratch import _store_in
from tallyward.llm.tables import DOCUMENTS
from tallyward.session import create_small_df
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_TEXTS, generate_words, text
from tests.support.tables import assert_rows_equal, to_tuples


def repeated_words(docs, ngram_size):
    """Return, per document, the word positions covered by n-grams that occur in an earlier document."""
    first_doc_by_hash = {}
    positions = defaultdict(set)
    for doc_id, body in sorted(docs):
        words = body.lower().split()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                != doc_id
            ):
                positions[doc_id].update(range(start, start + ngram_size))
    return positions


def find_near_duplicate_positions(target_words, source_words):
    """Return the word positions in spans bounded by two shared shingles with Jaccard similarity >= 0.8."""
    target_shingles, source_shingles = (
        [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
        for words in (target_words, source_words)
    )
    if len(set(target_shingles) & set(source_shingles)) < 0.8 * 46:
        return set()
    matches = [
        (n, m)
        for n, left in enumerate(target_shingles)
        for m, right in enumerate(source_shingles)
        if left == right
    ]
    positions = set()
    for (start, source_start), (last, source_last) in combinations(matches, 2):
        if last - start + 1 >= 46 and not positions.issuperset(range(start, last + 5)):
            left, right = set(target_shingles[start : last + 1]), set(
                source_shingles[source_start : source_last + 1]
            )
            if 5 * len(left & right) >= 4 * len(left | right):
                positions.update(range(start, last + 5))
    return positions


def get_repeated_word_positions(spark, docs):
    """Return the word positions in repeated passages for each document, given as a list of words."""
    positions = defaultdict(set)
    for row in repeated_passages(
        create_small_df(spark, enumerate(map(text, docs)), DOCS_DDL)
    ).collect():
        positions[row.doc_id].update(range(row.start, row.end))
    return positions


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_each_long_subsequence_maps_to_one_window_with_its_minimum(sequences, width):
    values = np.array(sum(sequences, []), np.uint64) << np.uint64(32)
    offsets = lengths_to_offsets([*map(len, sequences)])
    covered_spans = [
        (first, last, values[min_index])
        for start, min_index, end in compact_windows(values, offsets, width).T
        for first in range(start, min_index + 1)
        for last in range(max(min_index + 1, first + width), end + 1)
    ]
    assert sorted(covered_spans) == [
        (first, last, values[first:last].min())
        for start, end in zip(offsets, offsets[1:], strict=False)
        for first in range(start, end)
        for last in range(first + width, end + 1)
    ]


@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 8),
)
@example([2, 2, 1], [2, 1, 2, 2], 2)
def test_similar_spans_in_repetitive_sequences_match_brute_force(target, source, width):
    source_windows = [source[n : n + width] for n in range(len(source) - width + 1)]
    expected = {
        pos
        for n in range(len(target))
        if target[n : n + width] in source_windows
        for pos in range(n, n + width)
    }
    spans = find_similar_spans(
        np.array(target, np.uint32), np.array(source, np.uint32), width, 1
    )
    assert {pos for start, end in spans for pos in range(start, end)} == expected


def test_frequently_repeated_line_is_aligned_once_per_offset():
    line = np.arange(1, 31, dtype=np.uint32)
    repeats = 40
    edited = np.where(line > 22, line + 100, line)
    suffix = np.arange(200, 260, dtype=np.uint32)
    target = np.concatenate(
        [np.tile(line, repeats), np.full(40, 998, np.uint32), suffix]
    )
    source = np.concatenate(
        [np.tile(edited, repeats), np.full(40, 999, np.uint32), suffix]
    )
    with patch("tallyward.llm.compact_windows._in_order", wraps=_in_order) as align_spy:
        assert find_similar_spans(target, source, 46, 0.8).tolist() == [
            [len(target) - 60, len(target)]
        ]
    assert align_spy.call_count <= 2 * repeats


def test_removes_only_exact_and_near_duplicate_passages(frame):
    long_passage = generate_words(1, 300)
    min_passage = generate_words(2, 50)
    edited = [
        *long_passage[:70],
        "changed",
        *long_passage[71:140],
        *long_passage[141:210],
        "two",
        "more",
        *long_passage[210:],
    ]
    heavily_edited = [
        word if pos % 12 else "other" for pos, word in enumerate(long_passage)
    ]
    unique_texts = [text(generate_words(seed, 30)) for seed in range(10, 16)]
    cases = [
        (text(long_passage, generate_words(3, 40_000), min_passage),) * 2,
        (
            f"{unique_texts[0]}\n\n{text(min_passage).upper()}\n{unique_texts[1]}\n",
            f"{unique_texts[0]}\n\n{unique_texts[1]}\n",
        ),
        (f"{unique_texts[2]} {text(edited)}", unique_texts[2]),
        (
            f"{text(long_passage[100:160])} {unique_texts[3]} {text(min_passage)}",
            unique_texts[3],
        ),
        (f"{unique_texts[4]} {text(min_passage[1:])} {unique_texts[5]}",) * 2,
        (text(heavily_edited),) * 2,
        (text(generate_words(4, 60) * 3),) * 2,
        (f" {text(long_passage)} ", ""),
    ]
    deduplicated_df = cut_repeated_passages(
        frame(DOCS_DDL, *enumerate(before for before, _ in cases))
    )
    assert_rows_equal(
        deduplicated_df.drop("cut"), enumerate(after for _, after in cases)
    )
    span = {
        "start": len(unique_texts[0]) + 2,
        "end": len(unique_texts[0]) + 2 + len(text(min_passage)),
    }
    assert to_tuples(deduplicated_df.filter("doc_id = 1").select("cut.*")) == [
        (50, [span], [0])
    ]


def test_finds_exact_duplicates_despite_earlier_partial_matches(shuffling_spark):
    rng = random.Random(0)
    shared_words = generate_words(0, 400)
    fragments = [shared_words[start : start + 30] for start in range(0, 400, 10)]
    fragments += [
        shared_words[start : start + rng.randint(40, 70)]
        for start in rng.choices(range(340), k=150)
    ]
    docs = [
        (n, text(generate_words(n + 1000, 60), fragment, generate_words(n + 2000, 60)))
        for n, fragment in enumerate(fragments)
    ]
    positions = defaultdict(set)
    for row in repeated_passages(
        create_small_df(shuffling_spark, docs, DOCS_DDL),
        PassageMatchConfig(similarity=1),
    ).collect():
        assert row.source_id < row.doc_id
        positions[row.doc_id].update(range(row.start, row.end))
    assert positions == repeated_words(docs, 50)


def test_recall_is_high_at_similarity_threshold(frame):
    docs = []
    for n in range(200):
        passage = generate_words(n, 50)
        edited = [*passage[:25], "changed", *passage[26:]]
        docs += [
            (n, text(generate_words(n + 1000, 80), passage)),
            (n + 200, text(edited, generate_words(n + 2000, 80))),
        ]
    matches = to_tuples(
        repeated_passages(frame(DOCS_DDL, *docs)).drop("text_hash").distinct()
    )
    assert set(matches) <= {(n + 200, 0, 50, n) for n in range(200)}
    assert len(matches) >= 190


def test_long_passages_with_multiword_edits_match_brute_force(spark):
    rng, docs, expected = random.Random(0), [], {}
    for n in range(150):
        passage = generate_words(n, rng.randint(55, 100))
        middle, (num_deleted, num_inserted) = len(passage) // 2, rng.choice(
            [(2, 2), (4, 4), (0, 3), (3, 0), (0, 13), (13, 0)]
        )
        edited = [
            *passage[:middle],
            *generate_words(n + 1000, num_inserted),
            *passage[middle + num_deleted :],
        ]
        docs += [
            generate_words(n + 2000, 70) + passage,
            generate_words(n + 3000, 9) + edited + generate_words(n + 4000, 30),
        ]
        if positions := find_near_duplicate_positions(docs[-1], docs[-2]):
            expected[len(docs) - 1] = positions
    assert 50 < len(expected) < 150
    assert get_repeated_word_positions(spark, docs) == expected


def test_finds_reordered_passages(spark):
    first = generate_words(1, 90)
    second = generate_words(2, 200)
    edited = [*first[:44], "two", "others", *first[46:]]
    docs = [first + second, second + generate_words(3, 10) + edited]
    assert get_repeated_word_positions(spark, docs) == {
        1: {*range(200), *range(210, 300)}
    }


def test_finds_near_duplicates_despite_earlier_partial_matches(shuffling_spark):
    rng = random.Random(0)
    lines = [generate_words(n, 10) for n in range(30)]
    passages = [sum(rng.sample(lines, 5), []) for _ in range(60)]
    docs = [
        generate_words(n + 100, 30) + line + generate_words(n + 200, 30)
        for n, line in enumerate(lines)
    ]
    docs += [
        generate_words(n + 1000, 60) + passage for n, passage in enumerate(passages)
    ]
    docs += [
        [*passage[:25], "changed", *passage[26:], *generate_words(n + 2000, 60)]
        for n, passage in enumerate(passages)
    ]
    positions_per_doc = (
        set().union(
            *(find_near_duplicate_positions(doc, source) for source in docs[:n])
        )
        for n, doc in enumerate(docs)
    )
    expected = {
        n: positions for n, positions in enumerate(positions_per_doc) if positions
    }
    assert len(expected) >= 60
    assert get_repeated_word_positions(shuffling_spark, docs) == expected


@pytest.mark.parametrize("block_bytes", [1 << 22, 1 << 12])
def test_each_duplicate_links_to_one_source_despite_many_candidates_and_partial_matches(
    shuffling_spark, block_bytes
):
    passage = generate_words(0, 50)
    shingles = [passage[start : start + 5] for start in range(46)]
    edited = [
        [*passage[:pos], f"changed{pos}", *passage[pos + 1 :]] for pos in range(10, 40)
    ]
    bodies = [
        [f"a{n}", *body, f"z{n}"]
        for n, body in enumerate([*shingles, *[passage] * 30, *edited])
    ]
    docs = [
        (n, text(generate_words(n + 100, 60), body, generate_words(n + 300, 60)))
        for n, body in enumerate(bodies)
    ]
    with patch("tallyward.llm.passages._BLOCK_BYTES", block_bytes):
        matches_df = repeated_passages(create_small_df(shuffling_spark, docs, DOCS_DDL))
    assert_rows_equal(
        matches_df.drop("text_hash").distinct(),
        [(n, 61, 111, 46) for n in range(47, len(docs))],
    )


@pytest.mark.parametrize("values", [12, 10_000])
def test_shingle_index_matches_pairwise_comparison(values):
    rng = random.Random(0)
    original = [rng.randint(1, values) for _ in range(60)]
    edits = [
        lambda value: [value],
        lambda value: [],
        lambda value: [value + values],
        lambda value: [value, 1],
    ]
    copies = [
        sum((rng.choices(edits, [14, 1, 2, 1])[0](value) for value in original), [])
        for _ in range(14)
    ]
    copies = [np.array(copy, np.uint32) for copy in copies]
    index = ShingleIndex(
        np.concatenate(copies), lengths_to_offsets([*map(len, copies)]), 15, 0.8
    )
    for n, target in enumerate(copies):
        initial_mask = np.arange(len(target) + 2) < n
        covered_mask, expected = initial_mask.copy(), []
        for source in range(n):
            spans = find_similar_spans(target, copies[source], 15, 0.8) + [0, 2]
            for start, end in [
                span for span in spans if not covered_mask[slice(*span)].all()
            ]:
                covered_mask[start:end] = True
                expected.append((source, start, end))
        assert (
            list(
                index.new_passages(
                    target, initial_mask, index.holding(target, before=n)
                )
            )
            == expected
        )


def test_finds_exact_copies_of_near_duplicate_passages(spark):
    docs, expected = [], {}
    for n in range(20):
        original = generate_words(n, 200)
        edited = [*original[:80], "one", *original[81:110], "two", *original[111:]]
        docs += [
            original,
            edited,
            generate_words(n + 1000, 20)
            + edited[68:123]
            + generate_words(n + 2000, 20),
        ]
        expected |= {3 * n + 1: set(range(200)), 3 * n + 2: set(range(20, 75))}
    assert get_repeated_word_positions(spark, docs) == expected


def test_frequent_passage_is_kept_only_in_first_document(shuffling_spark):
    common_passage = text(generate_words(1, 60))
    rare_passage = text(generate_words(2, 60))
    text_expr = f"concat('own', id, ' ', if(id % 5000 = 1, '{rare_passage}', '{common_passage}'))"
    docs_df = shuffling_spark.range(15_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    counts_df = repeated_passages(docs_df).groupBy("source_id", "start", "end").count()
    assert_rows_equal(counts_df, [(0, 1, 61, 14_996), (1, 1, 61, 2)])


def test_working_tables_do_not_store_one_row_per_shingle(spark):
    passage, row_counts = generate_words(0, 3_000), []
    fragments = [
        passage[start : start + 40] + generate_words(start + 1, 20)
        for start in range(0, 3_000, 30)
    ]
    docs = [
        sum(fragments[::2], []),
        sum(fragments[1::2], []),
        generate_words(9_000, 3_000),
        generate_words(9_000, 3_000),
        passage,
    ]

    def store_and_count(*args, **kwargs):
        stored_df = _store_in(*args, **kwargs)
        row_counts.append(stored_df.count())
        return stored_df

    with patch("tallyward.llm.scratch._store_in", store_and_count):
        assert get_repeated_word_positions(spark, docs) == {3: set(range(3_000))}
    assert max(row_counts) < len(passage)


def test_handles_edge_case_rows(frame):
    passage = text(generate_words(1, 60))
    other_passage = text(generate_words(2, 60))
    unchanged_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, passage),
        (20, passage),
        (21, other_passage),
    ]
    duplicate_docs = [(21, passage), (22, passage), (22, passage), (23, "again " * 70)]
    docs_df = frame(DOCS_DDL, *unchanged_docs, *duplicate_docs).selectExpr(
        "*", "1 AS cut_found", "2 AS text_hash", "3 AS cut"
    )
    expected = [*unchanged_docs, *((doc_id, "") for doc_id, _ in duplicate_docs)]
    assert_rows_equal(
        cut_repeated_passages(docs_df).drop("cut"), [(*row, 1, 2) for row in expected]
    )
    assert cut_repeated_passages(frame(DOCS_DDL)).isEmpty()
    with pytest.raises(ValueError):
        PassageMatchConfig(agreeing=5)


def test_deduplicates_sample_corpus_and_preserves_clean_documents(spark, sample_dir):
    docs = to_tuples(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text"))
    result = deduplicated_passages(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.has_repeats}
    assert set(repeated_words(docs, 50)) <= flagged_ids <= set(repeated_words(docs, 25))
    assert not repeated_words([(row.doc_id, row.text) for row in result], 50)
    assert {(row.doc_id, row.text) for row in result if not row.has_repeats} <= set(
        docs
    )
