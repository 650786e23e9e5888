from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode, inline

from tallyward.llm.decontamination import (
    find_best_match_end,
    drop_contaminated,
    find_leaks,
)
from tallyward.llm.queries import benchmark_leaks
from tallyward.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_TEXTS, generate_words, text
from tests.support.tables import assert_rows_equal, get_physical_plan


def reference_edit_distance(pattern, sequence):
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(sequence, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (symbol != pattern_symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 2), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, sequence):
    assert find_best_match_end(pattern, sequence) == reference_edit_distance(
        pattern, sequence
    )


@pytest.mark.parametrize("block_words", [100, 10**6])
def test_finds_exactly_the_items_within_max_edit_distance(frame, block_words):
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(8, 22)) for _ in range(20)]
    docs = [rng.choices("abc", k=rng.randint(0, 90)) for _ in range(120)]
    distances = [
        (d, i, reference_edit_distance(item, doc)[0])
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    ]
    expected = [
        (d, i, edits) for d, i, edits in distances if edits <= len(items[i]) // 5
    ]
    input_dfs = frame(DOCS_DDL, *enumerate(map(text, docs))), frame(
        BENCHMARK.ddl, *enumerate(map(text, items))
    )
    leaks_df = find_leaks(*input_dfs, block_words=block_words).select(
        "doc_id", inline("leaks")
    )
    assert len(expected) > 100
    assert_rows_equal(leaks_df.drop("start", "end"), expected)


def test_locates_paraphrased_item_at_end_of_long_document(frame):
    item = generate_words(1, 20)
    # Synthetic paraphrase: different case and punctuation, with one word deleted, one inserted and one substituted.
    paraphrase = ", ".join(
        [*item[:4], *item[5:9], "thus", *item[9:14], "other", *item[15:]]
    ).upper()
    body = f"{text(generate_words(2, 60_000))} «{paraphrase}»"
    leaks_df = find_leaks(
        frame(DOCS_DDL, (1, body)), frame(BENCHMARK.ddl, (9, text(item)))
    )
    assert_rows_equal(
        leaks_df.select(inline("leaks")),
        [(9, 3, body.index(paraphrase), len(body) - 1)],
    )
    assert "Exchange" not in get_physical_plan(leaks_df)


@pytest.mark.parametrize("block_words", [20, 10**6])
def test_short_items_require_exact_match_and_skipped_count_is_logged(
    frame, caplog, block_words
):
    # The questions and the documents that quote them are synthetic.
    short_item = "Which river runs through Velmora?"
    unspaced_item = "维尔莫拉城中最古老的石桥是哪一年建成的"
    long_item = text(generate_words(1, 10))
    benchmark_df = frame(
        BENCHMARK.ddl,
        (1, short_item),
        (2, unspaced_item),
        (3, long_item),
        (4, "Yes"),
        (5, "?"),
    )
    contaminated_docs = [
        (1, f"Quiz: {short_item.upper()} {long_item}"),
        (2, f"请问{unspaced_item}呢"),
    ]
    clean_texts = [
        short_item.replace("runs", "flows"),
        "Sandwhich river runs through Velmora",
        unspaced_item[:-1] + "呢",
        "Yes?",
    ]
    leaks_df = find_leaks(
        frame(
            DOCS_DDL, *contaminated_docs, *enumerate(clean_texts + EDGE_CASE_TEXTS, 3)
        ),
        benchmark_df,
        block_words=block_words,
    )
    expected = [
        (1, 1, 0, 6, 38),
        (1, 3, 0, 40, 40 + len(long_item)),
        (2, 2, 0, 2, 2 + len(unspaced_item)),
    ]
    assert_rows_equal(leaks_df.select("doc_id", inline("leaks")), expected)
    assert "under 12 letters and digits: 2" in caplog.text


def test_handles_edge_case_rows(frame):
    item = text(generate_words(1, 10))
    benchmark_df = frame(
        BENCHMARK.ddl,
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, "again " * 9),
    )
    clean_docs = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs_df = frame(DOCS_DDL, *clean_docs, (None, item), (3, item)).selectExpr(
        "*", "'mine' AS leaks"
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df), [(*row, "mine") for row in clean_docs]
    )
    assert_rows_equal(
        find_leaks(docs_df, benchmark_df).select(explode("leaks.item_id")), [(1,), (1,)]
    )
    assert drop_contaminated(docs_df, frame(BENCHMARK.ddl)).count() == docs_df.count()
    assert find_leaks(frame(DOCS_DDL), benchmark_df).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(body):
        return re.sub(r"[\W_]+", " ", f" {body.lower()} ")

    items = [normalize(row.text) for row in BENCHMARK.read(spark, sample_dir).collect()]
    docs = [
        (row.doc_id, normalize(row.text))
        for row in DOCUMENTS.read(spark, sample_dir).collect()
    ]
    expected = [(doc_id, any(item in body for item in items)) for doc_id, body in docs]
    assert_rows_equal(benchmark_leaks(spark, sample_dir).drop("leaks"), expected)
