from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyward.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyward.llm.word_encoder import resolve_tokenizer_path
from tallyward.session import create_small_df
from tests.llm.corpora import generate_words, text
from tests.support.tables import assert_rows_equal, get_file_mtimes

ITEM = generate_words(900, 25)
SHARED = generate_words(901, 70)
CLEAN_DOCS = {n: text(generate_words(n, 40 + 9 * n)) for n in range(60)} | {
    60: text(generate_words(60, 100), SHARED)
}
# Synthetic spam: a single repeated word.
SPAM_DOCS = {n: "BUY!!! " * (n - 60) for n in range(100, 130)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[5],
    201: CLEAN_DOCS[59] + " more",
    202: text(SHARED, generate_words(202, 90)),
    203: text(generate_words(203, 80), ITEM),
    204: text(SHARED),
    205: None,
    206: "",
}


def make_document_row(doc_id, body):
    return doc_id, body, None, None, None if body is None else len(body)


def write_corpus(spark, data_dir, docs, labels=(), benchmark_items=()):
    for spec, rows in {
        DOCUMENTS: docs,
        LABELS: labels,
        BENCHMARK: benchmark_items,
    }.items():
        create_small_df(spark, rows, spec.ddl).write.parquet(spec.input_path(data_dir))
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | SPAM_DOCS if n % 3]
    docs = [make_document_row(*row) for row in texts.items()]
    data_dir = write_corpus(spark, tmp_path / "in", docs, labels, [(1, text(ITEM))])
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    dropped_ids_by_stage = {
        "quality": {*SPAM_DOCS, 205, 206},
        "near_duplicates": {200, 201},
        "repeated_passages": {204},
        "decontamination": {203},
    }
    for stage, dropped_ids in dropped_ids_by_stage.items():
        texts = {n: body for n, body in texts.items() if n not in dropped_ids}
        if stage == "repeated_passages":
            texts[202] = text(generate_words(202, 90))
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "out" / stage)),
            [make_document_row(*row) for row in texts.items()],
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    token_ids_by_doc = {
        n: tokenizer.encode(body, add_special_tokens=False).ids
        for n, body in texts.items()
    }
    assert_rows_equal(
        encoded_df,
        [(n, token_ids, len(token_ids)) for n, token_ids in token_ids_by_doc.items()],
    )

    original_mtimes = get_file_mtimes(tmp_path / "out")
    assert corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).count() == len(
        token_ids_by_doc
    )
    assert get_file_mtimes(tmp_path / "out") == original_mtimes


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 3, 4]),
        ("repeated_passages", [None, 1, 2, 3, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("bpe", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, frame, tmp_path, stage, kept
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, text(generate_words(4, 50_000))),
    ]
    colliding_cols = (
        "score",
        "cut",
        "leaks",
        "found",
        "ids",
        "fingerprint",
        "copy_no",
        "n_tokens",
    )
    docs_df = frame(DOCUMENTS.ddl, *(make_document_row(*row) for row in rows))
    docs_df = docs_df.selectExpr("*", *(f"'mine' AS {name}" for name in colliding_cols))
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, write_corpus(spark, tmp_path, [])
    )
    assert_rows_equal(result_df.select("doc_id"), zip(kept))
    if stage != "bpe":
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.exceptAll(docs_df).isEmpty()
        )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert result_df.isEmpty() and result_df.columns == ["doc_id", "ids", "n_tokens"]
