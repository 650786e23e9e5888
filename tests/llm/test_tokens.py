from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders

from tallyward.llm import bpe
from tallyward.llm.addressable_codes import TokenFile, encode_file
from tallyward.llm.queries import bpe_round_trip, token_files
from tallyward.llm.tables import DOCUMENTS
from tallyward.llm.token_store import TokenStore
from tallyward.llm.word_encoder import WordEncoder, resolve_tokenizer_path
from tallyward.session import create_small_df
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_TEXTS, generate_words, text
from tests.support.tables import assert_rows_equal, get_physical_plan, to_tuples

EDGE_CASE_DOCS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS),
    (20, "a twin"),
    (20, "b twin"),
    (20, "b twin"),
]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2000\u0301\u1161Σ",
    "'s",
    "a.",
    "b,",
    ".",
    "<|endoftext|>",
    "<|",
    "\u1100",
]


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(Path(resolve_tokenizer_path()).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def sample_ids(spark, tiny_dir, tokenizer) -> list[tuple[int, list[int]]]:
    return encoded(
        tokenizer,
        sorted(to_tuples(DOCUMENTS.read(spark, tiny_dir).select("doc_id", "text"))),
    )


def encoded(tokenizer, docs):
    return [
        (doc_id, tokenizer.encode(doc_text or "", add_special_tokens=False).ids)
        for doc_id, doc_text in docs
    ]


def build_expected_token_stream(encoded_docs):
    offsets = accumulate((len(ids) + 1 for _, ids in encoded_docs), initial=0)
    return [
        (doc_id, offset, [*ids, 2])
        for (doc_id, ids), offset in zip(encoded_docs, offsets, strict=False)
    ]


def test_round_trip_digests_match_reference_tokenizer(
    spark, tiny_dir, tokenizer, sample_ids
):
    def compute_digests(ids):
        payloads = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (sha256(payload.encode()).hexdigest() for payload in payloads)

    assert_rows_equal(
        bpe_round_trip(spark, tiny_dir),
        [(doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in sample_ids],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text(max_size=3) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert list(
        enumerate(encoder.encode_texts(pa.array(texts)).to_pylist())
    ) == encoded(tokenizer, enumerate(texts))


def test_encodes_edge_case_rows_across_multiple_blocks_and_passes(
    shuffling_spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "_WORDS_PER_PASS", 10)
    docs_df = create_small_df(shuffling_spark, EDGE_CASE_DOCS, DOCS_DDL).selectExpr(
        "*", "1 AS words", "1 AS block"
    )
    assert_rows_equal(
        bpe.encode_documents(docs_df.repartition(3), resolve_tokenizer_path()),
        encoded(tokenizer, EDGE_CASE_DOCS),
    )


def test_decoding_preserves_other_columns_without_shuffle(frame, tokenizer):
    token_id_lists = [ids for _, ids in encoded(tokenizer, EDGE_CASE_DOCS)] + [
        list(range(49_408)) * 4
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in token_id_lists
    ] + ["", "a b"]
    token_id_lists += [None, [None, 64, *[99_999] * 20, -1, 65]]
    encoded_df = frame(
        "head int, ids array<int>", *enumerate(token_id_lists)
    ).selectExpr("*", "1 AS text", "7 AS start")
    decoded_df = bpe.decode_documents(encoded_df, resolve_tokenizer_path())
    assert_rows_equal(
        decoded_df, [(i, 7, doc_text) for i, doc_text in enumerate(expected)]
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        decoded_df
    ) and "hashpartitioning" not in get_physical_plan(decoded_df)


def test_uses_tokenizer_decoder_and_ignores_truncation(frame, tmp_path):
    custom_tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    custom_tokenizer.decoder = decoders.BPEDecoder("</w>")
    custom_tokenizer.enable_truncation(2)
    custom_tokenizer.save(path := str(tmp_path / "custom.json"))
    docs = [(1, text(generate_words(0, 30))), (2, "")]
    assert_rows_equal(
        bpe.decode_documents(bpe.encode_documents(frame(DOCS_DDL, *docs), path), path),
        docs,
    )


def test_rejects_tokenizer_that_encodes_whitespace(frame):
    with pytest.raises(ValueError, match="white space"):
        bpe.encode_documents(
            frame(DOCS_DDL), resolve_tokenizer_path("byte_bpe_50k.json")
        )


def test_empty_input_produces_no_tokens(spark, frame, tmp_path):
    assert bpe.decode_documents(
        bpe.encode_documents(frame(DOCS_DDL), resolve_tokenizer_path()),
        resolve_tokenizer_path(),
    ).isEmpty()
    store = TokenStore(spark, str(tmp_path))
    store.write(frame(DOCS_DDL), resolve_tokenizer_path(), 2)
    assert store.documents().isEmpty()


def test_token_files_store_token_ids_in_order(spark, tiny_dir, sample_ids):
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in build_expected_token_stream(sample_ids)
    ]
    assert_rows_equal(token_files(spark, tiny_dir), expected)


def test_token_store_round_trips_edge_case_rows_and_supports_random_access(
    shuffling_spark, tokenizer, tmp_path
):
    store_dir = tmp_path / "a store"
    store = TokenStore(shuffling_spark, str(store_dir))
    docs_df = create_small_df(
        shuffling_spark, EDGE_CASE_DOCS[::-1], DOCS_DDL
    ).selectExpr("*", "1 AS start", "1 AS range")
    store.write(docs_df, resolve_tokenizer_path(), 2, file_bytes=40)
    (store_dir / "left-by-a-lost-task.dac").write_bytes(b"DAC1")
    expected = build_expected_token_stream(encoded(tokenizer, EDGE_CASE_DOCS))
    assert_rows_equal(store.documents(), expected)

    stream = [token for _, _, ids in expected for token in ids]
    positions = [*range(60), *range(60, len(stream), 997), len(stream) - 1]
    positions_df = create_small_df(
        shuffling_spark,
        [[pos] for pos in [*positions, 0, -1, len(stream), None]],
        "position int",
    )
    assert_rows_equal(
        store.tokens_at(positions_df), [(pos, stream[pos]) for pos in positions]
    )
    with pytest.raises(FileExistsError):
        store.write(docs_df, resolve_tokenizer_path(), 2)


class CountingReader:
    def __init__(self, content: bytes) -> None:
        self.content, self.bytes_read = content, 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self.content[offset : offset + size]


@pytest.mark.parametrize("alphabet", [1, 256, 257, 70_000])
def test_random_access_reads_bounded_bytes_per_token(alphabet):
    rng = np.random.default_rng(0)
    ids = rng.permutation(
        np.append(np.arange(alphabet), rng.zipf(1.5, 200_000) % alphabet)
    ).astype(np.int32)
    reader = CountingReader(encode_file(pa.array([7]), pa.array([ids])))
    token_file = TokenFile(reader)
    assert np.array_equal(token_file.tokens(0, len(ids) + 5), ids)
    assert np.array_equal(token_file.tokens(1001, 3000), ids[1001:4001])
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        *rng.integers(len(ids), size=500).tolist(),
    ]:
        reader.bytes_read = 0
        assert token_file.tokens(position).tolist() == [ids[position]]
        assert reader.bytes_read <= 140
    assert len(reader.content) - 4 * alphabet < 1.6 * len(ids)
