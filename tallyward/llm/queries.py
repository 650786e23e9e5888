"""Queries that run each operator on the full tables of an input folder, with production settings."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tallyward.llm import bpe, word_encoder
from tallyward.llm.decontamination import find_leaks
from tallyward.llm.html_text import extract_main_text
from tallyward.llm.language_id import fit_language_filters
from tallyward.llm.passages import cut_repeated_passages
from tallyward.llm.pivot_search import quantize, top_inner_products
from tallyward.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from tallyward.llm.sharding import shard_for_key, write_shards
from tallyward.llm.simhash import find_simhash_groups
from tallyward.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tallyward.llm.tasks import apply_to_arrays
from tallyward.llm.token_store import TokenStore
from tallyward.sources.folders import resolve_job_folder


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each id that is a multiple of ``every``."""
    vectors = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % every == 0), vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the 80% that are not ``held_out``."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(0, 5)
    prediction = fit_language_filters(docs.filter(~held_out)).predict("text")
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus to a token store, read it back and return each document's offset and checksum."""
    store = TokenStore(spark, resolve_job_folder(spark, output_dir, "token_files"))
    store.write(
        DOCUMENTS.read(spark, data_dir),
        tokenizer_file or word_encoder.resolve_tokenizer_path(),
        end_id,
    )
    checksum = apply_to_arrays(_crc32_of_ids, "bigint", "ids")
    return store.documents().select(
        "doc_id", "start", _token_count(), checksum.alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is ``contaminated``, and list the benchmark items found in it."""
    doc_leaks = find_leaks(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return doc_leaks.selectExpr("doc_id", "size(leaks) > 0 AS contaminated", "leaks")


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Write the documents to shards and return each one's assignment, plus its shard if one were added."""
    folder = resolve_job_folder(spark, output_dir, "document_shards")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(
        DOCUMENTS.read(spark, data_dir), "doc_id", shards, folder
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", shards + 1).alias("grown_shard"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed from each document."""
    return cut_repeated_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "cut.words > 0 AS has_repeats",
        "cut.words AS words_removed",
        "cut.spans AS removed_spans",
        "cut.source_ids",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the 75% that are not ``held_out``."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_quality_model(
        docs.filter(~held_out), LABELS.read(spark, data_dir).filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_file or word_encoder.resolve_tokenizer_path()
    encoded = bpe.encode_documents(DOCUMENTS.read(spark, data_dir), tokenizer_file)
    digest = sha2(array_join(col("ids").cast("array<string>"), " "), 256)
    with_digest = encoded.select(
        "doc_id", _token_count(), digest.alias("ids_sha256"), "ids"
    )
    decoded = bpe.decode_documents(with_digest, tokenizer_file, then=_sha256_of_texts)
    return decoded.withColumnRenamed("text", "decoded_sha256")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_simhash_groups(
        DOCUMENTS.read(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in characters."""
    extracted = extract_main_text(PAGES.read(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _token_count() -> Column:
    return size("ids").cast("bigint").alias("n_tokens")


def _crc32_of_ids(documents: pa.ListArray) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in documents],
        pa.int64(),
    )


def _sha256_of_texts(texts: pa.StringArray) -> pa.StringArray:
    return pa.array(
        [sha256(text.as_buffer()).hexdigest() for text in texts], pa.string()
    )
