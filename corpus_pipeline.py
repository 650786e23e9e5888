"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage reads the previous stage's output and writes its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyward.functions.columns import unique_column_name
from tallyward.llm.bpe import encode_documents
from tallyward.llm.decontamination import drop_contaminated
from tallyward.llm.passages import cut_repeated_passages
from tallyward.llm.quality import fit_quality_model, filter_by_quality
from tallyward.llm.simhash import drop_near_duplicates
from tallyward.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyward.llm.word_encoder import resolve_tokenizer_path
from tallyward.session import build_session
from tallyward.sources import folders


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labels in ``sf_dir`` and drop the documents it rejects.

    Null and empty texts are dropped. If no document is labelled, all other documents are kept.
    """
    return filter_by_quality(docs, fit_quality_model(docs, LABELS.read(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Null and empty texts are deduplicated as one group. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. All other rows, including those with null or
    empty text, are unchanged.
    """
    removal_stats_col = unique_column_name(docs, "cut")
    is_modified = col(removal_stats_col).words > 0
    deduped_df = cut_repeated_passages(docs, name=removal_stats_col).filter(
        ~is_modified | (col("text") != "")
    )
    return deduped_df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    ).drop(removal_stats_col)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``; null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``n_tokens``; null or empty text has no tokens."""
    return encode_documents(docs, resolve_tokenizer_path()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subdirectory of ``output_dir`` named after the stage. Rerunning with the
    same directory skips the stages that have already completed.
    """
    job_dir = folders.resolve_job_folder(spark, output_dir, "corpus_pipeline")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        if not folders.exists(spark, f"{job_dir}/{name}"):
            staging_dir = f"{job_dir}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_dir)
            folders.rename(spark, staging_dir, f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the folder for each stage's table")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
