"""Storage for a corpus as a single stream of token ids, with random access to every token.

A store is a folder of :mod:`~tallyward.llm.addressable_codes` files and a Parquet ``manifest``
that lists their offsets in the stream. Tasks write the files under unique names that sort in
stream order, and Spark commits the manifest, so orphan files from failed or retried tasks are never
read. The folder must be on storage that both Spark and PyArrow can access.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, spark_partition_id

from tallyward.llm.addressable_codes import TokenFile, encode_file
from tallyward.llm.arrays import to_list_array, flatten_lists, chunk_by_size, runs
from tallyward.llm.scratch import BATCH_BYTES, write_checkpoint
from tallyward.llm.tasks import apply_to_partitions, text_or_empty
from tallyward.llm.word_encoder import broadcast_tokenizer, word_encoder
from tallyward.operators.skew import lookup_join
from tallyward.sources import folders

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_docs bigint"
# Bin size, in tokens, for the range join between requested positions and the files that contain them.
_TOKEN_RANGE_SIZE = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token stream stored in a folder."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        *,
        file_bytes: int = 1 << 22,
    ) -> None:
        """Encode each text in full, append ``end_id``, and write the tokens in ``doc_id`` order.

        Each file covers about ``file_bytes`` of input text, and no document is split across files.
        Raises ``FileExistsError`` if the folder already contains a store.

        A null or empty text is encoded as just ``end_id``. Rows with equal ids are ordered by text,
        and null ids sort first. Empty input produces an empty store.
        """
        if folders.exists(self.spark, self._manifest_path):
            raise FileExistsError(f"{self.folder} already holds a token store.")
        definition = broadcast_tokenizer(self.spark, tokenizer_file)
        texts = docs.select(
            col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
        )
        sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        write_fn = partial(_write_files, self._uri, definition, end_id, file_bytes)
        written = apply_to_partitions(sorted_df, write_fn, _MANIFEST_SCHEMA).withColumn(
            "range", spark_partition_id()
        )
        files = write_checkpoint(written, batch_bytes=max(file_bytes, BATCH_BYTES))
        # One row per range, so the window and the broadcast are bounded by the number of partitions.
        range_sizes = files.groupBy("range").agg(F.sum("n_tokens").alias("size"))
        running_total = F.sum("size").over(Window.orderBy("range"))
        offsets = range_sizes.select(
            "range", (running_total - col("size")).alias("before")
        )
        manifest = files.join(broadcast(offsets), "range").withColumn(
            "start", col("start") + col("before")
        )
        manifest.drop("range", "before").write.parquet(self._manifest_path)

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its ``start`` offset in the stream, ``n_tokens`` and ``n_docs``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest_path)

    def documents(self) -> DataFrame:
        """Read every document's ``doc_id``, ``start`` offset in the stream and token ``ids`` from the files."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        files = self.manifest().repartition(num_partitions, "file")
        read_fn = partial(_read_documents, self._uri)
        return apply_to_partitions(
            files, read_fn, "doc_id bigint, start bigint, ids array<int>"
        )

    def tokens_at(self, requests: DataFrame) -> DataFrame:
        """Look up the token ``id`` at each distinct requested ``position``, skipping those out of range."""
        range_bin = expr(f"position DIV {_TOKEN_RANGE_SIZE}").alias("stretch")
        positions = (
            requests.select(col("position").cast("bigint"))
            .distinct()
            .select("position", range_bin)
        )
        file_bins = expr(
            f"sequence(start DIV {_TOKEN_RANGE_SIZE}, (start + n_tokens) DIV {_TOKEN_RANGE_SIZE})"
        )
        files = self.manifest().withColumn("stretch", explode(file_bins))
        matched = lookup_join(positions, files, ["stretch"]).filter(
            "position >= start AND position < start + n_tokens"
        )
        sorted_by_file = matched.select(
            "file", "start", "position"
        ).sortWithinPartitions("start", "position")
        return apply_to_partitions(
            sorted_by_file, partial(_read_tokens, self._uri), "position bigint, id int"
        )

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/manifest"

    @property
    def _uri(self) -> str:
        return quote(folders.qualify_path(self.spark, self.folder), safe=":/@").replace(
            "s3a://", "s3://", 1
        )


def _write_files(
    uri: str,
    definition: Broadcast[str],
    end_id: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    start = 0
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, file_bytes
        ):
            ids, offsets = flatten_lists(
                word_encoder(definition.value).encode_texts(batch["text"][chunk])
            )
            ids_with_eos = to_list_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            file_name = f"{TaskContext.get().partitionId():08d}-{start:012d}-{uuid.uuid4().hex}.dac"
            with filesystem.open_output_stream(f"{folder}/{file_name}") as output:
                output.write(encode_file(batch["doc_id"][chunk], ids_with_eos))
            entry = {
                "file": file_name,
                "start": start,
                "n_tokens": len(ids_with_eos.values),
                "n_docs": len(ids_with_eos),
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += len(ids_with_eos.values)


def _read_documents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{entry['file']}") as source:
            token_file = TokenFile(source)
            offsets = token_file.doc_offsets()
            ids = to_list_array(
                token_file.tokens(0, entry["n_tokens"]).view(np.int32), offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids(),
                    "start": entry["start"] + offsets[:-1],
                    "ids": ids,
                }
            )


def _read_tokens(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    for requests in (
        batch[run] for batch in batches for run in runs(batch["start"].to_numpy())
    ):
        with filesystem.open_input_file(f"{folder}/{requests['file'][0]}") as source:
            token_file = TokenFile(source)
            offsets = pc.subtract(requests["position"], requests["start"]).to_pylist()
            ids = np.concatenate(
                [token_file.tokens(offset) for offset in offsets]
            ).view(np.int32)
            yield pa.record_batch({"position": requests["position"], "id": ids})
