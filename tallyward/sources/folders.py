"""Shared storage helpers, built on the Hadoop FileSystem API so that any URI scheme works."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyward.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List the entry names in a folder that match a glob; empty if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    entries = fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def list_scan_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, formatted like ``_metadata.file_path``.

    All file sources, including ``binaryFile``, skip zero-byte files. This distributes Spark's own
    file listing to the executors instead, without copying it into Python or into a query plan.
    """
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    files_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(files)
    )
    uris = spark._jsparkSession.createDataset(
        files_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # inputFiles() returns "file:///a" where _metadata.file_path has "file:/a".
    return DataFrame(uris.toDF(), spark).selectExpr(
        "replace(value, ':///', ':/') AS uri"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its URI scheme, as required by tools other than Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a completed file or folder to its final path, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} cannot be renamed to {new_path}.")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def resolve_job_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under ``spark.checkpoint.dir``."""
    return output_dir or f"{_get_checkpoint_root(spark)}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, keep: bool = True) -> Iterator[str]:
    """Yield a temporary shared path, deleted on application exit if ``keep``, else on context exit."""
    path = resolve_job_folder(spark, None, "intermediate")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if keep:
            fs.deleteOnExit(hadoop_path)
        else:
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss and truncates the lineage, and Spark plans later
    joins with its actual size. Its temporary folder is deleted when the application exits.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as path:
        rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_result(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a job's result as the table ``name`` in its folder and read it back.

    A rerun of the job overwrites that table; nothing else in the folder is modified.
    """
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
    return spark.sparkContext.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
