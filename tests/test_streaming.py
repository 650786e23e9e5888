"""Streaming jobs produce the same output regardless of batching, row order and restarts."""

from __future__ import annotations

import dataclasses
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyward.definitions import load_sql_definition
from tallyward.plans.layers import VISITS, normalized_layer
from tallyward.plans.marts.catalog import AVG_MART, COST_MART
from tallyward.plans.marts.publishing import avg_time_by_type_day
from tallyward.plans.warehouse.store import Warehouse
from tallyward.sources.specs import Partitioning, TableSpec
from tallyward.sources.tables import PartitionedTable
from tallyward.streaming import loading, marts, monitors
from tallyward.streaming.runner import TriggerConfig
from tallyward.streaming.running_table import RunningTable, sum_by
from tests.support.tables import (
    assert_matches_sql_definition,
    assert_rows_equal,
    get_file_mtimes,
    run_duckdb_query,
    to_tuples,
    write_tables,
)

NUM_BATCHES = 3
TOTALS_SPEC = TableSpec(
    "totals",
    {"k": "string", "n": "bigint"},
    partitioning=Partitioning("p", "k", "underscore"),
)
STREAMED_TABLES = {
    marts.stream_avg_time_mart: ["nf3_visits"],
    marts.stream_cost_mart: ["nf3_visits"],
    monitors.stream_feed_monitor: ["visit_feed"],
    monitors.stream_duplicate_alerts: ["src_visits"],
    monitors.stream_reconcile_layers: ["src_visits", "nf3_visits"],
    monitors.stream_reconcile_reports: ["report_pages"],
}


def write_input_batch(
    source_dir: str, input_dir: Path, streamed_tables: list[str], batch_index: int
) -> str:
    """Write one shuffled batch of each streamed table to the input directory and copy the other tables in full."""
    input_dir.mkdir(exist_ok=True)
    for file in Path(source_dir).glob("*.parquet"):
        if file.stem not in streamed_tables:
            shutil.copyfile(file, input_dir / file.name)
            continue
        table = pq.read_table(file)
        row_indices = np.random.default_rng(0).permutation(table.num_rows)[
            batch_index::NUM_BATCHES
        ]
        (input_dir / file.name).mkdir(exist_ok=True)
        pq.write_table(
            table.take(row_indices),
            input_dir / file.name / f"part-{batch_index}.parquet",
        )
    return str(input_dir)


def run_with_interruptions(
    spark, job, streamed_tables, source_dir, tmp_path, monkeypatch, sink, method_name
):
    """Process the first batch, fail between writing and committing the second, then restart and finish."""
    original_write = getattr(sink, method_name)
    output_dir = str(tmp_path / "out")
    trigger = TriggerConfig(files_per_batch=1)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("stopped before the commit")

    data_dir = write_input_batch(source_dir, tmp_path / "in", streamed_tables, 0)
    job(spark, data_dir, output_dir, trigger)
    for batch_index in range(1, NUM_BATCHES):
        write_input_batch(source_dir, tmp_path / "in", streamed_tables, batch_index)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="before the commit"
    ):
        patch.setattr(sink, method_name, write_then_fail)
        job(spark, data_dir, output_dir, trigger)
    return job(spark, data_dir, output_dir, trigger)


def test_each_new_visit_key_is_loaded_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = loading.stream_load_visits
    sink = loading.VisitLoader
    inserted_df = run_with_interruptions(
        spark, job, ["src_visits"], awkward_dir, tmp_path, monkeypatch, sink, "__call__"
    )
    expected = to_tuples(
        run_duckdb_query(awkward_dir, load_sql_definition("stream_load_visits"))
    )
    assert_rows_equal(
        inserted_df.select(inserted_df.columns[:3]), [row[:3] for row in expected]
    )

    ids_df = (
        Warehouse(spark, str(tmp_path / "out")).normalized(VISITS).read().select("id")
    )
    assert (
        ids_df.distinct().count()
        == len(expected) + run_duckdb_query(awkward_dir, "FROM nf3_visits").num_rows
    )
    rejected_sql = f"""FROM src_visits EXCEPT ALL FROM ({load_sql_definition("valid_visits")})
        WHERE patient_id IN (SELECT external_id FROM nf3_patients)
            AND facility_id IN (SELECT external_id FROM nf3_facilities)"""
    rejected_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "streamed_visits")
    )
    assert_rows_equal(
        rejected_df.drop("reject_reason", "batch"),
        to_tuples(run_duckdb_query(awkward_dir, rejected_sql)),
    )


def test_small_batch_loads_into_target_above_broadcast_threshold(
    spark, sample_dir, tmp_path
):
    tables = {
        name: to_tuples(run_duckdb_query(sample_dir, f"FROM {name}"))
        for name in ("src_visits", "nf3_facilities", "nf3_patients", "nf3_visits")
    }
    data_dir = write_tables(
        tmp_path, **{**tables, "src_visits": tables["src_visits"][::20]}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert_matches_sql_definition(
        loading.stream_load_visits(session, data_dir), data_dir, "stream_load_visits"
    )


def test_upsert_retry_recovers_from_partial_write(spark, frame, tmp_path, monkeypatch):
    def open_table() -> RunningTable:
        return RunningTable(
            Warehouse(spark, str(tmp_path)), "marts", TOTALS_SPEC, sum_by("k")
        )

    def simulate_partial_write(
        table, df, original_replace=PartitionedTable.replace_partitions
    ):
        original_replace(table, df)
        shutil.rmtree(tmp_path / "marts" / "totals" / "p=a")
        raise OSError("stopped")

    open_table().merge(
        frame(TOTALS_SPEC.ddl, ("a", 1), ("b", 1), ("c", 1), (None, 1)), 0
    )
    updates_df = frame(TOTALS_SPEC.ddl, ("a", 10), ("b", 10), (None, 10))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "replace_partitions", simulate_partial_write)
        open_table().merge(updates_df, 1)
    open_table().merge(updates_df, 1)
    stored_df = spark.read.parquet(str(tmp_path / "marts" / "totals"))
    assert_rows_equal(stored_df.drop("p"), [("a", 11), ("b", 11), ("c", 1), (None, 11)])


def test_each_batch_is_immediately_readable_and_rewrites_only_affected_buckets(
    spark, frame, tmp_path
):
    spec = dataclasses.replace(
        TOTALS_SPEC, partitioning=Partitioning("p", "k", "bucket", buckets=16)
    )
    table = RunningTable(Warehouse(spark, str(tmp_path)), "marts", spec, sum_by("k"))
    table.merge(spark.range(20_000).selectExpr("CAST(id AS string) AS k", "1 AS n"), 0)
    mtimes_before = get_file_mtimes(tmp_path / "marts").items()
    progress_file_counts = set()
    for batch_id in (1, 2, 2, 3):
        table.merge(frame(TOTALS_SPEC.ddl, ("7", 10)), batch_id)
        stored_df = spark.read.parquet(str(tmp_path / "marts" / "totals"))
        assert_rows_equal(
            stored_df.groupBy("n").count(), [(1, 19_999), (1 + 10 * batch_id, 1)]
        )
        progress_file_counts.add(len(get_file_mtimes(tmp_path / "progress")))
    table.merge(frame(TOTALS_SPEC.ddl), 4)
    assert (
        len(
            {
                path.parent
                for path, _ in mtimes_before
                ^ get_file_mtimes(tmp_path / "marts").items()
            }
        )
        == 1
    )
    assert len(progress_file_counts) == 1


def test_stream_rejects_mart_published_by_batch_job(spark, tiny_dir, tmp_path):
    avg_time_by_type_day(spark, tiny_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        marts.stream_avg_time_mart(spark, tiny_dir, str(tmp_path))


def test_stream_preserves_session_config(spark, empty_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    monitors.stream_duplicate_alerts(session, empty_dir)
    assert session.conf.getAll == conf_before
