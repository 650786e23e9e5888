"""Tests for how warehouse landing and loading handle reruns, restarts and late-arriving rows."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyward.plans.layers import (
    ENTITIES,
    PATIENTS,
    VISITS,
    normalized_layer,
    source_layer,
)
from tallyward.plans.warehouse import feed, loading, runs, synthetic
from tallyward.plans.warehouse.deletion import cascade_delete
from tallyward.plans.warehouse.landing import LandingSeeder
from tallyward.plans.warehouse.store import Warehouse
from tallyward.schemas import FACILITY_TYPES
from tallyward.sources.specs import TableSpec
from tallyward.sources.tables import BatchTable
from tests.support.tables import (
    assert_matches_sql_definition,
    assert_rows_equal,
    get_file_mtimes,
    run_duckdb_query,
    to_tuples,
    write_tables,
)

DAY = date(2001, 1, 1)
FACILITY = ("North", "Clinic", "1 Elm Row", "Town", "State")
PATIENT = ("Ann", "Lee", date(1950, 1, 1), "2 Oak Way")


def make_visit_row(patient_id, day=DAY):
    return patient_id, 1, datetime(day.year, day.month, day.day), Decimal("50.00"), 15


def test_seeding_quarantines_with_reasons_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        src_patients=[
            (1, *PATIENT, DAY),
            (2, "x" * 51, *PATIENT[1:], DAY),
            (None, *PATIENT, DAY),
        ],
        src_visits=[(*make_visit_row(1), DAY)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert LandingSeeder(warehouse, source_layer(spark, data_dir)).run()
    assert_rows_equal(
        warehouse.quarantined(PATIENTS).select("patient_id", "reject_reason"),
        [(2, "max_length: first_name"), (None, "not_null: patient_id")],
    )
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert not LandingSeeder(warehouse, source_layer(spark, data_dir)).run()
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "awkward_dir"), ("shuffling_spark", "skewed_dir")]
)
def test_load_inserts_new_rows_and_is_idempotent(request, tmp_path, session, folder):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    loaded_df = loading.load_normalized(spark, data_dir, str(tmp_path))
    without_new_ids_df = loaded_df.withColumn("id", when(~col("is_new"), col("id")))
    assert_matches_sql_definition(
        without_new_ids_df, data_dir, "load_normalized_without_new_ids"
    )
    rows = to_tuples(loaded_df)
    assert len({row[0] for row in rows}) == len(rows)
    assert min(row[0] for row in rows if row[-1]) > max(
        row[0] for row in rows if not row[-1]
    )
    assert_rows_equal(
        loading.load_normalized(spark, data_dir, str(tmp_path)),
        [(*row[:-1], False) for row in rows],
    )


def test_new_patient_does_not_reuse_id_referenced_by_orphan_visit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        src_patients=[(10, "Changed", *PATIENT[1:], DAY), (11, *PATIENT, DAY)],
        nf3_patients=[(1, 10, *PATIENT)],
        nf3_visits=[(1, *make_visit_row(2))],
    )
    loading.load_normalized(spark, data_dir, str(tmp_path / "out"))
    patients_df = Warehouse(spark, str(tmp_path / "out")).normalized_layer().patients
    assert_rows_equal(patients_df, [(1, 10, *PATIENT), (3, 11, *PATIENT)])


def test_warehouse_initialized_empty_skips_later_bootstrap(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        src_patients=[(11, *PATIENT, DAY)],
        nf3_patients=[(1, 10, *PATIENT)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.adopt(normalized_layer(spark, str(tmp_path / "absent")))
    loading.BatchLoad(warehouse, source_layer(spark, data_dir), DAY).merge()
    warehouse.adopt(normalized_layer(spark, data_dir))
    assert_rows_equal(warehouse.normalized_layer().patients, [(1, 11, *PATIENT)])


def test_late_arriving_visit_is_loaded_and_existing_ids_are_preserved(spark, tmp_path):
    late_arrival_date = date(2001, 9, 1)
    data_dir = write_tables(
        tmp_path / "in",
        src_facilities=[(1, *FACILITY, DAY)],
        src_patients=[(5, *PATIENT, DAY), (4, *PATIENT, late_arrival_date)],
        src_visits=[
            (*make_visit_row(5), DAY),
            (*make_visit_row(4), DAY),
            (*make_visit_row(5, date(2000, 1, 1)), late_arrival_date),
        ],
    )
    counts_df = loading.load_normalized_in_runs(
        spark, data_dir, str(tmp_path / "out"), [DAY, late_arrival_date]
    )
    assert_rows_equal(
        counts_df.filter("table_name = 'visits'"),
        [(1, "visits", 1, 1), (2, "visits", 2, 3)],
    )
    patients_df = Warehouse(spark, str(tmp_path / "out")).normalized_layer().patients
    assert_rows_equal(patients_df.select("id", "external_id"), [(1, 5), (2, 4)])


def test_merges_are_idempotent(spark, awkward_dir, tmp_path):
    patients = to_tuples(loading.merge_patients(spark, awkward_dir, str(tmp_path)))
    assert_rows_equal(
        loading.merge_patients(spark, awkward_dir, str(tmp_path)),
        [(*p[:-1], False) for p in patients],
    )

    inserted_count = loading.merge_visits_deduplicated(
        spark, awkward_dir, str(tmp_path)
    ).count()
    assert loading.merge_visits_deduplicated(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    ids_df = Warehouse(spark, str(tmp_path)).normalized(VISITS).read().select("id")
    assert (
        ids_df.count()
        == ids_df.distinct().count()
        == inserted_count + run_duckdb_query(awkward_dir, "FROM nf3_visits").num_rows
    )


def test_feed_ingestion_is_idempotent_and_preserves_raw_rejected_values(
    spark, awkward_dir, tmp_path
):
    feed.land_visit_feed(spark, awkward_dir, str(tmp_path))
    assert_matches_sql_definition(
        feed.land_visit_feed(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        "land_visit_feed",
    )
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine" / "visit_feed"))
    source_rows = to_tuples(
        run_duckdb_query(
            awkward_dir, "SELECT record_id, treatment_cost FROM visit_feed"
        )
    )
    assert (
        set()
        < set(to_tuples(rejected_df.select("record_id", "raw_treatment_cost")))
        < set(source_rows)
    )


def test_cascade_delete_writes_remaining_dimension_rows(spark, awkward_dir, tmp_path):
    cascade_delete(spark, awkward_dir, str(tmp_path))
    expected = run_duckdb_query(
        awkward_dir,
        "FROM nf3_patients SEMI JOIN src_patients ON patient_id = external_id",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "survivors" / "nf3_patients.parquet")),
        to_tuples(expected),
    )


def test_pipeline_stops_at_failed_stage_and_restarts_without_duplicates(
    spark, tiny_dir, tmp_path, monkeypatch
):
    original_append = BatchTable.append
    tables_to_fail = ["src_visits", "nf3_patients", "nf3_visits"]

    def append_or_fail(table, rows, batch):
        if tables_to_fail and table.spec.name == tables_to_fail[0]:
            raise OSError(tables_to_fail.pop(0))
        original_append(table, rows, batch)

    monkeypatch.setattr(BatchTable, "append", append_or_fail)
    for table_name in list(tables_to_fail):
        with pytest.raises(OSError, match=table_name):
            runs.warehouse_end_to_end(spark, tiny_dir, str(tmp_path))
        assert not (tmp_path / "marts").exists()
    assert_matches_sql_definition(
        runs.warehouse_end_to_end(spark, tiny_dir, str(tmp_path)),
        tiny_dir,
        "warehouse_end_to_end",
    )

    single_run_counts_df = loading.load_normalized_in_runs(
        spark, tiny_dir, run_days=[date(2100, 1, 1)]
    )
    runs.warehouse_end_to_end(spark, tiny_dir, str(tmp_path), cutoff=date(2100, 1, 1))
    stored_layer = Warehouse(spark, str(tmp_path)).normalized_layer()
    assert_rows_equal(
        single_run_counts_df.select("table_name", "total_rows"),
        [(e.name, stored_layer[e].count()) for e in ENTITIES],
    )


def test_missing_source_column_fails_pipeline_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", src_visits=[(*make_visit_row(1), DAY)])
    visits_without_cost = run_duckdb_query(
        data_dir, "SELECT * EXCLUDE (treatment_cost) FROM src_visits"
    )
    pq.write_table(visits_without_cost, VISITS.source.input_path(data_dir))
    with pytest.raises(ValueError, match="treatment_cost"):
        runs.warehouse_end_to_end(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_max_id_is_cached_until_batch_is_overwritten(
    spark, frame, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), TableSpec("ids", {"id": "bigint"}))
    table.create_if_absent()
    assert table.highest("id") == {"id": 0}
    table.append(frame("id bigint", (-3,), (9,)), "a")
    assert table.highest("id") == {"id": 9}
    with monkeypatch.context() as patch:
        patch.delattr(BatchTable, "read")
        assert table.highest("id") == {"id": 9}
    table.append(frame("id bigint", (4,)), "a")
    assert table.highest("id") == {"id": 4}


def test_generated_patients_are_adults_and_deterministic_per_seed(spark, sample_dir):
    patients = to_tuples(synthetic.generate_patients(spark, sample_dir))
    ids, first_names, last_names, birth_dates, addresses = zip(*patients, strict=True)
    assert sorted(ids) == list(
        range(1, run_duckdb_query(sample_dir, "FROM nf3_patients").num_rows + 1)
    )
    assert all(0 < len(name) <= 50 for name in first_names + last_names)
    assert (
        min(len(set(values)) for values in (first_names, last_names, addresses))
        > len(ids) / 2
    )
    assert {
        2001 - dob.year - ((dob.month, dob.day) > (9, 30)) for dob in birth_dates
    } == set(range(18, 101))

    alt_parallelism_session = spark.newSession()
    alt_parallelism_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    assert_rows_equal(
        synthetic.generate_patients(alt_parallelism_session, sample_dir), patients
    )
    assert not set(
        to_tuples(synthetic.generate_patients(spark, sample_dir, seed=1))
    ) & set(patients)


def test_birth_dates_include_age_range_boundaries(spark):
    patients_df = synthetic.SyntheticDataGenerator(
        600_000, ages_as_of=date(2001, 9, 30)
    ).patients(spark)
    bounds_df = patients_df.agg(F.min("date_of_birth"), F.max("date_of_birth"))
    assert_rows_equal(bounds_df, [(date(1900, 10, 1), date(1983, 9, 30))])


def test_generated_visits_cover_date_range_uniformly(spark, tiny_dir, tmp_path):
    visits = to_tuples(synthetic.generate_visits(spark, tiny_dir, str(tmp_path)))
    patient_ids, facility_ids, timestamps, costs, durations = zip(*visits, strict=True)
    daily_counts = Counter(timestamp.date() for timestamp in timestamps)
    assert (min(daily_counts), max(daily_counts), len(daily_counts)) == (
        date(2000, 1, 1),
        date(2030, 1, 1),
        10_959,
    )
    assert 50 <= min(costs) < 51 and 4_999 < max(costs) <= 5_000
    domains = [
        (daily_counts.values(), range(7, 11)),
        (
            patient_ids,
            range(1, run_duckdb_query(tiny_dir, "FROM nf3_patients").num_rows + 1),
        ),
        (facility_ids, range(1, 5)),
        (durations, range(15, 61)),
        ([timestamp.hour for timestamp in timestamps], range(24)),
    ]
    for values, domain in domains:
        counts, expected_count = Counter(values), len(values) / len(domain)
        assert set(counts) == set(domain)
        assert all(
            abs(count - expected_count) < 5 * expected_count**0.5
            for count in counts.values()
        )

    facilities_df = spark.read.parquet(str(tmp_path / "generated_facilities"))
    assert_rows_equal(
        facilities_df.select("facility_id", "facility_type"),
        enumerate(FACILITY_TYPES, start=1),
    )
    assert facilities_df.select("city", "state").distinct().count() == 1
