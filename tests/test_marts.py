"""Tests for mart publishing, reporting and auditing."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from tallyward.plans.layers import normalized_layer
from tallyward.plans.marts import catalog, publishing, snapshots, weekly
from tallyward.plans.warehouse.store import Warehouse
from tallyward.schemas import FACILITY_TYPES, MART_SNAPSHOTS
from tests.support.tables import (
    assert_rows_equal,
    get_file_mtimes,
    run_duckdb_query,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def clean_dir(tmp_path_factory) -> str:
    """Write a valid normalized layer in which 20 patients visit one facility of each type on four days."""
    days = [
        datetime(2000, 10, 1),
        datetime(2000, 11, 25),
        datetime(2000, 11, 26),
        datetime(2000, 12, 2),
    ]
    visits = [
        (p, f, day, Decimal("60.00"), 15 + p * f % 2)
        for p in range(1, 21)
        for f in range(4)
        for day in days
    ]
    return write_tables(
        tmp_path_factory.mktemp("clean"),
        nf3_facilities=[
            (n, n, f"Site {n}", type_name, "", "", "")
            for n, type_name in enumerate(FACILITY_TYPES)
        ],
        nf3_patients=[
            (n, n, "Patient", str(n), date(1950, 1, 1), "") for n in range(1, 21)
        ],
        nf3_visits=[(n, *visit) for n, visit in enumerate(visits)],
    )


def read_csv_records(directory: Path) -> list[list[str]]:
    (file,) = directory.glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


def test_weekly_report_writes_headers_and_sorted_rows(spark, clean_dir, tmp_path):
    weekly.weekly_report(spark, clean_dir, str(tmp_path))
    averages = {
        "Urgent Care": "15",
        "Specialty Center": "15.5",
        "Hospital": "15",
        "Clinic": "15.5",
    }
    assert read_csv_records(tmp_path / "reports" / "weekly_table") == [
        ["Facility Type", "Visit Date", "Average Time Spent"],
        *(
            [facility_type, day, avg]
            for day in ("2000-12-02", "2000-11-26")
            for facility_type, avg in averages.items()
        ),
    ]
    chart = read_csv_records(tmp_path / "reports" / "weekly_chart")[1:]
    assert {type_name: float(min_avg) for type_name, min_avg in chart} == {
        k: float(v) for k, v in averages.items()
    }


def test_republish_months_overwrites_only_requested_partitions(
    spark, clean_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(normalized_layer(spark, clean_dir))
    publishing.publish(warehouse, warehouse.normalized_layer(), [catalog.MIN_MART])
    mtimes_before = get_file_mtimes(tmp_path / "marts").items()
    publishing.republish_months(warehouse, [catalog.MIN_MART], ["2000-11", "2001-01"])
    changed_files = mtimes_before ^ get_file_mtimes(tmp_path / "marts").items()
    assert {path.parent.name for path, _ in changed_files} == {"partition_date=2000-11"}
    with pytest.raises(ValueError, match="by month"):
        publishing.republish_months(warehouse, [catalog.COST_MART], ["2000-11"])


def test_union_of_published_and_quarantined_snapshots_matches_input(
    spark, awkward_dir, tmp_path
):
    snapshots.gated_mart_publish(spark, awkward_dir, str(tmp_path))
    published_df = snapshots.gated_mart_publish(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "mart_snapshots"))
    combined_df = published_df.unionByName(quarantined_df.drop("failed_checks"))
    assert_rows_equal(
        combined_df, to_tuples(run_duckdb_query(awkward_dir, "FROM mart_snapshots"))
    )
    assert_rows_equal(
        quarantined_df.filter("snapshot_id = 2").select("failed_checks").distinct(),
        [(["unique"],)],
    )


def test_format_report_text_requires_date_and_report_columns(frame):
    mart_df = frame(MART_SNAPSHOTS.ddl)
    day = date(2025, 11, 20)
    with pytest.raises(ValueError, match="date column"):
        snapshots.format_report_text(mart_df.drop("visit_date", "partition_date"), day)
    with pytest.raises(ValueError, match="avg_time_spent"):
        snapshots.format_report_text(mart_df.drop("avg_time_spent"), day)
