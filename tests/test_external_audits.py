"""CLI tests for auditing externally written marts and database-backed layers."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest

from tallyward.cli import BAD_DATA, SUCCESS
from tests.support.tables import assert_rows_equal, write_tables
from tests.test_cli import run

# 02:30 on this date does not exist in the session time zone (DST gap).
DAY = datetime(2001, 4, 1)
MOMENT = datetime(2001, 4, 1, 2, 30)
FACILITY = ("North", "Specialty Center", "", "", "")
PATIENT = ("Ann", "Lee", date(1950, 1, 1), "")
VISITS = [(1, 1, DAY, Decimal("0.10"), 20), (1, 1, MOMENT, Decimal("0.20"), 25)]
AVG_MART_ROW = {
    "facility_type": FACILITY[1],
    "visit_date": DAY,
    "avg_time_spent": 22.5,
    "partition_date": "2001-04",
}
MIN_MART_ROW = {
    "facility_name": "North",
    "visit_date": DAY,
    "min_time_spent": 20,
    "partition_date": "2001-04",
}
COST_MART_ROW = {
    "facility_type": FACILITY[1],
    "full_name": "Ann Lee",
    "sum_treatment_cost": 0.3,
    "facility_type_partition": "Specialty_Center",
}
MART_ROW_BY_OPTION = {
    "--avg-mart": AVG_MART_ROW,
    "--cost-mart": COST_MART_ROW,
    "--min-mart": MIN_MART_ROW,
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    mapped_columns = [
        (1, "min_time_spent"),
        (1, "partition_date"),
        (1, None),
        (2, "Min_Time_Spent"),
        (2, ""),
        (2, ""),
    ]
    return write_tables(
        tmp_path / "in",
        src_facilities=[(1, *FACILITY, DAY.date())],
        src_patients=[(1, *PATIENT, DAY.date())],
        src_visits=[(*visit, DAY.date()) for visit in VISITS],
        nf3_facilities=[(1, 1, *FACILITY)],
        nf3_patients=[(1, 1, *PATIENT)],
        nf3_visits=[(i, *visit) for i, visit in enumerate(VISITS)],
        partner_visits=[(i, i // 2 + 1, *visit) for i, visit in enumerate(VISITS * 2)],
        partner_mappings=[
            (i, partner_id, "partner_min_mart", "", column, None)
            for i, (partner_id, column) in enumerate(mapped_columns)
        ],
    )


def write_with_pandas(output_dir, *rows):
    pd.DataFrame(rows).to_parquet(
        output_dir, partition_cols=[list(rows[0])[-1]], index=False
    )
    return output_dir


@pytest.mark.parametrize(
    ("mart", "row", "failures"),
    [
        ("min_time_by_facility_day", MIN_MART_ROW, {}),
        ("min_time_by_facility_day", MIN_MART_ROW | {"min_time_spent": " 20.0"}, {}),
        (
            "min_time_by_facility_day",
            MIN_MART_ROW | {"min_time_spent": 20.5},
            {"not_null": 1, "accuracy": 2},
        ),
        (
            "min_time_by_facility_day",
            MIN_MART_ROW | {"visit_date": MOMENT},
            {"accuracy": 2},
        ),
        (
            "min_time_by_facility_day",
            {
                name: value
                for name, value in MIN_MART_ROW.items()
                if name != "min_time_spent"
            },
            {"required_columns": 1, "not_null": 1, "accuracy": 2},
        ),
        ("cost_by_type_patient", COST_MART_ROW, {}),
        (
            "cost_by_type_patient",
            COST_MART_ROW | {"sum_treatment_cost": 0.1 + 0.2},
            {"accuracy": 2},
        ),
    ],
)
def test_external_mart_is_audited_regardless_of_schema(
    spark, data_dir, tmp_path, mart, row, failures
):
    mapping_path = tmp_path / "mapping.yaml"
    mapping_path.write_text(
        "min_time_by_facility_day: {columns: [{source_column: x}, {target_column: min_time_spent}]}"
    )
    path_args = ["--input", data_dir, "--output", tmp_path, "--mapping", mapping_path]
    assert run(
        "audit-mart", mart, write_with_pandas(tmp_path / "copy", row), *path_args
    ) == (BAD_DATA if failures else SUCCESS)
    failed_df = spark.read.parquet(str(tmp_path / f"{mart}_results")).where(
        "status = 'failed'"
    )
    assert_rows_equal(failed_df.select("check_name", "violations"), failures.items())


def test_each_partner_is_audited_against_its_own_visits_and_mappings(
    spark, data_dir, tmp_path
):
    rows = [
        {"partner_id": 1} | MIN_MART_ROW,
        *[{"partner_id": 2} | MIN_MART_ROW] * 2,
        {"partner_id": 3} | MIN_MART_ROW | {"visit_date": None},
    ]
    (tmp_path / "empty").mkdir()
    path_args = ["--avg-mart", tmp_path / "absent", "--cost-mart", tmp_path / "empty"]
    path_args += [
        "--min-mart",
        write_with_pandas(tmp_path / "min", *rows),
        "--input",
        data_dir,
        "--output",
        tmp_path,
    ]
    assert (
        run(
            "audit-partners",
            *path_args,
            "--mapping",
            f"{data_dir}/partner_mappings.parquet",
        )
        == BAD_DATA
    )

    results_df = spark.read.parquet(str(tmp_path / "partner_results"))
    assert_rows_equal(
        results_df.where("mart = 'partner_avg_mart'").select("status"),
        [("skipped",)] * 24,
    )
    assert (
        results_df.where(
            "mart = 'partner_cost_mart' AND check_name = 'not_empty' AND violations = 1"
        ).count()
        == 3
    )
    assert_rows_equal(
        results_df.where("mart = 'partner_min_mart' AND status <> 'passed'").drop(
            "mart", "status"
        ),
        [
            *((2, check_name, 1) for check_name in ("unique", "row_count", "accuracy")),
            (2, "required_columns", 2),
            *(
                (3, check_name, 1)
                for check_name in ("not_null", "partition", "row_count", "accuracy")
            ),
            (3, "required_columns", None),
        ],
    )
