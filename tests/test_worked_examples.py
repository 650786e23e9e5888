"""Tests that run jobs on small synthetic inputs and compare against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyward.plans.audits import completeness, configured, consistency, tables
from tallyward.plans.marts import publishing, weekly
from tallyward.plans.screening.drift import check_measure_drift
from tallyward.plans.warehouse.loading import BatchLoad
from tests.support.tables import assert_rows_equal, get_file_mtimes, write_tables

BIRTH_DATE = date(1950, 1, 1)
FACILITIES = [
    (1, 101, "North", "Clinic", "", "", ""),
    (2, 102, "South", "Hospital", "", "", ""),
]
PATIENTS = [(1, 11, "Ann", "Lee", BIRTH_DATE, "Oak Way")]


def make_date(month: int, day: int) -> date:
    return date(2001, month, day)


def at(month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2001, month, day, hour, minute)


def make_stored_visit(timestamp, duration_minutes=30, cost=100, patient=1, facility=1):
    return patient, facility, timestamp, Decimal(cost), duration_minutes


def make_source_visit(
    timestamp,
    duration_minutes=30,
    cost=100,
    patient=11,
    facility=101,
    landed=make_date(6, 1),
):
    return (
        patient,
        facility,
        timestamp,
        None if cost is None else Decimal(f"{cost}.00"),
        duration_minutes,
        landed,
    )


@pytest.fixture
def inputs(tmp_path):
    """Return a function that writes normalized visits and any other tables to an input directory."""

    def write_inputs(*visits, **other_tables) -> str:
        dimensions = {"nf3_facilities": FACILITIES, "nf3_patients": PATIENTS}
        visits_with_ids = [
            (visit_id, *visit) for visit_id, visit in enumerate(visits, 1)
        ]
        return write_tables(
            tmp_path / "in", nf3_visits=visits_with_ids, **dimensions | other_tables
        )

    return write_inputs


def test_stale_month_refresh_handles_failure_rerun_and_later_cutoff(
    spark, inputs, tmp_path, monkeypatch
):
    data_dir = inputs(
        make_stored_visit(at(1, 5), 40),
        make_stored_visit(at(2, 5), 50),
        src_visits=[
            make_source_visit(at(1, 5, 9), 20),
            make_source_visit(at(7, 1), 33),
            make_source_visit(at(10, 1), 44),
        ],
    )

    def refresh_and_verify(cutoff, values_by_month, republished_months):
        expected = [
            (mart, month, 1, Decimal(f"{value}.00"), month in republished_months)
            for month, values in values_by_month.items()
            for mart, value in zip(
                ["avg_time_by_type_day", "min_time_by_facility_day"],
                values,
                strict=True,
            )
        ]
        assert_rows_equal(
            publishing.refresh_stale_months(
                spark, data_dir, str(tmp_path / "out"), cutoff
            ),
            expected,
        )

    def load_then_fail(load, original_run=BatchLoad.run):
        original_run(load)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BatchLoad, "run", load_then_fail)
        refresh_and_verify(make_date(6, 30), {}, [])
    values_by_month = {"2001-01": (30, 20), "2001-02": (50, 50), "2001-07": (33, 33)}
    refresh_and_verify(make_date(9, 30), values_by_month, ["2001-07"])
    mtimes_before = get_file_mtimes(tmp_path / "out" / "marts")
    refresh_and_verify(make_date(9, 30), values_by_month, [])
    assert get_file_mtimes(tmp_path / "out" / "marts") == mtimes_before
    refresh_and_verify(
        make_date(12, 31), values_by_month | {"2001-10": (44, 44)}, ["2001-10"]
    )


def test_detects_overlapping_visits_of_any_duration(spark, inputs):
    max_duration = 2**31 - 1
    data_dir = inputs(
        *(make_stored_visit(at(1, 1, 8, minute), 10) for minute in (0, 5, 5, 15)),
        make_stored_visit(at(1, 1, 23), 90),
        make_stored_visit(at(1, 2, 0, 29), -5),
        make_stored_visit(at(1, 2, 0, 30), 0),
        make_stored_visit(at(1, 1), max_duration, patient=2),
        make_stored_visit(at(3, 1), 15, patient=2),
        make_stored_visit(at(6, 1), -max_duration, patient=2),
    )
    max_end_time = at(1, 1) + timedelta(minutes=max_duration)
    expected = [
        (1, at(1, 1, 8, 5), at(1, 1, 8, 10), 2),
        (1, at(1, 2, 0, 29), at(1, 2, 0, 30), 1),
        (2, at(3, 1), max_end_time, 1),
        (2, at(6, 1), max_end_time, 1),
    ]
    assert_rows_equal(consistency.find_overlapping_visits(spark, data_dir), expected)


def test_only_latest_valid_change_is_reported_as_unapplied(spark, inputs):
    records = [
        (11, "Anne", "Lee", BIRTH_DATE, "Oak Way", make_date(1, 1)),
        (11, "Ann", "Ray", BIRTH_DATE, "Elm Row", make_date(2, 1)),
        (11, None, "Fox", BIRTH_DATE, "Elm Row", make_date(3, 1)),
        (12, "Bo", "Day", BIRTH_DATE, "Elm Row", make_date(3, 1)),
    ]
    expected = [
        (1, 11, "last_name", "Lee", "Ray", make_date(2, 1)),
        (1, 11, "address", "Oak Way", "Elm Row", make_date(2, 1)),
    ]
    assert_rows_equal(
        consistency.find_unapplied_patient_changes(spark, inputs(src_patients=records)),
        expected,
    )


def test_each_source_visit_gets_first_matching_load_outcome(spark, inputs):
    visits = [
        *[make_source_visit(at(6, 1), cost=1)] * 2,
        make_source_visit(at(6, 30, 23), cost=3),
        make_source_visit(at(6, 1), cost=4, patient=1),
        make_source_visit(at(6, 1), cost=5, patient=1, facility=1),
        make_source_visit(at(7, 1), cost=6, facility=1),
        make_source_visit(at(7, 1), cost=None),
        make_source_visit(None, cost=7),
    ]
    expected = [
        ("2001-06", "loaded", 2, Decimal("2.00")),
        ("2001-06", "pending", 1, Decimal("3.00")),
        ("2001-06", "unknown_patient", 1, Decimal("4.00")),
        ("2001-06", "unknown_facility", 1, Decimal("5.00")),
        ("2001-07", "after_cutoff", 1, Decimal("6.00")),
        ("2001-07", "incomplete", 1, Decimal("0.00")),
        (None, "incomplete", 1, Decimal("7.00")),
    ]
    assert_rows_equal(
        completeness.reconcile_load_outcomes(
            spark, inputs(make_stored_visit(at(6, 1)), src_visits=visits)
        ),
        expected,
    )


def test_scorecard_counts_quality_issues_by_arrival_month(spark, inputs):
    visits = [
        make_source_visit(at(5, 25), 60, 50),
        make_source_visit(at(5, 24), 61, 49),
        make_source_visit(at(6, 1), None, patient=99),
        make_source_visit(at(5, 25), landed=make_date(7, 1)),
    ]
    data_dir = inputs(
        src_visits=visits,
        src_patients=[(11, "Ann", "Lee", BIRTH_DATE, "", make_date(1, 1))],
    )
    expected = [(101, "2001-06", 3, 1, 1, 1, 1, 0), (101, "2001-07", 1, 0, 0, 0, 1, 1)]
    assert_rows_equal(
        completeness.facility_quality_scorecard(spark, data_dir), expected
    )


def test_late_arrivals_restate_only_affected_dates(spark, inputs):
    late_arrivals = [(at(6, 1), 30), (at(6, 1), 30), (at(6, 2), 45), (at(7, 1), 45)]
    visits = [
        make_source_visit(at(6, 1), 20),
        make_source_visit(at(6, 3)),
        *(make_source_visit(*row, landed=make_date(7, 1)) for row in late_arrivals),
    ]
    expected = [
        ("Clinic", make_date(6, 1), 2, 20.0, 26.67),
        ("Clinic", make_date(6, 2), 1, None, 45.0),
    ]
    assert_rows_equal(
        completeness.late_arrival_restatements(spark, inputs(src_visits=visits)),
        expected,
    )


def test_gap_detection_includes_date_range_boundaries(spark, inputs):
    data_dir = inputs(
        make_stored_visit(at(1, 1), facility=9),
        make_stored_visit(at(1, 2)),
        make_stored_visit(at(1, 3)),
        make_stored_visit(at(1, 7, 23)),
    )
    expected = [
        (1, make_date(1, 1), make_date(1, 1), 1),
        (1, make_date(1, 4), make_date(1, 6), 3),
        (2, make_date(1, 1), make_date(1, 7), 7),
    ]
    assert_rows_equal(completeness.find_visit_date_gaps(spark, data_dir), expected)


def test_weekly_backfill_uses_seven_day_rolling_window(spark, inputs):
    data_dir = inputs(
        make_stored_visit(at(1, 1), 20),
        make_stored_visit(at(1, 7), 30),
        make_stored_visit(at(1, 7), 35),
        make_stored_visit(at(1, 9), 40),
    )
    window_stats = [*[(20.0, 1)] * 6, (20.0, 2), (32.5, 1), (32.5, 2)]
    expected = [
        (make_date(1, day), "Clinic", *stats)
        for day, stats in enumerate(window_stats, 1)
    ]
    assert_rows_equal(weekly.weekly_min_backfill(spark, data_dir), expected)


def test_profile_distinguishes_null_from_empty_and_counts_code_points(spark, inputs):
    names = ["", "Zo\U0001f600", "Zo\U0001f600", None]
    profile_df = tables.profile_columns(
        spark,
        inputs(
            src_patients=[
                (7, name, None, BIRTH_DATE, "", make_date(1, 1)) for name in names
            ]
        ),
    )
    expected = [
        ("patient_id", 4, 0, 1, 4, None),
        ("first_name", 4, 1, 2, 2, 3),
        ("last_name", 4, 4, 0, 0, None),
        ("date_of_birth", 4, 0, 1, 4, None),
        ("address", 4, 0, 1, 4, 0),
        ("landed_on", 4, 0, 1, 4, None),
    ]
    assert_rows_equal(
        profile_df.filter("dataset = 'src_patients'").drop("dataset"), expected
    )


def test_cost_shift_within_valid_range_is_detected_as_drift(spark, inputs):
    baseline_visits = [
        make_stored_visit(at(1, 1), 20 + n % 2, 100 + 20 * n) for n in range(32)
    ]
    new_visits = [
        make_source_visit(at(7, 1), 20 + (n > 7), 580 + 20 * n) for n in range(32)
    ]
    edge_case_visits = [
        make_source_visit(at(6, 30, 23)),
        make_source_visit(at(7, 1), facility=None),
        make_source_visit(at(7, 1), None, facility=5),
    ]
    expected = [
        (101, "treatment_cost", 32, 32, 0.75, "failed"),
        (101, "duration_minutes", 32, 32, 0.25, "passed"),
        (5, "treatment_cost", 0, 1, None, "skipped"),
    ]
    assert_rows_equal(
        check_measure_drift(
            spark, inputs(*baseline_visits, src_visits=new_visits + edge_case_visits)
        ),
        expected,
    )


def test_quarantined_rows_list_all_failed_rules(spark, inputs, tmp_path):
    def make_rule(rule_id, rule_type, columns=None, *markers, dataset="src_visits"):
        return (
            rule_id,
            dataset,
            rule_type,
            columns,
            15.0,
            60.0,
            None,
            None,
            ["dq", *markers],
        )

    rules = [
        make_rule(9, "unique", ["patient_id", "visit_timestamp"]),
        make_rule(2, "unique"),
        make_rule(3, "between", ["duration_minutes"]),
        make_rule(4, "not_null", None, "xfail"),
        make_rule(5, "not_null", None, "skip"),
        make_rule(6, "not_null", ["absent"]),
        make_rule(7, "not_empty"),
        make_rule(8, "not_null", dataset="src_patients"),
    ]
    cases = [
        (make_source_visit(at(1, 1)), []),
        (make_source_visit(at(1, 1)), [2, 9]),
        (make_source_visit(at(1, 1), 14, landed=make_date(6, 2)), [3, 9]),
        (make_source_visit(None, None), [3, 9]),
        (make_source_visit(None), []),
    ]
    data_dir = inputs(src_visits=[row for row, _ in cases], check_rules=rules)
    result_df = configured.quarantine_by_rules(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        result_df,
        [
            (*row, failed_rule_ids, bool(failed_rule_ids))
            for row, failed_rule_ids in cases
        ],
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "out" / "src_visits" / "is_quarantined=false")
        ).count()
        == 2
    )
