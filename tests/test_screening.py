"""Tests that estimates stay within error bounds and models beat their baselines on held-out visits."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallyward.definitions import load_sql_definition
from tallyward.operators import key_screen
from tallyward.plans.screening import estimates, identity, plausibility, volume
from tests.support.tables import (
    assert_rows_equal,
    run_duckdb_query,
    to_tuples,
    write_tables,
)

VISITS_FACILITIES_JOIN = "nf3_visits v JOIN nf3_facilities f ON f.id = facility_id"


@pytest.fixture(params=["sample_dir", "awkward_dir", "skewed_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT strftime(visit_timestamp, '%Y-%m') AS visit_month, count(*), count(DISTINCT patient_id),
            count(DISTINCT (patient_id, facility_id, visit_timestamp))
        FROM src_visits WHERE patient_id + facility_id IS NOT NULL AND visit_timestamp IS NOT NULL
        GROUP BY ROLLUP (visit_month)""",
    )
    estimated = {
        month: counts
        for month, *counts in to_tuples(
            estimates.approx_key_cardinality(spark, data_dir)
        )
    }
    assert estimated == {
        month: [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=3) for count in distinct_counts),
        ]
        for month, row_count, *distinct_counts in to_tuples(exact)
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT facility_type, list(treatment_cost ORDER BY treatment_cost) AS treatment_cost,
        list(duration_minutes ORDER BY duration_minutes) AS duration_minutes FROM {VISITS_FACILITIES_JOIN} GROUP BY 1"""
    groups = {
        group["facility_type"]: group
        for group in run_duckdb_query(data_dir, sql).to_pylist()
    }
    estimated = to_tuples(estimates.approx_measure_quantiles(spark, data_dir))
    assert len({row[:3] for row in estimated}) == len(estimated) == 10 * len(groups)
    for facility_type, measure, pct, count, estimate in estimated:
        values = groups[facility_type][measure]
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert count == len(values)
        assert any(abs(rank - count * pct / 100) <= 0.005 * count + 1 for rank in ranks)


def test_approx_heavy_keys_reports_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    reported = to_tuples(estimates.approx_heavy_keys(spark, data_dir))
    for key_column in ("patient_id", "facility_id"):
        counts = Counter(
            run_duckdb_query(data_dir, "FROM src_visits")[key_column]
            .drop_null()
            .to_pylist()
        )
        total = counts.total()
        heavy_keys = {
            key: (count, total_rows)
            for column, key, count, total_rows in reported
            if column == key_column
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= heavy_keys.keys()
        for key, estimate in heavy_keys.items():
            assert counts[key] >= 0.005 * total
            assert estimate == (pytest.approx(counts[key], abs=0.005 * total), total)


def test_approx_missing_visit_counts_are_within_tolerance(spark, data_dir):
    exact = sorted(
        to_tuples(
            run_duckdb_query(data_dir, load_sql_definition("exact_missing_visit_rows"))
        )
    )
    estimated = sorted(to_tuples(estimates.approx_missing_visit_keys(spark, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimated_missing), (*_, exact_missing) in zip(
        estimated, exact, strict=True
    ):
        assert 0 <= exact_missing - estimated_missing <= max(0.02 * exact_missing, 3)


def test_count_unmatched_ignores_matched_keys_and_counts_duplicates(spark, monkeypatch):
    monkeypatch.setattr(key_screen, "_ROWS_IN_MEMORY", 15_000)
    matched_df = spark.range(100_000).selectExpr("0 AS group", "xxhash64(id) AS key")
    unmatched_df = spark.range(100_000).selectExpr(
        "1 AS group", "xxhash64(if(id % 3 = 0, -1, -id)) AS key"
    )
    reference_df = matched_df.union(matched_df.selectExpr("1", "key"))
    counts_df = key_screen.count_unmatched(
        matched_df.union(unmatched_df).coalesce(2), reference_df, 200_000
    )
    assert sorted(to_tuples(counts_df)) == [
        (0, 100_000, 0),
        (1, 100_000, pytest.approx(99_950, abs=50)),
    ]


def test_stratified_sample_has_expected_size_and_is_unbiased_and_reproducible(
    spark, shuffling_spark, data_dir
):
    sql = f"""SELECT facility_type, strftime(visit_timestamp, '%Y-%m'), list(v.id ORDER BY v.id)
        FROM {VISITS_FACILITIES_JOIN} GROUP BY ALL"""
    strata = {
        (facility_type, month): ids
        for facility_type, month, ids in to_tuples(run_duckdb_query(data_dir, sql))
    }
    sample = to_tuples(estimates.sample_visits_for_audit(spark, data_dir))
    sample_ids, positions = defaultdict(list), []
    for facility_type, month, sample_rank, stratum_size, visit_id in sorted(sample):
        sample_ids[facility_type, month].append(visit_id)
        assert (sample_rank, stratum_size) == (
            len(sample_ids[facility_type, month]),
            len(strata[facility_type, month]),
        )
        positions.append(
            (strata[facility_type, month].index(visit_id) + 0.5) / stratum_size
        )
    for stratum, ids in strata.items():
        assert sample_ids[stratum] == sorted(set(sample_ids[stratum])) and len(
            sample_ids[stratum]
        ) == min(25, len(ids))
    assert mean(positions) == pytest.approx(0.5, abs=2 / len(positions) ** 0.5)
    assert_rows_equal(
        estimates.sample_visits_for_audit(shuffling_spark, data_dir), sample
    )


def test_sample_is_unchanged_above_window_group_limit_threshold(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "1")
    expected = to_tuples(estimates.sample_visits_for_audit(spark, tiny_dir, size=2))
    assert_rows_equal(
        estimates.sample_visits_for_audit(session, tiny_dir, size=2), expected
    )


def test_patients_sharing_address_form_one_cluster_without_materializing_pairs(
    shuffling_spark,
):
    patients_df = shuffling_spark.range(90_000).selectExpr(
        "id AS patient_id",
        "'A' AS first_name",
        "CAST(id AS string) AS last_name",
        "DATE '1950-01-01' AS date_of_birth",
        "if(id % 3 = 1, 'Care Home', NULL) AS address",
    )
    expected = [(n, 1, 30_000) if n % 3 == 1 else (n, n, 1) for n in range(90_000)]
    assert_rows_equal(identity.cluster_identities(patients_df), expected)


def test_near_duplicates_handles_large_block_with_many_exact_duplicates(
    shuffling_spark,
):
    """A third of the rows belong to one patient, whose name is one edit away from the name in row 1."""
    patients_df = shuffling_spark.range(45_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS external_id",
        "'Ann' AS first_name",
        "CASE WHEN id % 3 = 0 THEN 'Lee' WHEN id = 1 THEN 'Lea' ELSE hex(xxhash64(id)) END AS last_name",
        "DATE '1950-01-01' AS date_of_birth",
    )
    assert_rows_equal(
        identity.near_duplicates(patients_df),
        [(*sorted((1, n)), 1) for n in range(0, 45_000, 3)],
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_placeholder_name_pairs_are_distributed_across_partitions(request, session):
    patients_df = request.getfixturevalue(session).range(3_000, numPartitions=1)
    patients_df = patients_df.selectExpr(
        "id",
        "-id AS external_id",
        "'Walk' AS first_name",
        "'In' AS last_name",
        "DATE '1950-01-01' AS date_of_birth",
    )
    pairs_df = identity.near_duplicates(patients_df).selectExpr(
        "spark_partition_id() AS task", "id_b - id_a AS gap"
    )
    sizes, gaps = zip(
        *to_tuples(
            pairs_df.groupBy("task").agg(F.count("*"), F.sum("gap")).drop("task")
        ),
        strict=True,
    )
    assert sum(sizes) == 4_498_500 and max(sizes) <= sum(sizes) / 4
    assert sum(gaps) == sum(gap * (3_000 - gap) for gap in range(3_000))


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir"])
def test_cost_predictions_beat_median_baseline_on_holdout(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    ((median,),) = to_tuples(
        run_duckdb_query(
            data_dir,
            """SELECT median(treatment_cost) FROM nf3_visits
            WHERE visit_timestamp < '2001-04-01' AND treatment_cost BETWEEN 50 AND 5000""",
        )
    )
    predictions = plausibility.predict_treatment_cost(spark, data_dir).toArrow()
    holdout = run_duckdb_query(
        data_dir,
        "SELECT id, treatment_cost FROM nf3_visits WHERE visit_timestamp >= '2001-04-01'",
    )
    assert_rows_equal(predictions.drop_columns("predicted_cost"), to_tuples(holdout))
    pairs = [
        (float(cost), prediction)
        for _, cost, prediction in to_tuples(predictions)
        if 50 <= cost <= 5000
    ]
    baseline_mae = mean(abs(cost - float(median)) for cost, _ in pairs)
    assert (
        mean(abs(cost - prediction) for cost, prediction in pairs) <= 0.6 * baseline_mae
    )


def test_cost_predictions_are_in_range_without_holdout_leakage(
    spark, awkward_dir, tmp_path
):
    modified_costs_sql = """
        SELECT * REPLACE (if(visit_timestamp >= '2001-04-01', 777, treatment_cost) AS treatment_cost)
        FROM nf3_visits"""
    modified_dir = write_tables(
        tmp_path,
        nf3_facilities=to_tuples(run_duckdb_query(awkward_dir, "FROM nf3_facilities")),
        nf3_patients=to_tuples(run_duckdb_query(awkward_dir, "FROM nf3_patients")),
        nf3_visits=to_tuples(run_duckdb_query(awkward_dir, modified_costs_sql)),
    )
    predictions = to_tuples(
        plausibility.predict_treatment_cost(spark, awkward_dir).drop("treatment_cost")
    )
    assert predictions and all(
        50 <= prediction <= 5000 for _, prediction in predictions
    )
    assert_rows_equal(
        plausibility.predict_treatment_cost(spark, modified_dir).drop("treatment_cost"),
        predictions,
    )


def test_forecast_beats_historical_mean_baseline(spark, sample_dir):
    per_day = run_duckdb_query(
        sample_dir,
        "SELECT CAST(visit_timestamp AS DATE), count(*) FROM nf3_visits GROUP BY 1",
    )
    counts = dict(to_tuples(per_day))
    forecast = volume.forecast_daily_visits(spark, sample_dir).collect()
    holdout = [max(counts) - timedelta(days=offset) for offset in range(28)]
    assert {day.visit_date: day.actual_visits for day in forecast} == {
        d: counts.get(d, 0) for d in holdout
    }
    historical_mean = (
        sum(n for day, n in counts.items() if day < min(holdout))
        / (min(holdout) - min(counts)).days
    )
    errors = [
        (
            abs(day.actual_visits - day.expected_visits),
            abs(day.actual_visits - historical_mean),
        )
        for day in forecast
    ]
    assert sum(forecast_error for forecast_error, _ in errors) < sum(
        baseline_error for _, baseline_error in errors
    )
    assert all(
        0 <= day.lower_bound <= day.expected_visits <= day.upper_bound
        for day in forecast
    )


def test_forecast_flags_missing_and_duplicate_loads_despite_earlier_spike(
    spark, tmp_path
):
    days = [datetime(2001, 1, 1) + timedelta(days=n) for n in range(200)]
    counts = {day: 60 if day.weekday() < 5 else 20 for day in days}
    counts |= {days[160]: 3_000, days[190]: 0, days[196]: 120}
    timestamps = Counter(counts).elements()
    data_dir = write_tables(
        tmp_path,
        nf3_visits=[
            (n, 1, 1, timestamp, Decimal(50), 15)
            for n, timestamp in enumerate(timestamps)
        ],
    )
    anomalies_df = volume.forecast_daily_visits(spark, data_dir).filter("is_anomaly")
    assert_rows_equal(
        anomalies_df.select("visit_date"), [(days[190].date(),), (days[196].date(),)]
    )


def test_prediction_interval_tolerates_level_drift_at_high_volume(spark):
    daily_df = spark.range(400).selectExpr(
        "id", "CAST(5000 + 500 * sin(id / 20) AS int) AS events"
    )
    events_df = daily_df.selectExpr(
        "DATE '2001-01-01' + CAST(id AS int) AS at", "explode(sequence(1, events))"
    )
    assert (
        volume.forecast_daily_counts(events_df, "at").filter("is_anomaly").count() <= 2
    )


def test_weekly_seasonality_is_fitted_on_full_history(spark):
    """Sundays have no events for two years, then the same volume as other days in the third."""
    days_df = spark.range(3 * 364).filter("id % 7 < 6 OR id >= 2 * 364")
    events_df = days_df.selectExpr("DATE '2001-01-01' + CAST(id AS int) AS at")
    assert (
        volume.forecast_daily_counts(events_df, "at").filter("expected = 0").count()
        == 4
    )


def test_anomalies_that_pass_range_checks_rank_first(spark, tmp_path):
    rng = random.Random(4)

    def make_normal_visit(patient_id):
        facility_id = patient_id % 2
        cost = Decimal(rng.randint(90, 110) * (1 + 20 * facility_id))
        timestamp = datetime(2001, 1, rng.randint(1, 31), rng.randint(9, 11))
        return [patient_id, facility_id, timestamp, cost, rng.randint(20, 24)]

    visits = [make_normal_visit(n % 10) for n in range(3_000)]
    visits[0][3], visits[1][4], visits[2][2], visits[3][0] = (
        Decimal(2_000),
        59,
        datetime(2001, 1, 5, 3),
        0,
    )
    data_dir = write_tables(
        tmp_path,
        nf3_facilities=[
            (n, n, "Site", type_name, "", "", "")
            for n, type_name in enumerate(["Clinic", "Hospital"])
        ],
        nf3_patients=[
            (n, n, "Patient", str(n), date(1950, 1, 1), "") for n in range(9)
        ],
        nf3_visits=[(n, *visit) for n, visit in enumerate(visits)],
    )
    ranked_df = plausibility.score_visit_anomalies(spark, data_dir)
    assert_rows_equal(
        ranked_df.select("anomaly_rank"), [(n + 1,) for n in range(len(visits))]
    )
    top_anomalies_df = ranked_df.filter("anomaly_rank <= 4").select("id", "main_cause")
    assert_rows_equal(
        top_anomalies_df, enumerate(["cost", "duration", "hour", "history"])
    )
