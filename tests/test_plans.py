"""Tests that physical plans include the optimizations needed for large inputs."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tallyward.functions.dates import is_in_month
from tallyward.jobs import discover_jobs
from tallyward.operators.calendars import filter_trailing_days
from tallyward.plans.layers import VISITS, normalized_layer
from tallyward.plans.marts.catalog import AVG_MART
from tallyward.plans.warehouse.store import Warehouse
from tallyward.sources.tables import DAY
from tests.support.tables import get_physical_plan

JOBS = discover_jobs()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("coerce_types", 0),
        ("enrich_visits", 0),
        ("extract_cell_texts", 0),
        ("generate_visits", 0),
        ("approx_heavy_keys", 1),
        ("check_unique", 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(spark, tiny_dir, name, expected):
    plan = get_physical_plan(JOBS[name](spark, tiny_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_avg_mart_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, tiny_dir
):
    plan = get_physical_plan(AVG_MART.compute(normalized_layer(spark, tiny_dir)))
    assert (
        "struct<facility_id:bigint,visit_timestamp:timestamp_ntz,duration_minutes:int>"
        in plan
    )
    assert count_shuffles(plan) == 1 and "partial_sum" in plan


def test_diff_report_structure_runs_regex_extraction_once(spark, tiny_dir):
    assert (
        get_physical_plan(JOBS["diff_report_structure"](spark, tiny_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_stratified_sample_applies_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(JOBS["sample_visits_for_audit"](spark, tiny_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_filter_trailing_days_prunes_earlier_month_partitions(spark, tiny_dir):
    week_df = filter_trailing_days(
        JOBS["avg_time_by_type_day"](spark, tiny_dir), "visit_date", 7, "partition_date"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*partition_date#\d+ >= 2001-06",
        get_physical_plan(week_df),
    )


def test_stored_visits_are_sorted_by_day_and_support_predicate_pushdown(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(normalized_layer(spark, awkward_dir), [VISITS])
    (file,) = tmp_path.rglob("*.parquet")
    days = pq.read_table(file)[DAY].to_pylist()
    assert days == sorted(days)
    plan = get_physical_plan(
        warehouse.normalized(VISITS).read().filter(is_in_month(DAY, "2001-06"))
    )
    assert "GreaterThanOrEqual(day,2001-06-01)" in plan
