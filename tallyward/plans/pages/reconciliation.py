"""Reconcile rendered pages against the mart snapshots they reference.

Values are parsed before comparison, because a page shows ``58`` where the mart stores 58.0. To
compute a verdict, each page and snapshot is reduced to a row count and a digest of its rows. This
avoids join fan-out when many pages reference one snapshot; only mismatched pages are compared with
the mart row by row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    datediff,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyward.functions.columns import nan_as_null
from tallyward.functions.dates import to_calendar_date, parse_date
from tallyward.functions.digests import (
    LANE_COLUMNS,
    array_digest,
    digest,
    extract_hash_lane,
    row_hash,
)
from tallyward.functions.numbers import PLAIN_NUMBER_PATTERN, parse_number
from tallyward.functions.text import strip
from tallyward.operators.calendars import filter_by_day
from tallyward.operators.compare import differing_pairs
from tallyward.operators.skew import salted_join, lookup_join, sample_for_skew
from tallyward.plans.pages.extraction import REPORT_GRID, with_cells
from tallyward.schemas import (
    MART_SNAPSHOTS,
    REPORT_DAYS,
    REPORT_LABELS,
    REPORT_PAGES,
    SPOT_CHECK_DAY,
)
from tallyward.sources.folders import resolve_job_folder, materialize, save_result

# Verdicts for pages whose table cannot be parsed, in order of precedence.
UNUSABLE_VERDICTS = ("no_cells", "uneven", "columns_differ")

_FIELDS = list(REPORT_LABELS)
_LABELS = list(REPORT_LABELS.values())


def parse_page_tables(pages: DataFrame) -> DataFrame:
    """Parse each page into ``headers``, typed ``rows``, a ``report_rows`` count and any ``problem``."""
    grid = REPORT_GRID
    is_complete = (grid.cell_count() > 0) & ~grid.is_uneven()
    parse_error = (
        when(grid.cell_count() == 0, "no_cells")
        .when(grid.is_uneven(), "uneven")
        .when(sort_array("headers") != lit(sorted(_LABELS)), "columns_differ")
    )

    def parse_row(raw_row: Column) -> Column:
        return struct(
            raw_row["facility_type"].alias("facility_type"),
            parse_date(raw_row["visit_date"]).alias("visit_date"),
            parse_number(
                raw_row["avg_time_spent"], "double", PLAIN_NUMBER_PATTERN
            ).alias("avg_time_spent"),
        )

    columns = (
        grid.data_cells(array_position("headers", label) - 1) for label in _LABELS
    )
    raw_schema = ", ".join(f"{name}: string" for name in _FIELDS)
    rows = transform(
        arrays_zip(*columns).cast(f"array<struct<{raw_schema}>>"), parse_row
    )
    return (
        with_cells(pages)
        .withColumn("headers", when(is_complete, grid.headers()))
        .withColumns(
            {
                "problem": parse_error,
                "report_rows": when(is_complete, grid.height() - 1),
            }
        )
        .withColumn("rows", when(col("problem").isNull(), rows))
        .drop("cells")
    )


def normalize_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Normalize snapshot rows to match pages: trim facility types, convert to dates, map NaN to null."""
    return snapshots.select(
        "snapshot_id",
        coalesce(strip("facility_type"), lit("")).alias("facility_type"),
        to_calendar_date("visit_date").alias("visit_date"),
        nan_as_null("avg_time_spent").alias("avg_time_spent"),
    )


def summarize_latest_weeks(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's ``last_day`` with the row count and digest of the week ending on it.

    Rows are pre-aggregated by day, so the window that finds the last day processes one row per date.
    """
    last_day = F.max("visit_date").over(Window.partitionBy("snapshot_id"))
    daily_checksums = _aggregate_daily_checksums(snapshots).withColumn(
        "last_day", last_day
    )
    return _summarize_snapshots(daily_checksums.filter(_is_in_last_week()))


def with_verdicts(
    tables: DataFrame, summaries: DataFrame, sample: DataFrame
) -> DataFrame:
    """Join the output of :func:`parse_page_tables` to the snapshot summaries and add a ``verdict``.

    ``sample`` comes from ``sample_for_skew`` on the raw pages, so finding hot keys needs no parsing.
    """
    verdict = (
        when(col("problem").isNotNull(), col("problem"))
        .when(col("report_rows") != col("mart_rows"), "count_differs")
        .when(col("report_digest") != col("mart_digest"), "values_differ")
        .otherwise("equal")
    )
    hashes = transform("rows", lambda row: row_hash([row[name] for name in _FIELDS]))
    with_hashes = tables.withColumn("hashes", hashes)
    with_digest = with_hashes.withColumn("report_digest", array_digest("hashes")).drop(
        "hashes"
    )
    joined = lookup_join(
        with_digest, summaries, ["snapshot_id"], "left", sample
    ).fillna({"mart_rows": 0})
    return joined.withColumns(
        {"verdict": verdict, "report_rows": col("report_rows").cast("bigint")}
    )


def assess_pages(pages: DataFrame, weekly_summaries: DataFrame) -> DataFrame:
    """Assign each page a verdict by comparing it with the output of :func:`summarize_latest_weeks`."""
    return with_verdicts(
        parse_page_tables(pages), weekly_summaries, sample_for_skew(pages)
    )


def reconcile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each page against its snapshot's latest week; write the verdicts and rejected pages."""
    pages, snapshots = _read_inputs(spark, data_dir)
    return _store_verdicts(
        assess_pages(pages, summarize_latest_weeks(snapshots)), output_dir
    )


def reconcile_report_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = SPOT_CHECK_DAY,
) -> DataFrame:
    """Reconcile each page against its snapshot, filtering both sides to a single day."""
    pages, snapshots = _read_inputs(spark, data_dir)
    tables = (
        parse_page_tables(pages)
        .withColumn("rows", F.filter("rows", lambda row: row["visit_date"] == day))
        .withColumn("report_rows", array_size("rows"))
    )
    summaries = _summarize_snapshots(
        _aggregate_daily_checksums(filter_by_day(snapshots, day, "visit_date"))
    )
    return _store_verdicts(
        with_verdicts(tables, summaries, sample_for_skew(pages)), output_dir
    )


def diff_report_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns missing from either a page or its mart, and row count mismatches."""
    pages, snapshots = _read_inputs(spark, data_dir)

    def build_findings(finding: str, column_names: Column) -> Column:
        return transform(
            column_names,
            lambda name: struct(
                lit(finding).alias("finding"), name.alias("column_name")
            ),
        )

    counts_differ = (col("report_rows") != col("mart_rows")).cast("int")
    # A page without a complete table has null headers, so this array is null and yields no rows.
    findings = concat(
        build_findings("only_in_report", array_except("headers", lit(_LABELS))),
        build_findings("only_in_mart", array_except(lit(_LABELS), "headers")),
        build_findings(
            "row_count", array_repeat(lit(None).cast("string"), counts_differ)
        ),
    )
    assessed_pages = assess_pages(pages, summarize_latest_weeks(snapshots))
    return assessed_pages.select(
        "page_id", inline(findings), "report_rows", "mart_rows"
    )


def diff_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows missing from either a page or its mart, and averages that differ beyond the tolerance."""
    pages, snapshots = _read_inputs(spark, data_dir)
    assessed_pages = assess_pages(pages, summarize_latest_weeks(snapshots))
    mismatched_pages = materialize(
        assessed_pages.filter(
            col("verdict").isin("count_differs", "values_differ")
        ).select("page_id", "snapshot_id", "last_day", "rows")
    )
    week_end_dates = mismatched_pages.select("snapshot_id", "last_day").distinct()
    week_rows = lookup_join(
        normalize_snapshot_rows(snapshots), week_end_dates, ["snapshot_id"]
    ).filter(_is_in_last_week())
    expected = salted_join(
        week_rows, mismatched_pages.select("page_id", "snapshot_id"), ["snapshot_id"]
    )
    actual = mismatched_pages.select("page_id", inline("rows"))

    join_keys = ["page_id", "facility_type", "visit_date"]
    mismatches = differing_pairs(actual, expected, join_keys, ["avg_time_spent"])
    finding = (
        when(~col("in_target"), "only_in_report")
        .when(~col("in_source"), "only_in_mart")
        .otherwise("value_differs")
    )
    return mismatches.select(
        *join_keys,
        col("occurrence").cast("int"),
        finding.alias("finding"),
        col("source_avg_time_spent").alias("report_value"),
        col("target_avg_time_spent").alias("mart_value"),
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return REPORT_PAGES.read(spark, data_dir), MART_SNAPSHOTS.read(spark, data_dir)


def _is_in_last_week() -> Column:
    return datediff("last_day", "visit_date") < REPORT_DAYS


def _aggregate_daily_checksums(snapshots: DataFrame) -> DataFrame:
    hashed = normalize_snapshot_rows(snapshots).withColumn("hash", row_hash(_FIELDS))
    return hashed.groupBy("snapshot_id", "visit_date").agg(
        count("*").alias("mart_rows"),
        *(F.sum(extract_hash_lane("hash", lane)).alias(lane) for lane in LANE_COLUMNS),
    )


def _summarize_snapshots(daily_checksums: DataFrame) -> DataFrame:
    return daily_checksums.groupBy("snapshot_id").agg(
        F.max("visit_date").alias("last_day"),
        F.sum("mart_rows").alias("mart_rows"),
        digest(F.sum("mart_rows"), [F.sum(lane) for lane in LANE_COLUMNS]).alias(
            "mart_digest"
        ),
    )


def _store_verdicts(assessed_pages: DataFrame, output_dir: str | None) -> DataFrame:
    folder = resolve_job_folder(assessed_pages.sparkSession, output_dir, "pages")
    verdicts = assessed_pages.select("page_id", "verdict", "report_rows", "mart_rows")
    stored_verdicts = save_result(verdicts, folder, "page_verdicts")
    rejects = stored_verdicts.filter(col("verdict").isin(*UNUSABLE_VERDICTS))
    save_result(
        rejects.select("page_id", col("verdict").alias("reject_reason")),
        folder,
        "rejected_pages",
    )
    return stored_verdicts
