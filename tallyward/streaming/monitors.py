"""Streaming data quality audits."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tallyward import schemas
from tallyward.functions.columns import any_null, any_of
from tallyward.functions.dates import is_on_or_before, truncate_to_utc_hour
from tallyward.operators.skew import sample_for_skew
from tallyward.operators.stacking import is_side, union_with_side
from tallyward.plans.layers import normalized_layer, visit_date, with_natural_ids
from tallyward.plans.pages.reconciliation import assess_pages, summarize_latest_weeks
from tallyward.plans.warehouse.feed import REJECT_REASONS, parse_feed_records
from tallyward.plans.warehouse.store import Warehouse
from tallyward.quality.constraints import REJECT_REASON_COLUMN
from tallyward.schemas import VISIT_KEY, VISIT_MEASURES
from tallyward.sources.folders import materialize
from tallyward.sources.specs import Partitioning, TableSpec
from tallyward.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_stream
from tallyward.streaming.running_table import RunningTable, sum_by
from tallyward.streaming.sightings import track_key_occurrences

FEED_HOURS = TableSpec(
    "feed_hours",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(["records", "accepted", *REJECT_REASONS], "bigint"),
    },
    partitioning=Partitioning("month", "hour_start", "month", gathered=True),
)
DUPLICATE_ALERTS = TableSpec(
    "duplicate_alerts",
    {
        **{name: schemas.VISIT_COLUMNS[name] for name in VISIT_KEY},
        "copies": "bigint",
        "first_landed_on": "date",
        "last_landed_on": "date",
        "is_conflict": "boolean",
    },
    partitioning=Partitioning("month", "visit_timestamp", "month", gathered=True),
)
DAILY_KEY_MATCHES = TableSpec(
    "daily_key_matches",
    {
        "visit_date": "date",
        "matched_keys": "bigint",
        "source_only_keys": "bigint",
        "target_only_keys": "bigint",
    },
    partitioning=Partitioning("month", "visit_date", "month", gathered=True),
)
SNAPSHOT_VERDICTS = TableSpec(
    "snapshot_verdicts",
    {
        "snapshot_id": "bigint",
        "page_count": "bigint",
        "failed_pages": "bigint",
        "latest_captured_at": "timestamp_ltz",
        "latest_page_id": "bigint",
        "latest_verdict": "string",
    },
)


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count the raw feed's accepted and rejected records per UTC hour, ignoring redeliveries."""
    records = parse_feed_records(read_stream(spark, schemas.VISIT_FEED, data_dir, pace))
    records = records.withColumn("hour_start", truncate_to_utc_hour("received_at"))
    # Redeliveries are exact duplicates, so a record always has the same hour and reject reason.
    occurrences = track_key_occurrences(
        records,
        ["record_id", "hour_start", REJECT_REASON_COLUMN],
        {"delivery": lit(True)},
    )

    def count_new_records_per_hour(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.filter(~col("had_delivery"))
            .groupBy("hour_start")
            .agg(
                count("*").alias("records"),
                count_if(col(REJECT_REASON_COLUMN).isNull()).alias("accepted"),
                *(
                    count_if(col(REJECT_REASON_COLUMN) == reason).alias(reason)
                    for reason in REJECT_REASONS
                ),
            )
        )

    table = RunningTable(
        Warehouse.at(spark, output_dir), "audits", FEED_HOURS, sum_by("hour_start")
    )
    return table.follow(occurrences, count_new_records_per_hour, pace).drop("month")


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of duplicate visit keys, flagging those with conflicting measures."""

    def has_conflict(measure: str) -> Column:
        is_partly_null = count(measure).between(1, count("*") - 1)
        return is_partly_null | ~F.min(measure).eqNullSafe(F.max(measure))

    def get_latest_alerts(alerts: DataFrame) -> DataFrame:
        """Return the latest alert per key. Its values are cumulative and monotonic, so min/max suffice."""
        return alerts.groupBy(*VISIT_KEY).agg(
            F.min("first_landed_on").alias("first_landed_on"),
            *(
                F.max(name).alias(name)
                for name in ("copies", "last_landed_on", "is_conflict")
            ),
        )

    key_stats = (
        read_stream(spark, schemas.SRC_VISITS, data_dir, pace)
        .groupBy(*VISIT_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("landed_on").alias("first_landed_on"),
            F.max("landed_on").alias("last_landed_on"),
            any_of(map(has_conflict, VISIT_MEASURES)).alias("is_conflict"),
        )
    )
    table = RunningTable(
        Warehouse.at(spark, output_dir), "audits", DUPLICATE_ALERTS, get_latest_alerts
    )
    return table.follow(key_stats, lambda df: df.filter(col("copies") > 1), pace).drop(
        "month"
    )


def stream_reconcile_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    cutoff: date = schemas.STORED_CUTOFF,
) -> DataFrame:
    """Count the matched, source-only and warehouse-only visit keys per day.

    A key moves to the matched count when it later arrives in the other layer.
    """
    layer = normalized_layer(spark, data_dir)
    source_df = read_stream(spark, schemas.SRC_VISITS, data_dir, pace)
    source_df = source_df.filter(is_on_or_before("visit_timestamp", cutoff))
    target_df = read_stream(spark, schemas.NF3_VISITS, data_dir, pace).select(
        *VISIT_KEY
    )
    target_df = with_natural_ids(target_df, layer, sample=sample_for_skew(layer.visits))
    keys = union_with_side([source_df, target_df], VISIT_KEY).filter(
        ~any_null(VISIT_KEY)
    )
    occurrences = track_key_occurrences(
        keys, VISIT_KEY, {"source": is_side(0), "target": is_side(1)}
    )

    def build_match_counts(prefix: str) -> dict[str, Column]:
        in_source = col(f"{prefix}_source")
        in_target = col(f"{prefix}_target")
        return {
            "matched_keys": count_if(in_source & in_target),
            "source_only_keys": count_if(in_source & ~in_target),
            "target_only_keys": count_if(in_target & ~in_source),
        }

    def compute_daily_deltas(batch_df: DataFrame) -> DataFrame:
        before = build_match_counts("had")
        after = build_match_counts("has")
        return batch_df.groupBy(visit_date()).agg(
            *((after[n] - before[n]).alias(n) for n in after)
        )

    table = RunningTable(
        Warehouse.at(spark, output_dir),
        "audits",
        DAILY_KEY_MATCHES,
        sum_by("visit_date"),
    )
    return table.follow(occurrences, compute_daily_deltas, pace).drop("month")


def stream_reconcile_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    buckets: int = 16,
) -> DataFrame:
    """Reconcile report pages as they are captured and keep each snapshot's latest verdict.

    Verdicts are hash-partitioned by snapshot into ``buckets``; a batch rewrites only the affected ones.
    """
    by_snapshot = Partitioning(
        "bucket", "snapshot_id", "bucket", buckets, gathered=True
    )
    spec = replace(SNAPSHOT_VERDICTS, partitioning=by_snapshot)
    latest_weeks = materialize(
        summarize_latest_weeks(schemas.MART_SNAPSHOTS.read(spark, data_dir))
    )

    def combine(df: DataFrame) -> DataFrame:
        latest = F.max(struct("latest_captured_at", "latest_page_id", "latest_verdict"))
        counts = (F.sum(name).alias(name) for name in ("page_count", "failed_pages"))
        combined = df.groupBy("snapshot_id").agg(*counts, latest.alias("latest"))
        return combined.select("snapshot_id", "page_count", "failed_pages", "latest.*")

    def aggregate_verdicts(pages: DataFrame) -> DataFrame:
        page_verdicts = assess_pages(pages, latest_weeks).select(
            "snapshot_id",
            lit(1).alias("page_count"),
            (col("verdict") != "equal").cast("int").alias("failed_pages"),
            *(
                col(name).alias(f"latest_{name}")
                for name in ("captured_at", "page_id", "verdict")
            ),
        )
        return combine(page_verdicts)

    pages = read_stream(spark, schemas.REPORT_PAGES, data_dir, pace).dropna(
        subset="snapshot_id"
    )
    table = RunningTable(Warehouse.at(spark, output_dir), "audits", spec, combine)
    return table.follow(pages, aggregate_verdicts, pace).drop(
        "latest_captured_at", "bucket"
    )
