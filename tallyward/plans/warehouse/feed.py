"""Raw visit feed ingestion: parse string fields, land valid records and quarantine invalid ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallyward.functions.columns import any_null
from tallyward.functions.dates import parse_timestamp
from tallyward.functions.numbers import parse_number, parse_whole_number
from tallyward.functions.text import strip
from tallyward.operators.conversion import coerce, normalize
from tallyward.plans.warehouse.store import Warehouse
from tallyward.quality.constraints import REJECT_REASON_COLUMN
from tallyward.schemas import VISIT_COLUMNS, VISIT_FEED
from tallyward.session import run_concurrently
from tallyward.sources.folders import materialize
from tallyward.sources.specs import TableSpec
from tallyward.sources.tables import BatchTable, generate_batch_name

# Reject reasons in order of precedence, mapped to the parsed columns that trigger them when null.
REJECT_REASONS = {
    "missing_id": ("patient_id", "facility_id"),
    "bad_timestamp": ("visit_timestamp",),
    "bad_cost": ("treatment_cost",),
    "bad_duration": ("duration_minutes",),
}

# Target types required by downstream consumers. Not every feed has a copay column.
FEED_COERCIONS = {
    "visit_timestamp": "datetime",
    "treatment_cost": "float",
    "duration_minutes": "int",
    "copay": "float",
}

_RAW_TEXT_COLUMNS = ("visit_timestamp", "treatment_cost", "duration_minutes")

LANDED_FEED = TableSpec(VISIT_FEED.name, {"record_id": "bigint", **VISIT_COLUMNS})
REJECTED_FEED = TableSpec(
    VISIT_FEED.name,
    {
        **LANDED_FEED.columns,
        REJECT_REASON_COLUMN: "string",
        **{f"raw_{name}": "string" for name in _RAW_TEXT_COLUMNS},
    },
)


def parse_feed_records(feed: DataFrame) -> DataFrame:
    """Parse feed records, keep the original text as ``raw_NAME`` and add a reject reason if invalid."""
    raw_df = feed.withColumns({f"raw_{name}": col(name) for name in _RAW_TEXT_COLUMNS})
    parsed_df = raw_df.withColumns(
        {name: strip(name) for name in _RAW_TEXT_COLUMNS}
    ).withColumns(
        {
            "visit_timestamp": parse_timestamp("visit_timestamp"),
            "treatment_cost": parse_number(
                "treatment_cost", VISIT_COLUMNS["treatment_cost"]
            ),
            "duration_minutes": parse_whole_number("duration_minutes", "int"),
        }
    )
    reasons = (
        when(any_null(names), reason) for reason, names in REJECT_REASONS.items()
    )
    return parsed_df.withColumn(REJECT_REASON_COLUMN, coalesce(*reasons))


def land_visit_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land or quarantine each new feed record, then return all landed and quarantined records.

    Records are identified by ``record_id``, so redeliveries and reruns are idempotent.
    """
    warehouse = Warehouse.at(spark, output_dir)
    landing_table = BatchTable(spark, warehouse.folder("landing"), LANDED_FEED)
    quarantine_table = BatchTable(spark, warehouse.folder("quarantine"), REJECTED_FEED)
    run_concurrently(
        spark, [landing_table.create_if_absent, quarantine_table.create_if_absent]
    )

    def read_stored_records() -> DataFrame:
        combined_df = landing_table.read().unionByName(
            quarantine_table.read(), allowMissingColumns=True
        )
        return combined_df.select(*LANDED_FEED.columns, REJECT_REASON_COLUMN)

    # Redeliveries are exact duplicates, so deduplicating on all columns leaves one row per record.
    incoming_df = VISIT_FEED.read(spark, data_dir).drop("received_at").distinct()
    new_records = materialize(
        parse_feed_records(
            incoming_df.join(read_stored_records(), "record_id", "left_anti")
        )
    )
    batch = generate_batch_name("feed")
    is_valid = col(REJECT_REASON_COLUMN).isNull()
    run_concurrently(
        spark,
        [
            partial(landing_table.append, new_records.filter(is_valid), batch),
            partial(quarantine_table.append, new_records.filter(~is_valid), batch),
        ],
    )
    return read_stored_records()


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's string columns to their target types; ``strict_error`` flags rejected values."""
    coerced = coerce(
        VISIT_FEED.read(spark, data_dir), FEED_COERCIONS, flag="strict_error"
    )
    return coerced.select("record_id", *_RAW_TEXT_COLUMNS, "strict_error")


def normalize_for_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with trimmed strings and timezone-naive UTC timestamps, ready for comparison."""
    return normalize(VISIT_FEED.read(spark, data_dir))
