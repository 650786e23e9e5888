"""Table schemas for the visits warehouse and business constants shared across jobs."""

from __future__ import annotations

from datetime import date

from tallyward.sources.specs import Partitioning, TableSpec

# The facility types that the warehouse recognises.
FACILITY_TYPES = ("Hospital", "Clinic", "Urgent Care", "Specialty Center")

# Plausible ranges for visit cost and duration (inclusive).
COST_RANGE = (50, 5000)
DURATION_RANGE = (15, 60)

# Sentinel value that source systems use for an unknown date of birth.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)

# Default cutoffs: the last visit date in the stored layer and in the next incremental load.
STORED_CUTOFF = date(2001, 6, 30)
LOAD_CUTOFF = date(2001, 9, 30)

VISIT_KEY = ("patient_id", "facility_id", "visit_timestamp")
VISIT_MEASURES = ("treatment_cost", "duration_minutes")

VISIT_COLUMNS = {
    "patient_id": "bigint",
    "facility_id": "bigint",
    "visit_timestamp": "timestamp_ntz",
    "treatment_cost": "decimal(10,2)",
    "duration_minutes": "int",
}
FACILITY_ATTRIBUTES = {
    "facility_name": "string",
    "facility_type": "string",
    "address": "string",
    "city": "string",
    "state": "string",
}
PATIENT_ATTRIBUTES = {
    "first_name": "string",
    "last_name": "string",
    "date_of_birth": "date",
    "address": "string",
}

# Source layer: raw records with their natural keys and landing date.
SRC_FACILITIES = TableSpec(
    "src_facilities",
    {"facility_id": "bigint", **FACILITY_ATTRIBUTES, "landed_on": "date"},
    max_lengths={"facility_name": 100, "facility_type": 50, "city": 50, "state": 50},
)
SRC_PATIENTS = TableSpec(
    "src_patients",
    {"patient_id": "bigint", **PATIENT_ATTRIBUTES, "landed_on": "date"},
    max_lengths={"first_name": 50, "last_name": 50},
)
SRC_VISITS = TableSpec("src_visits", {**VISIT_COLUMNS, "landed_on": "date"})
VISIT_FEED = TableSpec(
    "visit_feed",
    {
        "record_id": "bigint",
        "patient_id": "bigint",
        "facility_id": "bigint",
        "visit_timestamp": "string",
        "treatment_cost": "string",
        "duration_minutes": "string",
        "received_at": "timestamp_ltz",
    },
)

# Normalised layer: `id` is the surrogate key, `external_id` the natural key; visits use surrogate keys.
NF3_FACILITIES = TableSpec(
    "nf3_facilities", {"id": "bigint", "external_id": "bigint", **FACILITY_ATTRIBUTES}
)
NF3_PATIENTS = TableSpec(
    "nf3_patients", {"id": "bigint", "external_id": "bigint", **PATIENT_ATTRIBUTES}
)
NF3_VISITS = TableSpec(
    "nf3_visits", {"id": "bigint", **VISIT_COLUMNS}, dated_by="visit_timestamp"
)

# Files and pages submitted by other sites.
ROSTER_LINES = TableSpec(
    "roster_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)
MART_SNAPSHOTS = TableSpec(
    "mart_snapshots",
    {
        "snapshot_id": "bigint",
        "facility_type": "string",
        "visit_date": "timestamp_ntz",
        "avg_time_spent": "double",
        "partition_date": "string",
    },
)
REPORT_PAGES = TableSpec(
    "report_pages",
    {
        "page_id": "bigint",
        "snapshot_id": "bigint",
        "captured_at": "timestamp_ltz",
        "html": "string",
    },
)

# Partner submissions: their visits, the marts built from those visits, and column mappings.
PARTNER_VISITS = TableSpec(
    "partner_visits", {"id": "bigint", "partner_id": "bigint", **VISIT_COLUMNS}
)
PARTNER_MARTS = TableSpec(
    "partner_marts",
    {
        "partner_id": "bigint",
        "mart": "string",
        "facility_type": "string",
        "visit_date": "timestamp_ntz",
        "avg_time_spent": "double",
        "partition_date": "string",
        "full_name": "string",
        "sum_treatment_cost": "double",
        "facility_type_partition": "string",
        "facility_name": "string",
        "min_time_spent": "bigint",
    },
)
PARTNER_MAPPINGS = TableSpec(
    "partner_mappings",
    {
        "mapping_id": "bigint",
        "partner_id": "bigint",
        "target_table": "string",
        "source_column": "string",
        "target_column": "string",
        "transformation": "string",
    },
)

# Manually maintained audit settings.
CHECK_RULES = TableSpec(
    "check_rules",
    {
        "rule_id": "bigint",
        "dataset": "string",
        "check_type": "string",
        "column_names": "array<string>",
        "min_value": "double",
        "max_value": "double",
        "allowed_values": "array<string>",
        "regex_pattern": "string",
        "markers": "array<string>",
    },
)
COLUMN_MAPPINGS = TableSpec(
    "column_mappings",
    {
        "mapping_id": "bigint",
        "source_table": "string",
        "target_table": "string",
        "source_column": "string",
        "target_column": "string",
        "transformation": "string",
    },
)

# Daily marts are partitioned by month.
BY_MONTH = Partitioning("partition_date", "visit_date", "month", gathered=True)

# Display labels in the weekly report for the columns of the average time spent mart.
REPORT_LABELS = {
    "facility_type": "Facility Type",
    "visit_date": "Visit Date",
    "avg_time_spent": "Average Time Spent",
}
REPORT_DAYS = 7

# Default date for spot-checking a report against its mart.
SPOT_CHECK_DAY = date(2025, 11, 20)
