"""Skewed copies of the sample tables, where one hot key accounts for a third of each large table's rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.support.tables import TABLE_SPECS, run_duckdb_query

_HOT_KEY_VISITS_SQL = """
    WITH hot AS (
        SELECT v.*, p.external_id AS patient, f.external_id AS facility
        FROM nf3_visits v
        JOIN nf3_patients p ON p.id = patient_id JOIN nf3_facilities f ON f.id = facility_id
        ORDER BY v.id LIMIT 1
    )
    SELECT * REPLACE (
        if(hash(t) % 3 = 0, (SELECT {patient} FROM hot), patient_id) AS patient_id,
        if(hash(t) % 3 = 0, (SELECT {facility} FROM hot), facility_id) AS facility_id,
        if(hash(t) % 3 = 0, (SELECT visit_timestamp FROM hot), visit_timestamp) AS visit_timestamp)
    FROM {table} t
"""
_SKEW_SQL_BY_TABLE = {
    "src_visits": _HOT_KEY_VISITS_SQL.format(
        table="src_visits", patient="patient", facility="facility"
    ),
    "nf3_visits": _HOT_KEY_VISITS_SQL.format(
        table="nf3_visits", patient="patient_id", facility="facility_id"
    ),
    "src_patients": """
        FROM src_patients UNION ALL
        SELECT 900001, 'Walk', 'In', DATE '1950-01-01', 'Desk ' || range % 3, DATE '2000-01-01'
        FROM range(12000)""",
    "roster_lines": """
        FROM roster_lines UNION ALL
        SELECT -1, row_number() OVER (ORDER BY copy, file_id, line_no), line_text
        FROM (SELECT *, unnest(range(3)) AS copy FROM roster_lines)""",
    "mart_snapshots": """
        FROM mart_snapshots UNION ALL
        SELECT * REPLACE (3 AS snapshot_id, TIMESTAMP '2025-11-20' AS visit_date) FROM mart_snapshots""",
}


def write_skewed_tables(data_dir: Path, sample_dir: str) -> str:
    """Write the skewed input tables, using small row groups so scans split into multiple tasks."""
    for name, spec in TABLE_SPECS.items():
        table = run_duckdb_query(
            sample_dir, _SKEW_SQL_BY_TABLE.get(name, f"FROM {name}")
        )
        pq.write_table(table, spec.input_path(data_dir), row_group_size=4_000)
    return str(data_dir)
