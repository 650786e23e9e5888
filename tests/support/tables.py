"""Helpers for writing input tables and asserting exact results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyward import schemas
from tallyward.definitions import load_sql_definition
from tallyward.sources.specs import TableSpec

TABLE_SPECS = {
    spec.name: spec for spec in vars(schemas).values() if isinstance(spec, TableSpec)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write the given rows as Parquet input tables in `data_dir`. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, spec in TABLE_SPECS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in spec.columns.items()
            }
        )
        records = [
            dict(zip(spec.columns, row, strict=True))
            for row in rows_by_table.pop(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), spec.input_path(data_dir))
    assert not rows_by_table, "unknown tables"
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. NaN equals NaN, and 1 differs from 1.0."""
    actual_counts = Counter(map(repr, to_tuples(actual)))
    expected_counts = Counter(map(repr, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected}; lacking rows: {missing}"


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, data_dir: str, definition_name: str
) -> None:
    """Assert that the column names and rows match the named SQL definition run against `data_dir`."""
    expected = run_duckdb_query(data_dir, load_sql_definition(definition_name))
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, to_tuples(expected))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
