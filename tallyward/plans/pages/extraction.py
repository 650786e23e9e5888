"""Extract tables from rendered pages. Each page is a single row, so no shuffle is needed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
)

from tallyward.functions.grids import Grid
from tallyward.functions.markup import (
    extract_element_by_id,
    extract_element_contents,
    extract_visible_text,
    strip_comments,
)
from tallyward.schemas import REPORT_LABELS, REPORT_PAGES
from tallyward.session import run_concurrently
from tallyward.sources.csv_files import write_csv, write_ragged_csv
from tallyward.sources.folders import resolve_job_folder, materialize

# Selectors for the table cells and chart data in the report renderer's markup.
CELL_TAG, CELL_CLASS = "text", "cell-text"
CHART_TABLE_ID = "chart-data-table"

REPORT_GRID = Grid("cells", len(REPORT_LABELS))


def with_cells(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``cells`` array containing the text of each table cell."""
    return pages.withColumn(
        "cells", _extract_visible_texts(_extract_cell_contents())
    ).drop("html")


def extract_table_rows(pages: DataFrame, grid: Grid = REPORT_GRID) -> DataFrame:
    """Explode each page's cell grid into rows; ``row_no`` 0 is the header and data starts at 1."""
    row_numbers = when(grid.height() > 0, sequence(lit(0), grid.height() - 1))
    row_index = pmod(col("row_no") - 1, grid.height())
    return pages.withColumn("row_no", explode(row_numbers)).select(
        "page_id",
        "row_no",
        *(
            grid.cell(index, row_index).alias(f"column_{index + 1}")
            for index in range(grid.width)
        ),
    )


def extract_cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every table cell on each page, numbered in document order."""
    cells = REPORT_PAGES.read(spark, data_dir).select(
        "page_id", posexplode(_extract_cell_contents())
    )
    return cells.select(
        "page_id",
        (col("pos") + 1).alias("cell_no"),
        extract_visible_text("col").alias("cell_text"),
    )


def extract_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct each page's table and export the rows as CSV, plus a list of pages with no table."""
    pages = materialize(
        with_cells(REPORT_PAGES.read(spark, data_dir).select("page_id", "html"))
    )
    rows = extract_table_rows(pages)
    pages_without_table = pages.filter(REPORT_GRID.height() == 0).select(
        "page_id", REPORT_GRID.cell_count().alias("cell_count")
    )
    folder = resolve_job_folder(spark, output_dir, "pages")
    run_concurrently(
        spark,
        [
            partial(write_csv, rows, folder, "report_tables"),
            partial(write_csv, pages_without_table, folder, "pages_without_table"),
        ],
    )
    return rows


def extract_chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each page's chart data rows and export them as CSV, prefixed with page id and row number."""
    table = extract_element_by_id(strip_comments("html"), "table", CHART_TABLE_ID)
    html_rows = REPORT_PAGES.read(spark, data_dir).select(
        "page_id", posexplode(extract_element_contents(table, "tr"))
    )
    cells = _extract_visible_texts(extract_element_contents("col", "td")).alias("cells")
    rows = materialize(
        html_rows.select("page_id", (col("pos") + 1).alias("row_no"), cells)
    )
    fields = concat(array("page_id", "row_no").cast("array<string>"), "cells")
    write_ragged_csv(
        rows, fields, resolve_job_folder(spark, output_dir, "pages"), "chart_tables"
    )
    return rows


def _extract_cell_contents() -> Column:
    return extract_element_contents(strip_comments("html"), CELL_TAG, CELL_CLASS)


def _extract_visible_texts(contents: Column) -> Column:
    return transform(contents, lambda content: extract_visible_text(content))
