"""Tables flattened into an array in column-major order, with each column's header last."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, get, lit


@dataclass(frozen=True)
class Grid:
    """Expressions over the array column ``cells``, split into ``width`` columns of equal height.

    Indexes are zero-based. Cells left over after the last full column are ignored.
    """

    cells: str
    width: int

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError(f"A table has at least one column, not {self.width}.")

    def cell_count(self) -> Column:
        """Return the number of cells, or 0 for a null array."""
        return coalesce(array_size(self.cells), lit(0))

    def height(self) -> Column:
        """Return the number of cells per column, including the header."""
        return (self.cell_count() / self.width).cast("int")

    def is_uneven(self) -> Column:
        """Check whether the cell count is not a multiple of the width."""
        return self.cell_count() % self.width != 0

    def cell(self, column_index: int, row_index: Column) -> Column:
        """Return the cell at the given column and row."""
        return get(self.cells, self.height() * column_index + row_index)

    def headers(self) -> Column:
        """Return the column headers as an array."""
        last_row = self.height() - 1
        return array(*(self.cell(index, last_row) for index in range(self.width)))

    def data_cells(self, column_index: Column) -> Column:
        """Return a column's cells as an array, excluding its header."""
        height = self.height()
        return F.slice(self.cells, (height * column_index + 1).cast("int"), height - 1)
