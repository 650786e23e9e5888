"""Helpers for building HTML pages in the report renderer's output format."""

from __future__ import annotations

from collections.abc import Sequence

from tallyward.schemas import REPORT_LABELS

LABELS = tuple(REPORT_LABELS.values())


def cell(text: str) -> str:
    """Render a table cell as an SVG text element."""
    return f'<text class="cell-text">{text}</text>'


def page(
    rows: Sequence[Sequence[str]], headers: Sequence[str] = LABELS, extra: str = ""
) -> str:
    """Render a report page with cells in column-major order and each header after its column's values."""
    cells = (
        cell(text) for column in zip(*rows, headers, strict=True) for text in column
    )
    return f"<html><body><svg>{''.join(cells)}</svg>{extra}</body></html>"
