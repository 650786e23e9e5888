"""Extract elements from browser-serialized HTML (lowercase tags, double-quoted attributes).

Backtracking is limited to a single attribute value, so very long or truncated pages cause neither
slow matching nor stack overflows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from tallyward.functions.columns import ColumnOrName, column
from tallyward.functions.text import strip

# Character references emitted by browsers. The ampersand is last to avoid double decoding.
_CHARACTER_REFERENCES = {"&lt;": "<", "&gt;": ">", "&nbsp;": "\xa0", "&amp;": "&"}

_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
_TAG_REMAINDER_PATTERN = r'(?:[^>"]++|"[^"]*+")*+>'


def strip_comments(html: ColumnOrName) -> Column:
    """Remove HTML comments; an unclosed comment extends to the end of the input."""
    html = column(html)
    return when(
        html.contains("<!--"), regexp_replace(html, _COMMENT_PATTERN, "")
    ).otherwise(html)


def extract_element_contents(
    html: ColumnOrName, tag: str, css_class: str | None = None
) -> Column:
    """Extract the inner HTML of each ``tag`` element that has a closing tag, in document order.

    If ``css_class`` is given, only elements with that class are matched.
    """
    escaped_tag = re.escape(tag)
    if css_class is None:
        start_pattern = rf"<{escaped_tag}(?=[\s>]){_TAG_REMAINDER_PATTERN}"
    else:
        start_pattern = _start_tag_pattern(
            tag, "class", rf'(?:[^"]*\s)?{re.escape(css_class)}(?:\s[^"]*+)?'
        )
    content_pattern = rf"(?:[^<]++|<(?!/?{escaped_tag}[\s/>]))*+"
    return regexp_extract_all(
        column(html), lit(rf"{start_pattern}({content_pattern})</{escaped_tag}\s*+>"), 1
    )


def extract_element_by_id(html: ColumnOrName, tag: str, element_id: str) -> Column:
    """Extract the inner HTML of the first ``tag`` element with this id, or an empty string if absent.

    The element ends at the next closing tag of the same name, or at the end of a truncated page.
    """
    start_pattern = _start_tag_pattern(tag, "id", re.escape(element_id))
    content_pattern = rf"(?:[^<]++|<(?!/{re.escape(tag)}\s*+>))*+"
    return regexp_extract(column(html), rf"{start_pattern}({content_pattern})", 1)


def extract_visible_text(inner_html: ColumnOrName) -> Column:
    """Extract text by removing tags, decoding character references and trimming whitespace."""
    text = regexp_replace(column(inner_html), rf"<{_TAG_REMAINDER_PATTERN}", "")
    for entity, character in _CHARACTER_REFERENCES.items():
        text = replace(text, lit(entity), lit(character))
    return strip(text)


def _start_tag_pattern(tag: str, attribute: str, value_pattern: str) -> str:
    other_attributes = rf'(?:\s++(?!{attribute}=)[^\s=>"]++(?:="[^"]*+")?+)*+'
    return rf'<{re.escape(tag)}{other_attributes}\s++{attribute}="{value_pattern}"{_TAG_REMAINDER_PATTERN}'
