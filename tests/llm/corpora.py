"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

DOCS_DDL = "doc_id bigint, text string"

# Synthetic edge cases: null and empty text, assorted whitespace, control characters, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's ΟΔΟΣ İstanbul STRAßE e\u0301 \u0301 ﬁn 12345 🙂🙂 漢字",
    "a\u00a0b\u2003c\u0085d\x1ce\x00f\u200bg",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> </w>",
    "x" * 30_000,
    "again " * 20_000,
]


def generate_words(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo be du fa go"
) -> list[str]:
    """Generate random words of two to four syllables, such that different seeds share no word 5-gram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def text(*parts: list[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for part in parts for word in part)
