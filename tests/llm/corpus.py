"""Synthetic documents and pages for the corpus tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession

from tripledger.sources.readers import create_inline_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Covers blank texts, non-Latin scripts, combining marks, control characters and special tokens.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ... #$%",
    "It's  O'Neil's\n\n  book , isn't it?!  ",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ \u212a e\u0301 \u0301e ﬁ",
    "no\u00a0break\u2003em \u3000 wide\u0085next \u2028 line\u1680 \u205f end",
    "漢字とかな 😀😀 👩\u200d🚀 ٣٤ ½ ²",
    "nul\x00byte \x1c\x1f \x7f \ufffd \U0010ffff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|> x",
    "aaaaaaa aaaaaaaa !!!!!!! ----- " + "ab" * 300 + " " + "z" * 999,
)

_SYLLABLES = {
    "north": "sk tor vin hal gar nor ulf ek".split(),
    "south": "la mia ño ci te que lu ía".split(),
    "east": "ка ро ми ст во на ли ду".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "north") -> str:
    """Generate deterministic pseudo-random text in a synthetic language."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows spread across up to three partitions."""
    return create_inline_table(spark, rows, schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return table(
        spark, [(doc_id, text, "north", "web") for doc_id, text in enumerate(texts)]
    )


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect a DataFrame's rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])
