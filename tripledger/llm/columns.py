"""Column expressions for text and URLs. All of them run in the JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
    translate,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with empty strings, keeping its name."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a BIGINT and ``text`` as a non-null string."""
    return docs.select(col("doc_id").cast("long"), null_to_empty("text"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results don't depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; else empty."""
    return lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
