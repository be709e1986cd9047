"""Queries that run the corpus operators on a directory's ``documents`` and ``pages`` tables."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from tripledger.llm import bpe, token_store
from tripledger.llm.columns import word_count
from tripledger.llm.exact_dedup import find_exact_duplicates
from tripledger.llm.html_text import extract_main_text
from tripledger.llm.language import identify_languages, sample_languages
from tripledger.llm.license_templates import FAMILY_PHRASES, TEMPLATES
from tripledger.llm.licenses import scan_licenses
from tripledger.llm.mixing import mix_sources
from tripledger.llm.repetition import evaluate_quality
from tripledger.llm.simhash import find_near_duplicates
from tripledger.llm.url_filter import apply_url_rules
from tripledger.sources.readers import create_inline_table, read_table
from tripledger.sources.scratch import get_checkpoint_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout, by document id, that must be excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from URL_RULES."""
    rules = create_inline_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the survivor of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = [*count_cols, "base_failed", "kept"]
    return quality.select(*leading_cols, *quality.drop(*leading_cols).columns)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, sample_languages(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)).drop(
        "token_ids"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or grants, with family phrase positions."""
    family_ids = [TEMPLATES.index(phrase) for phrase in FAMILY_PHRASES]
    base_spans = F.filter("spans", lambda span: span.template.isin(family_ids))

    def format_labels(column: str) -> Column:
        return array_join(sort_array(array_distinct(column)), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read it back and checksum each document.

    ``store_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    store_dir = store_dir or f"{get_checkpoint_dir(spark)}/tokens-{uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, store_dir, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    stored = token_store.read_tokens(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix, one row per draw, balanced so that no source dominates."""
    samples = mix_sources(read_table(spark, data_dir, "documents"))
    n_tokens = word_count(col("document.text")).alias("n_tokens")
    return samples.select("document.doc_id", "document.source", n_tokens, "*").drop(
        "document"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


ALL = (
    url_verdicts,
    exact_duplicates,
    repetition_quality,
    language_predictions,
    near_duplicates,
    bpe_round_trip,
    license_labels,
    stored_tokens,
    source_mix,
    main_texts,
)
