"""License text detection by k-gram diagonal voting, using only built-in Spark functions.

Each word k-gram in a document is joined on its hash to the template positions that contain it. A
match votes for a diagonal: the document position at which the template would start. All matches of
an exact copy fall on one diagonal, and each inserted or deleted word shifts later matches to an
adjacent one. The templates are broadcast, so only matches are shuffled, never document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lag,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripledger.llm.columns import select_id_and_text, lower_ascii
from tripledger.llm.license_templates import TEMPLATES, LicenseTemplate
from tripledger.sources.readers import create_inline_table

# Matches sequences of digits, lowercase ASCII letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Shorter templates require an exact match, since a single word can change their meaning.
MIN_FUZZY_WORDS = 12
# Limits the broadcast size; each k-gram takes about 100 bytes.
MAX_TEMPLATE_GRAMS = 1_000_000

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "template_words", "k")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 4,
    min_score: float = 0.8,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and matched ``spans`` in text order.

    Each span contains the zero-based ``first_word`` and ``last_word``, the ``template`` index in
    ``templates``, its ``label``, and a ``score``: the number of matched template words divided by
    the template length or span length, whichever is greater. Diagonals up to ``max_drift`` words
    apart are merged into one span, but each exact match gets its own span, even if it overlaps.

    ASCII case and punctuation are ignored. Documents without words have no spans. Rows are
    deduplicated by id and text.
    """
    diagonals = (
        _find_gram_matches(
            docs, *_build_template_grams(docs.sparkSession, templates, gram_words)
        )
        .groupBy(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            expr("position - offset AS diagonal"),
        )
        .agg(collect_set("offset").alias("offsets"))
        .withColumn("verbatim", expr("size(offsets) = template_words - k + 1"))
    )
    is_fuzzy_match = (col("template_words") >= MIN_FUZZY_WORDS) & (
        col("score") >= min_score
    )
    span = struct("first_word", "last_word", "template", "label", "score")
    matched_spans = collect_list(when(col("verbatim") | is_fuzzy_match, span))
    return (
        _merge_nearby_diagonals(diagonals, max_drift)
        .withColumn("score", _coverage_score())
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(matched_spans).alias("spans"))
        .drop("text_hash")
    )


def _build_template_grams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return a broadcast table of all template k-grams and the distinct values of k.

    A template shorter than ``gram_words`` becomes a single k-gram.
    """
    rows, gram_lengths = [], {gram_words}
    for template_id, (label, text) in enumerate(templates):
        words = re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())
        if not words:
            raise ValueError(f"the template for {label} has no words")
        gram_lengths.add(k := min(gram_words, len(words)))
        for offset in range(len(words) - k + 1):
            gram = " ".join(words[offset : offset + k])
            rows.append((template_id, label, len(words), k, offset, gram))
    if len(rows) > MAX_TEMPLATE_GRAMS:
        raise ValueError(
            f"more than {MAX_TEMPLATE_GRAMS} template grams; scan for some at a time"
        )
    schema = (
        "template int, label string, template_words int, k int, offset int, gram string"
    )
    word_cols = (get(split("gram", " "), n) for n in range(gram_words))
    grams = create_inline_table(spark, rows, schema).withColumn(
        "hash", xxhash64("k", *word_cols)
    )
    return broadcast(grams), sorted(gram_lengths)


def _find_gram_matches(
    docs: DataFrame, grams: DataFrame, gram_lengths: list[int]
) -> DataFrame:
    """Join document and template k-grams on hash, comparing their words to rule out collisions.

    A placeholder row with a null offset keeps unmatched documents in the result.
    """
    words = regexp_extract_all(lower_ascii(col("text")), lit(LICENSE_WORD_PATTERN), 0)
    word_cols = [
        when(col("length") > n, get("words", col("position") + n))
        for n in range(max(gram_lengths))
    ]
    doc_grams = (
        select_id_and_text(docs)
        .select("doc_id", xxhash64("text").alias("text_hash"), words.alias("words"))
        .withColumn("n_words", size("words").cast("long"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("length", explode(lit(gram_lengths)))
        .withColumn("hash", xxhash64("length", *word_cols))
    )
    is_match = col("gram") == concat_ws(" ", *word_cols)
    return (
        doc_grams.join(grams, "hash", "left")
        .filter(is_match | (coalesce("position", lit(0)) == 0))
        .withColumn("offset", when(is_match, col("offset")))
        .select(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "position", "offset")
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge each group of nearby diagonals into one row, per document and template."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    extends_span = (
        (col("template") == lag("template").over(window))
        & (col("diagonal") - lag("diagonal").over(window) <= max_drift)
        & ~(col("verbatim") | lag("verbatim").over(window))
    )
    return (
        diagonals.withColumn("opens", ~coalesce(extends_span, lit(False)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "run")
        .agg(
            expr("bigint(min(diagonal + array_min(offsets))) AS first_word"),
            expr("bigint(max(diagonal + array_max(offsets) + k - 1)) AS last_word"),
            flatten(collect_list("offsets")).alias("offsets"),
            bool_or("verbatim").alias("verbatim"),
        )
    )


def _coverage_score() -> Column:
    covered = transform(
        "offsets", lambda offset: sequence(offset, offset + col("k") - 1)
    )
    length = greatest("template_words", col("last_word") - col("first_word") + 1)
    return size(array_distinct(flatten(covered))) / length
