"""Test exact deduplication against a reference query that groups by the full text."""

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    table,
)
from tripledger.llm import corpus_sql, queries
from tripledger.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    actual_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(actual_df, corpus_sql.EXACT_DUPLICATES_SQL, sample_dir)


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(4, 16, 2), ChunkingConfig(id_bits=1)],
    ids=str,
)
def test_chunk_boundaries_and_id_collisions_do_not_affect_groups(
    spark, tmp_path, chunking
):
    first = generate_text(1, 400, "east")
    second = generate_text(2, 400)
    whitespace_variants = [
        text.replace(" ", " \n") for text in (first, *filter(None, EDGE_CASE_TEXTS))
    ]
    similar_texts = [
        first,
        first,
        first + second,
        second + first,
        first + ".",
        "a\u00a0b",
        "a b",
        "ab",
    ]
    docs = documents(spark, [*EDGE_CASE_TEXTS, *whitespace_variants, *similar_texts])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = find_exact_duplicates(docs, chunking).drop("text_hash")
    assert_matches_sql(actual_df, corpus_sql.EXACT_DUPLICATES_SQL, str(tmp_path))


@pytest.mark.parametrize("lang", ["north", "east"])
def test_insertion_changes_few_content_defined_chunks(spark, lang):
    text = generate_text(3, 6000, lang)
    chunking = ChunkingConfig(32, 1024, 6)
    docs = documents(spark, [text, "inserted" + text])
    (_, original_chunks), (_, shifted_chunks) = collect_sorted(
        docs.select("doc_id", chunking.chunks(col("text")))
    )

    assert "".join(original_chunks).encode("latin-1") == text.encode()
    assert all(32 <= len(chunk) <= 1024 for chunk in original_chunks[:-1])
    assert (
        len(set(original_chunks) - set(shifted_chunks)) <= 3 < len(original_chunks) / 10
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        *[(1, "a b", "north", "web")] * 3,
        *[(1, "ab", None, None), (1, "other", None, None), (None, "a b", None, None)],
        *[(None, "anonymous", None, None)] * 2,
    ]
    docs = table(spark, rows)
    retained_df = (
        find_exact_duplicates(docs).filter("kept").select("keep_id", "group_size")
    )
    assert_same_rows(retained_df, [(1, 5), (1, 1), (None, 2)])
    assert_same_rows(drop_exact_duplicates(docs), [rows[0], rows[4], rows[-1]])
