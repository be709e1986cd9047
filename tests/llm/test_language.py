"""Test cross-parsing against substring search, and language ID accuracy on held-out documents."""

from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tests.llm.corpus import collect_sorted, documents, generate_text, table
from tripledger.llm import queries
from tripledger.llm.language import (
    identify_languages,
    filter_by_language,
    sample_languages,
)
from tripledger.llm.suffix_automaton import PhraseCounter, suffix_automaton

LANGUAGES = ["north"] * 8 + ["south", "east"]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang, "web")
        for n, lang in enumerate(LANGUAGES * 30)
    ]
    return table(spark, [*rows, (-1, None, "void", None), (-2, "42", "void", None)])


@pytest.fixture(scope="module")
def samples(labelled):
    return sample_languages(labelled)


@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_automaton_phrase_count_matches_substring_search(sample, text):
    phrase_count, phrase = 0, None
    for letter in text:
        can_extend = phrase is not None and phrase + letter in sample
        phrase_count, phrase = (
            (phrase_count, phrase + letter)
            if can_extend
            else (phrase_count + 1, letter)
        )
    column = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert PhraseCounter(suffix_automaton(sample.encode()))(column).tolist() == [
        phrase_count
    ]


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample_docs):
    predictions = collect_sorted(queries.language_predictions(spark, sample_dir))
    rows = list(zip(predictions, sample_docs, strict=True))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row, _ in rows
    )
    assert all(0 <= row.score <= 1 for row, _ in rows)
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in rows if row.held_out])
        >= 0.98
    )


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, labelled, tmp_path
):
    corrupted_lang = when(queries.is_held_out(), "decoy").otherwise(col("lang"))
    labelled.write.parquet(f"{tmp_path}/true/documents.parquet")
    altered_df = labelled.withColumns({"lang": corrupted_lang, "source": col("lang")})
    altered_df.write.parquet(f"{tmp_path}/altered/documents.parquet")
    prediction_dfs = (
        queries.language_predictions(spark, f"{tmp_path}/{name}")
        for name in ("true", "altered")
    )
    assert_same_rows(*prediction_dfs)


def test_samples_are_bounded_and_ignore_row_order_and_duplicates(labelled):
    small_samples = sample_languages(labelled, total_bytes=3000)
    assert {lang: len(text) for lang, text in small_samples.items()} == dict.fromkeys(
        LANGUAGES, 1000
    )
    assert (
        sample_languages(labelled.union(labelled).repartition(5), total_bytes=3000)
        == small_samples
    )


def test_sample_is_filled_from_all_parts_of_one_long_text(spark):
    long_text = (
        generate_text("start", 4000, "north")
        + " "
        + generate_text("end", 4000, "south")
    )
    (sample,) = sample_languages(documents(spark, [long_text])).values()
    assert len(sample) == 64 * 1024
    assert b"ulf" in sample and b"mia" in sample


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, samples):
    mixed_language_text = (
        generate_text("a", 2000, "north") + " " + generate_text("b", 6000, "south")
    )
    texts = [
        mixed_language_text,
        generate_text("c", 4, "east").upper(),
        None,
        "",
        "12 + 3 = 15 😀",
    ]
    predictions = collect_sorted(
        identify_languages(documents(spark, texts), {**samples, "tiny": b" a "})
    )
    assert [row.lang_pred for row in predictions] == [
        "south",
        "east",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score) for row in predictions] == [1, 1, 0, 0, 0]


def test_ties_break_alphabetically_and_no_samples_gives_undetermined(spark):
    docs = documents(spark, ["abc"])
    tied_df = identify_languages(docs, {"z": b" abc ", "y": b" abc "}).select(
        "lang_pred", "score"
    )
    assert_same_rows(tied_df, [("y", 0.5)])
    assert_same_rows(identify_languages(docs, {}), [(0, "und", 0.0, 0.0)])


def test_filter_rejects_unknown_scripts_and_unselected_languages(spark):
    samples = {
        lang: generate_text(lang, 900, lang).encode()[:4000] for lang in set(LANGUAGES)
    }
    docs = documents(
        spark, [generate_text(1, 20), generate_text(2, 20, "south"), "漢字とかな", None]
    )
    assert_same_rows(filter_by_language(docs, samples), docs.filter("doc_id < 2"))
    assert_same_rows(
        filter_by_language(docs, samples, languages=["south"]),
        docs.filter("doc_id = 1"),
    )
