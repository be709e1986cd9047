"""Test license span detection against a sliding-window reference implementation."""

import re
from random import Random

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    lower_ascii,
    generate_text,
    table,
)
from tripledger.llm import queries
from tripledger.llm.license_templates import (
    FAMILY_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from tripledger.llm.licenses import scan_licenses

NOTICE = [f"w{n}" for n in range(30)]


def family_places(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
    matches = [
        (pos, label)
        for label, phrase in FAMILY_PHRASES
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_matches_sliding_window(results, texts):
    assert [row[1:6] for row in results] == list(map(family_places, texts))
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in results
    )
    assert all(
        (row.score >= 0.8) == bool(row.labels) and row.score <= 1 for row in results
    )


def test_sample_documents_match_sliding_window(spark, sample_dir, sample_docs):
    results = collect_sorted(queries.license_labels(spark, sample_dir))
    assert_matches_sliding_window(results, [doc["text"] for doc in sample_docs])
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row.labels for row in results}


def test_edge_cases_and_dense_phrases_match_sliding_window(spark, tmp_path):
    rng = Random(0)
    fragments = "CC|by|cc-by|All rights|reserved.|RESERVEDé|general_public|License|public|\n".split(
        "|"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "by cc",
        "cc\u00a0by",
        "cc by " * 3000,
        "all rights",
    ]
    texts += [" ".join(rng.choices(fragments, k=n)) for n in range(80)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sliding_window(
        collect_sorted(queries.license_labels(spark, str(tmp_path))), texts
    )


def test_merges_nearby_diagonals_but_not_scattered_fragments(spark):
    cases = [
        (NOTICE, [(2, 31, 1.0)]),
        (NOTICE * 2, [(2, 31, 1.0), (32, 61, 1.0)]),
        ([*NOTICE[:10], "two", "more", *NOTICE[10:]], [(2, 33, 30 / 32)]),
        ([*NOTICE[:10], *NOTICE[13:20], "other", *NOTICE[21:]], [(2, 28, 26 / 30)]),
        (NOTICE[:23], []),
        ([*NOTICE[:15], *generate_text(1, 20).split(), *NOTICE[15:]], []),
        ([*NOTICE[15:], *NOTICE[:15]], []),
    ]
    docs = documents(spark, [" ".join(["some", "text", *words]) for words, _ in cases])
    results = collect_sorted(
        scan_licenses(docs, [LicenseTemplate("made-up", " ".join(NOTICE))])
    )
    spans = [
        [(span.first_word, span.last_word, span.score) for span in row.spans]
        for row in results
    ]
    assert spans == [expected for _, expected in cases]


def test_detects_every_notice_with_one_word_missing(spark):
    altered_notices = [
        re.sub(r"^((?:\S+ ){5})\S+", r"\1", text).upper() for _, text in LICENSE_NOTICES
    ]
    results = collect_sorted(
        scan_licenses(documents(spark, altered_notices), LICENSE_NOTICES)
    )
    assert [[span.label for span in row.spans] for row in results] == [
        [label] for label, _ in LICENSE_NOTICES
    ]


def test_matches_are_not_combined_across_rows_with_same_id(spark):
    texts = [
        "cc by",
        "cc by",
        " ".join(NOTICE[:16]),
        " ".join(["x"] * 14 + NOTICE[14:]),
    ]
    docs = table(spark, [(None, text, None, None) for text in texts])
    actual_df = scan_licenses(
        docs, [FAMILY_PHRASES[0], LicenseTemplate("made-up", " ".join(NOTICE))]
    )
    assert_same_rows(
        actual_df.selectExpr("n_words", "size(spans)"), [(2, 1), (16, 0), (30, 0)]
    )
