"""Tests for repetition metrics against a pure-Python reference implementation."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    split_words,
)
from tripledger.llm import queries, repetition
from tripledger.llm.repetition import evaluate_quality, measure_repetition


def expected_metrics(text, ngram_sizes):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for n, line in enumerate(lines) if line in lines[:n]]
    word_chars = sum(map(len, words))

    def get_ngrams(n):
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    def compute_coverage(n):
        seen, covered = set(), set()
        for i, ngram in enumerate(get_ngrams(n)):
            covered.update(range(i, i + n) if ngram in seen else ())
            seen.add(ngram)
        return sum(len(words[i]) for i in covered) / max(word_chars, 1)

    ngram_counts = Counter(get_ngrams(5))
    repeated_positions = {
        i + n
        for i, ngram in enumerate(get_ngrams(5))
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_positions),
        "dup_line_coverage": sum(map(len, duplicate_lines))
        / max(sum(map(len, lines)), 1),
        **{f"dup_{n}gram_coverage": compute_coverage(n) for n in ngram_sizes},
    }


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, ngram_sizes = Random(0), (1, 2, 5, 7, 10)
    parts = ["a ", "a ", "bé ", "😀 ", "#\t", "\n", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=n)) for n in range(0, 600, 3)),
    ]
    texts += ["one two three", "four five one two three", "four five", "ha " * 2000]
    metrics = collect_sorted(measure_repetition(documents(spark, texts), ngram_sizes))
    for row, text in zip(metrics, texts, strict=True):
        assert row.asDict() == pytest.approx(
            {"doc_id": row.doc_id} | expected_metrics(text, ngram_sizes)
        )


def test_generated_documents_match_reference_and_most_pass_filter(
    spark, sample_dir, sample_docs
):
    results = collect_sorted(queries.repetition_quality(spark, sample_dir))
    for row, doc in zip(results, sample_docs, strict=True):
        expected = expected_metrics(doc["text"], [10])
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert sum(row.kept for row in results) > 0.75 * len(results)


def test_failed_rules_are_reported_and_values_at_threshold_pass(spark):
    phrase = generate_text("phrase", 5)
    line = "x" * 80
    long_words = " ".join(c * 40 for c in "abcde")
    cases = {
        generate_text(1, 10): [],
        generate_text(1, 9): ["too_short"],
        f"{phrase} {generate_text(2, 40)} {phrase}": [],
        f"{phrase} {generate_text(2, 39)} {phrase}": ["repeat_words"],
        generate_text(3, 20) + "##": [],
        generate_text(3, 20) + "###": ["symbols"],
        generate_text(4, 30) + "\nok\nok": [],
        "\n".join([line, *generate_text(5, 12).split(), line]): ["dup_lines"],
        f"{long_words} {generate_text(6, 40)} {long_words}": ["dup_5grams"],
    }
    results = collect_sorted(evaluate_quality(documents(spark, cases)))
    assert [(row.failed_rules, row.kept) for row in results] == [
        (failed, not failed) for failed in cases.values()
    ]


def test_hash_collisions_do_not_merge_distinct_ngrams():
    colliding_hashes = np.zeros(3, np.uint64)
    groups = np.array([0, 1, 0])
    words = np.array([7, 7, 7])
    assert repetition._extend_rolling_hashes(colliding_hashes, groups, words)[
        1
    ].tolist() == [0, 1, 0]
