"""Tests for the source mixing exponent and per-source token budgets."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, split

from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, table
from tripledger.llm import queries
from tripledger.llm.mixing import MixTarget, mix_sources

SOURCES = ["crawl"] * 900 + ["books"] * 80 + [None] * 15 + [""] * 5
ROWS = [
    (n, generate_text(n, 1 + n % 20), None, source) for n, source in enumerate(SOURCES)
]
SIZES = np.array([1e9, 1e7, 1e7, 1e5])


def expected_weights(sizes, exponent):
    return sizes**exponent / (sizes**exponent).sum()


def entropy(weights):
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def solve_exponent(**target_options):
    return MixTarget(**target_options).exponent(*np.unique(SIZES, return_counts=True))


def mix_with_word_counts(docs, **options):
    mixed = mix_sources(docs, **options).select("document.*", "*").drop("document")
    return mixed.withColumn("n", size(split("text", " ")))


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    assert entropy(
        expected_weights(SIZES, solve_exponent(entropy=0.7, max_epochs=1e9))
    ) == pytest.approx(0.7)
    capped_weights = expected_weights(
        SIZES, solve_exponent(entropy=1, max_epochs=5, size=2)
    )
    assert (2 * capped_weights / expected_weights(SIZES, 1)).max() == pytest.approx(5)
    assert solve_exponent(entropy=0.01) == 1
    assert solve_exponent(entropy=1, max_epochs=1e9) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(size=5, max_epochs=4)


@pytest.mark.parametrize("target", [MixTarget(), MixTarget(0.8, 50, 0.5)], ids=str)
def test_each_source_is_sampled_evenly_to_its_token_budget(spark, target):
    tokens_by_source = Counter()
    samples_by_source = defaultdict(list)
    for _, text, _, source in ROWS:
        tokens_by_source[source] += len(text.split())
    for row in mix_with_word_counts(table(spark, ROWS), target=target).collect():
        samples_by_source[row.source].append(row)
    sizes = np.array(list(tokens_by_source.values()), float)
    expected = expected_weights(sizes, target.exponent(sizes, np.ones(len(sizes))))

    for source, weight in zip(tokens_by_source, expected):
        rows, budget = samples_by_source[source], weight * target.size * sizes.sum()
        counts_by_doc = Counter(row.doc_id for row in rows)
        counts = [
            counts_by_doc[doc_id]
            for doc_id, doc_source in enumerate(SOURCES)
            if doc_source == source
        ]
        assert rows[0].weight == pytest.approx(weight)
        assert abs(sum(row.n for row in rows) - budget) <= 10.5
        assert max(counts) - min(counts) <= 1 and max(counts) <= target.max_epochs
        assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
        first_half_tokens = sum(row.n for row in rows if row.position < 0.5)
        assert first_half_tokens / budget == pytest.approx(0.5, abs=0.15)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = table(spark, ROWS)
    baseline = mix_with_word_counts(docs)
    assert_same_rows(mix_with_word_counts(docs.repartition(7)), baseline)
    assert (
        mix_with_word_counts(docs, seed=1)
        .select("doc_id")
        .subtract(baseline.select("doc_id"))
        .count()
        > 10
    )


def test_balanced_corpus_is_sampled_once_excluding_zero_token_sources(spark):
    rows = [
        *[(1, "x", "a", 5)] * 2,
        (None, "y", "b", 10),
        (3, None, "b", None),
        (4, "z", "c", 0),
    ]
    docs = table(spark, rows, "doc_id long, text string, source string, counted int")
    assert_same_rows(
        mix_sources(docs, tokens=col("counted")).select("document.*"), rows[:-1]
    )


def test_source_mix_matches_corpus_token_count(spark, sample_dir, sample_docs):
    total_tokens = (
        queries.source_mix(spark, sample_dir).agg(F.sum("n_tokens")).first()[0]
    )
    assert total_tokens == pytest.approx(
        sum(len(doc["text"].split()) for doc in sample_docs), rel=0.02
    )
