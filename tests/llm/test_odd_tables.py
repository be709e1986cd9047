"""Edge-case input and query plan scalability tests shared by all operators and stages."""

import re
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unhex

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text, table
from tripledger.llm import __main__ as command_line
from tripledger.llm import queries

# Expected row count of each query on ROWS: either all rows or the deduplicated rows.
QUERIES = {
    queries.url_verdicts: 17,
    queries.exact_duplicates: 20,
    queries.repetition_quality: 20,
    queries.language_predictions: 20,
    queries.near_duplicates: 20,
    queries.bpe_round_trip: 20,
    queries.license_labels: 17,
    queries.stored_tokens: 20,
    queries.source_mix: None,
    queries.main_texts: 17,
}
LONG_TEXT = " ".join([generate_text("long", 4000)] * 80) + " " + "w" * 50_000
ROWS = [
    *((n, text, "north", "web") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(21, generate_text(21, 30), "north", "web")] * 3,
    (21, generate_text(22, 30, "south"), "south", "forum"),
    *[(None, None, None, None)] * 2,
    (-(2**63), generate_text(23, 30), None, None),
    (2**63 - 1, LONG_TEXT, "north", "web"),
]
CONFLICTING_COLUMNS = """row id hash text_hash row_id n_chars kept keep_id group_size fingerprint score words
    lang_pred document lot block epoch position tokens token_ids host path shard _salt
    a.b""".split()


def write(output_dir, docs):
    for name in CONFLICTING_COLUMNS:
        docs = docs.withColumn(name, lit("clash"))
    url = expr("'https://www.example.net/' || md5(text)").alias("url")
    output_dir = f"{output_dir}/{uuid4().hex}"
    docs.write.parquet(f"{output_dir}/documents.parquet")
    pages = docs.select("*", expr("doc_id AS page_id"), expr("text AS html"), url)
    pages.write.parquet(f"{output_dir}/pages.parquet")
    return output_dir


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write(tmp_path_factory.mktemp("odd"), table(spark, ROWS))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write(tmp_path_factory.mktemp("empty"), table(spark, [], DOCUMENTS_SCHEMA))


@pytest.fixture(scope="module")
def malformed_dir(spark, tmp_path_factory):
    # Synthetic malformed UTF-8: an invalid byte, a truncated sequence, a surrogate and a lone lead byte.
    invalid_sequences = (b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xc3")
    rows = [
        (
            n,
            (generate_text(n, 20).encode() + sequence + b" tor" + sequence).hex(),
            "north",
            "web",
        )
        for n, sequence in enumerate(invalid_sequences)
    ]
    docs = table(spark, rows).withColumn("text", unhex("text").cast("string"))
    return write(tmp_path_factory.mktemp("malformed"), docs)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_malformed_utf8_does_not_drop_rows(spark, malformed_dir, query):
    assert sorted(row[0] for row in query(spark, malformed_dir).collect()) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_edge_case_and_empty_tables(spark, odd_dir, empty_dir, query):
    edge_case_df = query(spark, odd_dir)
    empty_df = query(spark, empty_dir)
    rows = edge_case_df.collect()
    assert rows and len(rows) == (QUERIES[query] or len(rows))
    assert not any("clash" in row.asDict().values() for row in rows)
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_returns_subset_of_input_rows(spark, odd_dir, name):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_dir)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert LONG_TEXT in {row.text for row in rows}
    assert "dedup" not in name or len(set(rows)) == len(rows)


def test_cli_exposes_all_queries_and_writes_output(spark, odd_dir, tmp_path):
    with mock.patch.object(command_line, "build_session", return_value=spark):
        command_line.main(
            ["url_verdicts", "--data", odd_dir, "--output", f"{tmp_path}/saved"]
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved"), queries.url_verdicts(spark, odd_dir)
    )
    assert list(queries.ALL) == list(QUERIES)


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_dir, empty_dir):
    edge_case_df = corpus_pipeline.run(spark, odd_dir)
    assert edge_case_df.agg(F.max("n_tokens")).first()[0] > 320_000
    assert_same_rows(corpus_pipeline.run(spark, empty_dir), edge_case_df.limit(0))


@pytest.mark.parametrize(
    "query, python_steps",
    [
        (queries.url_verdicts, 0),
        (queries.exact_duplicates, 0),
        (queries.license_labels, 0),
        (queries.source_mix, 0),
        (queries.repetition_quality, 1),
        (queries.main_texts, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_limits_python_steps_and_avoids_cross_joins_and_single_partitions(
    spark, sample_dir, capsys, query, python_steps
):
    result = query(spark, sample_dir)
    result.collect()
    result.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall("MapInArrow|EvalPython", plan)) == python_steps
    assert not re.search("NestedLoop|Cartesian|SinglePartition", plan)
