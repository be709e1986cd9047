"""Build a deduplicated, balanced and tokenised training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and uses ``docs`` as its only input table. All stages
except the last return rows of ``docs`` unchanged, including any extra columns. Every stage accepts
an empty DataFrame.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripledger.llm.bpe import round_trip
from tripledger.llm.exact_dedup import drop_exact_duplicates
from tripledger.llm.language import filter_by_language, sample_languages
from tripledger.llm.mixing import mix_sources
from tripledger.llm.queries import WORD_TOKENIZER, is_held_out, tokenizer_path
from tripledger.llm.simhash import drop_near_duplicates
from tripledger.sources.readers import read_table
from tripledger.sources.scratch import get_checkpoint_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a labelled language.

    The filter ignores each row's own label, which may be null. If no rows are labelled, the result
    is empty.
    """
    return filter_by_language(docs, sample_languages(docs.filter(~is_held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (ties go to the smallest id)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting a document once per draw."""
    return mix_sources(docs).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row, with digests of the ids and of the decoded text."""
    return round_trip(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to a new directory under ``spark.checkpoint.dir`` and read back,
    so losing an executor only requires recomputing part of one stage.
    """
    run_dir = f"{get_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
