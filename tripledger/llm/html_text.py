"""Main text extraction from HTML pages by removing per-host boilerplate.

Pages are parsed into token streams, compressed, and shuffled once into single-host shards; a large
host has many shards. The shuffle output is read three times:

1. A suffix array over each shard finds candidate token runs shared by many of its pages. A run
   that is common across the host is common in at least one shard, so none is missed.
2. Each shard counts the host's candidates, giving exact counts over all the host's pages.
3. Each shard removes the runs confirmed as common and keeps the remaining text.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from tripledger.llm import batches
from tripledger.llm.columns import null_to_empty, url_host
from tripledger.llm.markup import page_stream
from tripledger.llm.page_shard import PageShard
from tripledger.operators.lookup import broadcast_if_small
from tripledger.sources.scratch import materialize

SHARD_BYTES = 8 * 1024**2
SHARD_PAGES = 512
# In smaller shards, nearly every run would become a candidate.
MIN_SHARD_PAGES = 16
# Number of shards per range when replicating a run across its host's shards.
FAN_OUT = 1024

# A page that would retain a smaller fraction of its words is treated as a duplicate of other pages.
MIN_RETAINED_RATIO = 0.1


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a run of ``run_tokens`` words and tags as boilerplate.

    A run must occur on at least ``min_pages`` pages and ``common_share`` of its host's pages.
    Articles quote each other, so runs inside a marked-up article must reach ``sitewide_share``.
    """

    run_tokens: int = 6
    min_pages: int = 3
    common_share: float = 0.3
    sitewide_share: float = 0.9


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text``, with blocks joined by single spaces.

    Removes elements marked up as non-content (see ``markup``), then the host's boilerplate. Null,
    empty or boilerplate-only HTML yields empty text. Pages without a host are not compared with
    others, and duplicates of an article don't cause it to be removed as boilerplate. Rows with the
    same id, URL and content are deduplicated before counting and returned once.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        url_host(col("url")).alias("host"),
        null_to_empty("html"),
    )
    shards = _shuffle_streams(_with_shards(pages, shard_pages)).groupBy("host", "shard")
    run_schema = "host string, shards int, run string"

    candidates = shards.applyInArrow(
        lambda shard: _find_candidate_runs(shard, rule), run_schema
    ).distinct()
    run_counts = shards.cogroup(_replicate_and_group_by_shard(candidates)).applyInArrow(
        lambda shard, runs: _count_candidate_runs(shard, runs, rule),
        f"{run_schema}, pages long, out_of long",
    )
    common_runs = (
        run_counts.groupBy("host", "shards", "run")
        .agg(
            F.sum("pages").alias("pages"),
            (F.sum("pages") / F.sum("out_of")).alias("share"),
        )
        .filter((col("pages") >= rule.min_pages) & (col("share") >= rule.common_share))
    )
    return shards.cogroup(_replicate_and_group_by_shard(common_runs)).applyInArrow(
        lambda shard, runs: _strip_boilerplate(shard, runs, rule),
        "page_id long, url string, text string",
    )


def replicate_to_shards(runs: DataFrame) -> DataFrame:
    """Replicate each ``run`` of a ``host`` to every ``shard`` from 0 to ``shards`` - 1.

    A very large host's runs would fit in one task, but the replicated rows grow with its page
    count. To avoid skew, shard ranges are spread over all partitions before being exploded.
    """
    num_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    explode_range_expr = (
        f"explode(sequence(shard, least(shard + {FAN_OUT}, shards) - 1))"
    )
    return (
        runs.withColumn("shard", expr(f"explode(sequence(0, shards - 1, {FAN_OUT}))"))
        .repartition(num_partitions, "host", "run", "shard")
        .withColumn("shard", expr(explode_range_expr))
    )


def _with_shards(pages: DataFrame, shard_pages: int) -> DataFrame:
    """Add the host's shard count (``shards``) and the page's shard index (``shard``)."""
    shards_by_size = least(
        F.sum(octet_length("html")) / SHARD_BYTES, count("*") / MIN_SHARD_PAGES
    )
    num_shards = ceil(greatest(shards_by_size, count("*") / shard_pages)).cast("int")
    large_hosts = materialize(
        pages.groupBy("host").agg(num_shards.alias("shards")).filter("shards > 1")
    )
    return (
        pages.join(broadcast_if_small(large_hosts), "host", "left")
        .fillna({"shards": 1})
        .withColumn(
            "shard", pmod(xxhash64("page_id", "url", "html"), "shards").cast("int")
        )
    )


def _shuffle_streams(pages: DataFrame) -> DataFrame:
    """Parse ``html`` to ``is_article`` and a compressed ``stream``; repartition and deduplicate."""

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_article, streams = zip(
            *map(page_stream, batches.sanitize_utf8(batch["html"]).to_pylist())
        )
        compressed = [zlib.compress(stream.encode(), 1) for stream in streams]
        batch = batch.drop_columns("html").append_column(
            "is_article", pa.array(is_article)
        )
        return batch.append_column("stream", pa.array(compressed))

    schema = (
        pages.drop("html").schema.add("is_article", "boolean").add("stream", "binary")
    )
    streams = batches.map_slices(pages, "html", lambda: parse_batch, schema)
    return streams.repartition("host", "shard").distinct()


def _replicate_and_group_by_shard(runs: DataFrame) -> GroupedData:
    return replicate_to_shards(runs).groupBy("host", "shard")


def _decompress_streams(shard: pa.Table) -> list[bytes]:
    return [zlib.decompress(stream) for stream in shard["stream"].to_pylist()]


def _build_host_runs_table(shard: pa.Table, runs: pa.Array) -> pa.Table:
    first_row_indices = pa.repeat(0, len(runs))
    return (
        shard.select(["host", "shards"])
        .take(first_row_indices)
        .append_column("run", runs)
    )


def _find_candidate_runs(shard: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """Find the shard's common runs. Skip shards of identical pages, which reveal no template."""
    runs = pa.array([], pa.string())
    if shard["host"][0].as_py() and len(shard["stream"].unique()) > 1:
        min_pages = rule.common_share * len(shard) - 1e-9
        if shard["shards"][0].as_py() == 1:
            min_pages = max(min_pages, rule.min_pages)
        runs = PageShard(_decompress_streams(shard), rule.run_tokens).repeated_runs(
            min_pages
        )
    return _build_host_runs_table(shard, runs)


def _count_candidate_runs(
    shard: pa.Table, candidates: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    runs, page_counts = pa.array([], pa.string()), []
    if len(shard) and len(candidates):
        runs = candidates["run"].combine_chunks()
        page_counts = PageShard(
            _decompress_streams(shard), rule.run_tokens
        ).count_pages(runs)
    run_counts = _build_host_runs_table(shard, runs).append_column(
        "pages", pa.array(page_counts, pa.int64())
    )
    return run_counts.append_column("out_of", pa.repeat(len(shard), len(runs)))


def _strip_boilerplate(
    shard: pa.Table, common_runs: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    page_keys = shard.select(["page_id", "url"])
    if not len(shard):
        return page_keys.append_column("text", pa.array([], pa.string()))
    pages = PageShard(_decompress_streams(shard), rule.run_tokens)
    word_mask = pages.is_word
    if len(common_runs):
        starts, run_ids = pages.locate(common_runs["run"].combine_chunks())
        strict_mask = pages.words_outside(starts)
        lenient_mask = pages.words_outside(
            starts[common_runs["share"].to_numpy()[run_ids] >= rule.sitewide_share]
        )
        page_mask = pages.choose(
            pages.share_of_page(strict_mask) >= MIN_RETAINED_RATIO,
            strict_mask,
            lenient_mask,
        )
        article_mask = pages.choose(
            pages.share_of_page(lenient_mask) >= MIN_RETAINED_RATIO,
            lenient_mask,
            word_mask,
        )
        word_mask = pages.choose(
            shard["is_article"].to_numpy(), article_mask, page_mask
        )
    return page_keys.append_column("text", pages.texts(word_mask))
