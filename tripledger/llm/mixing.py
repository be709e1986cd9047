"""Mix data sources using temperature sampling.

A source's weight is its fraction of all tokens raised to an exponent: 1 keeps the original
distribution and 0 weights all sources equally. A source's n documents are hash-partitioned into
about sqrt(n) blocks, and each epoch iterates over the blocks in a new order until the source's
token budget is exhausted. Cumulative sums therefore span only about sqrt(n) rows, however large
the source is, and the sampling plan is computed from token counts alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from tripledger.llm.columns import word_count
from tripledger.operators.lookup import broadcast_if_small
from tripledger.sources.scratch import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target constraints for a data mix.

    ``entropy`` is the minimum entropy of the weights, relative to uniform weights. No source is
    repeated more than ``max_epochs`` times, even if the entropy target is then missed; set
    ``entropy`` to 1 for the most uniform mix within that limit. ``size`` is the ratio of output
    tokens to corpus tokens.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    size: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.size <= self.max_epochs):
            raise ValueError("need an entropy from 0 to 1, and 0 < size <= max_epochs")

    def exponent(self, tokens: np.ndarray, source_counts: np.ndarray) -> float:
        """Return the exponent closest to 1 that meets the target.

        ``source_counts[i]`` is the number of sources that have ``tokens[i]`` tokens.
        """

        def get_weights(exponent: float) -> np.ndarray:
            return tokens**exponent / (source_counts @ tokens**exponent)

        def meets_min_entropy(exponent: float) -> bool:
            entropy = -source_counts @ (
                get_weights(exponent) * np.log(get_weights(exponent))
            )
            return entropy >= self.entropy * np.log(source_counts.sum())

        def within_max_epochs(exponent: float) -> bool:
            return (
                self.size * (get_weights(exponent) / get_weights(1)).max()
                <= self.max_epochs
            )

        return max(
            _bisect(meets_min_entropy, 0.0, 1.0), _bisect(within_max_epochs, 1.0, 0.0)
        )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each ``source``'s fraction of the tokens matches its weight.

    Returns one row per sample. ``document`` is a struct of the input row and ``epoch`` is
    zero-based. ``position``, from 0 to 1, is the fraction of the source's budget consumed before
    the sample's ``block``; sorting by it interleaves the sources according to their weights.
    ``weight`` and ``budget`` are per source, and ``exponent`` applies to the whole mix. The
    ``tokens`` argument gives each document's token count and defaults to its word count.

    Each source lands within half a document of its budget, and the sample counts of its documents
    differ by at most one. Null is treated as its own source. Documents with no tokens consume no
    budget, and sources with no tokens are dropped. Rows with the same id and text are sampled
    together.
    """
    tokens = word_count(col("text")) if tokens is None else greatest(tokens, lit(0))
    # The prefix distinguishes a null source from every named source while avoiding a null join key.
    source = concat_ws("=", lit(""), col("source").cast("string")).alias("source")
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("lot")
    doc_sizes = materialize(
        docs.select(source, doc_hash, tokens.cast("long").alias("tokens"))
    )
    budgets = broadcast_if_small(_compute_token_budgets(doc_sizes, target))

    def assign_blocks(df: DataFrame) -> DataFrame:
        return df.join(budgets, "source").withColumn("block", pmod("lot", "blocks"))

    schedule = broadcast_if_small(_build_epoch_schedule(assign_blocks(doc_sizes), seed))
    return (
        assign_blocks(docs.select(struct("*").alias("document"), source, doc_hash))
        .join(schedule, ["source", "block"])
        .filter("whole OR lot <= last_lot")
        .select(
            "document", "epoch", "block", "position", "weight", "budget", "exponent"
        )
    )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies ``predicate``, using bisection.

    Assumes that ``predicate(feasible)`` is true.
    """
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _compute_token_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's total tokens (``supply``), ``blocks``, ``weight`` and ``budget``."""
    sources = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum("tokens").alias("supply"), ceil(sqrt(count("*"))).alias("blocks"))
        .filter("supply > 0")
    )
    # Safe to collect: sources totaling n tokens have fewer than sqrt(2n) distinct sizes.
    histogram = sources.groupBy("supply").count().toArrow().sort_by("supply")
    source_sizes, counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = target.exponent(source_sizes, counts) if len(source_sizes) else 1.0
    weight = try_divide(
        F.pow("supply", exponent), lit(float(counts @ source_sizes**exponent))
    )
    budget = F.round(weight * target.size * float(counts @ source_sizes)).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def _build_epoch_schedule(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return each epoch's blocks, sampled either ``whole`` or up to hash cutoff ``last_lot``."""
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "source", "epoch", "block"), "block"
    )
    consumed = (
        col("epoch") * col("supply") + F.sum("size").over(epoch_window) - col("size")
    )
    schedule = materialize(
        doc_sizes.groupBy("source", "block", "supply", "budget")
        .agg(F.sum("tokens").alias("size"))
        .withColumn("epoch", expr("explode(sequence(0, int(budget div supply)))"))
        .withColumn("spent", consumed)
        .filter("spent < budget OR (epoch + 1) * supply <= budget")
        .selectExpr(
            "source",
            "block",
            "epoch",
            "spent / budget AS position",
            "budget - spent AS room",
            "size <= budget - spent AS whole",
        )
    )
    partial_blocks = broadcast_if_small(
        schedule.filter("NOT whole").select("source", "block", "room")
    )
    block_window = Window.partitionBy("source", "block").orderBy("lot")
    cutoffs = (
        doc_sizes.join(partial_blocks, ["source", "block"])
        .groupBy("source", "block", "room", "lot")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("reached", F.sum("tokens").over(block_window))
        .filter("reached - tokens / 2 <= room")
        .groupBy("source", "block")
        .agg(F.max("lot").alias("last_lot"))
    )
    return materialize(schedule.join(cutoffs, ["source", "block"], "left").drop("room"))
