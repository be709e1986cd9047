"""Skew-tolerant selection of one survivor row per duplicate group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    length,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tripledger.llm.columns import null_to_empty
from tripledger.operators.lookup import broadcast_if_small, salted_left_join
from tripledger.sources.scratch import materialize


def row_identity_columns() -> list[Column]:
    """Return the columns that survivor selection uses in place of a document's full text.

    ``text_hash`` distinguishes rows that share an id, and ``row_id`` those that also share the
    text. ``row_id`` depends on the partitioning, so materialise these columns before using them.
    """
    text = null_to_empty("text")
    return [
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        length(text).alias("n_chars"),
        monotonically_increasing_id().alias("row_id"),
    ]


def select_survivors(df: DataFrame, group_col: str, *order_by: Column) -> DataFrame:
    """Add ``group_size``, the survivor's ``keep_id``, and ``kept``, true for one row per group.

    The survivor is the first row in ascending order of ``order_by``, then ``doc_id`` (nulls last).
    """
    sort_key = struct(
        *(column.alias(f"preference_{i}") for i, column in enumerate(order_by)),
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        "text_hash",
        "row_id",
    )
    survivors = df.groupBy(group_col).agg(
        count("*").alias("group_size"), F.min(sort_key).alias("winner")
    )
    result_cols = {
        "keep_id": col("winner.doc_id"),
        "kept": expr("row_id = winner.row_id"),
    }
    return (
        salted_left_join(df, survivors, [group_col], "row_id")
        .withColumns(result_cols)
        .drop("winner")
    )


def filter_survivors(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``dedup_results``, with all their columns.

    Only the keys of dropped rows are joined, which avoids shuffling text when they are few enough
    to broadcast. Survivors with the same id and text are deduplicated to one row, using the other
    columns as the tie-breaker.
    """
    key_status = dedup_results.groupBy(
        col("doc_id").alias("id"), col("text_hash").alias("hash")
    ).agg(bool_or("kept").alias("won"), bool_or(~col("kept")).alias("lost"))
    dropped_keys = materialize(key_status.filter("lost").drop("lost"))
    keyed_docs = docs.select(struct("*").alias("row"), *row_identity_columns()[:2])
    join_condition = expr("doc_id <=> id AND text_hash = hash")
    survivors = keyed_docs.join(
        broadcast_if_small(dropped_keys), join_condition, "left_anti"
    ).select("row")
    if not (tied_keys := dropped_keys.filter("won")).isEmpty():
        tied_docs = keyed_docs.join(
            broadcast_if_small(tied_keys), join_condition, "left_semi"
        )
        min_row = min_by("row", col("row").cast("string")).alias("row")
        survivors = survivors.union(
            tied_docs.groupBy("doc_id", "text_hash").agg(min_row).select("row")
        )
    return survivors.select("row.*")
