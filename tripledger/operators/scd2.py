"""Type-2 slowly changing dimensions: a change closes one version and opens the next."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    md5,
    when,
)

from tripledger.functions.hashing import content_hash
from tripledger.functions.values import Expr
from tripledger.operators.dimensions import UNKNOWN_NAME, add_unknown_member
from tripledger.operators.lookup import UNKNOWN_KEY, valid_at
from tripledger.operators.numbering import number_rows
from tripledger.operators.reshape import union_by_name, update_where
from tripledger.sources.scratch import materialize

BACKDATED = "BACKDATED"
CONFLICTING = "CONFLICTING"


@dataclass(frozen=True)
class Scd2Spec:
    """A dimension's surrogate key, natural key and the string attributes tracked for changes."""

    surrogate_key: str
    natural_key: str
    tracked: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The dimension's columns, in order."""
        metadata_cols = ["row_hash", "valid_from", "valid_to", "is_current"]
        return [self.surrogate_key, self.natural_key, *self.tracked, *metadata_cols]


class Scd2MergeResult(NamedTuple):
    """The full dimension after a merge, and the rejected source rows."""

    dimension: DataFrame
    rejected: DataFrame


def scd2_initial_load(
    members_df: DataFrame, spec: Scd2Spec, valid_from: date
) -> DataFrame:
    """Build the initial dimension with one current version per member, plus the unknown member.

    Surrogate keys are assigned in order of the natural key, which must be unique.
    """
    keyed_df = number_rows(members_df, [spec.natural_key], spec.surrogate_key)
    dim_df = add_unknown_member(
        keyed_df.withColumn("row_hash", content_hash(*spec.tracked)),
        spec.surrogate_key,
        **{spec.natural_key: UNKNOWN_KEY},
        **dict.fromkeys(spec.tracked, UNKNOWN_NAME),
        row_hash=md5(lit("unknown")),
    )
    return dim_df.selectExpr(
        "*",
        f"DATE '{valid_from}' AS valid_from",
        "date(NULL) AS valid_to",
        "true AS is_current",
    ).select(*spec.columns)


def scd2_stage(
    dim_df: DataFrame,
    spec: Scd2Spec,
    condition: Expr,
    values: Mapping[str, object],
    effective_date: date,
) -> DataFrame:
    """Stage all current members except the unknown member, applying ``values`` to matching rows."""
    untracked = sorted(set(values) - set(spec.tracked))
    if untracked:
        raise ValueError(f"not tracked attributes: {', '.join(untracked)}")
    current_df = dim_df.filter(f"is_current AND {spec.surrogate_key} <> {UNKNOWN_KEY}")
    return update_where(current_df, condition, values).select(
        spec.natural_key, *spec.tracked, lit(effective_date).alias("effective_date")
    )


def scd2_merge(
    dim_df: DataFrame, updates_df: DataFrame, spec: Scd2Spec, insert_new: bool = True
) -> Scd2MergeResult:
    """Merge batches of updates into the dimension, each as of its ``effective_date``.

    All batches are merged in one pass, with the same result as merging them one at a time in date
    order. Absent or unchanged members are left as they are, so the merge is idempotent. New
    versions get the next surrogate keys, ordered by date and then natural key. New members are
    inserted unless ``insert_new`` is false.
    """
    natural_key = spec.natural_key
    surrogate_key = spec.surrogate_key
    if not insert_new:
        updates_df = updates_df.join(dim_df, natural_key, "left_semi")
    dim_stats = dim_df.selectExpr(
        "min(valid_from) AS first_load",
        "max(valid_from) AS last_change",
        f"greatest(max({surrogate_key}), 0) AS last_key",
    ).collect()[0]
    validated_df = _validate_deliveries(dim_df, updates_df, spec, dim_stats)
    accepted_df = validated_df.filter("reject_reason IS NULL").selectExpr(
        natural_key, *spec.tracked, "row_hash", "effective_date AS valid_from"
    )

    window = Window.partitionBy(natural_key).orderBy(
        "valid_from", asc_nulls_last(surrogate_key)
    )
    versions_df = materialize(
        union_by_name([dim_df, accepted_df])
        .withColumn("hash_before", lag("row_hash").over(window))
        .filter(f"{surrogate_key} IS NOT NULL OR row_hash IS DISTINCT FROM hash_before")
        .withColumn("valid_to", lead("valid_from").over(window))
        .withColumn("is_current", isnull("valid_to"))
        .select(*spec.columns)
    )
    inserts_df = versions_df.filter(isnull(surrogate_key))
    keyed_df = number_rows(
        inserts_df, ["valid_from", natural_key], surrogate_key, after=dim_stats.last_key
    )
    return Scd2MergeResult(
        dimension=versions_df.filter(isnotnull(surrogate_key)).unionByName(keyed_df),
        rejected=validated_df.filter("reject_reason IS NOT NULL").drop("row_hash"),
    )


def _validate_deliveries(
    dim_df: DataFrame, updates_df: DataFrame, spec: Scd2Spec, dim_stats: Row
) -> DataFrame:
    """Deduplicate the updates and set ``reject_reason`` on those that can't be applied.

    Rows conflict if they share a natural key and effective date but have different attributes. A
    row is backdated if it would rewrite history; one that matches the existing history is allowed.
    """
    natural_key = spec.natural_key
    deduped_df = updates_df.select(
        "effective_date", natural_key, *spec.tracked
    ).distinct()
    existing_df = dim_df.selectExpr(
        f"{natural_key} AS _member", "row_hash AS _hash", "valid_from", "valid_to"
    )
    effective_date = col("effective_date")
    is_historical = (
        (effective_date <= dim_stats.first_load)
        | (effective_date < dim_stats.last_change)
        | (effective_date == col("valid_from"))
    )
    is_conflict = count("*").over(Window.partitionBy(natural_key, "effective_date")) > 1
    is_backdated = is_historical & expr("row_hash IS DISTINCT FROM _hash")
    reason = when(is_conflict, CONFLICTING).when(is_backdated, BACKDATED)
    return (
        deduped_df.withColumn("row_hash", content_hash(*spec.tracked))
        .join(
            existing_df,
            expr(f"{natural_key} = _member") & valid_at(effective_date),
            "left",
        )
        .select(*deduped_df.columns, "row_hash", reason.alias("reject_reason"))
    )
