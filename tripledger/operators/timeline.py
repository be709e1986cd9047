"""Time-ordered operations on each entity's events, partitioned by time slot to limit data skew.

A window partitioned by entity alone would send a device that reports a third of all rows to one
task. Every window over raw rows in this module is partitioned by entity and time slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    max_by,
    sequence,
    struct,
    when,
)

from tripledger.functions.clock import (
    MINUTES_PER_HOUR,
    minutes_interval,
    seconds_between,
    time_bucket_start,
)
from tripledger.operators.lookup import salted_left_join
from tripledger.operators.reshape import union_by_name


def collapse_runs(
    reports_df: DataFrame,
    entity_col: str,
    ts_col: str,
    state_cols: Sequence[str],
    max_gap_minutes: int,
    latest: Sequence[str] = (),
    slot_minutes: int = MINUTES_PER_HOUR,
) -> DataFrame:
    """Collapse each run of an entity's consecutive reports with equal ``state_cols`` into one row.

    A gap longer than ``max_gap_minutes`` also ends a run. Reports must be unique by entity and
    timestamp. Each run has ``first_ts``, ``last_ts``, a ``reports`` count, the ``latest`` columns
    from its last report, and ``next_ts``, the timestamp of the entity's next report, if any.

    This is a two-pass gaps-and-islands aggregation. Runs are first found within each slot. Only a
    slot's first and last runs can cross its boundaries, so only those two are shuffled to the
    entity-level partition to be merged.
    """

    def merge_adjacent_runs(runs_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(entity_col, "_slot").orderBy("first_ts")
        state = struct(*state_cols)
        is_continuation = (
            isnull(lag("next_ts").over(window))
            & (lag(state).over(window) == state)
            & (
                lag("last_ts").over(window) + minutes_interval(max_gap_minutes)
                >= col("first_ts")
            )
        )
        flagged_df = runs_df.withColumns(
            {
                "_opens": when(is_continuation, 0).otherwise(1),
                "next_ts": coalesce("next_ts", lead("first_ts").over(window)),
            }
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            flagged_df.withColumn("_run", F.sum("_opens").over(running_window))
            .groupBy(entity_col, "_slot", "_run", *state_cols)
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("reports").alias("reports"),
                *(max_by(name, "last_ts").alias(name) for name in (*latest, "next_ts")),
            )
        )

    initial_runs_df = reports_df.withColumn(
        "_slot", time_bucket_start(ts_col, slot_minutes)
    ).selectExpr(
        entity_col,
        "_slot",
        *state_cols,
        *latest,
        f"{ts_col} AS first_ts",
        f"{ts_col} AS last_ts",
        "1 AS reports",
        "CAST(NULL AS timestamp_ntz) AS next_ts",
    )
    interior_run_slot = expr(
        "CASE WHEN _run > 1 AND next_ts IS NOT NULL THEN _slot END"
    )
    return merge_adjacent_runs(
        merge_adjacent_runs(initial_runs_df).withColumn("_slot", interior_run_slot)
    ).drop("_slot", "_run")


def split_spans(spans_df: DataFrame, slot_minutes: int) -> DataFrame:
    """Split each validity range into one row per ``slot``, with the overlap in ``seconds``."""
    interval = minutes_interval(slot_minutes)
    inclusive_end = expr("valid_to - INTERVAL 1 MICROSECOND")
    slots = sequence(
        time_bucket_start("valid_from", slot_minutes), inclusive_end, interval
    )
    start = greatest("valid_from", "slot")
    end = least("valid_to", col("slot") + interval)
    exploded_df = spans_df.withColumn("slot", explode(slots))
    return exploded_df.withColumn("seconds", seconds_between(start, end))


def attach_version(
    events_df: DataFrame,
    history_df: DataFrame,
    entity_col: str,
    ts_col: str,
    slot_minutes: int = 30,
) -> DataFrame:
    """Add a ``version`` struct with the entity's history row as of ``ts_col``, or null if none.

    This as-of join is for histories as large as the events, with bounded, non-overlapping validity
    ranges. A range join would pair every event of a hot key with every one of its versions.
    Instead, both are unioned and sorted within each slot, and the latest version is forward-filled.
    Lookups are deduplicated by entity and timestamp, so even a stuck device clock adds only one
    row to its slot.
    """
    version = struct(*(name for name in history_df.columns if name != entity_col))
    versions_df = split_spans(history_df, slot_minutes).select(
        entity_col, "slot", col("valid_from").alias(ts_col), version.alias("_begins")
    )
    lookup_keys_df = (
        events_df.select(entity_col, ts_col)
        .distinct()
        .withColumn("slot", time_bucket_start(ts_col, slot_minutes))
    )
    running_window = (
        Window.partitionBy(entity_col, "slot")
        .orderBy(ts_col, isnull("_begins"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_df = (
        union_by_name([lookup_keys_df, versions_df])
        .withColumn("_latest", last("_begins", ignorenulls=True).over(running_window))
        .filter(f"_begins IS NULL AND _latest.valid_to > {ts_col}")
        .selectExpr(entity_col, ts_col, "_latest AS version")
    )
    joined_df = salted_left_join(
        events_df, matched_df, [entity_col, ts_col], *events_df.columns
    )
    return joined_df.select(*events_df.columns, "version")
