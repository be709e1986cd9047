"""Cancellation rates over a one-hour sliding window, with one alert per spike."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from tripledger.fleet.events import (
    OUTCOME_TYPES,
    filter_events_by_type,
    classify_timing_error,
)
from tripledger.functions.clock import event_date, minutes_interval, time_bucket_start
from tripledger.functions.values import safe_divide
from tripledger.session import run_concurrently
from tripledger.sources.warehouse import Release, Warehouse
from tripledger.streaming.merges import (
    EVENT_DATE_PARTITION,
    RunsTable,
    add_to_totals,
    append_new_events,
)
from tripledger.streaming.runner import start_stream

RATES_TABLE = "cancellation_rates"
ALERTS_TABLE = "cancellation_alerts"
COUNTED_OUTCOMES_TABLE = "counted_outcomes"
UNTIMELY_OUTCOMES_TABLE = "untimely_outcomes"

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
IS_SPIKE = "cancellations >= 5 AND cancellation_rate >= 0.5"


def start_cancellation_monitor(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates rates and alerts and quarantines late or future-dated outcomes.

    Each on-time event is counted exactly once, regardless of processing order: counted event IDs
    are persisted, and each batch adds only new events to the window aggregates.
    """
    alerts = RunsTable(
        ALERTS_TABLE,
        entity="zone_id",
        start="alert_start",
        end="alert_end",
        source=RATES_TABLE,
        at="window_start",
        reach_minutes=SLIDE_MINUTES,
        find=spikes,
    )

    def update_rates_and_alerts(release: Release, on_time_outcomes: DataFrame) -> None:
        deltas = _expand_to_sliding_windows(
            append_new_events(release, COUNTED_OUTCOMES_TABLE, on_time_outcomes)
        )
        group_columns = ["zone_id", "window_start", EVENT_DATE_PARTITION]
        alerts.refresh(
            release,
            add_to_totals(
                release, RATES_TABLE, deltas, group_columns, _compute_cancellation_rates
            ),
        )

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        outcomes = filter_events_by_type(batch_df, OUTCOME_TYPES).withColumn(
            "reason", classify_timing_error()
        )
        outcomes = release.stage(outcomes.distinct())
        on_time_outcomes = outcomes.filter(
            "reason IS NULL AND zone_id IS NOT NULL"
        ).select("event_id", "event_ts", "received_at", "zone_id", "event_type")
        run_concurrently(
            release.spark,
            lambda: update_rates_and_alerts(release, on_time_outcomes),
            lambda: append_new_events(
                release, UNTIMELY_OUTCOMES_TABLE, outcomes.filter("reason IS NOT NULL")
            ),
        )

    return start_stream(events, warehouse, RATES_TABLE, process_batch, every)


def spikes(rates: DataFrame) -> DataFrame:
    """Merge each run of consecutive spike windows in a zone into a single alert."""
    row_number = F.row_number().over(
        Window.partitionBy("zone_id").orderBy("window_start")
    )
    return (
        rates.filter("is_spike")
        .withColumn(
            "run", col("window_start") - minutes_interval(SLIDE_MINUTES) * row_number
        )
        .groupBy("zone_id", "run")
        .agg(
            F.min("window_start").alias("alert_start"),
            (F.max("window_start") + minutes_interval(WINDOW_MINUTES)).alias(
                "alert_end"
            ),
            count("*").alias("spike_windows"),
            F.max("cancellation_rate").alias("peak_rate"),
            F.max("cancellations").alias("peak_cancellations"),
        )
        .drop("run")
    )


def _expand_to_sliding_windows(outcomes: DataFrame) -> DataFrame:
    """Count outcomes per zone and slide interval, then explode to every enclosing window."""
    slide_start = col("slide")
    first_window_start = slide_start - minutes_interval(WINDOW_MINUTES - SLIDE_MINUTES)
    return (
        outcomes.groupBy(
            "zone_id", time_bucket_start("event_ts", SLIDE_MINUTES).alias("slide")
        )
        .agg(
            count("*").alias("outcomes"),
            count_if(col("event_type") == "cancelled").alias("cancellations"),
        )
        .withColumn(
            "window_start",
            explode(
                sequence(
                    first_window_start, slide_start, minutes_interval(SLIDE_MINUTES)
                )
            ),
        )
        .withColumn(EVENT_DATE_PARTITION, event_date("window_start"))
        .drop("slide")
    )


def _compute_cancellation_rates(windows: GroupedData) -> DataFrame:
    return (
        windows.agg(
            *(F.sum(name).alias(name) for name in ("outcomes", "cancellations"))
        )
        .withColumn("cancellation_rate", safe_divide("cancellations", "outcomes"))
        .withColumn("is_spike", expr(IS_SPIKE))
    )
