"""Streaming jobs that update Silver and data quality counts from incoming trip files.

Neither job uses a watermark, so even trips dated decades ago are retained and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tripledger.config import DEFAULT_POLICY, SilverPolicy
from tripledger.functions.clock import month_start
from tripledger.functions.values import safe_divide
from tripledger.operators.rules import is_quarantined
from tripledger.plans.silver import SILVER
from tripledger.plans.silver_updates import merge_trips
from tripledger.plans.trips import quarantine_rules, typed_trips
from tripledger.sources.readers import stream_files
from tripledger.sources.schemas import RAW_TRIPS_SCHEMA
from tripledger.sources.warehouse import Release, Warehouse
from tripledger.streaming.merges import add_to_totals
from tripledger.streaming.runner import start_stream

LIVE_QUALITY_TABLE = "dq_live_counts"


def stream_trip_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read trip files as a stream, filling a null ``source_file`` with the input file name."""
    raw_trips = stream_files(spark, path, RAW_TRIPS_SCHEMA, files_per_batch)
    return raw_trips.withColumn(
        "source_file", coalesce("source_file", "_metadata.file_name")
    )


def start_silver(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    policy: SilverPolicy | None = None,
) -> StreamingQuery:
    """Upsert trips into Silver and its quarantine using the same validated merge as batch loads."""

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        merge_trips(release, release.stage(batch_df), policy)

    return start_stream(raw_trips, warehouse, SILVER, process_batch, every)


def start_quality_monitor(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    policy: SilverPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain counts of submitted, quarantined and null-block rows per pickup month and vendor."""
    group_columns = ["pickup_month", "vendor_id"]
    count_exprs = {
        "rows_seen": count("*"),
        "quarantined_rows": count_if(is_quarantined(quarantine_rules(policy))),
        "null_block_rows": count_if(isnull("passenger_count_raw")),
    }

    def compute_totals(groups: GroupedData) -> DataFrame:
        totals = groups.agg(*(F.sum(name).alias(name) for name in count_exprs))
        return totals.withColumn(
            "null_block_rate", safe_divide("null_block_rows", "rows_seen")
        )

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        trips = typed_trips(batch_df).withColumn(
            "pickup_month", month_start("pickup_ts")
        )
        deltas = trips.groupBy(*group_columns).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        add_to_totals(
            release,
            LIVE_QUALITY_TABLE,
            deltas,
            group_columns,
            compute_totals,
            partition_by="pickup_month",
        )

    return start_stream(raw_trips, warehouse, LIVE_QUALITY_TABLE, process_batch, every)
