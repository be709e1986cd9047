"""Replace an incorrect monthly source file with its corrected version, atomically in all layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripledger.functions.clock import event_date
from tripledger.operators.contract import conform
from tripledger.operators.dedup import group_by_key
from tripledger.operators.reshape import union_by_name
from tripledger.plans import bronze
from tripledger.plans.gold_updates import load_deliveries, sync_facts
from tripledger.plans.silver import MERGED_FILES, record_telemetry
from tripledger.plans.silver_updates import rebuild_dates
from tripledger.plans.telemetry import file_summaries
from tripledger.plans.trips import PICKUP
from tripledger.session import run_concurrently
from tripledger.sources import schemas
from tripledger.sources.readers import create_inline_table
from tripledger.sources.warehouse import (
    Warehouse,
    in_partitions,
    collect_partition_values,
    find_changed_partitions,
)

REISSUED = "fact_trip_reissued"

_REPORT_COLUMN_TYPES = {
    "date_sk": "int",
    "passenger_count": "int",
    "total_amount": "decimal(10,2)",
}
_CHANGE_TYPE = "if(before IS NULL, 'added', if(after IS NULL, 'removed', 'updated'))"


def reissue(
    warehouse: Warehouse, name: str, path: str, run_date: date | None = None
) -> DataFrame:
    """Replace the ingested file ``name`` with the file at ``path``, and return the changed facts.

    Pickup dates that differ between the two versions are rebuilt from all source files, so a trip
    that also appears in another file is retained. Facts keep their ``trip_sk``, and deleted keys
    are never reused. Superseded rows are retained for audit. All layers are validated and published
    atomically, and reissuing a file with identical rows is a no-op.

    Each returned fact has its ``change`` type and its new values, or its old values if removed.
    """
    spark = warehouse.spark
    if name not in bronze.delivery_names(warehouse.read(bronze.LANDED_FILES)):
        raise LookupError(f"{name} has not been landed, so it can't be reissued")
    reissued = spark.read.option("mergeSchema", True).parquet(path)
    reissued = conform(
        reissued.withColumn("source_file", lit(name)), schemas.RAW_TRIPS_SCHEMA
    )
    load_deliveries(warehouse)
    with warehouse.release() as release:
        changed_dates = _find_changed_dates(
            bronze.read_trips(release, [name]), reissued
        )
        if not changed_dates:
            columns = {
                "trip_id": "string",
                "change": "string",
                "trip_sk": "bigint",
            } | _REPORT_COLUMN_TYPES
            return create_inline_table(spark, [], schemas.to_ddl(columns))
        bronze.supersede_file(release, name, reissued)
        other_summaries = release.read(MERGED_FILES).filter(col("source_file") != name)
        release.replace(
            MERGED_FILES, other_summaries.unionByName(file_summaries(reissued))
        )
        rebuild_dates(release, bronze.read_trips(release), changed_dates)
        changes, _ = run_concurrently(
            spark,
            lambda: sync_facts(release),
            lambda: record_telemetry(release, run_date),
        )
        values = [
            f"coalesce(after, before).{column} AS {column}"
            for column in _REPORT_COLUMN_TYPES
        ]
        report = changes.selectExpr(
            "trip_id", f"{_CHANGE_TYPE} AS change", "trip_sk", *values
        )
        release.replace(REISSUED, report)
    return warehouse.read(REISSUED)


def _find_changed_dates(stored: DataFrame, reissued: DataFrame) -> list[str | None]:
    """Return the pickup dates whose rows differ between the inputs, including duplicate counts.

    A checksum mismatch marks a date as changed. Only the remaining dates are compared row by row.
    """
    stored, reissued = (
        df.withColumn("_day", event_date(PICKUP)) for df in (stored, reissued)
    )
    mismatched_dates = find_changed_partitions(stored, reissued, "_day")
    combined = union_by_name(
        [stored.withColumn("_side", lit(1)), reissued.withColumn("_side", lit(-1))]
    )
    combined = combined.filter(~in_partitions(col("_day"), mismatched_dates))
    diff = group_by_key(
        combined, combined.drop("_side").columns, F.sum("_side").alias("_surplus")
    )
    return mismatched_dates + collect_partition_values(
        diff.filter("_surplus <> 0"), "_day"
    )
