"""Schema validation of incoming files by column name, with an audit log of every attempt.

Column case and order are ignored, and extra columns are allowed. A file missing a required column
is rejected entirely without blocking other files, and can be resubmitted under the same name.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tripledger.operators.contract import column_drift, conform
from tripledger.operators.lookup import UNKNOWN_KEY
from tripledger.operators.reshape import union_by_name
from tripledger.plans import bronze, zones
from tripledger.sources import schemas
from tripledger.sources.readers import create_inline_table, read_csv
from tripledger.sources.warehouse import Release, Snapshot, Warehouse

ATTEMPTS = "delivery_attempts"
TRIPS, ZONES = "trips", "zones"

_VALIDATION_RESULT_SCHEMA = """kind string, file_name string, status string, missing_columns array<string>,
    added_columns array<string>"""


def ingest_trip_files(warehouse: Warehouse, files: Mapping[str, str]) -> list[str]:
    """Ingest the ``files`` (name to path) that pass schema validation and return their names.

    Previously ingested files are skipped without logging an attempt.
    """
    with warehouse.release() as release:
        file_dfs = bronze.open_new_files(release, files)
        if accepted := _validate_deliveries(
            release, TRIPS, file_dfs, schemas.TRIP_FILE_SCHEMA
        ):
            bronze.land_opened_files(release, accepted, files)
    return list(accepted)


def ingest_zone_csv(
    warehouse: Warehouse, name: str, path: str, effective_date: date | None = None
) -> bool:
    """Ingest a zone lookup CSV if it passes schema validation and return whether it was accepted.

    The first file initializes the zone dimension. Later files are merged as of ``effective_date``,
    which defaults to today.
    """
    raw = read_csv(warehouse.spark, path, schemas.ZONE_LOOKUP_SCHEMA)
    with warehouse.release() as release:
        if not _validate_deliveries(
            release, ZONES, {name: raw}, schemas.ZONE_LOOKUP_SCHEMA
        ):
            return False
        lookup = conform(raw, schemas.ZONE_LOOKUP_SCHEMA)
        if zones.DIM_ZONE in release:
            zone_snapshot = lookup.withColumn(
                "snapshot_date", lit(effective_date or date.today())
            )
            zones.merge_zones(release, zone_snapshot)
        else:
            zones.load_zones(release, lookup)
    return True


def attempt_report(tables: Snapshot) -> DataFrame:
    """Report all ingestion attempts, with the stored row count and zone ID sum for accepted ones.

    Both totals are computed from Bronze for trips, and from the current dimension rows for zones.
    """
    stored_schema = "kind string, source_file string, zone_id int"
    stored_dfs = [create_inline_table(tables.spark, [], stored_schema)]
    if bronze.BRONZE_TRIPS in tables:
        trips = bronze.read_trips(tables).selectExpr(
            "source_file", "pulocationid AS zone_id"
        )
        stored_dfs.append(trips.withColumn("kind", lit(TRIPS)))
    if zones.DIM_ZONE in tables:
        current_zones = tables.read(zones.DIM_ZONE).filter(
            f"is_current AND zone_sk <> {UNKNOWN_KEY}"
        )
        stored_dfs.append(
            current_zones.selectExpr(f"'{ZONES}' AS kind", "location_id AS zone_id")
        )
    totals = (
        union_by_name(stored_dfs)
        .groupBy(col("kind").alias("stored_kind"), "source_file")
        .agg(count("*").alias("rows_stored"), F.sum("zone_id").alias("zone_id_sum"))
    )
    join_condition = expr(
        "status = 'accepted' AND kind = stored_kind"
        f" AND if(kind = '{TRIPS}', file_name, NULL) <=> source_file"
    )
    attempts = tables.read(ATTEMPTS).join(totals, join_condition, "left")
    return attempts.drop("stored_kind", "source_file").fillna(0)


def _validate_deliveries(
    release: Release,
    kind: str,
    file_dfs: Mapping[str, DataFrame],
    expected_schema: schemas.Schema,
) -> dict[str, DataFrame]:
    """Validate each file's columns, log the results and return the accepted files."""
    drift = {name: column_drift(df, expected_schema) for name, df in file_dfs.items()}
    results = [
        (kind, name, "refused" if missing else "accepted", missing, added)
        for name, (missing, added) in drift.items()
    ]
    results_df = create_inline_table(release.spark, results, _VALIDATION_RESULT_SCHEMA)
    join_keys = ["kind", "file_name"]
    all_attempts = (
        union_by_name([results_df, release.read(ATTEMPTS)])
        if ATTEMPTS in release
        else results_df
    )
    attempt_counts = all_attempts.groupBy(*join_keys).agg(
        count("*").cast("int").alias("attempt")
    )
    if results or ATTEMPTS not in release:
        release.append(ATTEMPTS, attempt_counts.join(results_df, join_keys))
    return {name: file_dfs[name] for name, (missing, _) in drift.items() if not missing}
