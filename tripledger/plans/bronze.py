"""Bronze layer: exactly-once ingestion of unmodified source rows."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial
from hashlib import md5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    raise_error,
    regexp_replace,
)

from tripledger.functions.clock import event_date, timestamp_ntz_literal
from tripledger.operators.contract import conform, require_columns
from tripledger.operators.lookup import broadcast_if_small
from tripledger.operators.reshape import union_by_name
from tripledger.plans.telemetry import file_summaries
from tripledger.plans.trips import PICKUP
from tripledger.session import run_concurrently
from tripledger.sources import schemas
from tripledger.sources.readers import FILE_PATH_COLUMN, create_inline_table
from tripledger.sources.warehouse import Release, Snapshot, Warehouse, in_partitions

BRONZE_TRIPS = "bronze_trip"
LANDED_FILES = "bronze_trip_files"
LANDED_SUMMARIES = "bronze_trip_summaries"
SUPERSEDED = "bronze_trip_superseded"
LOAD_CONTROL = "load_control"
LOAD_LOG = "load_log"

BY_DELIVERY = "delivery_key"
BY_ARRIVAL_DATE = "received_date"

FILE_FEED = "trip_files"
TRIP_FILE_NAME = "tripdata_{month}.parquet"
_LAST_LANDING_RUN = "bronze.last_run"
# Checkpoint: the latest write to each Bronze partition that has been summarized.
_SUMMARISED_MARK = "bronze.summarised"
_RECORD_SCHEMA = "feed string, source_file string, landed_in_run int"


def monthly_files(
    landing_dir: str, months: Iterable[str], name_template: str = TRIP_FILE_NAME
) -> dict[str, str]:
    """Return a mapping of file name to path for the given months (YYYY-MM)."""
    files = {}
    for month in months:
        if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
            raise ValueError(f"not a month of the form YYYY-MM: {month!r}")
        name = name_template.format(month=month)
        files[name] = f"{landing_dir}/{name}"
    return files


def delivery_names(df: DataFrame, manifest: DataFrame | None = None) -> list[str]:
    """Return the sorted distinct ``source_file`` values, excluding any in ``manifest``."""
    names = df.select("source_file").distinct()
    if manifest is not None:
        names = names.join(manifest, "source_file", "left_anti")
    return sorted(row.source_file for row in names.collect())


def delivery_key(name: str) -> str:
    """Hash a file name into a partition key, since it may not be a valid directory name."""
    return md5(name.encode(), usedforsecurity=False).hexdigest()


def with_delivery_key(df: DataFrame) -> DataFrame:
    """Add the partition column, using the same hash as :func:`delivery_key`."""
    return df.withColumn(BY_DELIVERY, F.md5("source_file"))


def read_trips(tables: Snapshot, names: Iterable[str] | None = None) -> DataFrame:
    """Read raw trips from Bronze, optionally limited to the named source files."""
    partition_keys = None if names is None else list(map(delivery_key, names))
    return tables.read(BRONZE_TRIPS, partition_keys).drop(BY_DELIVERY)


def land_files(
    warehouse: Warehouse, files: Mapping[str, str], run_id: int | None = None
) -> list[str]:
    """Ingest the trip ``files`` (name to path) not yet in the manifest and return their names.

    A missing or unreadable file fails the run and nothing is ingested. Rows and manifest entries
    are committed atomically, so an interrupted run cannot lose or duplicate a file.
    ``run_id`` is recorded in the manifest and defaults to the previous run ID plus one.
    """
    with warehouse.release() as release:
        file_dfs = open_new_files(release, files)
        land_opened_files(release, file_dfs, files, run_id)
    return list(file_dfs)


def open_new_files(release: Release, files: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read each file not in the manifest with its own schema and return the DataFrames by name."""
    spark = release.spark

    def read_file(name: str) -> DataFrame:
        return spark.read.option("mergeSchema", True).parquet(files[name])

    candidates = create_inline_table(spark, zip(files), "source_file string")
    new_names = delivery_names(candidates, _read_landed_files(release, FILE_FEED))
    return dict(
        zip(
            new_names,
            run_concurrently(spark, *(partial(read_file, name) for name in new_names)),
        )
    )


def land_opened_files(
    release: Release,
    file_dfs: Mapping[str, DataFrame],
    files: Mapping[str, str],
    run_id: int | None = None,
) -> None:
    """Ingest opened files into Bronze, using one scan per distinct schema."""
    spark = release.spark
    names_by_schema = defaultdict(list)
    for name, file_df in file_dfs.items():
        require_columns(file_df, schemas.TRIP_FILE_SCHEMA, source=name)
        names_by_schema[file_df.schema].append(name)
    # Strip the URI scheme, which inputFiles() and _metadata.file_path format differently.
    normalized_path = regexp_replace(FILE_PATH_COLUMN, r"^[^/]*/+", "")
    scans = [create_inline_table(spark, [], schemas.to_ddl(schemas.RAW_TRIPS_SCHEMA))]
    for schema, names in names_by_schema.items():
        path_lookup = [
            (path, name) for name in names for path in file_dfs[name].inputFiles()
        ]
        path_lookup = create_inline_table(
            spark, path_lookup, f"{FILE_PATH_COLUMN} string, source_file string"
        )
        df = (
            spark.read.schema(schema)
            .parquet(*{files[name] for name in names})
            .withColumn(FILE_PATH_COLUMN, col("_metadata.file_path"))
            .withColumn(FILE_PATH_COLUMN, normalized_path)
            .drop("source_file")
            .join(
                broadcast_if_small(
                    path_lookup.withColumn(FILE_PATH_COLUMN, normalized_path)
                ),
                FILE_PATH_COLUMN,
                "left",
            )
        )
        name = coalesce(
            "source_file", raise_error("a file appeared while it was being landed")
        )
        scans.append(
            conform(df.withColumn("source_file", name), schemas.RAW_TRIPS_SCHEMA)
        )
    _land_deliveries(
        release,
        union_by_name(scans).drop(FILE_PATH_COLUMN),
        FILE_FEED,
        list(file_dfs),
        run_id,
    )


def supersede_file(release: Release, name: str, df: DataFrame) -> None:
    """Replace an ingested file's rows with ``df`` and archive the old rows in ``SUPERSEDED``."""
    run_id = release.marks[_LAST_LANDING_RUN] = release.marks[_LAST_LANDING_RUN] + 1
    old_rows = with_delivery_key(read_trips(release, [name])).withColumn(
        "superseded_in_run", lit(run_id)
    )
    release.append(SUPERSEDED, old_rows, BY_DELIVERY, clustered=True)
    release.append(
        BRONZE_TRIPS, with_delivery_key(df), BY_DELIVERY, [delivery_key(name)], True
    )


def land_rows(
    warehouse: Warehouse, raw: DataFrame, feed: str, run_id: int | None = None
) -> list[str]:
    """Like :func:`land_files`, but ingest from a table with a ``source_file`` column.

    File names are unique only within a table, so the manifest scopes them by its name, ``feed``.
    """
    raw = conform(raw, schemas.RAW_TRIPS_SCHEMA)
    with warehouse.release() as release:
        new_names = delivery_names(raw, _read_landed_files(release, feed))
        _land_deliveries(
            release,
            raw.filter(col("source_file").isin(new_names)),
            feed,
            new_names,
            run_id,
        )
    return new_names


def landing_report(tables: Snapshot) -> DataFrame:
    """Report the run ID, stored row count and pickup time range of each ingested file."""
    manifest = tables.read(LANDED_FILES).drop("feed")
    by_file = union_by_name([tables.read(BRONZE_TRIPS), manifest]).groupBy(
        "source_file"
    )
    return by_file.agg(
        F.min("landed_in_run").alias("landed_in_run"),
        count_if(isnull("landed_in_run")).alias("row_count"),
        F.min(PICKUP).alias("min_pickup"),
        F.max(PICKUP).alias("max_pickup"),
    )


def landed_summaries(release: Release) -> DataFrame:
    """Refresh and return Bronze's stored ``file_summaries``, reading only new or replaced files."""
    changed_partitions = release.changed_since(
        BRONZE_TRIPS, release.marks.get(_SUMMARISED_MARK, {})
    )
    summaries = file_summaries(release.read(BRONZE_TRIPS, changed_partitions))
    if LANDED_SUMMARIES in release:
        is_unchanged = ~in_partitions(col(BY_DELIVERY), changed_partitions)
        existing = with_delivery_key(release.read(LANDED_SUMMARIES)).filter(
            is_unchanged
        )
        summaries = summaries.union(existing.drop(BY_DELIVERY)).hint("rebalance")
    release.replace(LANDED_SUMMARIES, summaries)
    release.marks[_SUMMARISED_MARK] = release.last_writes(BRONZE_TRIPS)
    return release.read(LANDED_SUMMARIES)


def feed_table(source_name: str) -> str:
    """Return the Bronze table name for a feed's incremental loads."""
    return f"bronze_{source_name}"


def load_increments(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Incrementally load each enabled source and advance its high-water mark.

    The control table determines which ``sources`` to load. Rows are filtered by arrival time only,
    because event times can be years off. Rows and high-water marks are committed atomically.
    Writes and returns the load log, with one row per source in the control table.
    """
    with warehouse.release() as release:
        control = release.read(LOAD_CONTROL)
        enabled = control.filter(col("is_enabled") & col("source_name").isin(*sources))
        watermarks = enabled.selectExpr("source_name", "string(high_water)").collect()
        load_tasks = [
            partial(_load_increment, release, name, sources[name], mark)
            for name, mark in watermarks
        ]
        empty_stats = create_inline_table(
            release.spark,
            [],
            "source_name string, rows_loaded bigint, latest timestamp_ntz",
        )
        load_stats = union_by_name(
            [empty_stats, *run_concurrently(release.spark, *load_tasks)]
        )
        results = control.join(load_stats, "source_name", "left")
        log = results.selectExpr(
            "source_name",
            "if(rows_loaded IS NULL, 'skipped', 'loaded') AS status",
            "high_water AS old_high_water",
            "coalesce(latest, high_water) AS new_high_water",
            "coalesce(rows_loaded, 0) AS rows_loaded",
        )
        release.replace(LOAD_LOG, log)
        new_watermarks = release.read(LOAD_LOG).selectExpr(
            "source_name", "new_high_water AS high_water"
        )
        release.replace(
            LOAD_CONTROL, control.drop("high_water").join(new_watermarks, "source_name")
        )
    return warehouse.read(LOAD_LOG)


def _read_landed_files(release: Release, feed: str) -> DataFrame | None:
    if LANDED_FILES not in release:
        return None
    return release.read(LANDED_FILES).filter(col("feed") == feed)


def _land_deliveries(
    release: Release, df: DataFrame, feed: str, names: list[str], run_id: int | None
) -> None:
    """Append to Bronze and its manifest. New columns evolve the schema and are null where absent."""
    if not names and set(df.columns) <= set(release.columns(BRONZE_TRIPS)):
        return
    run_id = release.marks.get(_LAST_LANDING_RUN, 0) + 1 if run_id is None else run_id
    manifest_rows = [(feed, name, run_id) for name in names]
    release.append(BRONZE_TRIPS, with_delivery_key(df), BY_DELIVERY, clustered=True)
    release.append(
        LANDED_FILES, create_inline_table(release.spark, manifest_rows, _RECORD_SCHEMA)
    )
    release.marks[_LAST_LANDING_RUN] = run_id


def _load_increment(
    release: Release, name: str, source: DataFrame, mark: str | None
) -> DataFrame:
    """Append a source's new rows and return stats computed from the stored rows, not the input."""
    table = feed_table(name)
    is_new = lit(True)
    partition_filter = lit(True)
    if mark is not None:
        is_new = col("received_at") > timestamp_ntz_literal(mark)
        partition_filter = col(BY_ARRIVAL_DATE) >= event_date(
            timestamp_ntz_literal(mark)
        )
    new_rows = source.filter(is_new).withColumn(
        BY_ARRIVAL_DATE, event_date("received_at")
    )
    release.append(table, new_rows, BY_ARRIVAL_DATE)
    stored = release.read(table).filter(partition_filter & is_new)
    return stored.agg(
        lit(name).alias("source_name"),
        count("*").alias("rows_loaded"),
        F.max("received_at").alias("latest"),
    )
