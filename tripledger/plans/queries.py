"""Entry points for the Bronze, Silver and Gold jobs, each run on a directory of source tables.

Jobs that write tables publish them under ``warehouse_dir``, which defaults to a new directory in
the cluster's shared scratch space, and return results read back from that location.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripledger.config import DECLARED_PERIOD, Period, SilverPolicy
from tripledger.functions.money import to_amount, total
from tripledger.operators import rules
from tripledger.operators.reshape import union_by_name
from tripledger.plans import (
    audits,
    bronze,
    charges,
    gold,
    gold_updates,
    silver,
    silver_updates,
    star,
    telemetry,
    trips,
    views,
    weather,
    zones,
)
from tripledger.plans.layers import BOTH_YEARS, Layers
from tripledger.sources.readers import read_table
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Warehouse

RUN_DATE = date(2024, 4, 2)
REBUILT_MONTH = Period.month(2024, 2)
RELAXED_DURATION_POLICY = SilverPolicy(max_minutes=1440)


def bronze_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips cast to the schema contract, with trip key, pickup date and duration."""
    return trips.typed_trips(Layers(spark, data_dir).raw_trips)


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed raw trips with each rule's result, or null where a rule's input is missing."""
    layers = Layers(spark, data_dir)
    return views.flagged_trips(layers.raw_trips, layers.policy)


def rule_limit_impact(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = (360, 720, 1440),
    miles: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Offer the typed and flagged views to SQL, and preview other quarantine limits on them."""
    layers = Layers(spark, data_dir)
    flagged = views.register_trip_views(layers.raw_trips, layers.policy)
    return views.compute_threshold_impact(flagged, minutes, miles, layers.policy)


def charge_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish both years' itemised charges as decimals, reconciled against each trip's total."""
    layers = Layers(spark, data_dir, BOTH_YEARS)
    itemised = charges.trip_charges(layers.raw_trips, layers.policy, by_date=True)
    warehouse = Warehouse(spark, warehouse_dir)
    return charges.publish_charges(warehouse, itemised, layers.silver, clustered=True)


def scan_schema_drift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the 2024 files, then the 2025 files that add a fee column; return per-file totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    for table in ("raw_trips", "raw_trips_2025"):
        bronze.land_rows(warehouse, read_table(spark, data_dir, table), feed=table)
    by_file = warehouse.read(bronze.BRONZE_TRIPS).groupBy("source_file")
    return by_file.agg(
        count("*").alias("row_count"),
        count("cbd_congestion_fee").alias("fee_rows"),
        F.sum(to_amount("cbd_congestion_fee")).alias("fee_total"),
        F.sum(to_amount("total_amount")).alias("total_amount"),
    )


def load_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the event and weather feeds past their high-water marks, and report on each source."""
    warehouse = Warehouse(spark, warehouse_dir)
    if bronze.LOAD_CONTROL not in warehouse:
        with warehouse.release() as release:
            release.replace(
                bronze.LOAD_CONTROL, read_table(spark, data_dir, "load_control")
            )
    feeds = ("trip_events", "vehicle_events", "weather_hourly")
    return bronze.load_increments(
        warehouse, {f: read_table(spark, data_dir, f) for f in feeds}
    )


def silver_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish Silver, and return its trips."""
    return silver.read_silver(_with_silver(spark, data_dir, warehouse_dir))


def silver_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish trip records that are invalid or cannot be validated, with every rule they failed."""
    rejected = trips.quarantined_trips(Layers(spark, data_dir).raw_trips)
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.publish(silver.QUARANTINE, rejected, silver.BY_PICKUP_DATE)


def silver_invariants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build Silver and return the seven check results for its stored tables against the source."""
    raw = Layers(spark, data_dir).raw_trips
    return silver.build_silver(Warehouse(spark, warehouse_dir), raw, run_date=RUN_DATE)


def row_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source row counts and amounts by disposition for each pickup month."""
    layers = Layers(spark, data_dir)
    return telemetry.disposition_by_month(layers.raw_trips, layers.policy)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each quarantine rule, and those that fail only that rule."""
    layers = Layers(spark, data_dir)
    typed = trips.typed_trips(layers.raw_trips)
    return rules.rule_hit_counts(typed, trips.quarantine_rules(layers.policy))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid trip that has duplicates, and what deduplication discarded."""
    return audits.find_duplicate_trips(Layers(spark, data_dir).raw_trips)


def flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and total amount for each combination of data quality flags."""
    return audits.flag_combinations(Layers(spark, data_dir).silver)


def check_values_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values lost or rounded when monetary columns are cast to decimal."""
    return telemetry.typing_losses(Layers(spark, data_dir).raw_trips)


def dq_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a run's Silver trip counts by pickup month and flag."""
    counts = telemetry.flag_counts(Layers(spark, data_dir).silver, run_date)
    return Warehouse(spark, warehouse_dir).publish(telemetry.DQ_RESULTS, counts)


def dq_results_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the telemetry history with one cumulative daily run per source file.

    Runs start the day after the declared period ends. The last run is recorded twice to simulate
    a retry, and overwrites its own rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = Layers(spark, data_dir).raw_trips
    runs = list(enumerate(bronze.delivery_names(raw), start=1)) or [(1, "")]
    changes = materialize(telemetry.rule_count_changes(raw))
    for offset, latest_file in [*runs, runs[-1]]:
        cumulative = changes.filter(col("source_file") <= latest_file)
        with warehouse.release() as release:
            telemetry.record_run(
                release, cumulative, DECLARED_PERIOD.end + timedelta(days=offset)
            )
    return warehouse.read(telemetry.DQ_HISTORY)


def flag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data quality flag's monthly count, rate and month-over-month change."""
    return telemetry.flag_series(Layers(spark, data_dir).silver)


def merge_by_key(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert source files into Silver one at a time, and return its trips with lineage columns.

    The merge is idempotent and runs twice to simulate a retry.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw = Layers(spark, data_dir).raw_trips
    silver_updates.merge_deliveries(warehouse, raw)
    silver_updates.merge_deliveries(warehouse, raw)
    return warehouse.read(silver.SILVER).selectExpr(
        *trips.SILVER_COLUMNS, *trips.LINEAGE_COLUMNS
    )


def write_partitioned(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: Period = REBUILT_MONTH,
) -> DataFrame:
    """Write Silver partitioned by pickup date, rebuild one period, and return partition totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw = Layers(spark, data_dir).raw_trips
    with warehouse.release() as release:
        release.replace(silver.SILVER, trips.clean_trips(raw), silver.BY_PICKUP_DATE)
    silver_updates.rebuild_period(warehouse, raw, rebuild)
    partitions = warehouse.read(silver.SILVER).groupBy(silver.BY_PICKUP_DATE)
    return partitions.agg(
        count("*").alias("row_count"),
        total("total_amount").alias("total_amount"),
        F.min("pickup_ts").alias("min_pickup"),
        F.max("pickup_ts").alias("max_pickup"),
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    relaxed: SilverPolicy = RELAXED_DURATION_POLICY,
) -> DataFrame:
    """Build Silver, relax its thresholds, and return the trips released from quarantine."""
    warehouse = _with_silver(spark, data_dir, warehouse_dir)
    raw = Layers(spark, data_dir).raw_trips
    with warehouse.release() as release:
        released = silver_updates.replay_quarantine(release, raw, relaxed)
    return released.selectExpr(*trips.SILVER_COLUMNS, "released_rows")


def silver_weather_hourly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one weather row per hour, with revisions applied and a precipitation band."""
    warehouse = Warehouse(spark, warehouse_dir)
    weather.build_weather(warehouse, read_table(spark, data_dir, "weather_hourly"))
    return warehouse.read(weather.WEATHER_TABLE)


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every Silver trip with the weather for its pickup hour."""
    layers = Layers(spark, data_dir)
    return weather.with_weather(layers.silver, layers.weather).select(
        "trip_id",
        "pickup_hour",
        "pu_location_id",
        "total_amount",
        "temperature_c",
        "precipitation_mm",
        "band_sk",
        "band_name",
    )


def dim_zone_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge dated zone snapshots into the dimension, running the initial load first if needed."""
    return _with_zones(spark, data_dir, warehouse_dir).read(zones.DIM_ZONE)


def dim_zone_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the zone snapshots, and report the rejected rows and the trips they affect."""
    rejected = _with_zones(spark, data_dir, warehouse_dir).read(
        zones.REJECTED_ZONES_TABLE
    )
    return audits.rejected_zone_rows(rejected, Layers(spark, data_dir).silver)


def dim_zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed attributes and pickup count for each new zone version."""
    return audits.zone_changes(Layers(spark, data_dir).star)


def unknown_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and amounts per source value mapped to a dimension's unknown member."""
    layers = Layers(spark, data_dir)
    return audits.unresolved_values(layers.silver, layers.star.dims)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension, and return it with the trip count for each row."""
    dates = Warehouse(spark, warehouse_dir).publish(
        gold.DIM_DATE, star.date_dimension(spark)
    )
    resolved = star.with_date_key(Layers(spark, data_dir).silver, dates)
    trip_counts = resolved.groupBy("date_sk").agg(count("*").alias("trips"))
    return dates.join(trip_counts, "date_sk", "left").fillna({"trips": 0})


def dim_codes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the vendor and payment dimensions, and return the trip count for each member."""
    warehouse = Warehouse(spark, warehouse_dir)
    vendors = warehouse.publish(gold.DIM_VENDOR, star.vendor_dimension(spark))
    payments = warehouse.publish(gold.DIM_PAYMENT, star.payment_dimension(spark))
    members = union_by_name(
        df.select(lit(name), "*").toDF("dimension", "member_sk", "code", "member_name")
        for name, df in (("vendor", vendors), ("payment", payments))
    )
    code_counts = (
        Layers(spark, data_dir).silver.groupBy("vendor_id", "payment_type").count()
    )
    trip_counts = (
        star.with_code_keys(code_counts, vendors, payments)
        .selectExpr("vendor_sk AS vendor", "payment_sk AS payment", "count")
        .unpivot("count", ["vendor", "payment"], "dimension", "member_sk")
        .groupBy("dimension", "member_sk")
        .agg(F.sum("count").alias("trips"))
    )
    return members.join(trip_counts, ["dimension", "member_sk"], "left").fillna(
        {"trips": 0}
    )


def gold_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish Silver and the star schema, and return the fact table."""
    warehouse = _with_silver(spark, data_dir, warehouse_dir)
    gold.build_gold(warehouse, *_read_zone_sources(spark, data_dir))
    return warehouse.read(gold.FACTS)


def gold_invariants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build Gold and return the eight check results for its stored tables against stored Silver."""
    warehouse = _with_silver(spark, data_dir, warehouse_dir)
    return gold.build_gold(warehouse, *_read_zone_sources(spark, data_dir))


def gold_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load source files into the fact table one at a time, preserving existing surrogate keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    if gold.FACTS not in warehouse:
        with warehouse.release() as release:
            gold.build_dimensions(release, *_read_zone_sources(spark, data_dir))
    gold_updates.load_deliveries(warehouse, Layers(spark, data_dir).raw_trips)
    facts = gold.facts_with_first_file(warehouse)
    measures = ["passenger_count", "total_amount", "dq_flag_count"]
    return facts.select(
        "trip_id", "trip_sk", "first_file", *star.DIMENSION_KEYS, *measures
    )


def fact_rekey(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build Gold from the initial zone lookup, merge later snapshots, and rekey the facts."""
    warehouse = _with_silver(spark, data_dir, warehouse_dir)
    lookup, snapshots = _read_zone_sources(spark, data_dir)
    gold.build_gold(warehouse, lookup)
    with warehouse.release() as release:
        zones.merge_zones(release, snapshots)
    return gold_updates.rekey_facts(warehouse)


def _with_silver(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    silver.build_silver(warehouse, Layers(spark, data_dir).raw_trips, run_date=RUN_DATE)
    return warehouse


def _with_zones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    lookup, snapshots = _read_zone_sources(spark, data_dir)
    with warehouse.release() as release:
        if zones.DIM_ZONE not in release:
            zones.load_zones(release, lookup)
        zones.merge_zones(release, snapshots)
    return warehouse


def _read_zone_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "zone_lookup"), read_table(
        spark, data_dir, "zone_snapshots"
    )
