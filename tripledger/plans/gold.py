"""Full build of the Gold layer and the eight data quality checks required to publish it."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, max_by

from tripledger.config import CALENDAR_2024, Calendar, Period
from tripledger.functions.values import any_of
from tripledger.operators.checks import (
    check_one_current,
    check_suite,
    check_totals,
    mark_orphans,
    require_passed,
)
from tripledger.operators.key_filter import KeyFilter
from tripledger.operators.reshape import union_by_name
from tripledger.plans.silver import SILVER, count_merged_rows
from tripledger.plans.star import (
    DIMENSION_KEYS,
    FACT_COLUMNS,
    Dimensions,
    Star,
    date_dimension,
    number_trips,
    payment_dimension,
    resolve_facts,
    vendor_dimension,
    with_date_key,
)
from tripledger.plans.zones import DIM_ZONE, load_zones, merge_zones
from tripledger.session import run_concurrently
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Release, Snapshot, Warehouse

DIM_DATE = "dim_date"
DIM_VENDOR = "dim_vendor"
DIM_PAYMENT = "dim_payment"
FACTS = "fact_trip"
BY_DATE_KEY = "date_sk"

# The maximum zone_sk at the time zone keys were last resolved for all stored facts.
ZONES_RESOLVED_THROUGH = "gold.zones_resolved_through"
# Checkpoint: the latest write to each Silver date partition that has been synced to the facts.
SILVER_SYNC_MARK = "gold.silver_reflected"
# The highest trip_sk ever assigned, even if that fact has since been deleted.
LAST_TRIP_KEY = "gold.last_trip_sk"


def read_dimensions(tables: Snapshot) -> Dimensions:
    """Read the dimension tables."""
    return Dimensions(*map(tables.read, (DIM_DATE, DIM_VENDOR, DIM_PAYMENT, DIM_ZONE)))


def read_star(tables: Snapshot) -> Star:
    """Read the fact table and its dimensions."""
    return Star(tables.read(FACTS), read_dimensions(tables))


def facts_by_day(tables: Snapshot, last_trip_sk: int) -> DataFrame:
    """Join facts to the date dimension and flag keys above ``last_trip_sk`` as ``is_new``."""
    dated_facts = tables.read(FACTS).join(broadcast(tables.read(DIM_DATE)), BY_DATE_KEY)
    return dated_facts.withColumn("is_new", col("trip_sk") > last_trip_sk)


def facts_with_first_file(tables: Snapshot) -> DataFrame:
    """Return the stored facts with ``first_file``, the file each trip first appeared in.

    The facts must be in sync with Silver. Each date's most frequent file is joined by date, so
    only trips from other files need a join on ``trip_id``.
    """
    trips = with_date_key(tables.read(SILVER), tables.read(DIM_DATE))
    file_counts = trips.groupBy(BY_DATE_KEY, "first_file").count().groupBy(BY_DATE_KEY)
    top_files = broadcast(
        materialize(file_counts.agg(max_by("first_file", "count").alias("_usual")))
    )
    overrides = trips.join(top_files, BY_DATE_KEY).filter(
        "first_file IS DISTINCT FROM _usual"
    )
    overrides = materialize(
        overrides.selectExpr("trip_id", "first_file", "true AS _other")
    )
    facts = tables.read(FACTS)
    unmatched, candidates = KeyFilter(overrides, ["trip_id"]).split(facts, ["trip_id"])
    joined = union_by_name(
        [unmatched, candidates.join(overrides, "trip_id", "left")]
    ).join(top_files, BY_DATE_KEY)
    return joined.select(
        *facts.columns, expr("if(_other, first_file, _usual) AS first_file")
    )


def stored_calendar(tables: Snapshot) -> Calendar:
    """Return the calendar of the stored date dimension, or the 2024 calendar if there is none."""
    if DIM_DATE not in tables:
        return CALENDAR_2024
    holidays_expr = "sort_array(collect_list(if(is_us_holiday, date, NULL)))"
    min_date, max_date, holidays = (
        tables.read(DIM_DATE)
        .selectExpr("min(date)", "max(date)", holidays_expr)
        .first()
    )
    return Calendar(Period(min_date, max_date + timedelta(days=1)), tuple(holidays))


def build_dimensions(
    release: Release,
    zone_lookup: DataFrame,
    zone_snapshots: DataFrame | None = None,
    calendar: Calendar | None = None,
    reset_zones: bool = False,
) -> Dimensions:
    """Write the four dimension tables. ``calendar`` defaults to the stored calendar.

    An existing zone dimension keeps its history and keys, with ``zone_snapshots`` merged in.
    It is initialized from ``zone_lookup`` if it does not exist or ``reset_zones`` is set.
    """
    calendar = calendar or stored_calendar(release)

    def build_zones() -> None:
        if reset_zones or DIM_ZONE not in release:
            load_zones(release, zone_lookup)
        if zone_snapshots is not None:
            merge_zones(release, zone_snapshots)

    spark = release.spark
    run_concurrently(
        spark,
        build_zones,
        lambda: release.replace(DIM_DATE, date_dimension(spark, calendar)),
        lambda: release.replace(DIM_VENDOR, vendor_dimension(spark)),
        lambda: release.replace(DIM_PAYMENT, payment_dimension(spark)),
    )
    return read_dimensions(release)


def build_gold(
    warehouse: Warehouse,
    zone_lookup: DataFrame,
    zone_snapshots: DataFrame | None = None,
    calendar: Calendar | None = None,
    reset_zones: bool = False,
) -> DataFrame:
    """Rebuild the star schema from Silver, publish it if valid and return the check results."""
    with warehouse.release() as release:
        dims, trips = run_concurrently(
            release.spark,
            lambda: build_dimensions(
                release, zone_lookup, zone_snapshots, calendar, reset_zones
            ),
            lambda: number_trips(release.read(SILVER), rows=count_merged_rows(release)),
        )
        facts = resolve_facts(trips, dims).selectExpr(*FACT_COLUMNS)
        # Key assignment already range-partitions by pickup time, so no second shuffle is needed.
        release.replace(FACTS, facts, BY_DATE_KEY, clustered=True)
        release.marks[ZONES_RESOLVED_THROUGH] = max_zone_key(dims.zone)
        release.marks[SILVER_SYNC_MARK] = release.last_writes(SILVER)
        results = audit_gold(release)
        release.marks[LAST_TRIP_KEY] = (
            results.filter("check_name = 'grain'").first().rows_checked
        )
        return results


def publish_star(warehouse: Warehouse, star: Star) -> DataFrame:
    """Write a prebuilt star schema and publish it only if it passes the data quality checks.

    Returns the check results. If any check fails, raises ``InvariantError`` with all results and
    leaves the published tables unchanged.
    """
    dims = star.dims
    tables = {
        DIM_DATE: dims.date,
        DIM_VENDOR: dims.vendor,
        DIM_PAYMENT: dims.payment,
        DIM_ZONE: dims.zone,
    }
    with warehouse.release() as release:
        run_concurrently(
            release.spark,
            partial(release.replace, FACTS, star.facts, BY_DATE_KEY),
            *(partial(release.replace, name, df) for name, df in tables.items()),
        )
        for mark in (ZONES_RESOLVED_THROUGH, SILVER_SYNC_MARK, LAST_TRIP_KEY):
            release.marks.pop(mark, None)
        return audit_gold(release)


def audit_gold(tables: Snapshot) -> DataFrame:
    """Validate the stored star schema against Silver. Return the results, or raise on failure."""
    return require_passed(gold_checks(read_star(tables), tables.read(SILVER)))


def gold_checks(star: Star, silver: DataFrame) -> DataFrame:
    """Reconcile row count and total amount with Silver, and check referential integrity.

    The row count is needed because losing both a charge and its refund leaves the sum unchanged.
    """
    facts, dims = star.facts, star.dims
    for foreign_key, dimension, primary_key in (
        ("date_sk", broadcast(dims.date), "date_sk"),
        ("pickup_zone_sk", dims.zone_to_join, "zone_sk"),
        ("dropoff_zone_sk", dims.zone_to_join, "zone_sk"),
        ("vendor_sk", broadcast(dims.vendor), "vendor_sk"),
        ("payment_sk", broadcast(dims.payment), "payment_sk"),
    ):
        facts = mark_orphans(facts, foreign_key, dimension, primary_key)
    violation_exprs = {
        "keys_not_null": any_of(f"{key} IS NULL" for key in DIMENSION_KEYS),
        "fk_date": "orphan_date_sk",
        "fk_zone": "orphan_pickup_zone_sk OR orphan_dropoff_zone_sk",
        "fk_vendor": "orphan_vendor_sk",
        "fk_payment": "orphan_payment_sk",
    }
    return check_suite(
        check_totals(
            facts,
            silver,
            violation_exprs,
            grain="count(*)",
            money="sum(total_amount) * 100",
        ),
        check_one_current("one_current", dims.zone, "location_id"),
    )


def max_zone_key(zones: DataFrame) -> int:
    """Return the maximum surrogate key in the zone dimension."""
    return zones.selectExpr("max(zone_sk)").collect()[0][0]
