"""Incremental fact table updates that preserve surrogate keys.

When Silver, the calendar or the zones change, :func:`sync_facts` recomputes the facts for the
affected dates and writes the differences.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from tripledger.config import Calendar, SilverPolicy
from tripledger.functions.values import any_of
from tripledger.operators.checks import require_passed
from tripledger.operators.key_filter import possible_matches
from tripledger.operators.lookup import UNKNOWN_KEY
from tripledger.operators.reshape import union_by_name
from tripledger.plans.gold import (
    BY_DATE_KEY,
    DIM_DATE,
    FACTS,
    LAST_TRIP_KEY,
    SILVER_SYNC_MARK,
    ZONES_RESOLVED_THROUGH,
    gold_checks,
    max_zone_key,
    read_dimensions,
    stored_calendar,
)
from tripledger.plans.silver import BY_PICKUP_DATE, SILVER, record_telemetry
from tripledger.plans.silver_updates import (
    apply_policy,
    merge_trips,
    pending_deliveries,
    replay_quarantine,
)
from tripledger.plans.star import (
    FACT_COLUMNS,
    ZONE_ROLES,
    Dimensions,
    Star,
    date_dimension,
    number_trips,
    resolve_facts,
    with_zone_keys,
)
from tripledger.plans.zones import DIM_ZONE
from tripledger.session import run_concurrently
from tripledger.sources.warehouse import (
    Release,
    Warehouse,
    in_partitions,
    collect_partition_values,
    find_changed_partitions,
)

REKEYED = "fact_trip_rekeyed"

_KEYS = ("trip_sk", "trip_id")


def sync_facts(
    release: Release, merged: DataFrame | None = None, also: Iterable[str | None] = ()
) -> DataFrame:
    """Sync the facts with Silver partitions written since the last sync, plus those in ``also``.

    Only those dates are read and validated by the eight Gold checks, but dates outside the calendar
    are treated as one partition. New trips, including late arrivals, get keys after the highest
    ``trip_sk`` ever assigned. Returns the changed facts' keys with ``before`` and ``after`` structs
    (null for inserts and deletes respectively). The result is readable until the release ends.

    If a single merge is the only change, pass its trips as ``merged`` to avoid comparing the other
    trips in those partitions.
    """
    dims = read_dimensions(release)
    key_by_date = _date_keys(dims)
    affected_keys = {
        key_by_date.get(day, UNKNOWN_KEY) for day in (*_stale_dates(release), *also)
    }
    dates = [
        day
        for day in release.partitions(SILVER)
        if key_by_date.get(day, UNKNOWN_KEY) in affected_keys
    ]
    trips = release.read(SILVER, dates)
    last_trip_sk = _last_trip_key(release)

    value_struct = struct(*(name for name in FACT_COLUMNS if name not in _KEYS))
    source_trips = trips.withColumn("is_new", lit(False)) if merged is None else merged
    expected = resolve_facts(source_trips, dims).withColumn(
        "trip_sk", lit(None).cast("long")
    )
    stored = (
        release.read(FACTS, affected_keys) if FACTS in release else expected.limit(0)
    )
    if merged is not None and FACTS in release:
        stored = possible_matches(stored, merged.filter("NOT is_new"), ["trip_id"])
    inserts, candidates = (
        expected.filter(condition).select(
            "trip_id", "pickup_ts", value_struct.alias("after")
        )
        for condition in ("is_new", "NOT is_new")
    )
    joined = candidates.join(
        stored.select(*_KEYS, value_struct.alias("before")), "trip_id", "full"
    )
    differences = release.stage(joined.filter("before IS DISTINCT FROM after"))
    inserts = inserts.union(
        differences.filter("trip_sk IS NULL").select(*inserts.columns)
    )
    modified = differences.filter("trip_sk IS NOT NULL").drop("pickup_ts")
    insert_count, modified_count = run_concurrently(
        release.spark, inserts.count, modified.count
    )

    if modified_count:
        updates = modified.filter("after IS NOT NULL").select(*_KEYS, "after.*")
        stale_keys = modified.select("trip_sk", f"before.{BY_DATE_KEY}")
        release.upsert(FACTS, updates, ["trip_sk"], BY_DATE_KEY, stale_keys)
    # Key assignment already range-partitions by pickup time, so no second shuffle is needed.
    keyed_inserts = number_trips(inserts, after=last_trip_sk, rows=insert_count)
    inserted = release.insert(
        FACTS, keyed_inserts.select(*_KEYS, "after.*"), BY_DATE_KEY
    )
    require_passed(gold_checks(Star(release.read(FACTS, affected_keys), dims), trips))
    release.marks[LAST_TRIP_KEY] = last_trip_sk + insert_count
    release.marks[SILVER_SYNC_MARK] = release.last_writes(SILVER)
    return union_by_name(
        [modified, inserted.select(*_KEYS, value_struct.alias("after"))]
    )


def load_deliveries(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    policy: SilverPolicy | None = None,
    days: Calendar | None = None,
) -> None:
    """Load each new ``source_file`` from ``raw`` (default: Bronze) into Silver and the fact table.

    First applies ``policy`` to the stored trips and extends the calendar with ``days``, if given,
    and syncs the facts with those and any other pending Silver changes. Both layers are then
    validated and committed atomically per file, so a restart neither reuses nor skips a
    surrogate key.
    """
    with warehouse.release() as release:
        if policy:
            apply_policy(release, policy)
        affected_dates = _extend_calendar(release, days) if days else []
        if SILVER in release and (affected_dates or _stale_dates(release)):
            sync_facts(release, also=affected_dates)
    for delivery in pending_deliveries(warehouse, raw):
        with warehouse.release() as release:
            merge_trips(release, delivery, downstream=partial(sync_facts, release))


def release_quarantined(
    warehouse: Warehouse,
    raw: DataFrame,
    policy: SilverPolicy,
    run_date: date | None = None,
) -> DataFrame:
    """Reprocess quarantined trips under a relaxed policy and sync the fact table if it exists."""
    with warehouse.release() as release:
        recovered_trips = replay_quarantine(release, raw, policy)
        record_telemetry(release, run_date)
        if FACTS in release:
            sync_facts(release)
    return recovered_trips


def rekey_facts(warehouse: Warehouse) -> DataFrame:
    """Update the zone keys of facts affected by late-arriving zone dimension changes.

    Reads only dates from the earliest new zone version onward, and rewrites only partitions with
    changed facts. Writes and returns a report of the changed facts with their old and new keys.
    """
    with warehouse.release() as release:
        zones = release.read(DIM_ZONE)
        last_resolved_sk = release.marks.get(ZONES_RESOLVED_THROUGH, 0)
        (start_date,) = (
            zones.filter(col("zone_sk") > last_resolved_sk)
            .agg(F.min("valid_from"))
            .first()
        )
        dates = [
            day
            for day in release.partitions(SILVER)
            if start_date and not _is_partition_before(day, start_date)
        ]
        rekeyed_dfs, rekeyed_dates = _rekey_in_place(
            release, set(dates) - _stale_dates(release)
        )
        key_exprs = [
            f"{struct_col}.{role} AS {prefix}_{role}"
            for role in ZONE_ROLES
            for struct_col, prefix in (("before", "old"), ("after", "new"))
        ]
        changed = sync_facts(release, also=set(dates) - rekeyed_dates)
        changed = changed.selectExpr(
            "trip_id", "after.date_sk", *key_exprs, "after.total_amount"
        )
        report = (
            union_by_name([changed, *rekeyed_dfs])
            .filter(_zone_key_changed())
            .select(*changed.columns)
        )
        release.replace(REKEYED, report)
        release.marks[ZONES_RESOLVED_THROUGH] = max_zone_key(zones)
    return warehouse.read(REKEYED)


def _rekey_in_place(
    release: Release, dates: set[str]
) -> tuple[list[DataFrame], set[str]]:
    """Rewrite the fact partitions for ``dates`` with updated zone keys, avoiding a shuffle.

    A date is rekeyed only if the new keys match those resolved from Silver, which excludes dates
    outside the calendar. Returns the rekeyed facts with their old and new keys, and their dates.
    """
    dims = read_dimensions(release)
    key_by_date = {
        day: str(key) for day, key in _date_keys(dims).items() if day in dates
    }
    if not key_by_date:
        return [], set()
    trips = release.read(SILVER, key_by_date)
    stored = release.read(FACTS, key_by_date.values())
    enriched = _with_locations(release, stored, trips, dims)
    enriched = enriched.withColumnsRenamed({role: f"old_{role}" for role in ZONE_ROLES})
    facts = with_zone_keys(enriched, dims.zone_to_join)
    facts = facts.withColumns({f"new_{role}": col(role) for role in ZONE_ROLES})

    compare_cols = ["trip_id", BY_DATE_KEY, *ZONE_ROLES]
    expected = resolve_facts(trips, dims).select(*compare_cols)
    mismatched_partitions, changed_partitions = run_concurrently(
        release.spark,
        lambda: find_changed_partitions(
            facts.select(*compare_cols), expected, BY_DATE_KEY
        ),
        lambda: collect_partition_values(
            facts.filter(_zone_key_changed()), BY_DATE_KEY
        ),
    )
    key_by_date = {
        day: key for day, key in key_by_date.items() if key not in mismatched_partitions
    }
    target_partitions = set(changed_partitions) - set(mismatched_partitions)
    replacement_rows = facts.filter(
        in_partitions(col(BY_DATE_KEY), target_partitions)
    ).select(*stored.columns)
    release.append(
        FACTS,
        replacement_rows,
        BY_DATE_KEY,
        instead_of=target_partitions,
        clustered=True,
    )
    star = Star(release.read(FACTS, key_by_date.values()), dims)
    require_passed(gold_checks(star, release.read(SILVER, key_by_date)))
    return [facts.filter(in_partitions(col(BY_DATE_KEY), key_by_date.values()))], set(
        key_by_date
    )


def _with_locations(
    release: Release, facts: DataFrame, trips: DataFrame, dims: Dimensions
) -> DataFrame:
    """Add the pickup date and both location IDs, joining to Silver only for unknown zones."""
    has_unknown_zone = any_of(f"{role} = {UNKNOWN_KEY}" for role in ZONE_ROLES)
    date_lookup = dims.date.selectExpr(BY_DATE_KEY, f"date AS {BY_PICKUP_DATE}")
    known_zone_facts = facts.filter(~has_unknown_zone).join(
        broadcast(date_lookup), BY_DATE_KEY, "left"
    )
    for role, location_col in ZONE_ROLES.items():
        zones = dims.zone_to_join.selectExpr(
            f"zone_sk AS {role}", f"location_id AS {location_col}"
        )
        known_zone_facts = known_zone_facts.join(zones, role, "left")

    # A zone key is unknown if the zone had no version yet when the facts were resolved.
    is_resolved = col("zone_sk") <= release.marks.get(ZONES_RESOLVED_THROUGH, 0)
    earliest_versions = (
        dims.zone_to_join.filter(is_resolved)
        .groupBy("location_id")
        .agg(*(F.min(name).alias(name) for name in ("zone_sk", "valid_from")))
        .withColumn("valid_to", lit(None).cast("date"))
    )
    unmatched_trips = with_zone_keys(trips, earliest_versions).filter(has_unknown_zone)
    trip_locations = unmatched_trips.select(
        "trip_id", BY_PICKUP_DATE, *ZONE_ROLES.values()
    )
    unknown_zone_facts = facts.filter(has_unknown_zone).join(
        trip_locations, "trip_id", "left"
    )
    return known_zone_facts.unionByName(
        release.stage(unknown_zone_facts.hint("rebalance", BY_DATE_KEY))
    )


def _zone_key_changed() -> Column:
    return any_of(f"old_{role} <> new_{role}" for role in ZONE_ROLES)


def _date_keys(dims: Dimensions) -> dict[str | None, int]:
    return dict(dims.date.selectExpr("string(date)", "date_sk").collect())


def _is_partition_before(partition: str, day: date) -> bool:
    # Spark writes years beyond 9999 with a plus sign, which would sort first.
    return not partition.startswith("+") and partition < day.isoformat()


def _stale_dates(release: Release) -> set[str]:
    return release.changed_since(SILVER, release.marks.get(SILVER_SYNC_MARK, {}))


def _last_trip_key(release: Release) -> int:
    if LAST_TRIP_KEY in release.marks or FACTS not in release:
        return release.marks.get(LAST_TRIP_KEY, 0)
    return release.read(FACTS).selectExpr("coalesce(max(trip_sk), 0)").first()[0]


def _extend_calendar(release: Release, days: Calendar) -> list[str | None]:
    """Extend the calendar without gaps. Return the added dates, plus None for the unknown date."""
    current = stored_calendar(release)
    if (extended := current.joined(days)) == current:
        return []
    release.replace(DIM_DATE, date_dimension(release.spark, extended))
    return [None, *map(str, set(extended.period.dates()) - set(current.period.dates()))]
