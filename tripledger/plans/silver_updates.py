"""Incremental updates to the Silver tables.

Each job produces the same result as a full rebuild, and validates the seven invariants on the
affected pickup dates before anything is published.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from tripledger.config import Period, SilverPolicy
from tripledger.functions.clock import event_date
from tripledger.operators.checks import require_passed
from tripledger.operators.dedup import ascending_sort_key, count_by_key
from tripledger.operators.key_filter import KeyFilter, split_duplicate_candidates
from tripledger.operators.lookup import broadcast_if_small
from tripledger.operators.reshape import union_by_name
from tripledger.operators.rules import (
    flag_array,
    is_quarantined,
    route_clean,
    route_quarantine,
)
from tripledger.plans import bronze
from tripledger.plans.silver import (
    BY_PICKUP_DATE,
    MERGED_FILES,
    POLICY,
    QUARANTINE,
    SILVER,
    check_against_submitted,
    silver_checks,
    stored_policy,
)
from tripledger.plans.telemetry import file_summaries
from tripledger.plans.trips import (
    DROPOFF,
    BLOCKING_KEY,
    PICKUP,
    SURVIVOR_ORDER,
    clean_trips,
    warning_rules,
    quarantine_rules,
    quarantined_trips,
    raw_blocking_key,
    typed_keys,
)
from tripledger.session import run_concurrently
from tripledger.sources.filesystem import TemporaryFolder
from tripledger.sources.scratch import get_checkpoint_dir
from tripledger.sources.warehouse import (
    Release,
    Warehouse,
    in_partitions,
    collect_partition_values,
)
from tripledger.sources.writers import write_parquet

RELEASED = "silver_trip_released"


def merge_trips(
    release: Release,
    raw: DataFrame,
    policy: SilverPolicy | None = None,
    downstream: Callable[[DataFrame], object] = lambda changes: None,
) -> None:
    """Upsert unprocessed raw rows into Silver and append invalid rows to the quarantine table.

    An existing trip is replaced only by a record that sorts strictly before it in
    ``SURVIVOR_ORDER``. Only the incoming pickup-date partitions are read, and only those with a
    replaced trip are rewritten. ``policy`` defaults to the stored policy; a different one is
    applied before the merge. Trips that cannot match the other side skip the join.

    ``downstream`` receives the written trips, with ``is_new``, and runs concurrently with the
    invariant checks.
    """
    policy = apply_policy(release, policy)
    dates = collect_partition_values(typed_keys(raw), BY_PICKUP_DATE)
    existing = _read_stored_partitions(release, dates)
    new_rows, unmatched_stored = raw, []
    if existing:
        overlap_filter = _build_overlap_filter(typed_keys(raw), existing[0])
        new_rows, candidates = overlap_filter.split(raw, raw_blocking_key())
        *unmatched_stored, existing[0] = overlap_filter.split(existing[0], BLOCKING_KEY)

    def merge_clean_trips() -> DataFrame:
        changes = (
            [_upsert_trips(release, clean_trips(candidates, policy), existing[0])]
            if existing
            else []
        )
        inserted = release.insert(
            SILVER, clean_trips(new_rows, policy, by_date=True), BY_PICKUP_DATE
        )
        return union_by_name([inserted.withColumn("is_new", lit(True)), *changes])

    merged, *_ = run_concurrently(
        release.spark,
        merge_clean_trips,
        lambda: release.append(
            QUARANTINE, quarantined_trips(raw, policy), BY_PICKUP_DATE
        ),
        lambda: release.append(MERGED_FILES, file_summaries(raw)),
    )
    run_concurrently(
        release.spark,
        lambda: _require_reconciled(
            release, dates, [typed_keys(raw), *existing], policy, unmatched_stored
        ),
        lambda: downstream(merged),
    )


def merge_deliveries(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    policy: SilverPolicy | None = None,
) -> None:
    """Merge the :func:`pending_deliveries`, publishing one at a time."""
    for delivery in pending_deliveries(warehouse, raw):
        with warehouse.release() as release:
            merge_trips(release, delivery, policy)


def pending_deliveries(
    warehouse: Warehouse, raw: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield a DataFrame for each ``source_file`` not yet merged into Silver, in filename order.

    Rows are read from Bronze unless ``raw`` is given, in which case it is partitioned by delivery
    in a single pass. Either way, reading one delivery does not scan the others.
    """
    spark = warehouse.spark
    merged_files = warehouse.get(MERGED_FILES)
    file_listing = warehouse.read(bronze.LANDED_FILES) if raw is None else raw
    file_names = bronze.delivery_names(file_listing, merged_files)
    if raw is None:
        nonempty_partitions = set(warehouse.partitions(bronze.BRONZE_TRIPS))
        file_names = [
            name
            for name in file_names
            if bronze.delivery_key(name) in nonempty_partitions
        ]
        yield from (bronze.read_trips(warehouse, [name]) for name in file_names)
    elif file_names:
        with TemporaryFolder(spark, get_checkpoint_dir(spark)) as staging_dir:
            pending = bronze.with_delivery_key(
                raw.filter(col("source_file").isin(file_names))
            )
            write_parquet(pending, staging_dir.path, bronze.BY_DELIVERY)
            for key in map(bronze.delivery_key, file_names):
                partition_path = f"{staging_dir.path}/{bronze.BY_DELIVERY}={key}"
                yield spark.read.schema(raw.schema).parquet(partition_path)
    if SILVER not in warehouse:
        # Yield an empty batch so the tables exist for readers even when there are no deliveries.
        yield bronze.read_trips(warehouse, []) if raw is None else raw.limit(0)


def apply_policy(release: Release, policy: SilverPolicy | None) -> SilverPolicy:
    """Store ``policy``, if given, update existing trips' flags, and return the effective policy.

    Changing periods or vendors only affects flags. Changing quarantine thresholds would move trips
    between tables and raises ``ValueError``: replay the quarantine to relax them, or run a full
    rebuild to tighten them.
    """
    old_policy = stored_policy(release)
    policy = policy or old_policy
    if SILVER in release and policy != old_policy:
        if (policy.max_minutes, policy.max_miles) != (
            old_policy.max_minutes,
            old_policy.max_miles,
        ):
            raise ValueError(
                "the stored trips have other quarantine limits; replay or rebuild"
            )
        old_dates, new_dates = (
            {day for period in p.periods for day in period.dates()}
            for p in (old_policy, policy)
        )
        same_vendors = policy.documented_vendors == old_policy.documented_vendors
        dates = old_dates ^ new_dates if same_vendors else release.partitions(SILVER)
        existing = _read_stored_partitions(release, dates)
        flagged = existing[0].withColumn("dq_flags", flag_array(warning_rules(policy)))
        release.append(
            SILVER, flagged, BY_PICKUP_DATE, instead_of=dates, clustered=True
        )
        _require_reconciled(release, dates, existing, policy)
    release.marks[POLICY] = policy.to_plain()
    return policy


def rebuild_dates(release: Release, raw: DataFrame, dates: Collection[object]) -> None:
    """Overwrite the given Silver and quarantine pickup-date partitions from all source files.

    Partitions that no longer have source rows are emptied. Duplicates share a pickup time, so only
    the source rows for these dates need to be shuffled and reconciled.
    """
    source = raw.filter(in_partitions(event_date(PICKUP), dates))
    policy = stored_policy(release)
    clean = clean_trips(source, policy, by_date=True)
    rejected = quarantined_trips(source, policy)
    run_concurrently(
        release.spark,
        lambda: release.append(
            SILVER, clean, BY_PICKUP_DATE, instead_of=dates, clustered=True
        ),
        lambda: release.append(QUARANTINE, rejected, BY_PICKUP_DATE, instead_of=dates),
    )
    require_passed(
        silver_checks(source, *_read_stored_partitions(release, dates), policy)
    )


def rebuild_period(warehouse: Warehouse, raw: DataFrame, period: Period) -> None:
    """Rebuild and publish a period's partitions, limiting the scan of ``raw`` to that period."""
    with warehouse.release() as release:
        rebuild_dates(release, raw.filter(period.holds(PICKUP)), period.dates())


def replay_quarantine(
    release: Release, raw: DataFrame, policy: SilverPolicy
) -> DataFrame:
    """Revalidate quarantined rows with relaxed thresholds and move those that pass into Silver.

    The quarantine table lacks some Silver columns, so released trips are rebuilt from ``raw``.
    They are stored and returned with ``released_rows``, the number of quarantined rows per trip.
    The thresholds are saved for later loads; the invariant checks fail if stored trips exceed them.
    """
    thresholds = {"max_minutes": policy.max_minutes, "max_miles": policy.max_miles}
    relaxed_policy = replace(stored_policy(release), **thresholds)
    rules = quarantine_rules(relaxed_policy)
    quarantine = release.read(QUARANTINE)
    valid_rows = route_clean(quarantine, rules)
    released_keys = release.stage(
        count_by_key(valid_rows, ["trip_id", "pickup_ts", "dropoff_ts"])
    )
    join_condition = expr(f"{PICKUP} = pickup_ts AND {DROPOFF} = dropoff_ts")
    trips = clean_trips(
        raw.join(broadcast_if_small(released_keys), join_condition, "left_semi"), policy
    )
    counts = released_keys.selectExpr("trip_id", "copies AS released_rows")

    release.replace(RELEASED, trips.join(counts, "trip_id"))
    release.append(SILVER, release.read(RELEASED).drop("released_rows"), BY_PICKUP_DATE)
    release.replace(QUARANTINE, route_quarantine(quarantine, rules), BY_PICKUP_DATE)
    require_passed(
        silver_checks(
            raw, release.read(SILVER), release.read(QUARANTINE), relaxed_policy
        )
    )
    release.marks[POLICY] = relaxed_policy.to_plain()
    apply_policy(release, policy)
    return release.read(RELEASED)


def _read_stored_partitions(
    release: Release, dates: Collection[object]
) -> list[DataFrame]:
    """Read the given Silver and quarantine partitions, or return ``[]`` before the first write."""
    return [
        release.read(table, dates)
        for table in (SILVER, QUARANTINE)
        if SILVER in release
    ]


def _build_overlap_filter(incoming: DataFrame, stored: DataFrame) -> KeyFilter:
    """Build a key filter from each date's smaller side; every trip present on both sides passes."""
    sides = [df.select(BY_PICKUP_DATE, *BLOCKING_KEY) for df in (incoming, stored)]
    combined = union_by_name(
        df.withColumn("side", lit(sign)) for df, sign in zip(sides, (1, -1))
    )
    count_diffs = combined.groupBy(BY_PICKUP_DATE).agg(F.sum("side").alias("surplus"))
    smaller_incoming_dates = collect_partition_values(
        count_diffs.filter("surplus < 0"), BY_PICKUP_DATE
    )
    is_incoming_smaller = in_partitions(col(BY_PICKUP_DATE), smaller_incoming_dates)
    return KeyFilter(
        sides[0]
        .filter(is_incoming_smaller)
        .union(sides[1].filter(~is_incoming_smaller)),
        BLOCKING_KEY,
    )


def _upsert_trips(
    release: Release, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Upsert the rows found by :func:`_detect_changes` into Silver and return them."""
    changes = release.stage(_detect_changes(incoming, stored))
    if not changes.isEmpty():
        updates = changes.filter("NOT is_new")
        release.upsert(
            SILVER, changes.drop("is_new"), ["trip_id"], BY_PICKUP_DATE, updates
        )
    return changes


def _require_reconciled(
    release: Release,
    dates: Collection[object],
    typed_inputs: list[DataFrame],
    policy: SilverPolicy,
    unmatched_stored: Collection[DataFrame] = (),
) -> None:
    """Raise unless the given partitions reconcile with their typed inputs, incoming or existing.

    Stored trips known to have no duplicates can be passed as ``unmatched_stored``, and are only
    counted.
    """
    quarantine_flag = is_quarantined(quarantine_rules(policy)).alias("is_quarantined")
    input_rows = union_by_name(
        df.select("trip_id", quarantine_flag, *BLOCKING_KEY) for df in typed_inputs
    )
    unique_rows, candidates = split_duplicate_candidates(input_rows, BLOCKING_KEY)
    unique_counts = [
        df.selectExpr("1L AS copies") for df in (unique_rows, *unmatched_stored)
    ]
    submitted = union_by_name(
        [count_by_key(candidates, ["trip_id", "is_quarantined"]), *unique_counts]
    )
    require_passed(
        check_against_submitted(
            submitted, *_read_stored_partitions(release, dates), policy
        )
    )


def _detect_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming trips to insert (marked ``is_new``) or update in Silver."""
    rank = ascending_sort_key(SURVIVOR_ORDER)
    stored = stored.select(
        "trip_id",
        rank.alias("stored_rank"),
        col("first_file").alias("stored_first_file"),
    )
    is_new = isnull("stored_rank")
    return (
        incoming.join(stored, "trip_id", "left")
        .filter(is_new | (rank < col("stored_rank")))
        .withColumn("first_file", coalesce("stored_first_file", "first_file"))
        .select(*incoming.columns, is_new.alias("is_new"))
    )
