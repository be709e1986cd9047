"""The full Silver build and the seven invariant checks that must pass before it is published."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit

from tripledger.config import DEFAULT_POLICY, SilverPolicy
from tripledger.functions.clock import event_date
from tripledger.operators.checks import (
    check_row_reconciliation,
    check_disjoint,
    check_rows,
    check_suite,
    check_unique_key,
    require_passed,
)
from tripledger.operators.key_filter import split_duplicate_candidates
from tripledger.operators.reshape import union_by_name
from tripledger.operators.rules import any_rule
from tripledger.plans.bronze import landed_summaries, read_trips
from tripledger.plans.telemetry import file_summaries, record_run, rule_counts
from tripledger.plans.trips import (
    BUSINESS_KEY,
    SILVER_COLUMNS,
    clean_trips,
    quarantine_rules,
    quarantined_trips,
    submitted_trips,
)
from tripledger.session import run_concurrently
from tripledger.sources.warehouse import Release, Snapshot, Warehouse, in_partitions

SILVER = "silver_trip"
QUARANTINE = "silver_trip_quarantine"
MERGED_FILES = "silver_trip_files"
RULE_COUNTS = "dq_results_by_date"
TYPING_LOSSES = "dq_typing_losses"
BY_PICKUP_DATE = "partition_date"

POLICY = "silver.policy"


def read_silver(tables: Snapshot) -> DataFrame:
    """Read the Silver trips, excluding columns used only by incremental merges."""
    return tables.read(SILVER).selectExpr(*SILVER_COLUMNS)


def stored_policy(tables: Snapshot) -> SilverPolicy:
    """Return the policy used to validate the stored trips, or the default if none is recorded."""
    return SilverPolicy.from_plain(tables.marks.get(POLICY, DEFAULT_POLICY.to_plain()))


def count_merged_rows(tables: Snapshot) -> int | None:
    """Return Silver's source row count, including duplicates and rejects, or None if unrecorded."""
    summaries = tables.get(MERGED_FILES)
    return None if summaries is None else summaries.agg(F.sum("row_count")).first()[0]


def build_silver(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    policy: SilverPolicy | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the Silver, quarantine and telemetry tables from raw trips; return the check results.

    If ``raw`` is omitted, trips are read from Bronze and file summaries from earlier builds are
    reused, saving one scan of those files. ``policy`` defaults to the stored policy.
    """
    policy = policy or stored_policy(warehouse)
    raw, summarise = (
        (read_trips(warehouse), landed_summaries) if raw is None else (raw, None)
    )
    clean = clean_trips(raw, policy, by_date=True)
    quarantine = quarantined_trips(raw, policy)
    return publish_silver(
        warehouse,
        raw,
        clean,
        quarantine,
        policy,
        run_date,
        clustered=True,
        summarise=summarise,
    )


def publish_silver(
    warehouse: Warehouse,
    raw: DataFrame,
    clean: DataFrame,
    quarantine: DataFrame,
    policy: SilverPolicy = DEFAULT_POLICY,
    run_date: date | None = None,
    clustered: bool = False,
    summarise: Callable[[Release], DataFrame] | None = None,
) -> DataFrame:
    """Stage the tables, validate the written data, and publish only if all checks pass.

    Returns the check results. If any check fails, raises ``InvariantError`` with all results and
    leaves the published tables unchanged. ``run_date`` labels the telemetry and defaults to today.
    ``summarise`` optionally supplies the ``file_summaries`` of ``raw`` more cheaply than a scan.
    """
    summarise = summarise or (lambda release: file_summaries(raw))
    with warehouse.release() as release:
        release.marks[POLICY] = policy.to_plain()
        run_concurrently(
            release.spark,
            lambda: release.replace(SILVER, clean, BY_PICKUP_DATE, clustered),
            lambda: release.replace(QUARANTINE, quarantine, BY_PICKUP_DATE),
            lambda: release.replace(MERGED_FILES, summarise(release)),
        )
        staged = release.read(SILVER), release.read(QUARANTINE)
        results, _ = run_concurrently(
            release.spark,
            lambda: require_passed(silver_checks(raw, *staged, policy)),
            lambda: record_telemetry(release, run_date),
        )
    return results


def record_telemetry(release: Release, run_date: date | None = None) -> None:
    """Record rule counts and cast losses for all stored data as of ``run_date`` (default: today).

    Only the pickup date partitions that changed since the last recorded run are recounted.
    """
    run_date, dates = run_date or date.today(), set()
    for table in (SILVER, QUARANTINE):
        dates |= release.changed_since(
            table, release.marks.get(f"telemetry.{table}", {})
        )
        release.marks[f"telemetry.{table}"] = release.last_writes(table)

    def record_rule_counts() -> None:
        counts = rule_counts(
            release.read(SILVER, dates), release.read(QUARANTINE, dates)
        )
        if RULE_COUNTS in release:
            is_unchanged = ~in_partitions(col(BY_PICKUP_DATE), dates)
            counts = counts.union(release.read(RULE_COUNTS).filter(is_unchanged))
        release.replace(RULE_COUNTS, counts.hint("rebalance"))
        record_run(release, release.read(RULE_COUNTS), run_date)

    def record_cast_losses() -> None:
        summaries = release.read(MERGED_FILES).drop("source_file")
        totals = summaries.agg(
            *(F.sum(name).alias(name) for name in summaries.columns)
        ).fillna(0)
        run_totals = totals.withColumn("run_date", lit(run_date))
        release.append(
            TYPING_LOSSES, run_totals, "run_date", instead_of=[run_date], clustered=True
        )

    run_concurrently(release.spark, record_rule_counts, record_cast_losses)


def silver_checks(
    raw: DataFrame,
    clean: DataFrame,
    quarantine: DataFrame,
    policy: SilverPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Check that no source row was lost, duplicated or routed to the wrong table.

    Source row and duplicate counts are recomputed independently of the build being validated.
    """
    unique, candidates = split_duplicate_candidates(raw, BUSINESS_KEY)
    submitted = union_by_name(
        [submitted_trips(candidates, policy), unique.selectExpr("1L AS copies")]
    )
    return check_against_submitted(submitted, clean, quarantine, policy)


def check_against_submitted(
    submitted: DataFrame, clean: DataFrame, quarantine: DataFrame, policy: SilverPolicy
) -> DataFrame:
    """Run the :func:`silver_checks` suite from each trip's ``copies`` and ``is_quarantined``.

    ``is_quarantined`` may be null when ``copies`` is 1, as there are no duplicates to remove.
    """
    source_counts = submitted.selectExpr(
        "copies AS source_rows", "if(is_quarantined, 0, copies - 1) AS collapsed_rows"
    )
    missing_reason = "nvl(array_size(quarantine_flags), 0) = 0"
    row_checks = [
        check_rows(quarantine, quarantine_has_reason=missing_reason),
        check_rows(
            clean,
            flags_not_null="dq_flags IS NULL",
            no_impossible_in_clean=any_rule(quarantine_rules(policy)),
            partition_matches_pickup=~equal_null(
                BY_PICKUP_DATE, event_date("pickup_ts")
            ),
        ),
    ]
    overlap_check, uniqueness_check = run_concurrently(
        clean.sparkSession,
        lambda: check_disjoint("no_overlap", clean, quarantine, ["trip_id"]),
        lambda: check_unique_key("trip_id_unique", clean, ["trip_id"]),
    )
    reconciliation_check = check_row_reconciliation(
        "conservation", source_counts, row_checks
    )
    return check_suite(
        reconciliation_check, overlap_check, *row_checks, uniqueness_check
    )
