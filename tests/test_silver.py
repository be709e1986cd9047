"""Test Silver's pre-publish checks and that incremental updates match a full rebuild."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr

from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    parse_date,
    make_source_df,
    stopped_at_release,
    make_trip,
)
from tests.compare import assert_same_rows, collect_rows
from tripledger import Period, SilverPolicy, Warehouse
from tripledger.operators.checks import InvariantError
from tripledger.plans import silver_updates, telemetry
from tripledger.plans.silver import QUARANTINE, SILVER, build_silver, publish_silver
from tripledger.plans.trips import clean_trips, quarantined_trips

ROWS = [
    make_trip("2024-01-05"),
    make_trip("2024-01-10", passenger_count=None),
    make_trip("2024-01-10 12:00"),
    *[make_trip(minutes=800, passenger_count=count) for count in (None, 3, 3)],
    make_trip(minutes=800, trip_distance=250.0),
    make_trip("2024-02-02", source_file=FEBRUARY),
    make_trip("2024-01-05", source_file=FEBRUARY),
    make_trip("2024-01-10", source_file=FEBRUARY),
    make_trip(minutes=0, source_file=FEBRUARY),
    make_trip("2001-01-01", source_file=MARCH),
    make_trip("2024-02-03", source_file=MARCH),
]


@pytest.fixture
def raw(spark):
    return make_source_df(spark, "raw_trips", ROWS)


def assert_equals_rebuild(warehouse, raw_df, policy=SilverPolicy()):
    assert_same_rows(warehouse.read(SILVER), clean_trips(raw_df, policy))
    assert_same_rows(warehouse.read(QUARANTINE), quarantined_trips(raw_df, policy))


def test_publish_rejects_data_violating_all_seven_invariants(spark, warehouse, raw):
    build_silver(warehouse, raw)
    # Deliberately corrupt both the clean and quarantine tables.
    lenient_df = clean_trips(raw, SilverPolicy(max_minutes=900))
    null_columns = {
        "partition_date": expr("date(NULL)"),
        "dq_flags": expr("NULL::array<string>"),
    }
    clean_df = lenient_df.union(lenient_df).withColumns(null_columns)
    quarantine_df = quarantined_trips(raw).withColumn(
        "quarantine_flags", null_columns["dq_flags"]
    )
    with pytest.raises(InvariantError) as exc_info:
        publish_silver(warehouse, raw, clean_df, quarantine_df)

    assert exc_info.value.failed == {
        "conservation": 8,
        "no_overlap": 6,
        "quarantine_has_reason": 5,
        "flags_not_null": 14,
        "no_impossible_in_clean": 2,
        "partition_matches_pickup": 14,
        "trip_id_unique": 7,
    }
    assert_equals_rebuild(Warehouse(spark, warehouse.root), raw)


def test_incremental_merge_resumes_after_interruption(spark, warehouse, raw):
    build_silver(warehouse, raw.filter(col("source_file") == JANUARY))
    (unchanged_partition,) = [
        path for path in warehouse.folders(SILVER) if path.endswith("2024-01-05")
    ]
    with stopped_at_release(2):
        silver_updates.merge_deliveries(warehouse, raw)
    restarted = Warehouse(spark, warehouse.root)
    silver_updates.merge_deliveries(restarted, raw)
    silver_updates.merge_deliveries(restarted, raw)

    assert restarted.version == 3
    assert unchanged_partition in restarted.folders(SILVER)
    assert_equals_rebuild(restarted, raw)


def test_month_rebuild_clears_stale_partitions_and_preserves_other_months(
    spark, warehouse, raw
):
    stale_df = make_source_df(spark, "raw_trips", [*ROWS[:-1], make_trip("2024-02-29")])
    warehouse.publish(SILVER, clean_trips(stale_df), "partition_date")
    other_partitions = {
        path for path in warehouse.folders(SILVER) if "date=2024-02" not in path
    }
    silver_updates.rebuild_period(warehouse, raw, Period.month(2024, 2))

    assert len(other_partitions) == 3 and other_partitions < set(
        warehouse.folders(SILVER)
    )
    assert_same_rows(warehouse.read(SILVER), clean_trips(raw))


def doubles_trips(source, policy, **_layout):
    return clean_trips(source, policy).union(clean_trips(source, policy))


def loses_trips(source, policy, **_layout):
    return clean_trips(source, policy).filter("month(pickup_ts) <> 2")


def test_invalid_month_rebuild_is_not_published(warehouse, raw):
    warehouse.publish(SILVER, clean_trips(raw), "partition_date")
    with mock.patch.object(silver_updates, "clean_trips", doubles_trips):
        with pytest.raises(InvariantError, match="trip_id_unique"):
            silver_updates.rebuild_period(warehouse, raw, Period.month(2024, 2))
    assert_same_rows(warehouse.read(SILVER), clean_trips(raw))


@pytest.mark.parametrize("fault", [doubles_trips, loses_trips])
def test_invalid_merge_is_not_published(warehouse, raw, fault):
    january_df = raw.filter(col("source_file") == JANUARY)
    build_silver(warehouse, january_df)
    with mock.patch.object(silver_updates, "clean_trips", fault):
        with pytest.raises(InvariantError, match="conservation"):
            silver_updates.merge_deliveries(warehouse, raw)
    assert_equals_rebuild(warehouse, january_df)


def test_merge_keeps_replayed_limits_and_policy_changes_reflag_existing_trips(
    spark, warehouse, raw
):
    relaxed_policy = SilverPolicy(max_minutes=1440)
    redelivered_df = make_source_df(
        spark, "raw_trips", [*ROWS, make_trip(minutes=800, source_file="update")]
    )
    build_silver(warehouse, raw)
    with warehouse.release() as release:
        silver_updates.replay_quarantine(release, raw, relaxed_policy)
    reopened = Warehouse(spark, warehouse.root)
    with pytest.raises(ValueError, match="other quarantine limits"):
        silver_updates.merge_deliveries(reopened, redelivered_df, SilverPolicy())
    silver_updates.merge_deliveries(reopened, redelivered_df)
    assert_equals_rebuild(reopened, redelivered_df, relaxed_policy)

    for overrides in (
        {"later_periods": (Period.month(2001, 1),)},
        {"documented_vendors": (2,)},
    ):
        with reopened.release() as release:
            silver_updates.apply_policy(release, replace(relaxed_policy, **overrides))
        assert_equals_rebuild(
            reopened, redelivered_df, replace(relaxed_policy, **overrides)
        )


def test_quarantine_replay_matches_rebuild_with_relaxed_limit(warehouse, raw):
    def replay(policy):
        with warehouse.release() as release:
            return silver_updates.replay_quarantine(release, raw, policy)

    relaxed_policy = SilverPolicy(max_minutes=1440)
    build_silver(warehouse, raw)
    released_df = replay(relaxed_policy)

    assert collect_rows(released_df.select("passenger_count", "released_rows")) == [
        (3, 3)
    ]
    assert replay(relaxed_policy).isEmpty()
    with pytest.raises(InvariantError, match="no_impossible_in_clean"):
        replay(SilverPolicy())
    assert_equals_rebuild(warehouse, raw, relaxed_policy)


def test_rerun_overwrites_only_its_own_telemetry_even_when_empty(spark, warehouse):
    def record_telemetry(run_date, *rows):
        raw_df = make_source_df(spark, "raw_trips", list(rows))
        with warehouse.release() as release:
            counts_df = telemetry.rule_counts(
                clean_trips(raw_df), quarantined_trips(raw_df)
            )
            telemetry.record_run(release, counts_df, parse_date(run_date))

    record_telemetry("2024-04-02", *[make_trip(vendorid=6), make_trip(minutes=0)] * 2)
    record_telemetry("2024-04-03", make_trip(passenger_count=0))
    record_telemetry("2024-04-03", make_trip())
    assert_same_rows(
        warehouse.read(telemetry.DQ_HISTORY).drop("partition_month"),
        [
            (parse_date("2024-04-02"), "UNKNOWN_VENDOR", "keep", 1),
            (parse_date("2024-04-02"), "IMPOSSIBLE_DURATION", "quarantine", 2),
        ],
    )
