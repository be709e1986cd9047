"""Test that job sequences on one warehouse match a full build and keep surrogate keys stable."""

from dataclasses import replace
from math import nan

import pytest

from tests.builders import (
    FEBRUARY,
    JANUARY,
    parse_date,
    make_source_df,
    partitions_read,
    stopped_at_release,
    make_trip,
    write_parquet_file,
    zone,
)
from tests.compare import assert_same_rows, collect_rows
from tripledger import Period, Warehouse
from tripledger.config import Calendar
from tripledger.operators.checks import require_passed
from tripledger.plans import bronze, gold, gold_updates, silver, telemetry, zones
from tripledger.plans.refresh import refresh, update
from tripledger.plans.reissue import reissue
from tripledger.plans.star import resolve_facts
from tripledger.plans.trips import clean_trips, quarantined_trips

RUN_DATE = parse_date("2025-02-02")


@pytest.fixture
def deliver(tmp_path):
    def write_trip_file(name, *rows, folder="landing"):
        return {
            name: write_parquet_file(tmp_path / folder / name, "trip_file", list(rows))
        }

    return write_trip_file


@pytest.fixture
def rebuild(warehouse, tmp_path):
    zone_csv = tmp_path / "zones.csv"
    zone_csv.write_text(
        "zone,note,LocationID,borough,service_zone\nQuay,,1,North,Street"
    )
    return lambda files, **options: refresh(
        warehouse, files, str(zone_csv), run_date=RUN_DATE, **options
    )


def assert_equals_full_build(warehouse):
    raw_df = bronze.read_trips(warehouse)
    policy = silver.stored_policy(warehouse)
    stored_dfs = warehouse.read(silver.SILVER), warehouse.read(silver.QUARANTINE)
    clean_df = clean_trips(raw_df, policy)
    star = gold.read_star(warehouse)
    facts_df = star.facts.drop("trip_sk")
    assert_same_rows(stored_dfs[0], clean_df)
    assert_same_rows(stored_dfs[1], quarantined_trips(raw_df, policy))
    assert_same_rows(
        facts_df, resolve_facts(clean_df, star.dims).select(*facts_df.columns)
    )
    assert_same_rows(
        warehouse.read(telemetry.DQ_RESULTS), telemetry.flag_counts(clean_df, RUN_DATE)
    )
    require_passed(silver.silver_checks(raw_df, *stored_dfs, policy))
    gold.audit_gold(warehouse)


def keys(warehouse, *columns):
    return sorted(collect_rows(warehouse.read(gold.FACTS).select("trip_sk", *columns)))


def test_update_syncs_gold_after_standalone_silver_build(warehouse, deliver, rebuild):
    rebuild(deliver(JANUARY, make_trip("2024-01-20")))
    february_files = deliver(FEBRUARY, make_trip("2024-02-20"), make_trip("2024-01-05"))
    bronze.land_files(warehouse, february_files)
    silver.build_silver(warehouse, bronze.read_trips(warehouse))
    update(warehouse, february_files, run_date=RUN_DATE)

    assert keys(warehouse, "date_sk") == [(1, 20240120), (2, 20240105), (3, 20240220)]
    assert_equals_full_build(warehouse)


def test_refresh_preserves_zone_history_unless_reset(
    spark, warehouse, deliver, rebuild
):
    files = deliver(
        JANUARY,
        make_trip("2024-01-20"),
        make_trip("2024-02-20"),
        make_trip("2024-03-20"),
    )
    rebuild(files)
    with warehouse.release() as release:
        zones.merge_zones(
            release, make_source_df(spark, "zone_snapshots", [zone(1, "2024-02-01")])
        )
    gold_updates.rekey_facts(warehouse)
    zones.correct_zone(warehouse, 1, {"borough": "South"}, parse_date("2024-03-01"))
    history_df = warehouse.read(zones.DIM_ZONE)
    rebuild(files)

    assert_same_rows(warehouse.read(zones.DIM_ZONE), history_df)
    assert keys(warehouse, "pickup_zone_sk") == [(1, 1), (2, 2), (3, 3)]
    rebuild(files, reset_zones=True)
    assert keys(warehouse, "pickup_zone_sk") == [(1, 1), (2, 1), (3, 1)]


def test_late_load_reads_only_new_file_and_affected_partitions(
    warehouse, deliver, rebuild
):
    monthly_files = {}
    for month in range(1, 13):
        pickup = f"2024-{month:02}-10"
        monthly_files |= deliver(
            f"{pickup}.parquet",
            make_trip(pickup, passenger_count=None),
            make_trip(pickup, 0),
        )
    rebuild(monthly_files)
    late_files = deliver(
        "late.parquet",
        make_trip("2024-03-10"),
        make_trip("2024-03-10", 0, tip_amount=nan),
    )
    with partitions_read() as scanned_partitions:
        summary_df = update(warehouse, monthly_files | late_files, run_date=RUN_DATE)

    assert scanned_partitions[bronze.BRONZE_TRIPS] == {
        bronze.delivery_key("late.parquet")
    }
    assert (
        scanned_partitions[silver.SILVER]
        == scanned_partitions[silver.QUARANTINE]
        == {"2024-03-10"}
    )
    assert scanned_partitions[gold.FACTS] == {"20240310"}
    loss_columns = ["row_count", "lost_tip_amount", "lost_total_amount"]
    assert_same_rows(summary_df.select(*loss_columns), [(2, 1, 0), *[(2, 0, 0)] * 12])
    assert collect_rows(warehouse.read(silver.TYPING_LOSSES).select(*loss_columns)) == [
        (26, 1, 0)
    ]
    assert_equals_full_build(warehouse)


def test_calendar_extension_updates_existing_trips_across_restarts(
    spark, warehouse, deliver, rebuild
):
    def restart():
        calendar = Calendar.federal(
            Period(parse_date("2026-01-01"), parse_date("2027-01-01"))
        )
        policy = replace(
            silver.stored_policy(warehouse), later_periods=(Period.month(2026, 1),)
        )
        update(
            reopened := Warehouse(spark, warehouse.root),
            files,
            policy,
            RUN_DATE,
            calendar,
        )
        return reopened

    rebuild(
        deliver(
            JANUARY,
            make_trip("2025-07-04"),
            make_trip("2026-01-02"),
            make_trip("2043-01-01"),
        )
    )
    files = deliver(
        "tripdata_2026-01.parquet", make_trip("2026-01-01"), make_trip("2026-01-02")
    )
    for _ in range(3):
        with stopped_at_release(2):
            restart()
    updated_warehouse = restart()

    expected = [(1, 20250704, 1), (2, 20260102, 0), (3, -1, 1), (4, 20260101, 0)]
    assert keys(updated_warehouse, "date_sk", "dq_flag_count") == expected
    assert updated_warehouse.read(gold.DIM_DATE).count() == 366 + 365 + 365 + 1
    assert restart().folders(gold.FACTS) == updated_warehouse.folders(gold.FACTS)
    assert_equals_full_build(updated_warehouse)


def test_reissue_deletes_only_trips_absent_from_other_files(
    warehouse, deliver, rebuild
):
    original_rows = [
        make_trip("2024-01-05"),
        make_trip("2024-01-06"),
        make_trip("2024-01-30"),
        make_trip(minutes=0),
    ]
    rebuild(
        deliver(JANUARY, *original_rows)
        | deliver(FEBRUARY, make_trip("2024-01-06", passenger_count=3))
    )
    corrected_path = deliver(
        JANUARY, make_trip("2024-01-05"), make_trip("2024-01-07"), folder="fixed"
    )[JANUARY]
    with stopped_at_release(1):
        reissue(warehouse, JANUARY, corrected_path, RUN_DATE)
    changes_df = reissue(warehouse, JANUARY, corrected_path, RUN_DATE)
    version = warehouse.version

    actual_df = changes_df.select("change", "trip_sk", "passenger_count")
    assert_same_rows(actual_df, [("updated", 2, 3), ("removed", 3, 1), ("added", 4, 1)])
    assert warehouse.read(bronze.SUPERSEDED).count() == len(original_rows)
    assert_equals_full_build(warehouse)
    assert_same_rows(
        reissue(warehouse, JANUARY, corrected_path, RUN_DATE), changes_df.limit(0)
    )
    assert warehouse.version == version
    with pytest.raises(LookupError, match="has not been landed"):
        reissue(warehouse, "unknown.parquet", corrected_path)
