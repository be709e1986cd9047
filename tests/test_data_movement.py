"""Tests that jobs avoid unnecessary shuffles, sorts and staging while returning exact results."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import expr

from tests.builders import FEBRUARY, JANUARY, make_source_df, make_trip, zone
from tests.compare import assert_same_rows
from tripledger.operators import checks, key_filter
from tripledger.operators.lookup import broadcast_anti_join
from tripledger.operators.numbering import number_rows
from tripledger.plans import (
    bronze,
    gold,
    gold_updates,
    reissue,
    silver,
    silver_updates,
    zones,
)
from tripledger.plans.charges import trip_charges
from tripledger.plans.star import number_trips
from tripledger.plans.trips import clean_trips
from tripledger.sources.readers import create_inline_table
from tripledger.sources.warehouse import Release, Warehouse
from tripledger.sources.writers import MAX_OPEN_FILES

TRIPS = [
    make_trip("2024-01-10"),
    make_trip("2024-01-10 12:00"),
    make_trip("2024-01-11"),
]


@pytest.fixture
def staged():
    """Record the row count of each DataFrame staged during the test."""
    original_stage, row_counts = Release.stage, []

    def stage_and_count(release, df):
        staged_df = original_stage(release, df)
        row_counts.append(staged_df.count())
        return staged_df

    with mock.patch.object(Release, "stage", stage_and_count):
        yield row_counts


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_key_filter_has_no_false_negatives(spark):
    df = create_inline_table(spark, zip([1, 1, 2, None, None]), "k int")
    unique_df, candidates_df = key_filter.split_duplicate_candidates(df, ["k"])
    assert_same_rows(unique_df, [(2,)])
    assert_same_rows(candidates_df, [(1,), (1,), (None,), (None,)])
    assert_same_rows(
        key_filter.possible_matches(df, spark.range(3).toDF("k"), ["k"]), df
    )
    with mock.patch.object(key_filter, "MAX_BROADCAST_KEYS", 1):
        unique_df, candidates_df = key_filter.split_duplicate_candidates(df, ["k"])
    assert unique_df.isEmpty()
    assert_same_rows(candidates_df, df)


def test_new_facts_are_written_without_staging(spark, warehouse, staged):
    with warehouse.release() as release:
        gold.build_dimensions(release, make_source_df(spark, "zone_lookup", [zone(1)]))
    gold_updates.load_deliveries(warehouse, make_source_df(spark, "raw_trips", TRIPS))

    facts = warehouse.read(gold.FACTS).select("trip_sk", "date_sk")
    assert_same_rows(facts, [(1, 20240110), (2, 20240110), (3, 20240111)])
    assert sum(staged) == 0


def test_late_arriving_fact_keeps_source_file_within_date_partition(spark, warehouse):
    late_trips = [
        make_trip(pickup, source_file=FEBRUARY)
        for pickup in ("2001-01-01", "2024-01-10 13:00")
    ]
    silver.build_silver(
        warehouse, make_source_df(spark, "raw_trips", [*TRIPS, *late_trips])
    )
    gold.build_gold(warehouse, make_source_df(spark, "zone_lookup", [zone(1)]))

    lineage = gold.facts_with_first_file(warehouse).select("trip_sk", "first_file")
    assert_same_rows(
        lineage, list(enumerate([FEBRUARY, JANUARY, JANUARY, FEBRUARY, JANUARY], 1))
    )


def test_rekey_compares_only_dates_that_differ_from_silver(spark, warehouse, staged):
    silver.build_silver(warehouse, make_source_df(spark, "raw_trips", TRIPS))
    gold.build_gold(warehouse, make_source_df(spark, "zone_lookup", [zone(1), zone(2)]))
    with warehouse.release() as release:
        # Corrupt one fact's foreign key so that it references the wrong zone.
        corrupted_key = expr("if(trip_sk = 3, 2L, pickup_zone_sk)")
        facts = release.read(gold.FACTS).withColumn("pickup_zone_sk", corrupted_key)
        release.replace(gold.FACTS, facts, gold.BY_DATE_KEY)
        updated_zone = zone(1, "2024-01-05", borough="South")
        zones.merge_zones(
            release, make_source_df(spark, "zone_snapshots", [updated_zone])
        )
    staged.clear()
    changed_df = gold_updates.rekey_facts(warehouse)

    keys = changed_df.select("old_pickup_zone_sk", "new_pickup_zone_sk")
    assert_same_rows(keys, [(1, 3), (1, 3), (2, 3)])
    assert_same_rows(warehouse.read(gold.FACTS).select("pickup_zone_sk"), [(3,)] * 3)
    assert sum(staged) == 1


def test_anti_join_fits_dense_keys_within_broadcast_limit(spark):
    df = spark.range(-200, 200)
    keys = spark.range(-200, 200, 3)
    assert_same_rows(broadcast_anti_join(df, keys, max_bytes=200), df.exceptAll(keys))
    assert (
        broadcast_anti_join(df, keys.selectExpr("id * 64 AS id"), max_bytes=200) is None
    )


def test_reissue_compares_rows_only_where_checksums_match(spark):
    # Hashing skips nulls, so the two versions of the second trip have the same checksum.
    stored = [
        make_trip("2024-01-05"),
        make_trip("2024-01-06", extra=None),
        make_trip("2024-01-07"),
    ]
    corrected = [
        make_trip("2024-01-05", extra=1.0),
        make_trip("2024-01-06", mta_tax=None),
        make_trip("2024-01-07"),
    ]
    versions = [
        make_source_df(spark, "raw_trips", rows) for rows in (stored, corrected)
    ]
    with mock.patch.object(
        reissue, "group_by_key", wraps=reissue.group_by_key
    ) as group_by_key_spy:
        assert reissue._find_changed_dates(*versions) == ["2024-01-05", "2024-01-06"]
    assert group_by_key_spy.call_args.args[0].count() == 4


def test_hash_and_id_are_stored_in_under_twenty_bytes_per_row(spark, warehouse):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS hash"
    )
    stored_df = warehouse.publish("t", df)
    total_bytes = sum(
        file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet")
    )
    assert total_bytes < 20 * 50_000
    assert df.exceptAll(stored_df).isEmpty()


def test_merge_stages_only_trips_that_may_already_exist(spark, warehouse, staged):
    resent_pickups = ["2024-01-10 15:00", "2024-02-01 15:00"]
    january_trips = [
        *TRIPS,
        *(make_trip(pickup, passenger_count=None) for pickup in resent_pickups),
    ]
    pickups = [*resent_pickups, "2024-02-01", "2024-02-01 12:00", "2024-02-02"]
    raw = make_source_df(
        spark,
        "raw_trips",
        [*january_trips, *(make_trip(ts, source_file=FEBRUARY) for ts in pickups)],
    )
    silver_updates.merge_deliveries(warehouse, raw)

    assert_same_rows(warehouse.read(silver.SILVER), clean_trips(raw))
    assert sum(staged) == len(resent_pickups)


def test_cleaning_shuffles_unique_trips_once(spark, plan_of):
    plan = plan_of(clean_trips(make_source_df(spark, "raw_trips", TRIPS), by_date=True))
    assert plan.count(") Exchange") == 1 and "SortAggregate" not in plan

    duplicates = [
        make_trip(passenger_count=None),
        make_trip(source_file=FEBRUARY),
        *TRIPS[:1],
    ]
    signed_zero_trips = [make_trip(fare_amount=0.0), make_trip(fare_amount=-0.0)]
    raw = make_source_df(spark, "raw_trips", [*TRIPS, *duplicates, *signed_zero_trips])
    assert_same_rows(clean_trips(raw, by_date=True), clean_trips(raw))


def test_row_numbering_uses_one_sort_and_no_window(spark, plan_of):
    numbered = number_rows(
        spark.range(50_000).selectExpr("-id AS id"), ["id"], "number"
    )
    plan = plan_of(numbered)
    assert plan.count(") Sort") == 1 and "Window" not in plan
    assert_same_rows(
        numbered.filter("id IN (0, -30000)"), [(0, 50_000), (-30_000, 20_000)]
    )


def test_key_checks_shuffle_only_candidates_and_ignore_hash_collisions(spark, plan_of):
    df = create_inline_table(spark, [(1, 2), (3, 4)], "a int, b int")
    assert "hashpartitioning" not in plan_of(
        checks.check_unique_key("c", df, ["a", "b"])
    )

    # Hashing skips nulls, so these two keys collide.
    df = df.union(create_inline_table(spark, [(5, None), (None, 5)], "a int, b int"))
    assert_same_rows(checks.check_unique_key("c", df, ["a", "b"]), [("c", 4, 0)])
    disjoint_check = checks.check_disjoint("c", df, df.filter("a > 1"), ["a", "b"])
    assert_same_rows(disjoint_check, [("c", 4, 1)])


@pytest.mark.parametrize("chosen, in_force", [(None, MAX_OPEN_FILES), (0, 0)])
def test_ingestion_uses_concurrent_writers_unless_overridden(
    spark, tmp_path, chosen, in_force
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if chosen is not None:
        session.conf.set(conf_key, chosen)
    file_names = [f"{i}.parquet" for i in range(MAX_OPEN_FILES + 2)]
    raw = make_source_df(
        session, "raw_trips", [make_trip(source_file=name) for name in file_names * 2]
    ).coalesce(1)
    warehouse = Warehouse(session, str(tmp_path))
    bronze.land_rows(warehouse, raw, "trips")

    assert int(session.conf.get(conf_key)) == in_force
    assert_same_rows(bronze.read_trips(warehouse), raw)


def test_charges_for_unique_trips_require_no_sort(spark, plan_of):
    plan = plan_of(
        trip_charges(make_source_df(spark, "raw_trips", TRIPS), by_date=True)
    )
    assert plan.count(") Exchange") == 1 and "Sort" not in plan

    duplicates = [make_trip(tip_amount=tip) for tip in (2.0, 1.0, 1e9, None)]
    raw = make_source_df(spark, "raw_trips", [*TRIPS, *duplicates])
    assert_same_rows(trip_charges(raw, by_date=True), trip_charges(raw))


def test_trip_ids_are_shuffled_as_binary_and_numbered_in_hex_order(spark, plan_of):
    trips = spark.range(5_000).selectExpr(
        "id % 2 AS pickup_ts", "md5(string(id)) AS trip_id"
    )
    numbered = number_trips(trips)
    plan = plan_of(numbered)
    assert plan.index("unhex") < plan.index(") Exchange")
    assert_same_rows(
        numbered, [(*key, n) for n, key in enumerate(sorted(trips.collect()), 1)]
    )
