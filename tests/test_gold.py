"""Star schema tests: key resolution, validation, incremental loads, rekeying and full refresh."""

from dataclasses import replace
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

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
from tripledger import Warehouse
from tripledger.operators.checks import InvariantError
from tripledger.plans import gold, gold_updates, silver, zones
from tripledger.plans.refresh import refresh
from tripledger.plans.star import DIMENSION_KEYS, Dimensions, Star, resolve_facts
from tripledger.plans.trips import clean_trips

ROWS = [
    make_trip("2024-01-20", passenger_count=None, total_amount=20.0),
    make_trip("2024-02-20", total_amount=30.0),
    make_trip("2024-01-20", passenger_count=4, total_amount=20.0, source_file=FEBRUARY),
    make_trip("2002-01-01", total_amount=10.0, source_file=FEBRUARY),
    make_trip("2024-02-21", total_amount=40.0, pulocationid=3, source_file=FEBRUARY),
]


@pytest.fixture
def raw(spark):
    return make_source_df(spark, "raw_trips", ROWS)


@pytest.fixture
def lookup(spark):
    return make_source_df(spark, "zone_lookup", [zone(1), zone(2)])


@pytest.fixture
def snapshots(spark):
    """Return snapshots that update zone 2 (surrogate key 3) and add zone 3 (surrogate key 4)."""
    changes = [zone(2, "2024-02-15", borough="South"), zone(3, "2024-02-15")]
    return make_source_df(spark, "zone_snapshots", changes)


def test_keys_resolve_as_of_pickup_date_or_to_unknown_member(spark, lookup, snapshots):
    cases = [
        (
            make_trip("2024-02-14 23:55", vendorid=6, payment_type=5),
            (20240214, 1, 2, 3, 5),
        ),
        (
            make_trip("2024-02-15 00:00", vendorid=7, payment_type=0),
            (20240215, 1, 3, -1, -1),
        ),
        (
            make_trip("2024-02-14", pulocationid=3, dolocationid=None),
            (20240214, -1, -1, 1, 1),
        ),
        (
            make_trip("2024-04-01", pulocationid=3, payment_type=9),
            (20240401, 4, 3, 1, -1),
        ),
        (make_trip("2002-12-31", vendorid=None), (-1, -1, -1, -1, 1)),
        (make_trip("2043-01-01"), (-1, 1, 3, 1, 1)),
    ]
    trips = clean_trips(make_source_df(spark, "raw_trips", [row for row, _ in cases]))
    facts = resolve_facts(
        trips, Dimensions.around(zones.build_zone_history(lookup, snapshots))
    )
    assert_same_rows(facts.select(*DIMENSION_KEYS), [keys for _, keys in cases])


def test_star_violating_all_eight_invariants_is_not_published(warehouse, raw, lookup):
    silver.build_silver(warehouse, raw)
    gold.build_gold(warehouse, lookup)
    valid = gold.read_star(warehouse)
    # Corrupt the star: duplicate a fact with invalid keys and clear every zone's is_current flag.
    invalid_keys = {key: col(key) - 100 for key in DIMENSION_KEYS} | {
        "pickup_zone_sk": lit(None)
    }
    invalid_fact = valid.facts.filter("trip_sk = 1").withColumns(invalid_keys)
    dims = replace(
        valid.dims, zone=valid.dims.zone.withColumn("is_current", lit(False))
    )
    with pytest.raises(InvariantError) as exc_info:
        gold.publish_star(warehouse, Star(valid.facts.union(invalid_fact), dims))

    key_checks = [
        "grain",
        "keys_not_null",
        "fk_date",
        "fk_zone",
        "fk_vendor",
        "fk_payment",
    ]
    assert exc_info.value.failed == {
        **dict.fromkeys(key_checks, 1),
        "money": 1000,
        "one_current": 3,
    }
    assert_same_rows(
        Warehouse(warehouse.spark, warehouse.root).read(gold.FACTS), valid.facts
    )


def test_surrogate_keys_are_stable_across_late_and_updated_trips(
    spark, warehouse, raw, lookup
):
    with warehouse.release() as release:
        gold.build_dimensions(release, lookup)
    with stopped_at_release(2):
        gold_updates.load_deliveries(warehouse, raw)
    restarted = Warehouse(spark, warehouse.root)
    gold_updates.load_deliveries(restarted, raw)
    gold_updates.load_deliveries(restarted, raw)

    facts = restarted.read(gold.FACTS).selectExpr(
        "trip_sk", "int(total_amount)", "passenger_count"
    )
    assert_same_rows(facts, [(1, 20, 4), (2, 30, 1), (3, 10, 1), (4, 40, 1)])
    assert restarted.version == 3
    gold.audit_gold(restarted)


def test_rekeyed_facts_match_full_rebuild(warehouse, raw, lookup, snapshots):
    silver.build_silver(warehouse, raw)
    gold.build_gold(warehouse, lookup)
    unaffected = {f for f in warehouse.folders(gold.FACTS) if "date_sk=202402" not in f}
    with warehouse.release() as release:
        zones.merge_zones(release, snapshots)

    with partitions_read() as scanned:
        changed = gold_updates.rekey_facts(warehouse).drop("trip_id", "total_amount")
    assert scanned[silver.SILVER] == {"2024-02-20", "2024-02-21"}
    assert scanned[gold.FACTS] == {"20240220", "20240221"}
    assert_same_rows(changed, [(20240220, 1, 1, 2, 3), (20240221, -1, 4, 2, 3)])
    assert len(unaffected) == 2 and unaffected < set(warehouse.folders(gold.FACTS))
    assert gold_updates.rekey_facts(warehouse).isEmpty()
    rekeyed = warehouse.read(gold.FACTS)
    gold.build_gold(warehouse, lookup, snapshots)
    assert_same_rows(rekeyed, warehouse.read(gold.FACTS))


@pytest.fixture
def delivered(tmp_path):
    (tmp_path / "zones.csv").write_text(
        "locationid,borough,zone,service_zone\n1,North,Quay,Street"
    )
    trips = write_parquet_file(
        tmp_path / JANUARY, "trip_file", [*ROWS, make_trip(minutes=0)]
    )
    return {JANUARY: trips}, str(tmp_path / "zones.csv")


def test_refresh_resumes_after_failure_in_each_layer(spark, warehouse, delivered):
    def restart():
        return refresh(
            Warehouse(spark, warehouse.root),
            *delivered,
            run_date=parse_date("2024-04-02")
        )

    # Silver takes two releases: one for its tables and one for the completion marker.
    for releases, table in ((1, "bronze_trip"), (2, silver.SILVER), (1, gold.FACTS)):
        with stopped_at_release(1):
            restart()
        assert table not in Warehouse(spark, warehouse.root)
        with stopped_at_release(releases, published=True):
            restart()
        assert table in Warehouse(spark, warehouse.root)

    totals = {name: metrics for name, *metrics in collect_rows(restart())}
    assert totals["bronze_trip"] == [6, Decimal(135)]
    assert totals["silver_trip"] == totals["fact_trip"] == [4, Decimal(100)]
    assert totals["silver_trip_quarantine"] == [1, Decimal(15)]
    assert (totals["dim_date"], totals["dim_zone"]) == ([367, None], [2, None])


def test_gold_is_not_built_when_silver_validation_fails(warehouse, delivered):
    def lossy_clean(raw, policy, **_kwargs):
        return clean_trips(raw, policy).filter("total_amount > 10")

    with mock.patch.object(silver, "clean_trips", lossy_clean), pytest.raises(
        InvariantError
    ):
        refresh(warehouse, *delivered)
    assert silver.SILVER not in warehouse and gold.FACTS not in warehouse
