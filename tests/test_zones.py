"""Test the SCD Type 2 zone dimension."""

import csv

import pytest

from tests.awkward import make_edge_case_tables
from tests.builders import parse_date, make_source_df, stopped_at_release, zone
from tests.compare import assert_matches_sql, assert_same_rows
from tripledger.operators.scd2 import Scd2Spec, scd2_initial_load, scd2_merge
from tripledger.plans import zones
from tripledger.plans.gold_sql import INITIAL_ZONES_SQL, ZONE_HISTORY_SQL
from tripledger.sources.readers import create_inline_table, read_table, read_zone_csv
from tripledger.sources.schemas import ZONE_LOOKUP_SCHEMA


def load_zone_lookup(warehouse, lookup_df):
    with warehouse.release() as release:
        zones.load_zones(release, lookup_df)


def merge_zone_snapshots(warehouse, snapshots_df):
    with warehouse.release() as release:
        zones.merge_zones(release, snapshots_df)


def test_edge_case_zone_names_round_trip_through_csv(
    spark, warehouse, tmp_path, awkward_dir
):
    with open(tmp_path / "zones.csv", "w", newline="", encoding="utf-8") as file:
        rows = [
            [row[name] for name in ZONE_LOOKUP_SCHEMA]
            for row in make_edge_case_tables()["zone_lookup"]
        ]
        csv.writer(file).writerows(
            [["LocationID", "Borough", "Zone", "service_zone"], *rows]
        )
    load_zone_lookup(warehouse, read_zone_csv(spark, file.name))
    assert_matches_sql(warehouse.read(zones.DIM_ZONE), INITIAL_ZONES_SQL, awkward_dir)


def test_incremental_snapshot_merges_match_single_bulk_merge(
    spark, warehouse, awkward_dir
):
    snapshots_df = read_table(spark, awkward_dir, "zone_snapshots")
    load_zone_lookup(warehouse, read_table(spark, awkward_dir, "zone_lookup"))
    with stopped_at_release(1):
        merge_zone_snapshots(warehouse, snapshots_df)
    for (date,) in sorted(snapshots_df.select("snapshot_date").distinct().collect()):
        merge_zone_snapshots(
            warehouse, snapshots_df.filter(snapshots_df.snapshot_date == date)
        )
    merge_zone_snapshots(warehouse, snapshots_df)

    assert_matches_sql(warehouse.read(zones.DIM_ZONE), ZONE_HISTORY_SQL, awkward_dir)
    assert_same_rows(
        warehouse.read(zones.REJECTED_ZONES_TABLE).select(
            "location_id", "reject_reason"
        ),
        [(1, "BACKDATED"), (8, "BACKDATED"), (2, "CONFLICTING"), (2, "CONFLICTING")],
    )


def test_correction_adds_one_version_and_backdated_snapshots_are_rejected(
    spark, warehouse
):
    effective_date = parse_date("2024-06-01")
    load_zone_lookup(
        warehouse, make_source_df(spark, "zone_lookup", [zone(5), zone(3)])
    )
    zones.correct_zone(warehouse, 3, {"service_zone": "Airport"}, effective_date)
    zones.correct_zone(warehouse, 3, {"service_zone": "Airport"}, effective_date)
    backdated_rows = [
        zone(3, "2024-06-01", zone="Same day"),
        zone(5, "2024-05-01", zone="Earlier"),
    ]
    merge_zone_snapshots(
        warehouse, make_source_df(spark, "zone_snapshots", backdated_rows)
    )

    columns = ["zone_sk", "location_id", "service_zone", "valid_to", "is_current"]
    assert_same_rows(
        warehouse.read(zones.DIM_ZONE).select(*columns),
        [
            (-1, -1, "Unknown", None, True),
            (1, 3, "Street", effective_date, False),
            (2, 5, "Street", None, True),
            (3, 3, "Airport", None, True),
        ],
    )
    rejected_df = warehouse.read(zones.REJECTED_ZONES_TABLE).select(
        "zone", "reject_reason"
    )
    assert_same_rows(rejected_df, [("Same day", "BACKDATED"), ("Earlier", "BACKDATED")])
    with pytest.raises(ValueError, match="row_hash"):
        zones.correct_zone(warehouse, 3, {"row_hash": "x"}, effective_date)


@pytest.mark.parametrize(
    "insert_new, keys", [(True, [-1, 7, 4, 7]), (False, [-1, 7, 7])]
)
def test_scd2_merge_supports_any_dimension_with_optional_inserts(
    spark, insert_new, keys
):
    spec = Scd2Spec("customer_sk", "customer", ("segment",))
    customers_df = create_inline_table(
        spark, [(7, "retail")], "customer long, segment string"
    )
    update_rows = [
        (7, "trade", parse_date("2020-02-01")),
        (4, "retail", parse_date("2020-02-01")),
    ]
    schema = "customer long, segment string, effective_date date"
    updates_df = create_inline_table(spark, update_rows, schema)
    initial_df = scd2_initial_load(customers_df, spec, parse_date("2020-01-01"))
    merged_df = scd2_merge(initial_df, updates_df, spec, insert_new).dimension
    assert [row.customer for row in merged_df.orderBy("customer_sk").collect()] == keys
