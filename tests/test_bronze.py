"""Tests for exactly-once ingestion of files and feeds, including crash recovery."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    parse_date,
    make_source_df,
    make_vehicle_event,
    partitions_read,
    stopped_at_release,
    make_trip,
    write_parquet_file,
)
from tests.compare import assert_same_rows, collect_rows
from tripledger import Warehouse
from tripledger.operators.contract import MissingColumnsError
from tripledger.plans import bronze, gate, zones
from tripledger.plans.telemetry import file_summaries
from tripledger.sources.readers import read_trip_files

ROWS = [
    make_trip(),
    make_trip(),
    make_trip(minutes=-1, vendorid=None),
    make_trip(source_file=FEBRUARY),
]


@pytest.fixture
def files(tmp_path):
    for name in (JANUARY, FEBRUARY):
        write_parquet_file(
            tmp_path / name, "trip_file", [r for r in ROWS if r["source_file"] == name]
        )
    return lambda *months: bronze.monthly_files(
        str(tmp_path), [f"2024-0{n}" for n in months]
    )


@pytest.mark.parametrize("published", [False, True])
def test_files_are_ingested_exactly_once_across_restart(
    spark, warehouse, files, published
):
    assert bronze.land_files(warehouse, files(1)) == [JANUARY]
    with stopped_at_release(1, published):
        bronze.land_files(warehouse, files(1, 2))
    restarted = Warehouse(spark, warehouse.root)
    assert bronze.land_files(restarted, files(1, 2)) == (
        [] if published else [FEBRUARY]
    )
    assert bronze.land_files(restarted, files(1, 2)) == []

    assert restarted.version == 2
    assert_same_rows(
        bronze.read_trips(restarted), make_source_df(spark, "raw_trips", ROWS)
    )
    report = bronze.landing_report(restarted).select(
        "source_file", "landed_in_run", "row_count"
    )
    assert_same_rows(report, [(JANUARY, 1, 3), (FEBRUARY, 2, 1)])


def test_missing_corrupt_or_incomplete_file_aborts_ingestion(
    warehouse, files, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        bronze.land_files(warehouse, files(1, 3))
    # Simulate a truncated download.
    (tmp_path / MARCH).write_bytes((tmp_path / JANUARY).read_bytes()[:200])
    with pytest.raises(Py4JJavaError, match="footer"):
        bronze.land_files(warehouse, files(1, 3))
    write_parquet_file(tmp_path / MARCH, "zone_lookup", [])
    with pytest.raises(MissingColumnsError, match="vendorid"):
        bronze.land_files(warehouse, files(1, 3))
    assert bronze.BRONZE_TRIPS not in warehouse


def test_months_are_validated():
    with pytest.raises(ValueError, match="2024-13"):
        bronze.monthly_files("landing", ["2024-13"])


def test_glob_reads_all_months_with_lineage(spark, files, tmp_path):
    trips = read_trip_files(spark, f"{tmp_path}/tripdata_2024-*.parquet")
    assert_same_rows(trips, make_source_df(spark, "raw_trips", ROWS))


def test_glob_fails_if_any_file_is_missing_a_column(spark, files, tmp_path):
    make_source_df(spark, "trip_file", [make_trip()]).drop("extra").write.parquet(
        f"{tmp_path}/tripdata_ [3]"
    )
    with pytest.raises(MissingColumnsError, match=r"tripdata_ \[3\].* columns: extra"):
        read_trip_files(spark, f"{tmp_path}/tripdata_*")


def test_rejected_file_does_not_block_others_and_can_be_retried(
    spark, warehouse, files, tmp_path
):
    make_source_df(spark, "trip_file", [make_trip()]).drop("extra").write.parquet(
        f"{tmp_path}/short"
    )
    assert gate.ingest_trip_files(
        warehouse, files(1) | {FEBRUARY: f"{tmp_path}/short"}
    ) == [JANUARY]
    assert gate.ingest_trip_files(warehouse, files(1, 2)) == [FEBRUARY]
    for csv_text in (
        "Zone,LocationID\n007,5",
        "Zone,n,LocationID,borough,service_zone\n007,1,5,B,",
    ):
        for name in ("007", "Quay"):
            (tmp_path / "zones.csv").write_text(csv_text.replace("007", name))
            gate.ingest_zone_csv(
                warehouse,
                "zones.csv",
                f"{tmp_path}/zones.csv",
                parse_date("2024-05-01"),
            )

    assert_same_rows(
        bronze.read_trips(warehouse), make_source_df(spark, "raw_trips", ROWS)
    )
    zone_names = warehouse.read(zones.DIM_ZONE).select("zone_sk", "zone")
    assert_same_rows(zone_names, [(-1, "Unknown"), (1, "007"), (2, "Quay")])
    assert_same_rows(
        gate.attempt_report(warehouse).drop("kind", "status"),
        [
            (JANUARY, 1, [], [], 3, 3),
            (FEBRUARY, 1, ["extra"], [], 0, 0),
            (FEBRUARY, 2, [], [], 1, 1),
            *(
                ("zones.csv", attempt, ["borough", "service_zone"], [], 0, 0)
                for attempt in (1, 2)
            ),
            *(("zones.csv", attempt, [], ["n"], 1, 5) for attempt in (3, 4)),
        ],
    )


def test_column_case_and_type_width_are_conformed_to_schema(spark, tmp_path):
    expected = make_source_df(spark, "trip_file", [make_trip()])
    drifted = expected.withColumn("VendorID", expected.vendorid.cast("long"))
    drifted.write.parquet(str(tmp_path / "drifted"))
    conformed = read_trip_files(spark, str(tmp_path / "drifted"))
    assert_same_rows(conformed.drop("source_file"), expected)


@pytest.mark.parametrize("direction", [1, -1])
def test_schema_evolution_preserves_new_column_in_either_ingestion_order(
    spark, warehouse, direction
):
    old_df = make_source_df(spark, "raw_trips", [make_trip()])
    new_df = make_source_df(
        spark, "raw_trips_2025", [make_trip(source_file="new", cbd_congestion_fee=0.75)]
    )
    for batch_df in [old_df, new_df][::direction]:
        bronze.land_rows(warehouse, batch_df, feed="trips")
    fees = warehouse.read(bronze.BRONZE_TRIPS).select(
        "source_file", "cbd_congestion_fee"
    )
    assert_same_rows(fees, [(JANUARY, None), ("new", 0.75)])


def test_only_new_and_reissued_files_are_summarised(spark, warehouse, files):
    def summarise():
        with partitions_read() as scanned_partitions, warehouse.release() as release:
            summaries = bronze.landed_summaries(release)
        assert_same_rows(summaries, file_summaries(bronze.read_trips(warehouse)))
        return scanned_partitions[bronze.BRONZE_TRIPS]

    bronze.land_files(warehouse, files(1))
    assert summarise() == {bronze.delivery_key(JANUARY)}
    bronze.land_files(warehouse, files(1, 2))
    assert summarise() == {bronze.delivery_key(FEBRUARY)}
    assert summarise() == set()
    for corrected in ([make_trip(tip_amount=float("nan"))], []):
        with warehouse.release() as release:
            bronze.supersede_file(
                release, JANUARY, make_source_df(spark, "raw_trips", corrected)
            )
        assert summarise() <= {bronze.delivery_key(JANUARY)}


def test_file_names_are_deduplicated_per_feed(spark, warehouse):
    df = make_source_df(spark, "raw_trips", [make_trip()])
    assert [bronze.land_rows(warehouse, df, feed) for feed in "aab"] == [
        [JANUARY],
        [],
        [JANUARY],
    ]
    assert warehouse.read(bronze.BRONZE_TRIPS).count() == 2


def test_incremental_load_uses_arrival_time_without_loss_or_reprocessing(
    spark, warehouse
):
    watermark_event = make_vehicle_event(1, 10)
    late_event = make_vehicle_event(2, -500, delay=520)
    feeds = {
        "feed": make_source_df(
            spark, "vehicle_events", [watermark_event, late_event, late_event]
        )
    }
    control_rows = [
        {
            "source_name": "feed",
            "is_enabled": True,
            "high_water": watermark_event["received_at"],
        }
    ]
    warehouse.publish(
        bronze.LOAD_CONTROL, make_source_df(spark, "load_control", control_rows)
    )
    with stopped_at_release(1):
        bronze.load_increments(warehouse, feeds)

    old_watermark = watermark_event["received_at"]
    new_watermark = late_event["received_at"]
    assert collect_rows(bronze.load_increments(warehouse, feeds)) == [
        ("feed", "loaded", old_watermark, new_watermark, 2)
    ]
    assert collect_rows(bronze.load_increments(warehouse, feeds)) == [
        ("feed", "loaded", new_watermark, new_watermark, 0)
    ]
    assert_same_rows(warehouse.read("bronze_feed").select("event_id"), [(2,), (2,)])
