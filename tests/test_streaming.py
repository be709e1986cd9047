"""Test that streaming results match batch results across micro-batch splits and restarts."""

import os
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward import make_edge_case_tables
from tests.builders import (
    SHIFT_START,
    at,
    partitions_read,
    make_vehicle_event,
    make_trip_event,
    stopped_at_release,
    make_trip,
    write_parquet_file,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tripledger import Warehouse
from tripledger.plans import silver_sql
from tripledger.plans.silver import QUARANTINE, SILVER
from tripledger.sources.readers import stream_files
from tripledger.sources.schemas import TRIP_EVENTS_SCHEMA
from tripledger.sources.warehouse import MAX_FOLDERS
from tripledger.streaming import (
    cancellations,
    queries,
    requests,
    streams_sql,
    trips,
    vehicles,
)
from tripledger.streaming.merges import KEYS_PER_RANGE
from tripledger.streaming.runner import await_termination

STREAMS = {
    queries.stream_silver: ("raw_trips", silver_sql.CLEAN_TRIPS_SQL),
    queries.stream_dq_monitor: ("raw_trips", streams_sql.LIVE_QUALITY_SQL),
    queries.stream_event_ingest: ("trip_events", streams_sql.VALIDATED_EVENTS_SQL),
    queries.stream_request_outcomes: ("trip_events", streams_sql.REQUEST_OUTCOMES_SQL),
    queries.stream_zone_revenue: ("trip_events", streams_sql.ZONE_REVENUE_SQL),
    queries.stream_idle_vehicles: ("vehicle_events", streams_sql.LATEST_STATES_SQL),
    queries.stream_idle_spells: ("vehicle_events", streams_sql.IDLE_SPELLS_SQL),
    queries.stream_cancellation_rate: ("trip_events", streams_sql.SLIDING_RATES_SQL),
    queries.stream_cancellation_alerts: ("trip_events", streams_sql.SPIKE_ALERTS_SQL),
}


class Feed:
    """Append files to a source table one at a time and resume a streaming query over it."""

    def __init__(self, spark, folder, table, query):
        self.files = folder / f"{table}.parquet"
        self.table = table
        self.catch_up = partial(query, spark, str(folder), str(folder / "live"))
        self.tables = partial(Warehouse, spark, str(folder / "live"))

    def add(self, rows):
        file_index = len(list(self.files.glob("*")))
        temp_file = write_parquet_file(self.files / f"_{file_index}", self.table, rows)
        os.utime(temp_file, (file_index, file_index))
        os.rename(temp_file, self.files / f"{file_index}.parquet")

    def after(self, *rows):
        self.add(list(rows))
        return self.catch_up()


@pytest.fixture
def feed(spark, tmp_path):
    return partial(Feed, spark, tmp_path)


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_batching_and_restarts_do_not_change_result(feed, tmp_path, query):
    (table, sql), tables = STREAMS[query], make_edge_case_tables(seed=1)
    for name in ("zone_lookup", "zone_snapshots"):
        write_parquet_file(tmp_path / f"{name}.parquet", name, tables[name])
    rows, harness = tables[table], feed(table, query)
    batch_size = len(rows) // 3

    harness.after(*rows[:batch_size])
    with stopped_at_release(1):
        harness.after(*rows[batch_size:-batch_size])
    with stopped_at_release(1, published=True):
        harness.catch_up()
    assert_matches_sql(harness.after(*rows[-batch_size:]), sql, str(tmp_path))
    if query is queries.stream_silver:
        quarantine_df = harness.tables().read(QUARANTINE)
        assert_matches_sql(
            quarantine_df, silver_sql.QUARANTINED_TRIPS_SQL, str(tmp_path)
        )


def test_out_of_order_cancellations_are_counted(feed, sample_dir, tmp_path):
    events = pq.read_table(f"{sample_dir}/trip_events.parquet").to_pylist()
    harness = feed("trip_events", queries.stream_cancellation_rate)
    for offset in range(4):
        rates_df = harness.after(*events[offset::4])
    alerts_df = feed("trip_events", queries.stream_cancellation_alerts).catch_up()
    assert_matches_sql(rates_df, streams_sql.SLIDING_RATES_SQL, sample_dir)
    assert_matches_sql(alerts_df, streams_sql.SPIKE_ALERTS_SQL, sample_dir)


@pytest.mark.parametrize("query", [queries.stream_silver, queries.stream_dq_monitor])
def test_file_missing_required_column_fails_until_replaced(feed, query):
    harness = feed("raw_trips", query)
    rows = [make_trip(airport_fee=None)]
    harness.add(rows)
    path = harness.files / "0.parquet"
    pq.write_table(pq.read_table(path).drop_columns("total_amount"), path)
    with pytest.raises(
        Exception, match="0.parquet lacks required columns: total_amount"
    ):
        harness.catch_up()
    assert harness.tables().version == 0
    write_parquet_file(path, "raw_trips", rows)
    assert harness.catch_up().count() == 1


def test_folders_releases_and_reads_stay_bounded_over_many_batches(
    spark, feed, warehouse
):
    def process_available_files():
        events_df = stream_files(
            spark, str(harness.files), TRIP_EVENTS_SCHEMA, files_per_batch=1
        )
        await_termination(requests.start_request_outcomes(events_df, warehouse))

    harness = feed("trip_events", queries.stream_request_outcomes)
    for n in range(30):
        harness.add(
            [
                make_trip_event(
                    n, n, "requested", request_id=n // 10 * KEYS_PER_RANGE + n
                )
            ]
        )
    process_available_files()
    harness.add([make_trip_event(99, 5, "completed", request_id=0)])
    with partitions_read() as scanned_partitions:
        process_available_files()

    assert scanned_partitions == {requests.REQUEST_STEPS_TABLE: {"0"}}
    manifests = [
        file.read_text() for file in Path(warehouse.root).glob("_releases/*.json")
    ]
    assert len(manifests) == 31
    assert max(manifest.count("write_id") for manifest in manifests) < 2 * MAX_FOLDERS
    outcomes_df = requests.read_request_outcomes(warehouse).groupBy("outcome").count()
    assert_same_rows(outcomes_df, [("open", 29), ("completed", 1)])


def test_monthly_files_stream_one_per_batch_with_source_file_names(
    spark, feed, warehouse
):
    harness = feed("trip_file", queries.stream_silver)
    harness.add([make_trip(passenger_count=None)])
    harness.add([make_trip(passenger_count=2)])
    stream_df = trips.stream_trip_files(spark, str(harness.files), files_per_batch=1)
    await_termination(trips.start_silver(stream_df, warehouse))

    silver_df = warehouse.read(SILVER).select(
        "passenger_count", "first_file", "changed_file"
    )
    assert (collect_rows(silver_df), warehouse.version) == (
        [(2, "0.parquet", "1.parquet")],
        2,
    )


def test_running_stream_updates_table_as_files_arrive(spark, feed, warehouse):
    def get_rows_seen():
        # The first call may return based on a file listing started before the latest file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        reader = Warehouse(spark, warehouse.root)
        return collect_rows(reader.read(trips.LIVE_QUALITY_TABLE).select("rows_seen"))

    harness = feed("trip_file", queries.stream_dq_monitor)
    harness.add([make_trip()])
    stream_df = trips.stream_trip_files(spark, str(harness.files))
    query = trips.start_quality_monitor(stream_df, warehouse, every="200 milliseconds")
    try:
        assert get_rows_seen() == [(1,)]
        harness.add([make_trip(), make_trip()])
        assert get_rows_seen() == [(3,)]
    finally:
        query.stop()


def test_rejected_events_are_stored_separately_with_reason(feed):
    harness = feed("trip_events", queries.stream_event_ingest)
    late_event = make_trip_event(1, 0, "requested", delay=90)
    future_event = make_trip_event(3, 0, "completed", delay=-1)
    harness.after(late_event, make_trip_event(2, 0, None), future_event)
    read_table = harness.tables().read
    assert collect_rows(
        read_table(requests.ACCEPTED_EVENTS_TABLE).select("event_id", "is_late")
    ) == [(1, True)]
    rejected_df = read_table(requests.REJECTED_EVENTS_TABLE).select(
        "event_id", "status"
    )
    assert_same_rows(rejected_df, [(2, "BAD_TYPE"), (3, "FUTURE_TIME")])


def test_later_events_merge_and_retract_alerts(feed):
    def make_events(minute, event_type, count):
        return [
            make_trip_event(minute * 100 + n, minute, event_type) for n in range(count)
        ]

    def get_window_counts(alerts_df):
        return sorted(row.spike_windows for row in alerts_df.collect())

    harness = feed("trip_events", queries.stream_cancellation_alerts)
    untimely_events = [
        make_trip_event(-1, 0, "cancelled", delay=61),
        make_trip_event(-2, 9_000, "cancelled", delay=-9_000),
    ]
    initial_df = harness.after(
        *make_events(45, "cancelled", 5),
        *make_events(135, "cancelled", 5),
        *untimely_events,
    )
    assert get_window_counts(initial_df) == [4, 4]
    assert get_window_counts(harness.after(*make_events(90, "cancelled", 5))) == [10]
    assert get_window_counts(harness.after(*make_events(136, "completed", 20))) == [6]
    rejected_df = harness.tables().read(cancellations.UNTIMELY_OUTCOMES_TABLE)
    assert_same_rows(
        rejected_df.select("event_id", "reason"), [(-1, "LATE"), (-2, "FUTURE_TIME")]
    )


def test_later_events_complete_extend_and_split_idle_session(feed):
    def get_report_counts(sessions_df):
        return sorted(row.reports for row in sessions_df.collect())

    harness = feed("vehicle_events", queries.stream_idle_spells)
    late_event = make_vehicle_event(9, 100, "on_trip", delay=61)
    assert (
        get_report_counts(
            harness.after(
                make_vehicle_event(1, 70), make_vehicle_event(2, 99), late_event
            )
        )
        == []
    )
    assert get_report_counts(harness.after(make_vehicle_event(3, 129), late_event)) == [
        3
    ]
    assert get_report_counts(
        harness.after(
            make_vehicle_event(4, 159),
            make_vehicle_event(5, 189),
            make_vehicle_event(6, 219),
        )
    ) == [6]
    assert get_report_counts(
        harness.after(make_vehicle_event(7, 159, "on_trip", delay=60))
    ) == [2, 3]
    rejected_df = (
        harness.tables()
        .read(vehicles.UNTIMELY_REPORTS_TABLE)
        .select("event_id", "reason")
    )
    assert collect_rows(rejected_df) == [(9, "LATE")]


def test_out_of_order_event_reads_only_partitions_of_affected_session(feed, tmp_path):
    # The first night spans the start of daylight saving time in the Spark session time zone.
    midnight = (at("2024-03-10 00:00") - SHIFT_START).total_seconds() / 60
    minutes_per_day = 1440
    event_minutes = [
        midnight + night * minutes_per_day + n * 20
        for night in range(9)
        for n in range(-9, 22)
    ]
    harness = feed("vehicle_events", queries.stream_idle_spells)
    harness.after(
        *(make_vehicle_event(n, minute) for n, minute in enumerate(event_minutes))
    )
    with partitions_read() as scanned_partitions:
        old_event = make_vehicle_event(-1, midnight + 310, "on_trip")
        latest_event = make_vehicle_event(-2, event_minutes[-1] + minutes_per_day)
        sessions_df = harness.after(old_event, latest_event)

    assert scanned_partitions[vehicles.TIMELY_REPORTS_TABLE] == {
        "2024-03-09",
        "2024-03-10",
        "2024-03-19",
    }
    assert_matches_sql(sessions_df, streams_sql.IDLE_SPELLS_SQL, str(tmp_path))


@pytest.mark.parametrize(
    "query", [queries.stream_idle_spells, queries.stream_cancellation_alerts]
)
def test_sparse_out_of_order_events_preserve_unaffected_sessions(feed, tmp_path, query):
    def make_random_event(event_id):
        minute = 5 * rng.randrange(600)
        entity_id = event_id % 12
        random_value = rng.random()
        if table == "vehicle_events":
            return make_vehicle_event(
                event_id,
                minute,
                "on_trip" if random_value < 0.1 else "idle",
                vehicle_id=entity_id,
            )
        return make_trip_event(
            event_id,
            minute,
            "completed" if random_value < 0.2 else "cancelled",
            zone_id=entity_id,
        )

    (table, sql), rng = STREAMS[query], Random(0)
    harness = feed(table, query)
    harness.after(*map(make_random_event, range(4000)))
    assert_matches_sql(
        harness.after(*map(make_random_event, range(4000, 4090))), sql, str(tmp_path)
    )
