"""Test Silver trip validation and deduplication against hand-calculated expected values."""

from decimal import Decimal
from hashlib import md5

import pytest

from tests.builders import FEBRUARY, JANUARY, MARCH, make_source_df, make_trip
from tests.compare import assert_same_rows, collect_rows
from tripledger import Period, SilverPolicy
from tripledger.operators.contract import MissingColumnsError
from tripledger.plans.trips import clean_trips, quarantined_trips, typed_trips

VALID_CASES = [
    (make_trip(), [], True),
    (make_trip("2024-01-10 10:00:10", minutes=0.5), [], True),
    (make_trip(minutes=720 + 59 / 60), [], True),
    (make_trip(trip_distance=200.004), [], True),
    (make_trip(passenger_count=None), ["NULL_BLOCK"], True),
    (make_trip(passenger_count=0), ["ZERO_PASSENGERS"], True),
    (make_trip(trip_distance=0.004), ["ZERO_DISTANCE"], False),
    (make_trip(fare_amount=-1.0), ["NEGATIVE_FARE"], True),
    (make_trip(total_amount=-0.004), [], False),
    (make_trip(total_amount=None), [], None),
    (make_trip(total_amount=1e9), [], None),
    (make_trip(vendorid=None), [], True),
    (make_trip("2024-03-31 23:59:59"), [], True),
    (make_trip("2024-04-01"), ["OUT_OF_PERIOD"], True),
    (
        make_trip("2002-12-31", vendorid=6, total_amount=-1.0, passenger_count=None),
        ["NULL_BLOCK", "NEGATIVE_TOTAL", "UNKNOWN_VENDOR", "OUT_OF_PERIOD"],
        False,
    ),
]
REJECTED_CASES = [
    (make_trip(minutes=0), ["IMPOSSIBLE_DURATION"]),
    (make_trip("2024-01-10 10:00:59", minutes=720 + 1 / 60), ["EXCESSIVE_DURATION"]),
    (make_trip(trip_distance=200.01), ["IMPOSSIBLE_DISTANCE"]),
    (
        make_trip(minutes=840, trip_distance=250.0),
        ["EXCESSIVE_DURATION", "IMPOSSIBLE_DISTANCE"],
    ),
    (make_trip(tpep_dropoff_datetime=None), ["UNDECIDABLE"]),
    (make_trip(trip_distance=float("nan")), ["UNDECIDABLE"]),
    (
        make_trip(tpep_dropoff_datetime=None, trip_distance=250.0),
        ["IMPOSSIBLE_DISTANCE"],
    ),
]


@pytest.fixture
def every_case_twice(spark):
    rows = [
        case[0] | {"pulocationid": case_id}
        for case_id, case in enumerate(VALID_CASES + REJECTED_CASES)
    ]
    return make_source_df(spark, "raw_trips", rows * 2)


def test_valid_trips_are_deduplicated_and_flagged(every_case_twice):
    valid_df = clean_trips(every_case_twice).select(
        "pu_location_id", "dq_flags", "is_billable"
    )
    assert_same_rows(
        valid_df, [(case_id, *case[1:]) for case_id, case in enumerate(VALID_CASES)]
    )


def test_all_invalid_rows_are_quarantined_with_reasons(every_case_twice):
    rejected_df = quarantined_trips(every_case_twice).select(
        "pu_location_id", "quarantine_flags"
    )
    expected = [
        (case_id, case[1])
        for case_id, case in enumerate(REJECTED_CASES, start=len(VALID_CASES))
    ]
    assert_same_rows(rejected_df, expected * 2)


def test_trip_id_hashes_raw_values_and_amounts_are_rounded(spark):
    raw_df = make_source_df(
        spark,
        "raw_trips",
        [make_trip(fare_amount=1.005, total_amount=-0.0, vendorid=None)],
    )
    expected_id = md5(
        b"2024-01-10 10:00:00|2024-01-10 10:15:00|1|2|2.5|1.005|-0.0|1|"
    ).hexdigest()
    for trips_df in (typed_trips(raw_df), clean_trips(raw_df)):
        assert collect_rows(trips_df.select("trip_id", "fare_amount")) == [
            (expected_id, Decimal("1.00"))
        ]


def test_refund_is_not_a_duplicate_of_original_charge(spark):
    raw_df = make_source_df(
        spark, "raw_trips", [make_trip(), make_trip(total_amount=-15.0)]
    )
    assert_same_rows(
        clean_trips(raw_df).selectExpr("int(total_amount)"), [(15,), (-15,)]
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_deduplication_keeps_one_whole_record_regardless_of_input_order(
    spark, direction
):
    duplicates = [
        make_trip(passenger_count=None, ratecodeid=1, source_file=JANUARY),
        make_trip(passenger_count=2, ratecodeid=None, source_file=JANUARY),
        make_trip(passenger_count=2, ratecodeid=5, source_file=FEBRUARY),
        make_trip(passenger_count=2, ratecodeid=5, source_file=MARCH),
    ]
    trips_df = clean_trips(make_source_df(spark, "raw_trips", duplicates[::direction]))
    actual_df = trips_df.select(
        "passenger_count", "ratecode_id", "first_file", "changed_file"
    )
    assert collect_rows(actual_df) == [(2, 5, JANUARY, FEBRUARY)]


def test_custom_policy_overrides_all_limits(spark):
    policy = SilverPolicy(
        900, 300, documented_vendors=(6,), period=Period.month(2024, 12)
    )
    raw_df = make_source_df(
        spark,
        "raw_trips",
        [make_trip("2024-12-31", 840, trip_distance=250.0, vendorid=6)],
    )
    assert collect_rows(clean_trips(raw_df, policy).select("dq_flags")) == [([],)]


@pytest.mark.parametrize("job", [typed_trips, clean_trips, quarantined_trips])
def test_missing_source_column_fails_fast(spark, job):
    with pytest.raises(MissingColumnsError, match="fare_amount"):
        job(make_source_df(spark, "raw_trips", []).drop("fare_amount"))
