"""Tests for column expressions against pure Python reference implementations."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from hashlib import md5

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import at
from tests.compare import collect_rows
from tripledger.functions import clock, money, values
from tripledger.functions.hashing import content_hash
from tripledger.sources.readers import create_inline_table

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
timestamp_strategy = st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in collect_rows(
            create_inline_table(spark, rows, schema).select(expression)
        )
    ]


def expected_amount(value):
    if value is None or not abs(value * 100) < 1e11:
        return None
    cents = Decimal(value * 100).quantize(Decimal(1), ROUND_HALF_UP)
    return cents / 100 if abs(cents) < 10**10 else None


@few_examples
@given(
    st.lists(
        st.floats() | st.integers(-(10**6), 10**6).map(lambda n: n / 1000), min_size=50
    )
)
@example(
    [1.005, 2.675, 0.125, -0.125, 0.004999999999999999, -0.0, None, math.nan, -math.inf]
)
@example([99_999_999.99, 99_999_999.994, 99_999_999.995, -99_999_999.996, 1e308])
def test_to_amount_rounds_scaled_double_half_away_from_zero(spark, raw_amounts):
    actual = evaluate(spark, money.to_amount("x"), "x double", zip(raw_amounts))
    assert actual == [expected_amount(value) for value in raw_amounts]


@few_examples
@given(
    st.lists(
        st.tuples(*(st.integers(n, 10**9) for n in (-(10**9), -(10**9), 1))),
        min_size=30,
    )
)
@example([(1, 1, 2), (1, -1, 2), (100, 1, 3), (1, 49_999_999, 100_000_000), (5, 0, 7)])
def test_prorate_rounds_only_once(spark, cases):
    rows = [(Decimal(cents) / 100, num, denom) for cents, num, denom in cases]
    actual = evaluate(
        spark, money.prorate("a", "n", "d"), "a decimal(20,2), n long, d long", rows
    )
    for (cents, num, denom), result in zip(cases, actual):
        exact = Fraction(cents * num, denom)
        assert result * 100 == math.floor(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


@few_examples
@given(st.lists(st.tuples(timestamp_strategy, timestamp_strategy), min_size=30))
@example([(at("2024-01-10 10:00:59"), at("2024-01-10 10:01:00"))])
@example(
    [
        (at("2024-03-10 02:30"), at("2024-03-10 03:10")),
        (at("2024-11-03"), at("2024-11-04")),
    ]
)
def test_duration_minutes_counts_wall_clock_minute_boundaries(spark, pairs):
    def minute_index(ts):
        return (ts - datetime.min) // timedelta(minutes=1)

    schema = "a timestamp_ntz, b timestamp_ntz"
    actual = evaluate(spark, clock.duration_minutes("a", "b"), schema, pairs)
    assert actual == [minute_index(end) - minute_index(start) for start, end in pairs]


@few_examples
@given(st.lists(timestamp_strategy, min_size=30))
@example([at("2024-03-10 02:30"), at("1969-12-31 23:59:59.999999")])
def test_timestamp_truncation_ignores_session_time_zone(spark, timestamps):
    def evaluate_expr(expression):
        return evaluate(spark, expression, "t timestamp_ntz", zip(timestamps))

    assert evaluate_expr(clock.hour_start("t")) == [
        at(f"{ts:%Y-%m-%d %H}:00") for ts in timestamps
    ]


def test_time_bucket_size_must_divide_a_day_evenly(spark):
    with pytest.raises(ValueError, match="tile"):
        clock.time_bucket_start("t", 7)


def test_content_hash_preserves_null_position(spark):
    rows = [("é", None), (None, "é")]
    hashes = evaluate(spark, content_hash("a", "b"), "a string, b string", rows)
    assert hashes == [md5("é|".encode()).hexdigest(), md5("|é".encode()).hexdigest()]


def test_get_json_string_extracts_only_string_fields_of_valid_objects(spark):
    # The malformed JSON documents are synthetic.
    cases = {
        ' {"other": {"k": 1, "k": 2}, "key": "a\\"b"} ': 'a"b',
        '{"key": ""}': "",
        '{"key": 5}': None,
        '{"key": ["a"]}': None,
        '{"Key": "a"}': None,
        '{"other": {"key": "a"}}': None,
        '{"key": "a", "note": "cut': None,
        '{"key": "a"} trailing': None,
        '{"key": "a"}, {"key": "b"}': None,
        '{"key": "a"}, {}]': None,
        '[{"key": "a"}]': None,
        "{'key': 'a'}": None,
        None: None,
    }
    actual = evaluate(spark, values.get_json_string("j", "key"), "j string", zip(cases))
    assert dict(zip(cases, actual)) == cases
