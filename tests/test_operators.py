"""Tests for distributed operators against brute-force implementations on skewed inputs."""

import statistics
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, spark_partition_id

from tests.builders import SHIFT_START
from tests.compare import assert_same_rows, collect_rows
from tripledger.operators import quantiles
from tripledger.operators.dedup import keep_first, keep_last, count_by_key
from tripledger.operators.graph import random_walk_shares, shortest_paths
from tripledger.operators.numbering import number_rows
from tripledger.operators.reshape import update_where
from tripledger.operators.rules import (
    Rule,
    evaluate_rules,
    route_clean,
    route_quarantine,
)
from tripledger.operators.timeline import attach_version, collapse_runs
from tripledger.sources.readers import create_inline_table


def test_each_row_is_routed_to_either_clean_or_quarantine(spark):
    rule_results = list(product([True, False, None], repeat=2))
    df = create_inline_table(spark, rule_results, "a boolean, b boolean")
    rules = [Rule("B", "b"), Rule("A", col("a"))]
    assert_same_rows(evaluate_rules(df, rules).select("is_a", "is_b"), rule_results)
    assert collect_rows(route_clean(df, rules)) == [(False, False)]
    reasons = {
        (a, b): flags for a, b, flags in collect_rows(route_quarantine(df, rules))
    }
    assert len(reasons) == 8
    assert reasons[True, True] == ["B", "A"]
    assert reasons[True, None] == ["A"]
    assert reasons[False, None] == reasons[None, None] == ["UNDECIDABLE"]


def test_deduplication_prefers_non_null_values_and_groups_null_keys(spark):
    rows = [
        (1, None, "null"),
        (1, 5, "high"),
        (1, 2, "low"),
        (None, None, "b"),
        (None, None, "a"),
    ]
    df = create_inline_table(
        spark, rows, "key int, rank int, label string"
    ).repartition(3)
    first = keep_first(df, ["key"], ["rank"], copies=F.count("*"))
    assert_same_rows(first, [(1, 2, "low", 3), (None, None, "a", 2)])
    assert_same_rows(
        keep_last(df, ["key"], ["rank"]), [(1, 5, "high"), (None, None, "b")]
    )


def test_count_by_key_distinguishes_keys_by_string_representation(spark):
    df = create_inline_table(
        spark, zip([0.0, -0.0, -0.0, float("nan"), float("nan"), None]), "x double"
    )
    counts = count_by_key(df, ["x"]).selectExpr("string(x)", "copies")
    assert_same_rows(counts, [("0.0", 1), ("-0.0", 2), ("NaN", 2), (None, 1)])


def test_update_where_skips_rows_with_null_condition(spark):
    df = create_inline_table(
        spark, [(1, "a"), (2, "b"), (None, "c")], "id int, label string"
    )
    updated = update_where(df, "id = 1", {"label": None})
    assert_same_rows(updated, [(1, None), (2, "b"), (None, "c")])


@pytest.mark.parametrize("size", [0, 7, 2_001, 40_000])
def test_number_rows_matches_global_sort(spark, size):
    rng = Random(size)
    keys = [
        (rng.choice([0, rng.randrange(50)]), f"{n * 7919 % size}") for n in range(size)
    ]
    df = create_inline_table(spark, keys, "day int, id string").repartition(5)
    expected = [
        (*key, number) for number, key in enumerate(sorted(keys), start=2**40 + 1)
    ]
    assert_same_rows(number_rows(df, ["day", "id"], "n", after=2**40), expected)


@pytest.mark.parametrize("guess", [0, 4_000, 10**9])
def test_row_numbers_are_independent_of_row_count_estimate(spark, guess):
    numbered = number_rows(spark.range(300).repartition(3), ["id"], "n", rows=guess)
    assert_same_rows(numbered, [(key, key + 1) for key in range(300)])


def test_number_rows_avoids_skew_with_constant_leading_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = number_rows(
        spark.range(64_000).withColumn("day", lit(1)), ["day", "id"], "n"
    )
    partition_sizes = Counter(
        pid for pid, _ in collect_rows(numbered.select(spark_partition_id(), "n"))
    )
    assert max(partition_sizes.values()) < 64_000 / 3


@pytest.mark.parametrize(
    "kind, convert", [("double", float), ("decimal(10,2)", Decimal)]
)
def test_quantiles_match_in_memory_reference(spark, kind, convert):
    rng = Random(1)
    pool = [
        "0",
        "2.5",
        "2.5",
        "-7.25",
        "31272.3",
        *(f"{n}.{n % 97:02d}" for n in range(-20, 200)),
    ]
    sizes = {"one": 1, "two": 2, "odd": 21, "even": 40, None: 3_000}
    groups = {
        name: sorted(map(convert, rng.choices(pool, k=n))) for name, n in sizes.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    ranked = quantiles.ranked_values(
        create_inline_table(spark, rows, f"g string, x {kind}"), ["g"], "x"
    )
    actual = ranked.groupBy("g").agg(
        quantiles.value_count(),
        quantiles.lower_median(),
        quantiles.median(),
        quantiles.trimmed_mean(20),
        *map(quantiles.percentile, [0.0, 0.9, 1.0]),
    )
    expected = [
        (
            name,
            len(values),
            statistics.median_low(values),
            float(statistics.median(values)),
            float(
                statistics.mean(
                    values[len(values) // 20 : len(values) - len(values) // 20]
                )
            ),
            *np.quantile(np.array(values, float), [0.0, 0.9, 1.0]).tolist(),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("slot_minutes", [1, 60, 1440])
def test_collapse_runs_is_independent_of_time_bucket_size(spark, slot_minutes):
    rng = Random(2)
    events = [
        (
            entity,
            SHIFT_START + timedelta(minutes=minute),
            rng.choice([*"aaaaab", None]),
            minute,
        )
        for entity, count in enumerate([1, 40, 250])
        for minute in sorted(rng.sample(range(0, 1500, 5), count))
    ]
    expected = []
    for previous, (entity, ts, state, minute) in zip([None, *events], events):
        same_entity = previous and previous[0] == entity
        if same_entity and previous[2] == state and minute - previous[3] <= 30:
            expected[-1][3:6] = ts, expected[-1][4] + 1, minute
            continue
        if same_entity:
            expected[-1][6] = ts
        expected.append([entity, state, ts, ts, 1, minute, None])
    df = create_inline_table(
        spark, events, "entity int, ts timestamp_ntz, state string, minute int"
    )
    runs = collapse_runs(df, "entity", "ts", ["state"], 30, ["minute"], slot_minutes)
    assert_same_rows(runs, expected)


def test_attach_version_uses_half_open_validity_intervals(spark):
    def at_minute(n):
        return SHIFT_START + timedelta(minutes=n)

    intervals = [(0, 200), (200, 210), (215, 240)]
    versions = [
        (1, at_minute(start), at_minute(end), f"from {start}")
        for start, end in intervals
    ]
    schema = (
        "entity int, valid_from timestamp_ntz, valid_to timestamp_ntz, label string"
    )
    history = create_inline_table(spark, versions, schema)
    labels = {
        -1: None,
        0: "from 0",
        130: "from 0",
        200: "from 200",
        210: None,
        240: None,
    }
    expected = [(1, at_minute(n), label) for n, label in labels.items()] * 2 + [
        (2, at_minute(5), None)
    ]
    events = create_inline_table(
        spark, [row[:2] for row in expected], "entity int, ts timestamp_ntz"
    )
    actual = attach_version(events, history, "entity", "ts")
    assert_same_rows(actual.select("entity", "ts", "version.label"), expected)


def all_shortest_paths(edges):
    """Compute all-pairs shortest paths with Floyd-Warshall, comparing (length, hop count)."""
    costs = {pair: (length, 1) for pair, length in edges.items()}
    nodes = {node for pair in edges for node in pair}
    for via, start, end in product(nodes, repeat=3):
        if start != end and (start, via) in costs and (via, end) in costs:
            candidate = tuple(map(sum, zip(costs[start, via], costs[via, end])))
            costs[start, end] = min(costs.get((start, end), candidate), candidate)
    return costs


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    rng = Random(3)
    edges = {tuple(rng.sample(range(15), 2)): rng.randint(1, 4) for _ in range(50)}
    edges |= {(node, node + 1): 1 for node in range(14, 50)} | {
        (20, 30): 11,
        (-5, -6): 2,
    }
    rows = [(*pair, length) for pair, length in edges.items()]
    actual = shortest_paths(
        create_inline_table(spark, rows, "source int, target int, length long")
    )
    assert_same_rows(
        actual, [(*pair, *cost) for pair, cost in all_shortest_paths(edges).items()]
    )


def test_random_walk_share_accumulates_in_sink_node(spark):
    rows = [(1, 1, 1), (1, 2, 1), (3, 1, 2)]
    shares = random_walk_shares(
        create_inline_table(spark, rows, "source int, target int, weight long"), 2
    )
    assert_same_rows(shares, [(1, 2, 0.5, 0.375), (2, 0, 0.0, 0.625), (3, 2, 0.5, 0.0)])


def test_attach_version_avoids_skew_with_identical_timestamps(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    schema = "entity int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    history = create_inline_table(
        spark, [(1, SHIFT_START, SHIFT_START + timedelta(minutes=1))], schema
    )
    skewed_rows = [(event_id, 1, SHIFT_START) for event_id in range(4000)]
    events = create_inline_table(
        spark, skewed_rows, "id int, entity int, ts timestamp_ntz"
    )
    joined = attach_version(events, history, "entity", "ts")
    counts = Counter(
        collect_rows(joined.select(spark_partition_id(), isnotnull("version")))
    )
    assert counts.total() == 4000 and all(
        matched and n < 2100 for (_, matched), n in counts.items()
    )
