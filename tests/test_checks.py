"""Tests that data quality checks count the violations in deliberately corrupted tables."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tripledger.operators import checks
from tripledger.sources.readers import create_inline_table


@pytest.fixture
def keys(spark):
    return lambda *values: create_inline_table(spark, zip(values), "k int")


def test_counts_duplicate_and_overlapping_keys(keys):
    assert collect_rows(checks.check_unique_key("c", keys(1, 1, 1, 2), ["k"])) == [
        ("c", 4, 2)
    ]
    assert collect_rows(
        checks.check_disjoint("c", keys(1, 1, 2), keys(1, 1, 1), ["k"])
    ) == [("c", 3, 6)]


@pytest.mark.parametrize("stored, gap", [((1, 2), 0), ((1,), 1), ((1, 2, 2, 2), 2)])
def test_reconciliation_detects_missing_and_duplicated_rows(spark, keys, stored, gap):
    source_counts = create_inline_table(
        spark, [(3, 2), (2, 0)], "source_rows long, collapsed_rows long"
    )
    output_checks = [
        checks.check_rows(df, a="k > 1", b="k > 2") for df in (keys(*stored), keys(9))
    ]
    check = checks.check_row_reconciliation("c", source_counts, output_checks)
    assert collect_rows(check) == [("c", 5, gap)]


def test_missing_rows_that_sum_to_zero_fail_only_count_check(keys):
    totals = checks.check_totals(
        keys(7), keys(7, 5, -5), rows="count(*)", sums="sum(k)"
    )
    assert_same_rows(totals, [("rows", 1, 2), ("sums", 1, 0)])
    assert collect_rows(checks.check_totals(keys(), keys(7), sums="sum(k)")) == [
        ("sums", 0, 7)
    ]


def test_dimension_members_require_exactly_one_current_version(spark):
    versions = [(1, True), (1, False), (2, False), (3, True), (3, True)]
    dimension = create_inline_table(spark, versions, "k int, is_current boolean")
    assert collect_rows(checks.check_one_current("c", dimension, "k")) == [("c", 3, 2)]


def test_orphan_check_ignores_nulls_and_duplicate_dimension_keys(keys):
    flagged_df = checks.mark_orphans(keys(1, -1, None), "k", keys(1, 1), "k")
    assert_same_rows(flagged_df, [(1, False), (-1, True), (None, False)])


def test_suite_error_reports_all_failures(keys):
    suite = checks.check_suite(
        checks.check_rows(keys(1, 2, None), big="k > 1", huge="k > 9"),
        checks.check_totals(keys(1), keys(1), {"not_three": "k <> 3"}, rows="count(*)"),
        checks.check_unique_key("unique", keys(), ["k"]),
    )
    with pytest.raises(
        checks.InvariantError, match=r"big \(1\), not_three \(1\)"
    ) as exc_info:
        checks.require_passed(suite)
    expected = [("big", 3, 1), ("huge", 3, 0), ("not_three", 1, 1), ("unique", 0, 0)]
    expected.append(("rows", 1, 0))
    assert_same_rows(exc_info.value.results, [(*row, row[2] == 0) for row in expected])
