"""Data quality checks that detect lost, duplicated or misrouted rows and amounts.

Each check returns a lazy DataFrame of ``(check_name, rows_checked, violations)`` rows. A suite runs
them as one query and reports every result, even if a check fails. Key checks first scan for
candidate violations so that only those rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tripledger.functions.values import Expr, as_column
from tripledger.operators.dedup import count_by_key
from tripledger.operators.key_filter import possible_matches, split_duplicate_candidates
from tripledger.operators.reshape import aggregate_to_rows, union_by_name
from tripledger.sources.readers import create_inline_table


class InvariantError(RuntimeError):
    """Raised when at least one check fails. ``results`` contains the full suite's results."""

    def __init__(self, failed: Mapping[str, int], results: DataFrame) -> None:
        summary = ", ".join(
            f"{name} ({violations})" for name, violations in failed.items()
        )
        super().__init__(f"invariants violated: {summary}")
        self.failed = dict(failed)
        self.results = results


def check_suite(*checks: DataFrame) -> DataFrame:
    """Union the checks and add ``passed``, which is true when a check has no violations."""
    return union_by_name(checks).withColumn("passed", expr("violations = 0"))


def require_passed(suite: DataFrame) -> DataFrame:
    """Run a suite and return its results, or raise :class:`InvariantError` if a check failed."""
    rows = suite.collect()
    results = create_inline_table(suite.sparkSession, rows, suite.schema)
    failed = {row.check_name: row.violations for row in rows if not row.passed}
    if failed:
        raise InvariantError(failed, results)
    return results


def check_rows(df: DataFrame, **violations: Expr) -> DataFrame:
    """Count the rows matching each named violation condition in a single scan."""
    counts = {
        name: count_if(as_column(condition)) for name, condition in violations.items()
    }
    return _build_report(df, F.count("*"), counts)


def check_unique_key(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each key."""
    _, candidates_df = split_duplicate_candidates(df, key)
    return _report_subset_violations(
        name, df, count_by_key(candidates_df, key), "copies - 1"
    )


def check_disjoint(
    name: str, df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count row pairs that share a key across two tables, without a row-level join."""
    candidate_counts = count_by_key(possible_matches(df, other_df, key), key)
    overlap_df = candidate_counts.join(count_by_key(other_df, key, "others"), list(key))
    return _report_subset_violations(name, df, overlap_df, "copies * others")


def check_row_reconciliation(
    name: str, source_counts: DataFrame, output_checks: Sequence[DataFrame]
) -> DataFrame:
    """Reconcile the source row count with the output row counts plus removed duplicates.

    ``source_counts`` provides ``source_rows`` and ``collapsed_rows`` at any grain. Each output is
    passed as its :func:`check_rows` result, so a suite containing those checks avoids a rescan.
    """
    expected_df = source_counts.selectExpr(
        "source_rows", "source_rows - collapsed_rows AS balance"
    )
    actual_dfs = [
        check.selectExpr("-max(rows_checked) AS balance") for check in output_checks
    ]
    return _build_report(
        union_by_name([expected_df, *actual_dfs]),
        F.sum("source_rows"),
        {name: F.abs(F.sum("balance"))},
    )


def check_totals(
    df: DataFrame,
    source_df: DataFrame,
    row_violations: Mapping[str, Expr] | None = None,
    **aggregates: Expr,
) -> DataFrame:
    """Report the absolute difference between two tables for each aggregate, such as a count or sum.

    The same scan of ``df`` also counts ``row_violations``, as in :func:`check_rows`.
    """
    metrics = {name: as_column(aggregate) for name, aggregate in aggregates.items()}
    source_totals = source_df.agg(
        *((-metric).alias(name) for name, metric in metrics.items())
    )
    metrics |= {
        name: count_if(as_column(condition))
        for name, condition in (row_violations or {}).items()
    }
    target_totals = df.agg(
        F.count("*").alias("_rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    differences = {name: F.abs(F.sum(name)) for name in metrics}
    return _build_report(
        union_by_name([target_totals, source_totals]), F.sum("_rows"), differences
    )


def check_one_current(name: str, dimension: DataFrame, natural_key: str) -> DataFrame:
    """Count SCD Type 2 dimension members that do not have exactly one current version."""
    current_counts = dimension.groupBy(natural_key).agg(
        count_if("is_current").alias("versions")
    )
    return check_rows(current_counts, **{name: "versions <> 1"})


def mark_orphans(
    facts: DataFrame, fk_col: str, dimension: DataFrame, pk_col: str
) -> DataFrame:
    """Add ``orphan_<fk_col>`` to flag non-null foreign keys that are missing from the dimension.

    The row count is preserved, so one :func:`check_rows` call can count several flags.
    """
    dimension_keys = dimension.selectExpr(f"{pk_col} AS _member").distinct()
    return (
        facts.join(dimension_keys, expr(f"{fk_col} = _member"), "left")
        .withColumn(
            f"orphan_{fk_col}", expr(f"{fk_col} IS NOT NULL AND _member IS NULL")
        )
        .drop("_member")
    )


def _report_subset_violations(
    name: str, df: DataFrame, subset_df: DataFrame, violations: str
) -> DataFrame:
    """Sum ``violations`` over ``subset_df`` and report all rows of ``df`` as checked."""
    counts = [
        df.selectExpr("count(*) AS checked"),
        subset_df.selectExpr(f"{violations} AS found"),
    ]
    return _build_report(
        union_by_name(counts), F.sum("checked"), {name: F.sum("found")}
    )


def _build_report(
    df: DataFrame, rows_checked: Column, violations: Mapping[str, Column]
) -> DataFrame:
    metrics = {
        name: {"rows_checked": rows_checked, "violations": count.cast("long")}
        for name, count in violations.items()
    }
    return aggregate_to_rows(df, "check_name", metrics).fillna(0)
