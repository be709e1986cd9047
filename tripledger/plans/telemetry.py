"""Data quality metrics: source row dispositions and rule violation counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lead,
    lit,
    row_number,
    struct,
)

from tripledger.config import DEFAULT_POLICY, SilverPolicy
from tripledger.functions.clock import month_index, month_start
from tripledger.functions.money import fits_amount, to_amount, total
from tripledger.functions.values import safe_divide
from tripledger.operators.dedup import ascending_sort_key, keep_first
from tripledger.operators.periods import prior_period
from tripledger.operators.reshape import aggregate_to_rows
from tripledger.operators.rules import explode_flags
from tripledger.plans.trips import (
    BUSINESS_KEY,
    SURVIVOR_ORDER,
    filter_and_flag_trips,
    quarantined_trips,
    select_submissions,
    submitted_trips,
)
from tripledger.sources.warehouse import Release

DQ_RESULTS = "dq_results"
DQ_HISTORY = "dq_results_history"

# Monetary columns in the source data.
MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
# Only present in source files from 2025 onward.
CBD_FEE = "cbd_congestion_fee"

# A larger difference after casting indicates rounding rather than floating-point error.
TOLERANCE = 0.0001


def flag_counts(trips: DataFrame, run_date: date) -> DataFrame:
    """Count a run's rows by pickup month and flag. A row is counted once for each of its flags."""
    return (
        explode_flags(trips, "dq_flags")
        .groupBy(lit(run_date).alias("run_date"), _partition_month(), "flag")
        .agg(F.count("*").alias("row_count"))
    )


def rule_counts(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count clean trips and quarantined rows by pickup date and flag."""
    return _aggregate_flag_counts(clean.withColumn("weight", lit(1)), quarantine)


def rule_count_changes(
    raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the change in :func:`rule_counts` caused by each ``source_file``, in filename order.

    Each file containing a trip adds 1 for each flag of the record surviving at that point, and the
    next file containing the trip subtracts it again. This shuffles the source twice, regardless
    of the number of files.
    """
    dedup_keys = [*BUSINESS_KEY, "source_file"]
    submissions = keep_first(
        select_submissions(raw, keep=["source_file"]), dedup_keys, SURVIVOR_ORDER
    )
    trip_window = Window.partitionBy("trip_id").orderBy("source_file")
    survivor = F.min(struct(ascending_sort_key(SURVIVOR_ORDER), "dq_flags")).over(
        trip_window
    )
    weights_expr = "stack(2, source_file, 1, next_file, -1) AS (source_file, weight)"
    weighted_flags = (
        filter_and_flag_trips(submissions, policy)
        .withColumns(
            {"survivor": survivor, "next_file": lead("source_file").over(trip_window)}
        )
        .selectExpr("partition_date", "survivor.dq_flags", weights_expr)
        .filter("source_file IS NOT NULL")
    )
    return _aggregate_flag_counts(
        weighted_flags,
        quarantined_trips(raw, policy, keep=["source_file"]),
        "source_file",
    )


def record_run(release: Release, counts: DataFrame, run_date: date) -> None:
    """Write monthly rule counts to the history table, overwriting the ``run_date`` partition.

    Also overwrites the latest results table with the run's counts for clean trips.
    """
    monthly = counts.groupBy(
        lit(run_date).alias("run_date"), _partition_month(), "flag", "disposition"
    ).agg(F.sum("row_count").alias("row_count"))
    release.append(
        DQ_HISTORY, monthly.filter("row_count > 0"), "run_date", instead_of=[run_date]
    )
    run_results = release.read(DQ_HISTORY, [run_date])
    release.replace(
        DQ_RESULTS, run_results.filter("disposition = 'keep'").drop("disposition")
    )


def file_summaries(raw: DataFrame) -> DataFrame:
    """Count each ``source_file``'s rows and, per monetary column, the values that cast to null."""
    raw = with_missing_charge_columns(raw)
    cast_failure_counts = [
        count_if(is_lost_in_cast(name)).alias(f"lost_{name}")
        for name in (*MONEY_COLUMNS, CBD_FEE)
    ]
    return raw.groupBy("source_file").agg(
        F.count("*").alias("row_count"), *cast_failure_counts
    )


def with_missing_charge_columns(raw: DataFrame) -> DataFrame:
    """Add a null ``CBD_FEE`` column if it is missing from the schema."""
    return (
        raw
        if CBD_FEE in raw.columns
        else raw.withColumn(CBD_FEE, lit(None).cast("double"))
    )


def is_lost_in_cast(column_name: str) -> Column:
    """Return whether a non-null amount casts to null, as NaN or a nine-digit charge does."""
    return isnotnull(column_name) & ~fits_amount(column_name)


def flag_series(clean: DataFrame) -> DataFrame:
    """Compute each flag's monthly count, rate and count change from the previous calendar month."""
    combination_counts = clean.groupBy(_partition_month(), "dq_flags").count()
    month_rows = F.sum("count").over(Window.partitionBy("partition_month"))
    counts = (
        explode_flags(
            combination_counts.withColumn("month_rows", month_rows), "dq_flags"
        )
        .groupBy("flag", "partition_month", "month_rows")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("month", month_index("partition_month"))
    )
    prior_month_count = coalesce(
        prior_period("row_count", ["flag"], col("month")), lit(0)
    )
    return counts.select(
        "flag",
        "partition_month",
        row_number()
        .over(Window.partitionBy("flag").orderBy("month"))
        .alias("series_position"),
        "row_count",
        "month_rows",
        safe_divide("row_count", "month_rows").alias("rate"),
        (col("row_count") - prior_month_count).alias("count_change"),
    )


def disposition_by_month(
    raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Sum source, clean, quarantined and dropped duplicate rows and amounts by pickup month."""
    row_counts = {
        "source": col("copies"),
        "clean": expr("if(is_quarantined, 0L, 1L)"),
        "quarantined": expr("if(is_quarantined, copies, 0L)"),
        "collapsed": expr("if(is_quarantined, 0L, copies - 1)"),
    }
    amount = col("total_amount")
    return (
        submitted_trips(raw, policy)
        .groupBy(month_start("pickup_ts").alias("pickup_month"))
        .agg(
            *(
                F.sum(count).alias(f"{disposition}_rows")
                for disposition, count in row_counts.items()
            ),
            *(
                total(amount * count).alias(f"{disposition}_amount")
                for disposition, count in row_counts.items()
            ),
        )
    )


def typing_losses(raw: DataFrame) -> DataFrame:
    """Count the values nulled or rounded by the decimal cast in each monetary column."""
    typed = raw.withColumns(
        {f"typed_{name}": to_amount(name) for name in MONEY_COLUMNS}
    )
    metrics = {
        name: {
            "source_values": F.count(name),
            "lost_values": expr(f"count({name}) - count(typed_{name})"),
            "rounded_values": count_if(expr(f"abs(typed_{name} - {name})") > TOLERANCE),
            "typed_total": total(f"typed_{name}"),
        }
        for name in MONEY_COLUMNS
    }
    column_stats = aggregate_to_rows(typed, "column_name", metrics)
    return column_stats.withColumn("passed", expr("lost_values = 0"))


def _aggregate_flag_counts(
    clean: DataFrame, rejected: DataFrame, *group_cols: str
) -> DataFrame:
    group_cols = (*group_cols, "partition_date")
    clean = clean.selectExpr(
        *group_cols, "dq_flags AS flags", "'keep' AS disposition", "weight"
    )
    rejected = rejected.selectExpr(*group_cols, "quarantine_flags", "'quarantine'", "1")
    flags = explode_flags(clean.union(rejected), "flags")
    return flags.groupBy(*group_cols, "flag", "disposition").agg(
        F.sum("weight").alias("row_count")
    )


def _partition_month() -> Column:
    return month_start("partition_date").cast("timestamp_ntz").alias("partition_month")
