"""Revenue restatements caused by late-arriving trips and refunds for already reported months."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripledger.functions.clock import month_index
from tripledger.functions.money import as_total
from tripledger.plans.star import Dimensions, Star, resolve_facts
from tripledger.reports.revenue import build_charge_and_refund_aggregates
from tripledger.sources.readers import create_inline_table

_MONTHLY_FILE_PATTERN = re.compile(r"tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet")


def find_restatements(
    silver_df: DataFrame, dims: Dimensions, source_files: Iterable[str]
) -> DataFrame:
    """Return one row per file, pickup zone and month where the file adds trips to a closed month.

    Files arrive in name order, and each trip is attributed to the first file that contains it.
    Once loaded, a monthly file closes its own month and all earlier ones. Facts are aggregated
    before the running sum is computed.
    """
    closed_months_df = create_inline_table(
        silver_df.sparkSession,
        _iter_last_closed_months(source_files),
        "source_file string, closed_through int",
    )
    arrival_window = Window.partitionBy("location_id", "month_start").orderBy(
        "source_file"
    )
    return (
        Star(resolve_facts(silver_df, dims), dims)
        .described()
        .groupBy(col("first_file").alias("source_file"), "location_id", "month_start")
        .agg(*build_charge_and_refund_aggregates())
        .withColumn("restated", F.sum("net_revenue").over(arrival_window))
        .join(closed_months_df, "source_file")
        .filter(month_index("month_start") <= col("closed_through"))
        .select(
            "source_file",
            "location_id",
            "month_start",
            col("trips").alias("late_trips"),
            col("charges").alias("late_charges"),
            col("refunds").alias("late_refunds"),
            as_total("restated - net_revenue").alias("reported_revenue"),
            as_total("restated").alias("restated_revenue"),
        )
    )


def _iter_last_closed_months(
    source_files: Iterable[str],
) -> Iterator[tuple[str, int | None]]:
    """Yield each file name with the index of the last month closed before it arrived."""
    last_closed_month = None
    for file_name in sorted(source_files):
        yield file_name, last_closed_month
        if match := _MONTHLY_FILE_PATTERN.fullmatch(file_name):
            last_closed_month = int(match[1]) * 12 + int(match[2])
