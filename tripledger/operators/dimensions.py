"""Helpers for generating date dimensions, time series and unknown dimension members."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from tripledger.config import Period
from tripledger.functions.clock import (
    MINUTES_PER_HOUR,
    date_key,
    minutes_interval,
    timestamp_ntz_literal,
)
from tripledger.operators.lookup import UNKNOWN_KEY

UNKNOWN_NAME = "Unknown"


def add_unknown_member(
    dimension: DataFrame, surrogate_key: str, **attributes: object
) -> DataFrame:
    """Append the unknown member (key -1) for unmatched facts. Unspecified columns are null."""
    member = {surrogate_key: UNKNOWN_KEY, **attributes}
    columns = [lit(member.get(name)).cast(dtype) for name, dtype in dimension.dtypes]
    return dimension.union(
        dimension.sparkSession.range(1, numPartitions=1).select(*columns)
    )


def date_series(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per ``date`` in the period."""
    offsets = spark.range(period.days, numPartitions=1)
    return offsets.selectExpr(f"date_add(DATE '{period.start}', int(id)) AS date")


def hours_in_period(period: Period) -> Column:
    """Build an array of the period's wall-clock hours, always 24 per day."""
    one_hour = minutes_interval(MINUTES_PER_HOUR)
    return sequence(
        timestamp_ntz_literal(period.start),
        timestamp_ntz_literal(period.end) - one_hour,
        one_hour,
    )


def hour_series(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per ``hour_ts`` in the period."""
    return spark.range(1, numPartitions=1).select(
        explode(hours_in_period(period)).alias("hour_ts")
    )


def calendar(
    spark: SparkSession, period: Period, holidays: Sequence[date]
) -> DataFrame:
    """Build a gapless date dimension with English names, Sunday as day 0, and an unknown member."""
    dates_df = date_series(spark, period).select(
        "date",
        date_key("date").alias("date_sk"),
        col("date").isin(*holidays).alias("holiday"),
    )
    dim_date = dates_df.selectExpr(
        "date_sk",
        "date",
        "bigint(year(date)) AS year",
        "bigint(quarter(date)) AS quarter",
        "bigint(month(date)) AS month",
        "date_format(date, 'MMMM') AS month_name",
        "bigint(day(date)) AS day",
        "bigint(dayofweek(date) - 1) AS day_of_week",
        "date_format(date, 'EEEE') AS day_name",
        "weekday(date) >= 5 AS is_weekend",
        "holiday AS is_us_holiday",
    )
    return add_unknown_member(
        dim_date,
        "date_sk",
        month_name=UNKNOWN_NAME,
        day_name=UNKNOWN_NAME,
        is_weekend=False,
        is_us_holiday=False,
    )
