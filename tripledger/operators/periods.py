"""Time intelligence over measures that are pre-aggregated by group and day or month.

Each group has at most one row per calendar period, regardless of the number of underlying facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    explode,
    expr,
    last_day,
    sequence,
    trunc,
    unix_date,
)


def month_to_date(
    daily_df: DataFrame, by: Sequence[str], date_col: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compute month-to-date totals for every day of each month in which a group has rows.

    ``measures`` maps each output column to the daily column it sums. Missing days count as 0.
    """
    month = trunc(date_col, "month")
    filled_df = _fill_missing_days(
        daily_df, by, date_col, sequence(month, last_day(date_col))
    )
    window = Window.partitionBy(*by, month).orderBy(date_col)
    return filled_df.withColumns(
        {name: F.sum(col).over(window) for name, col in measures.items()}
    )


def trailing_days(
    daily_df: DataFrame,
    by: Sequence[str],
    date_col: str,
    days: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """Compute rolling totals over ``days`` calendar days, for each day whose window has data."""
    filled_df = _fill_missing_days(
        daily_df, by, date_col, sequence(date_col, date_add(date_col, days - 1))
    )
    window = (
        Window.partitionBy(*by).orderBy(unix_date(date_col)).rangeBetween(1 - days, 0)
    )
    return filled_df.withColumns(
        {name: F.sum(col).over(window) for name, col in measures.items()}
    )


def prior_period(
    measure: str, by: Sequence[str], period_number: Column, back: int = 1
) -> Column:
    """Return the group's measure exactly ``back`` periods earlier, or null if that row is missing.

    Unlike ``lag``, this offsets by calendar period rather than by row, so it handles gaps.
    """
    window = Window.partitionBy(*by).orderBy(period_number).rangeBetween(-back, -back)
    return F.max(measure).over(window)


def _fill_missing_days(
    daily_df: DataFrame, by: Sequence[str], date_col: str, dates: Column
) -> DataFrame:
    """Add a zero-filled row for each date in a row's ``dates`` array that its group is missing."""
    measures = [name for name in daily_df.columns if name not in (*by, date_col)]
    agg_exprs = [
        expr(f"sum(if(_day = {date_col}, {name}, 0)) AS {name}") for name in measures
    ]
    exploded_df = daily_df.withColumn("_day", explode(dates))
    return exploded_df.groupBy(*by, F.col("_day").alias(date_col)).agg(*agg_exprs)
