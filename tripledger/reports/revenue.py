"""Finance revenue reports. Facts are aggregated before windows and joins to avoid hot-zone skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    grouping_id,
    row_number,
    when,
)

from tripledger.config import DECLARED_PERIOD, Period
from tripledger.functions.clock import month_index, month_start
from tripledger.functions.money import TOTAL_TYPE, as_total, prorate, total
from tripledger.functions.values import safe_divide
from tripledger.operators import periods
from tripledger.plans.star import Star

SUBTOTAL_ATTRIBUTES = ("month_start", "borough", "vendor_sk", "payment_sk")


def compute_monthly_totals(star: Star) -> DataFrame:
    """Aggregate charges, refunds and their trip counts by pickup zone and month."""
    by_zone_month = star.described().groupBy("location_id", "month_start")
    return by_zone_month.agg(*build_charge_and_refund_aggregates())


def build_charge_and_refund_aggregates() -> list[Column]:
    """Return aggregate expressions for charges and refunds. Refund amounts remain negative."""
    return [
        count("*").alias("trips"),
        F.expr("count_if(total_amount > 0) AS charged_trips"),
        F.expr("count_if(total_amount < 0) AS refund_trips"),
        total("greatest(total_amount, 0)").alias("charges"),
        total("least(total_amount, 0)").alias("refunds"),
        total("total_amount").alias("net_revenue"),
    ]


def compute_zone_month_revenue(star: Star) -> DataFrame:
    """Return charges, refunds and net revenue by zone and month.

    All historical versions of a zone are aggregated under its current name.
    """
    zone_totals_df = compute_monthly_totals(star).join(
        star.current_zones(), "location_id", "left"
    )
    measure_columns = ["trips", "refund_trips", "charges", "refunds", "net_revenue"]
    return zone_totals_df.select(
        "location_id", "month_start", "borough", "zone", *measure_columns
    )


def per_mile(star: Star) -> DataFrame:
    """Return total revenue divided by total miles for billable trips, by borough and month."""
    return (
        star.described()
        .filter("is_billable")
        .groupBy("borough", "month_start")
        .agg(
            count("*").alias("trips"),
            total("total_amount").alias("revenue"),
            total("trip_distance").alias("miles"),
        )
        .withColumn("revenue_per_mile", safe_divide("revenue", "miles"))
    )


def compute_month_to_date(star: Star) -> DataFrame:
    """Return month-to-date revenue and trip counts for each zone and calendar day."""
    measures = {"mtd_revenue": "day_revenue", "mtd_trips": "day_trips"}
    mtd_df = periods.month_to_date(
        _compute_daily_totals(star), ["location_id"], "trip_date", measures
    )
    return _cast_totals(mtd_df.drop("day_trips"), "day_revenue", "mtd_revenue")


def compute_trailing_totals(star: Star, days: int = 28) -> DataFrame:
    """Return revenue and trip counts by zone over a trailing window of ``days`` calendar days.

    Dates past the end of the date dimension are excluded.
    """
    revenue_column = f"revenue_{days}d"
    trips_column = f"trips_{days}d"
    measures = {revenue_column: "day_revenue", trips_column: "day_trips"}
    trailing_df = periods.trailing_days(
        _compute_daily_totals(star), ["location_id"], "trip_date", days, measures
    )
    in_range_df = trailing_df.join(
        broadcast(star.dims.date), F.expr("trip_date = date"), "left_semi"
    )
    return _cast_totals(in_range_df.drop("day_trips"), "day_revenue", revenue_column)


def compute_year_over_year(silver_df: DataFrame) -> DataFrame:
    """Compare each zone's monthly trip count and revenue with the same month of the prior year.

    Reads the Silver layer so that the result is not limited to the years in the date dimension.
    """
    monthly_df = silver_df.groupBy(
        "pu_location_id", month_start("pickup_ts").alias("month_start")
    ).agg(count("*").alias("trips"), total("total_amount").alias("revenue"))
    month = month_index("month_start")
    prior_year_columns = {
        f"prior_{name}": periods.prior_period(name, ["pu_location_id"], month, back=12)
        for name in ("trips", "revenue")
    }
    return (
        monthly_df.withColumns(prior_year_columns)
        .withColumn(
            "revenue_change", F.expr("revenue - prior_revenue").cast(TOTAL_TYPE)
        )
        .withColumn(
            "revenue_growth", safe_divide("revenue_change", F.abs("prior_revenue"))
        )
    )


def decompose_revenue_change(
    monthly_df: DataFrame, period: Period = DECLARED_PERIOD
) -> DataFrame:
    """Decompose each zone's month-over-month revenue change into volume, price and refund effects.

    ``monthly_df`` is the output of :func:`compute_monthly_totals`. Consecutive months within
    ``period`` are compared. The volume effect is the change in charged trips times the prior
    month's mean price. The price effect is the residual change in charges, so the three effects
    reconcile with the revenue change to the cent.
    """
    stack_expr = (
        "stack(2, 1, month_start, 0, add_months(month_start, 1)) AS (side, later_month)"
    )
    comparison_df = (
        monthly_df.selectExpr("*", stack_expr)
        .filter(f"{period.holds('later_month')} AND later_month > '{period.start}'")
        .groupBy(col("later_month").alias("month_start"), "location_id")
        .agg(
            *(
                F.expr(f"sum(if(side = {side}, {measure}, 0)) AS {measure}_{suffix}")
                for measure in ("charged_trips", "charges", "refunds")
                for side, suffix in enumerate(["before", "after"])
            )
        )
    )
    trips_delta_expr = "charged_trips_after - charged_trips_before"
    volume_effect = when(
        F.expr("charged_trips_before = 0"), col("charges_after")
    ).otherwise(prorate("charges_before", trips_delta_expr, "charged_trips_before"))
    charges_delta = F.expr("charges_after - charges_before")
    refunds_delta = F.expr("refunds_after - refunds_before")
    impact_window = Window.partitionBy("month_start").orderBy(
        -F.abs("revenue_change"), "location_id"
    )
    return comparison_df.select(
        "month_start",
        "location_id",
        as_total(charges_delta + refunds_delta).alias("revenue_change"),
        as_total(volume_effect).alias("volume_effect"),
        as_total(charges_delta - volume_effect).alias("price_effect"),
        as_total(refunds_delta).alias("refund_effect"),
    ).withColumn("impact_rank", row_number().over(impact_window))


def compute_subtotals(star: Star) -> DataFrame:
    """Return trip counts and revenue for every grouping set of ``SUBTOTAL_ATTRIBUTES``.

    ``totalled_mask`` is the grouping ID: a bit is set for each rolled-up attribute, with the first
    attribute as the most significant bit. Facts are pre-aggregated at the finest grain so that the
    cube does not expand each fact row sixteen times.
    """
    count_exprs = {
        "trips": count("*"),
        "billable_trips": count_if("is_billable"),
        "flagged_trips": count_if(col("dq_flag_count") > 0),
    }
    preaggregated_df = (
        star.described()
        .groupBy(*SUBTOTAL_ATTRIBUTES)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            total("total_amount").alias("revenue"),
        )
    )
    cube_df = preaggregated_df.cube(*SUBTOTAL_ATTRIBUTES).agg(
        grouping_id().cast("int").alias("totalled_mask"),
        *(F.sum(name).alias(name) for name in count_exprs),
        total("revenue").alias("net_revenue"),
    )
    return cube_df.select(
        "totalled_mask", *SUBTOTAL_ATTRIBUTES, *count_exprs, "net_revenue"
    )


def _compute_daily_totals(star: Star) -> DataFrame:
    dated_trips_df = star.described().filter("trip_date IS NOT NULL")
    return dated_trips_df.groupBy("location_id", "trip_date").agg(
        total("total_amount").alias("day_revenue"), count("*").alias("day_trips")
    )


def _cast_totals(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: as_total(name) for name in columns})
