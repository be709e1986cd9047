"""Profit and loss by pickup zone and month.

Booked revenue reconciles with the fact table to the cent. Costs are derived from each ride's
distance and duration, plus empty (idle or dispatched) time. The planning report uses flat rates and
a telemetry sample; the actuals report uses effective-dated rate sheets and measured cab telemetry.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from tripledger.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    SECONDS_PER_HOUR,
    seconds_between,
)
from tripledger.functions.money import as_total, total
from tripledger.functions.values import safe_divide
from tripledger.operators.dedup import keep_last
from tripledger.operators.lookup import UNKNOWN_KEY
from tripledger.operators.reshape import union_by_name
from tripledger.operators.timeline import split_spans
from tripledger.plans.star import Star
from tripledger.plans.trips import IS_RIDE
from tripledger.reports.revenue import build_charge_and_refund_aggregates
from tripledger.sources.scratch import materialize

PROFIT_TABLE = "zone_month_profit"
ACTUAL_PROFIT_TABLE = "zone_month_actual_profit"
CARD_PAYMENT_KEY = 1

# Smoothing weight: above this many on-trip hours, a zone's telemetry outweighs the fleet average.
MAX_PLAUSIBLE_TRIP_HOURS = 10.0

_COST_COLUMNS = ("distance_cost", "occupied_cost", "empty_cost", "card_fees")
_RATE_SHEET_COLUMNS = ("cost_per_mile", "cost_per_hour", "card_fee_rate")


@dataclass(frozen=True)
class CostRates:
    """Unit costs in dollars. The defaults are planning assumptions, not measured values."""

    per_mile: Decimal = Decimal("0.45")
    per_vehicle_hour: Decimal = Decimal("22.00")
    card_fee_share: Decimal = Decimal("0.025")


ASSUMED_RATES = CostRates()


def compute_profit_and_loss(
    star: Star, history_df: DataFrame, rates: CostRates = ASSUMED_RATES
) -> DataFrame:
    """Return revenue, costs, profit and margin for each zone and month.

    ``pass_through`` is the non-fare part of the total: tips, tolls, taxes and surcharges
    collected for third parties. Refunds reduce revenue without adding ride costs.
    ``history_df`` is the vehicle state history, used to estimate empty hours per occupied hour.
    """
    activity_df = _with_empty_hours_ratio(
        _aggregate_activity(star, "month_start"), history_df
    )
    activity_df = activity_df.withColumn(
        "empty_hours", expr("occupied_hours * empty_ratio")
    )
    cost_columns = _build_cost_columns(
        *map(lit, (rates.per_mile, rates.per_vehicle_hour, rates.card_fee_share))
    )
    return _build_profit_statements(activity_df.withColumns(cost_columns), star)


def compute_actual_profit_and_loss(
    star: Star, history_df: DataFrame, rate_sheets_df: DataFrame
) -> DataFrame:
    """Build the :func:`compute_profit_and_loss` report from measured empty hours and dated rates.

    Idle and dispatched time is charged to the zone where it occurred, even in months without trips.
    Each day uses the rate sheet in effect on that date. ``unpriced_trips`` counts trips before the
    first rate sheet or outside the date dimension, which are assigned no cost.
    """
    empty_spans_df = history_df.filter("vehicle_state IN ('idle', 'dispatched')")
    empty_hours_df = (
        split_spans(empty_spans_df, MINUTES_PER_DAY)
        .groupBy("zone_id", expr("date(slot) AS trip_date"))
        .agg(safe_divide(F.sum("seconds"), lit(SECONDS_PER_HOUR)).alias("empty_hours"))
        .join(broadcast(star.dims.date), expr("trip_date = date"), "left_semi")
        .join(star.current_zones(), expr("zone_id = location_id"), "left")
        .selectExpr(
            f"nvl(location_id, {UNKNOWN_KEY}) AS location_id",
            "trip_date",
            "empty_hours",
        )
    )
    daily_df = union_by_name([_aggregate_activity(star, "trip_date"), empty_hours_df])
    cost_columns = _build_cost_columns(
        *(col(f"sheet.{rate}") for rate in _RATE_SHEET_COLUMNS)
    )
    measures = {
        name: col(name) for name in daily_df.drop("location_id", "trip_date").columns
    } | cost_columns
    measures["unpriced_trips"] = when(isnull("sheet"), col("trips"))
    monthly_df = (
        daily_df.join(
            broadcast(_resolve_daily_rate_sheets(rate_sheets_df, star.dims.date)),
            "trip_date",
            "left",
        )
        .groupBy("location_id", trunc("trip_date", "month").alias("month_start"))
        .agg(
            *(
                coalesce(F.sum(value), lit(0)).alias(name)
                for name, value in measures.items()
            )
        )
    )
    return _build_profit_statements(monthly_df, star, "unpriced_trips")


def _aggregate_activity(star: Star, period_column: str) -> DataFrame:
    """Aggregate revenue and cost drivers by pickup zone and period."""
    fare_expr = "signum(total_amount)::int * least(abs(fare_amount), abs(total_amount))"
    card_charge_expr = (
        f"if({IS_RIDE} AND payment_sk = {CARD_PAYMENT_KEY}, total_amount, 0)"
    )
    occupied_minutes = expr(f"sum(if({IS_RIDE}, trip_duration_min, 0))")
    return (
        star.described()
        .groupBy("location_id", period_column)
        .agg(
            *build_charge_and_refund_aggregates(),
            total(fare_expr).alias("fare_revenue"),
            total(f"if({IS_RIDE}, greatest(trip_distance, 0), 0)").alias("miles"),
            (occupied_minutes / MINUTES_PER_HOUR).alias("occupied_hours"),
            total(card_charge_expr).alias("card_charges"),
        )
    )


def _build_cost_columns(
    cost_per_mile: Column, cost_per_hour: Column, card_fee_rate: Column
) -> dict[str, Column]:
    cost_drivers = map(col, ("miles", "occupied_hours", "empty_hours", "card_charges"))
    rates = (cost_per_mile, cost_per_hour, cost_per_hour, card_fee_rate)
    return {
        name: amount * rate
        for name, amount, rate in zip(_COST_COLUMNS, cost_drivers, rates)
    }


def _build_profit_statements(
    activity_df: DataFrame, star: Star, *extra_columns: str
) -> DataFrame:
    revenue_columns = (
        "charges",
        "refunds",
        "net_revenue",
        "pass_through",
        "fare_revenue",
    )
    return (
        activity_df.join(star.current_zones(), "location_id", "left")
        .withColumn("pass_through", expr("net_revenue - fare_revenue"))
        .withColumns(
            {
                name: as_total(name)
                for name in (*revenue_columns, "miles", *_COST_COLUMNS)
            }
        )
        .withColumn("total_cost", as_total(" + ".join(_COST_COLUMNS)))
        .withColumn("profit", as_total("fare_revenue - total_cost"))
        .withColumn("margin", safe_divide("profit", "greatest(fare_revenue, 0)"))
        .select(
            *(
                "location_id",
                "month_start",
                "borough",
                "zone",
                "trips",
                *revenue_columns,
            ),
            *("miles", "occupied_hours", "empty_hours"),
            *(*_COST_COLUMNS, "total_cost", "profit", "margin", *extra_columns),
        )
    )


def _resolve_daily_rate_sheets(
    rate_sheets_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Return the rate ``sheet`` in effect on each calendar date.

    Entries with null rates are ignored. Ties on ``valid_from`` resolve to the highest ``rate_id``.
    """
    deduplicated_df = keep_last(
        rate_sheets_df.dropna(subset=_RATE_SHEET_COLUMNS), ["valid_from"], ["rate_id"]
    )
    min_date, max_date = (
        dates_df.agg(agg_func("date")).scalar() for agg_func in (F.min, F.max)
    )
    # With at most one row per date, the data is small enough for an unpartitioned window.
    next_valid_from = lead("valid_from").over(Window.orderBy("valid_from"))
    effective_rates_df = deduplicated_df.select(
        struct(*_RATE_SHEET_COLUMNS).alias("sheet"),
        "valid_from",
        next_valid_from.alias("valid_to"),
    ).withColumns(
        {
            "start": greatest("valid_from", min_date),
            "end": least(date_sub("valid_to", 1), max_date),
        }
    )
    return effective_rates_df.filter("start <= end").selectExpr(
        "explode(sequence(start, end)) AS trip_date", "sheet"
    )


def _with_empty_hours_ratio(activity_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add each zone's ratio of idle and dispatched hours to on-trip hours as ``empty_ratio``.

    Telemetry covers fewer days than the trip data, so a ratio is used instead of absolute hours.
    Zones with sparse telemetry are smoothed towards the fleet-wide ratio. The ratio is 0 if there
    is no telemetry at all.
    """
    hours = seconds_between("valid_from", "valid_to").cast("double") / SECONDS_PER_HOUR
    zone_hours_df = materialize(
        history_df.withColumn("hours", hours)
        .groupBy(col("zone_id").alias("location_id"))
        .agg(
            expr(
                "sum(if(vehicle_state IN ('idle', 'dispatched'), hours, 0)) AS seen_empty"
            ),
            expr("sum(if(vehicle_state = 'on_trip', hours, 0)) AS seen_on_trip"),
        )
    )
    fleet_ratio = zone_hours_df.selectExpr(
        "nvl(try_divide(sum(seen_empty), sum(seen_on_trip)), 0)"
    ).scalar()
    smoothed_empty_hours = (
        expr("nvl(seen_empty, 0)") + fleet_ratio * MAX_PLAUSIBLE_TRIP_HOURS
    )
    smoothed_trip_hours = expr("nvl(seen_on_trip, 0)") + MAX_PLAUSIBLE_TRIP_HOURS
    return activity_df.join(zone_hours_df, "location_id", "left").withColumn(
        "empty_ratio", smoothed_empty_hours / smoothed_trip_hours
    )
