"""Plain-English explanations of month-over-month revenue changes, with supporting metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    format_number,
    format_string,
    greatest,
    hour,
    isnotnull,
    lit,
    signum,
    struct,
    weekday,
    when,
)

from tripledger.config import DECLARED_PERIOD, Period
from tripledger.functions.clock import hour_start, month_start
from tripledger.functions.money import as_total, prorate, total
from tripledger.functions.values import Expr, as_column, safe_divide
from tripledger.operators.dimensions import hour_series
from tripledger.operators.lookup import UNKNOWN_KEY
from tripledger.operators.reshape import union_by_name
from tripledger.plans.star import Star
from tripledger.plans.weather import DRY_BAND_KEY
from tripledger.reports.revenue import decompose_revenue_change, compute_monthly_totals
from tripledger.session import run_concurrently
from tripledger.sources.scratch import materialize

# The (positive, negative) phrasing for each effect.
CAUSE_PHRASES = {
    "volume_effect": ("more paid trips", "fewer paid trips"),
    "price_effect": ("a higher average charge", "a lower average charge"),
    "refund_effect": ("smaller refunds", "larger refunds"),
}


def explain_revenue(
    star: Star, silver: DataFrame, weather: DataFrame, period: Period = DECLARED_PERIOD
) -> DataFrame:
    """Return revenue metrics and a ``narrative`` for each month of the period after the first.

    The volume, price and refund effects sum exactly to the revenue change. ``calendar_effect`` and
    ``weather_effect`` estimate the drivers of those effects and are not additional components.
    """
    monthly_totals, rain_effect = run_concurrently(
        silver.sparkSession,
        lambda: materialize(compute_monthly_totals(star)),
        lambda: materialize(_compute_monthly_rain_effect(silver, weather, period)),
    )
    monthly_metrics = (
        union_by_name(
            [
                monthly_totals.select("month_start", "net_revenue", "charged_trips"),
                rain_effect,
            ]
        )
        .groupBy("month_start")
        .agg(
            total("net_revenue").alias("revenue"),
            expr("nvl(sum(charged_trips), 0) AS paid_trips"),
            F.sum("wet_hours").alias("wet_hours"),
            total("rain_gain").alias("rain_gain"),
        )
    )
    metric_cols = ["revenue", "paid_trips", "wet_hours", "rain_gain"]
    prior_month_metrics = monthly_metrics.selectExpr(
        "add_months(month_start, 1) AS month_start",
        *(f"{c} AS prior_{c}" for c in metric_cols),
    )
    day_counts = {
        "days": expr("day(last_day(month_start))"),
        "prior_days": expr("day(date_sub(month_start, 1))"),
    }
    return (
        _aggregate_city_effects(
            decompose_revenue_change(monthly_totals, period), star.current_zones()
        )
        .join(monthly_metrics, "month_start")
        .join(prior_month_metrics, "month_start")
        .withColumns(day_counts)
        .withColumn(
            "calendar_effect",
            prorate("prior_revenue", "days - prior_days", "prior_days"),
        )
        .withColumn("weather_effect", as_total("rain_gain - prior_rain_gain"))
        .drop("rain_gain", "prior_rain_gain")
        .withColumn("main_cause", _pick_main_cause())
        .withColumn("narrative", concat_ws(" ", *_build_sentences()))
    )


def _aggregate_city_effects(effects: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum zone-level effects per month and find the zones with the largest gain and loss."""
    known_zone_label = "coalesce(nullif(trim(zone), ''), concat('zone ', location_id))"
    zone_label = (
        f"if(location_id = {UNKNOWN_KEY}, 'unlisted zones', {known_zone_label})"
    )
    zone_change = f"struct(revenue_change AS amount, {zone_label} AS name)"
    top_gain = expr(f"max({zone_change}) FILTER (WHERE revenue_change > 0)")
    top_loss = expr(f"min({zone_change}) FILTER (WHERE revenue_change < 0)")
    by_month = effects.join(zones, "location_id", "left").groupBy("month_start")
    return by_month.agg(
        *(total(effect).alias(effect) for effect in ("revenue_change", *CAUSE_PHRASES)),
        top_gain["name"].alias("top_gain_zone"),
        top_gain["amount"].alias("top_gain"),
        top_loss["name"].alias("top_loss_zone"),
        top_loss["amount"].alias("top_loss"),
    )


def _compute_monthly_rain_effect(
    silver: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Compute each month's ``wet_hours`` and their revenue uplift over comparable dry hours."""
    hourly_revenue = (
        silver.filter(period.holds("partition_date"))
        .groupBy(hour_start("pickup_ts").alias("hour_ts"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    hours = (
        hour_series(silver.sparkSession, period)
        .join(hourly_revenue, "hour_ts", "left")
        .join(weather.select("hour_ts", "band_sk"), "hour_ts", "left")
        .withColumns(
            {"revenue": as_total("revenue"), "month_start": month_start("hour_ts")}
        )
    )
    baseline_window = Window.partitionBy(
        "month_start", hour("hour_ts"), weekday("hour_ts") >= 5
    )
    dry_baseline = expr(f"avg(if(band_sk = {DRY_BAND_KEY}, revenue, NULL))").over(
        baseline_window
    )
    by_month = hours.withColumn("when_dry", dry_baseline).groupBy("month_start")
    return by_month.agg(
        expr(f"count_if(band_sk > {DRY_BAND_KEY}) AS wet_hours"),
        total(f"if(band_sk > {DRY_BAND_KEY}, revenue - when_dry, NULL)").alias(
            "rain_gain"
        ),
    )


def _pick_main_cause() -> Column:
    """Describe the largest effect in the direction of the revenue change; null if unchanged."""
    direction = signum("revenue_change")
    contributions = [
        struct(
            (col(effect) * direction).alias("push"),
            _choose_by_sign(effect, *phrases).alias("words"),
        )
        for effect, phrases in CAUSE_PHRASES.items()
    ]
    return when(direction != 0, greatest(*contributions)["words"])


def _build_sentences() -> list[Column]:
    """Build one column per narrative sentence, null where the sentence doesn't apply."""
    change = col("revenue_change")
    month = date_format("month_start", "MMMM yyyy")
    prior_month = date_format(add_months("month_start", -1), "MMMM")
    pct_change = F.abs(safe_divide(change, "prior_revenue")) * 100
    change_text = concat_ws(
        " ",
        _choose_by_sign(change, "rose by", "fell by"),
        _format_dollars(change),
        _format_when(isnotnull(pct_change), "(%.1f%%)", pct_change),
        lit("to"),
    )
    revenue_text = concat(
        _choose_by_sign("revenue", "", "-"), _format_dollars("revenue")
    )
    return [
        format_string(
            "Net revenue %s %s in %s.",
            when(change != 0, change_text).otherwise("held at"),
            revenue_text,
            month,
        ),
        _format_when(change != 0, "The main reason was %s.", "main_cause"),
        format_string(
            "Paid trips went from %s to %s, which %s.",
            format_number("prior_paid_trips", 0),
            format_number("paid_trips", 0),
            _format_revenue_impact("volume_effect"),
        ),
        *(
            _format_when(
                f"{effect} <> 0",
                "%s %s.",
                _choose_by_sign(effect, *map(str.capitalize, CAUSE_PHRASES[effect])),
                _format_revenue_impact(effect),
            )
            for effect in ("price_effect", "refund_effect")
        ),
        _format_when(
            "calendar_effect <> 0",
            "Having %d days against %s's %d by itself %s.",
            "days",
            prior_month,
            "prior_days",
            _format_revenue_impact("calendar_effect", "about "),
        ),
        _format_when(
            "weather_effect <> 0",
            "Rain brought in an estimated %s %s than in %s.",
            _format_dollars("weather_effect"),
            _choose_by_sign("weather_effect", "more", "less"),
            prior_month,
        ),
        _format_when(
            "top_gain > 0",
            "The top gain was %s in %s.",
            _format_dollars("top_gain"),
            "top_gain_zone",
        ),
        _format_when(
            "top_loss < 0",
            "The top loss was %s in %s.",
            _format_dollars("top_loss"),
            "top_loss_zone",
        ),
    ]


def _format_when(condition: Expr, template: str, *values: Expr) -> Column:
    return when(as_column(condition), format_string(template, *values))


def _choose_by_sign(amount: Expr, if_non_negative: str, if_negative: str) -> Column:
    return when(as_column(amount) < 0, if_negative).otherwise(if_non_negative)


def _format_dollars(amount: Expr) -> Column:
    return concat(lit("$"), format_number(F.abs(amount), 0))


def _format_revenue_impact(amount: Expr, qualifier: str = "") -> Column:
    return concat(
        _choose_by_sign(amount, f"added {qualifier}", f"cost {qualifier}"),
        _format_dollars(amount),
    )
