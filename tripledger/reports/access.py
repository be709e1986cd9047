"""Row-level filtering of facts by a user's borough grants. This does not enforce access control.

A fact belongs to the borough of the pickup zone version it references, so when a zone moves to
another borough, that borough's grants apply from the effective date. Names must match exactly,
and null grants no access.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from tripledger.config import Period
from tripledger.functions.money import total
from tripledger.functions.values import safe_divide
from tripledger.operators import quantiles
from tripledger.operators.reshape import union_by_name
from tripledger.operators.rules import Rule, flag_array
from tripledger.plans.star import Star
from tripledger.sources.readers import create_inline_table


def apply_row_level_security(star: Star, grants: DataFrame, user_name: str) -> Star:
    """Return the star schema with facts filtered to the user's boroughs, for use in any report."""
    user_grants = grants.filter(col("user_name") == user_name)
    zones = star.dims.zone.join(user_grants, "borough", "left_semi")
    return Star(
        star.facts.join(zones, F.expr("pickup_zone_sk = zone_sk"), "left_semi"),
        star.dims,
    )


def compute_visible_totals(star: Star, grants: DataFrame) -> DataFrame:
    """Compute the trip count, zone count and net revenue visible to each user.

    Facts are pre-aggregated by zone, so grants are never joined to individual fact rows.
    """
    zone_totals = (
        star.described()
        .groupBy("borough", "location_id")
        .agg(count("*").alias("trips"), total("total_amount").alias("revenue"))
    )
    return (
        grants.select("user_name", "borough")
        .distinct()
        .join(zone_totals, "borough", "left")
        .groupBy("user_name")
        .agg(
            F.expr("coalesce(sum(trips), 0) AS visible_trips"),
            count_distinct("location_id").alias("visible_zones"),
            total("revenue").alias("net_revenue"),
        )
    )


def build_period_report(
    star: Star, grants: DataFrame, report_date: date, user_name: str | None = None
) -> DataFrame:
    """Report trips, revenue, revenue per mile and median distance per user, period and pickup zone.

    Every period except "all" ends on ``report_date``. Each user and period also has a total row
    with a null ``location_id``, even if no facts are visible to the user. Facts are pre-aggregated
    by zone and distance before the join to grants, which still gives exact medians.
    """
    grants = grants.select("user_name", "borough")
    if user_name is not None:
        star = apply_row_level_security(star, grants, user_name)
        requested_user = create_inline_table(
            grants.sparkSession, [(user_name,)], "user_name string"
        )
        grants = requested_user.join(grants, "user_name", "left")
    period_rules = _build_period_rules(report_date)
    group_cols = ["user_name", "period", "location_id"]
    aggregations = {
        "trips": count("*"),
        "revenue": total("total_amount"),
        "billed": total("if(is_billable, total_amount, 0)"),
        "miles": total("if(is_billable, trip_distance, 0)"),
    }
    visible_totals = (
        star.described()
        .groupBy(
            "borough",
            "location_id",
            "trip_distance",
            flag_array(period_rules).alias("periods"),
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(grants.distinct(), "borough")
        .withColumn("period", explode("periods"))
        .withColumn("location_id", F.expr("explode(array(location_id, NULL))"))
    )
    all_periods = explode(lit([rule.name for rule in period_rules])).alias("period")
    placeholder_rows = grants.select("user_name", all_periods, F.expr("0L AS trips"))
    ranked_distances = quantiles.ranked_values(
        union_by_name([visible_totals, placeholder_rows]),
        group_cols,
        "nullif(trip_distance, 0)",
        weight="trips",
        **{name: F.sum(name) for name in aggregations},
    )
    return ranked_distances.groupBy(*group_cols).agg(
        F.sum("trips").alias("trips"),
        total("revenue").alias("net_revenue"),
        safe_divide(F.sum("billed"), F.sum("miles")).alias("revenue_per_mile"),
        quantiles.median().alias("median_distance"),
    )


def _build_period_rules(report_date: date) -> list[Rule]:
    end = report_date + timedelta(days=1)
    starts = {
        "day": report_date,
        "month_to_date": report_date.replace(day=1),
        "rolling_28_days": end - timedelta(days=28),
    }
    date_rules = [
        Rule(name, Period(start, end).holds("trip_date"))
        for name, start in starts.items()
    ]
    return [*date_rules, Rule("all", "true")]
