"""Features for the demand forecast. Each hour's features use only data from earlier hours.

Most zones have few rides per hour, so their own lagged values are mostly noise. The ``baseline``
therefore uses citywide seasonality, scaled by the zone's share of demand. Every other feature is
the baseline times one signal, so the model learns relative effects that hold for zones of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    log1p,
    percentile,
    signum,
    weekday,
)

from tripledger.functions.values import safe_divide
from tripledger.sources.scratch import materialize

# Pseudocount that shrinks ratios of observed to expected rides towards 1.
PRIOR_RIDES = 15.0

# Demand above this multiple of the typical level is capped so outliers don't bias later forecasts.
SURGE_LIMIT = 4

MAX_RAIN_MM = 10.0
CITY_TREND_HOURS = (1, 3, 24, 168)
ZONE_TREND_HOURS = (3, 168)

INPUTS = (
    "baseline",
    "by_weekday",
    "by_zone_rhythm",
    *(f"by_city_{hours}h" for hours in CITY_TREND_HOURS),
    *(f"by_zone_{hours}h" for hours in ZONE_TREND_HOURS),
    "by_holiday",
    "by_wet",
    "by_rain",
)


def demand_features(grid: DataFrame) -> DataFrame:
    """Return ``actual`` demand, the ``naive`` forecast and the INPUTS features per zone and hour.

    ``label`` is the training target: demand with outlier surges damped. The first week has no naive
    forecast and only warms up the averages. Window partitions hold at most one row per hour.
    """
    grid = materialize(grid).selectExpr(
        "*", "hour(hour_ts) AS hour", "is_weekend OR is_us_holiday AS is_day_off"
    )
    zone_window = Window.partitionBy("location_id").orderBy("hour_ts")
    slot_window = Window.partitionBy("location_id", "hour", "is_day_off").orderBy(
        "hour_ts"
    )
    share = coalesce(
        safe_divide(
            _sum_preceding("label", zone_window), _sum_preceding("city", zone_window)
        ),
        lit(0.0),
    )
    seasonality = _smoothed_ratio(
        _sum_preceding("label", slot_window),
        share * _sum_preceding("city", slot_window),
    )
    with_baseline = (
        grid.join(broadcast(_aggregate_city_hours(grid)), "hour_ts")
        .withColumn("label", expr("demand * damping"))
        .withColumns({"share": share, "rhythm": seasonality})
        .withColumn("baseline", expr("city_usual * share * rhythm"))
    )

    def trend_ratio(observed: str, expected: str, hours: int) -> Column:
        return _smoothed_ratio(
            _rolling_sum(observed, zone_window, hours),
            _rolling_sum(expected, zone_window, hours),
        )

    rain_mm = expr(f"least(coalesce(prior_precipitation_mm, 0), {MAX_RAIN_MM})")
    signals = {
        "by_weekday": _smoothed_ratio(col("city_usual_on_weekday"), col("city_usual")),
        "by_zone_rhythm": 1 / col("rhythm"),
        **{
            f"by_city_{n}h": trend_ratio("city", "city_usual", n)
            for n in CITY_TREND_HOURS
        },
        **{
            f"by_zone_{n}h": trend_ratio("label", "baseline", n)
            for n in ZONE_TREND_HOURS
        },
        "by_holiday": col("is_us_holiday").cast("int"),
        "by_wet": signum(rain_mm),
        "by_rain": log1p(rain_mm),
    }
    features = with_baseline.withColumns(
        {name: col("baseline") * s for name, s in signals.items()}
    )
    demand_cols = [
        "demand AS actual",
        "lag_1 AS last_hour_demand",
        "lag_168 AS naive",
        "label",
    ]
    return materialize(
        features.selectExpr("location_id", "hour_ts", *demand_cols, *INPUTS)
    )


def _aggregate_city_hours(grid: DataFrame) -> DataFrame:
    """Return capped citywide demand per hour, with historical averages for comparable hours."""
    hourly = grid.groupBy("hour_ts", "hour", "is_day_off").agg(
        F.sum("demand").alias("observed"), expr("count(lag_168) > 0 AS is_warm")
    )
    # First-week rows tie on a NULL sort key, so each one's window frame includes all of them.
    hour_window = Window.partitionBy("hour").orderBy(expr("if(is_warm, hour_ts, NULL)"))
    surge_cap = (
        percentile("observed", 0.8).over(hour_window) * SURGE_LIMIT + PRIOR_RIDES
    )

    def historical_avg(*partition_cols: Column | str) -> Column:
        window = Window.partitionBy("hour", *partition_cols).orderBy("hour_ts")
        return avg("city").over(window.rowsBetween(Window.unboundedPreceding, -1))

    day_type_avg = coalesce(historical_avg("is_day_off"), lit(0.0))
    return hourly.withColumn("city", least(surge_cap, "observed")).select(
        "hour_ts",
        "city",
        coalesce(safe_divide("city", "observed"), lit(1.0)).alias("damping"),
        day_type_avg.alias("city_usual"),
        coalesce(historical_avg("is_day_off", weekday("hour_ts")), day_type_avg).alias(
            "city_usual_on_weekday"
        ),
    )


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0.0))


def _rolling_sum(column: str, window: WindowSpec, n_rows: int) -> Column:
    """Sum ``column`` over the preceding ``n_rows`` rows.

    Uses the difference of two running sums because Spark recomputes a sliding frame for every row.
    """
    lagged_window = window.rowsBetween(Window.unboundedPreceding, -n_rows - 1)
    return _sum_preceding(column, window) - coalesce(
        F.sum(column).over(lagged_window), lit(0.0)
    )


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + PRIOR_RIDES) / (expected + PRIOR_RIDES)
