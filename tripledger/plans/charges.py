"""Itemized trip charges as exact decimals, reconciled against each trip's total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripledger.config import DEFAULT_POLICY, SilverPolicy
from tripledger.functions.money import TOTAL_TYPE, as_total, to_amount
from tripledger.operators.checks import check_suite, check_totals, require_passed
from tripledger.operators.dedup import keep_first
from tripledger.operators.key_filter import split_duplicate_candidates
from tripledger.plans.silver import BY_PICKUP_DATE
from tripledger.plans.telemetry import (
    CBD_FEE,
    MONEY_COLUMNS,
    is_lost_in_cast,
    with_missing_charge_columns,
)
from tripledger.plans.trips import (
    BUSINESS_KEY,
    SILVER_COLUMNS,
    SURVIVOR_ORDER,
    repartition_by_date,
    filter_and_flag_trips,
    select_submissions,
)
from tripledger.sources.warehouse import Warehouse

TRIP_CHARGES = "silver_trip_charges"

CHARGES = (*(name for name in MONEY_COLUMNS if name != "total_amount"), CBD_FEE)


def trip_charges(
    raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY, *, by_date: bool = False
) -> DataFrame:
    """Return one row per Silver trip, with all charges taken from a single source record.

    Deduplication uses Silver's ordering and breaks ties by the smallest charges, then the fewest
    ``lost_values`` (amounts nulled by casting). ``unexplained`` is the total minus the charges.
    ``by_date`` repartitions the trips by date for writing, as in ``clean_trips``.
    """
    extra_cols = {
        name: to_amount(name) for name in CHARGES if name not in SILVER_COLUMNS
    }
    extra_cols["lost_values"] = sum(
        is_lost_in_cast(name).cast("int") for name in (*CHARGES, "total_amount")
    )
    candidates = select_submissions(
        with_missing_charge_columns(raw).withColumns(extra_cols), keep=list(extra_cols)
    )
    if by_date:
        unique_rows, candidates = split_duplicate_candidates(candidates, BUSINESS_KEY)
    deduped = keep_first(candidates, BUSINESS_KEY, [*SURVIVOR_ORDER, *extra_cols])
    trips = filter_and_flag_trips(
        repartition_by_date(deduped, unique_rows) if by_date else deduped, policy
    )
    trip_cols = ["trip_id", "partition_date", "pu_location_id", "payment_type"]
    return (
        trips.select(*trip_cols, *CHARGES, "total_amount", "lost_values")
        .withColumn(
            "charges_total", as_total(" + ".join(f"nvl({name}, 0)" for name in CHARGES))
        )
        .withColumn(
            "unexplained", expr("total_amount - charges_total").cast(TOTAL_TYPE)
        )
        .withColumn("is_reconciled", col("unexplained") == 0)
    )


def publish_charges(
    warehouse: Warehouse, charges: DataFrame, silver: DataFrame, clustered: bool = False
) -> DataFrame:
    """Publish all charges, even unreconciled ones, if row count and total amount match Silver."""
    with warehouse.release() as release:
        release.replace(TRIP_CHARGES, charges, BY_PICKUP_DATE, clustered)
        stored = release.read(TRIP_CHARGES)
        checks = check_totals(
            stored, silver, grain="count(*)", money="sum(total_amount) * 100"
        )
        require_passed(check_suite(checks))
    return stored
