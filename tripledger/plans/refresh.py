"""Daily refresh pipeline: source files through Bronze and Silver to the published star schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tripledger.config import Calendar, SilverPolicy
from tripledger.functions.money import TOTAL_TYPE, to_amount, total
from tripledger.operators.reshape import union_by_name
from tripledger.plans.bronze import BRONZE_TRIPS, land_files
from tripledger.plans.gold import DIM_DATE, DIM_PAYMENT, DIM_VENDOR, FACTS, build_gold
from tripledger.plans.gold_updates import load_deliveries
from tripledger.plans.silver import (
    MERGED_FILES,
    QUARANTINE,
    SILVER,
    build_silver,
    record_telemetry,
    stored_policy,
)
from tripledger.plans.telemetry import DQ_RESULTS
from tripledger.plans.zones import DIM_ZONE
from tripledger.sources.readers import read_zone_csv
from tripledger.sources.warehouse import Warehouse

_SILVER_BUILT = "refresh.silver_built"


def refresh(
    warehouse: Warehouse,
    trip_files: Mapping[str, str],
    zone_csv: str,
    zone_snapshots: DataFrame | None = None,
    policy: SilverPolicy | None = None,
    run_date: date | None = None,
    days: Calendar | None = None,
    reset_zones: bool = False,
) -> DataFrame:
    """Ingest new trip files, rebuild Silver and Gold, and return :func:`table_totals`.

    Each layer is published only after its invariants pass, and a failure stops downstream layers.
    The refresh is idempotent, even after an interruption at any point, and skips the Silver build
    if it already succeeded for the same files and run date. The stored policy, calendar and zone
    history are preserved unless overridden by ``policy``, ``days`` or ``reset_zones``.
    """
    policy = policy or stored_policy(warehouse)
    run_date = run_date or date.today()
    lookup = read_zone_csv(warehouse.spark, zone_csv)
    land_files(warehouse, trip_files)
    if warehouse.marks.get(_SILVER_BUILT) != _fingerprint(warehouse, policy, run_date):
        build_silver(warehouse, policy=policy, run_date=run_date)
        with warehouse.release() as release:
            release.marks[_SILVER_BUILT] = _fingerprint(warehouse, policy, run_date)
    build_gold(warehouse, lookup, zone_snapshots, days, reset_zones)
    return table_totals(warehouse)


def update(
    warehouse: Warehouse,
    trip_files: Mapping[str, str],
    policy: SilverPolicy | None = None,
    run_date: date | None = None,
    days: Calendar | None = None,
) -> DataFrame:
    """Incrementally load new files through all layers after an initial :func:`refresh`.

    Existing facts keep their keys, and only the affected date partitions are read, validated and
    written. To load a new year, pass its ``days`` and a ``policy`` that adds its months to the
    stored policy; both also apply to existing trips. Returns each input file's row count and the
    number of monetary values lost in casting.
    """
    land_files(warehouse, trip_files)
    load_deliveries(warehouse, policy=policy, days=days)
    with warehouse.release() as release:
        record_telemetry(release, run_date)
    return warehouse.read(MERGED_FILES).filter(col("source_file").isin(*trip_files))


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each published table's row count and ``total_amount`` sum (null if not applicable)."""
    amount_sum = total("total_amount")
    null_total = lit(None).cast(TOTAL_TYPE)
    amount_exprs = {
        BRONZE_TRIPS: total(to_amount("total_amount")),
        SILVER: amount_sum,
        QUARANTINE: amount_sum,
        **dict.fromkeys(
            [DQ_RESULTS, DIM_DATE, DIM_VENDOR, DIM_PAYMENT, DIM_ZONE], null_total
        ),
        FACTS: amount_sum,
    }
    return union_by_name(
        warehouse.read(name)
        .agg(lit(name), count("*"), amount_expr)
        .toDF("table_name", "row_count", "total_amount")
        for name, amount_expr in amount_exprs.items()
    )


def _fingerprint(warehouse: Warehouse, policy: SilverPolicy, run_date: date) -> str:
    """Return a hash that changes with the policy, run date or any write to Bronze or Silver."""
    tables = (BRONZE_TRIPS, SILVER, QUARANTINE, DQ_RESULTS)
    folders = [warehouse.folders(name) for name in tables if name in warehouse]
    return sha256(repr((folders, policy, run_date)).encode()).hexdigest()
