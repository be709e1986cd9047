"""The SCD Type 2 zone dimension: initial load, snapshot merges and manual corrections."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripledger.functions.values import sentinel_to_null
from tripledger.operators.scd2 import (
    Scd2Spec,
    scd2_initial_load,
    scd2_merge,
    scd2_stage,
)
from tripledger.session import run_concurrently
from tripledger.sources.warehouse import Release, Warehouse

DIM_ZONE = "dim_zone"
REJECTED_ZONES_TABLE = "dim_zone_rejected"

ZONE_SCD2_SPEC = Scd2Spec(
    "zone_sk", "location_id", tracked=("borough", "zone", "service_zone")
)
INITIAL_VALID_FROM = date(2024, 1, 1)


def build_initial_zones(
    lookup: DataFrame, valid_from: date = INITIAL_VALID_FROM
) -> DataFrame:
    """Build the initial version of every zone in the lookup, plus the unknown member.

    The lookup is published as CSV, where empty fields are read as null. Empty strings are
    converted to null so that copies in other formats give the same result.
    """
    attributes = {name: sentinel_to_null(name, "") for name in ZONE_SCD2_SPEC.tracked}
    return scd2_initial_load(
        _select_zone_attributes(lookup).withColumns(attributes),
        ZONE_SCD2_SPEC,
        valid_from,
    )


def build_zone_history(lookup: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build the zone dimension with all snapshots applied, without writing it to the warehouse."""
    return scd2_merge(
        build_initial_zones(lookup), _snapshots_to_updates(snapshots), ZONE_SCD2_SPEC
    ).dimension


def load_zones(
    release: Release, lookup: DataFrame, valid_from: date = INITIAL_VALID_FROM
) -> None:
    """Overwrite the stored dimension with an initial load from the lookup."""
    release.replace(DIM_ZONE, build_initial_zones(lookup, valid_from))


def merge_zones(release: Release, snapshots: DataFrame) -> None:
    """Merge dated snapshots of the lookup into the stored dimension.

    Backdated and conflicting rows are written to a separate table with their rejection reason.
    """
    _merge_zone_updates(release, _snapshots_to_updates(snapshots))


def correct_zone(
    warehouse: Warehouse,
    location_id: int,
    values: Mapping[str, str | None],
    effective_date: date,
) -> None:
    """Update one zone's attributes as of ``effective_date``, preserving its history."""
    with warehouse.release() as release:
        is_target_zone = col("location_id") == location_id
        _merge_zone_updates(
            release,
            scd2_stage(
                release.read(DIM_ZONE),
                ZONE_SCD2_SPEC,
                is_target_zone,
                values,
                effective_date,
            ),
        )


def _merge_zone_updates(release: Release, updates: DataFrame) -> None:
    dimension, rejected = scd2_merge(release.read(DIM_ZONE), updates, ZONE_SCD2_SPEC)
    if REJECTED_ZONES_TABLE in release:
        rejected = release.read(REJECTED_ZONES_TABLE).unionByName(rejected).distinct()
    run_concurrently(
        release.spark,
        lambda: release.replace(DIM_ZONE, dimension),
        lambda: release.replace(REJECTED_ZONES_TABLE, rejected),
    )


def _select_zone_attributes(zones: DataFrame, *extra_exprs: str) -> DataFrame:
    return zones.selectExpr(
        "int(locationid) AS location_id", *ZONE_SCD2_SPEC.tracked, *extra_exprs
    )


def _snapshots_to_updates(snapshots: DataFrame) -> DataFrame:
    return _select_zone_attributes(snapshots, "snapshot_date AS effective_date")
