"""Entry points that run each profiling query on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators import profiling
from tripledger.plans.layers import Layers
from tripledger.profiling import distances, null_block, structure
from tripledger.sources.schemas import RAW_TRIPS_SCHEMA, TRIP_FILE_SCHEMA


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null rate of each source column."""
    return profiling.column_nulls(
        Layers(spark, data_dir).raw_trips.select(*TRIP_FILE_SCHEMA)
    )


def profile_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric and timestamp column's min and max to expose outliers and clock errors."""
    return profiling.column_ranges(
        Layers(spark, data_dir).raw_trips.select(*TRIP_FILE_SCHEMA)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each source column, per file and overall."""
    raw = Layers(spark, data_dir).raw_trips.select(*RAW_TRIPS_SCHEMA)
    return profiling.approx_distinct_values(raw, by="source_file")


def profile_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count, share and verdict for each data quality rule."""
    layers = Layers(spark, data_dir)
    return structure.count_rule_violations(
        layers.raw_trips, layers.source("zone_lookup")
    )


def profile_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per pickup month."""
    return structure.profile_pickup_months(Layers(spark, data_dir).raw_trips)


def profile_file_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file and pickup month, flagging months that don't match the file name."""
    return structure.file_periods(Layers(spark, data_dir).raw_trips)


def profile_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of null columns."""
    return structure.null_patterns(Layers(spark, data_dir).raw_trips)


def profile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs referenced by trips but missing from the lookup table."""
    layers = Layers(spark, data_dir)
    return structure.find_orphan_zones(layers.raw_trips, layers.source("zone_lookup"))


def profile_vendor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly vendor activity.

    Helps classify an undocumented vendor code as a new vendor, test data or an error.
    """
    return structure.vendor_activity(Layers(spark, data_dir).raw_trips)


def profile_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate business keys by how many rows deduplicating on each would drop."""
    return structure.count_key_collisions(Layers(spark, data_dir).raw_trips)


def profile_refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reversals with and without a matching charge."""
    return structure.match_refund_pairs(Layers(spark, data_dir).raw_trips)


def profile_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null-block rates per vendor to show whether the missing fields are vendor-specific."""
    return null_block.compute_rates_by_vendor(Layers(spark, data_dir).raw_trips)


def profile_zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean distance of null-block trips per pickup and dropoff zone."""
    layers = Layers(spark, data_dir)
    return null_block.summarize_null_block_by_zone(
        layers.raw_trips, layers.source("zone_lookup")
    )


def profile_top_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by null-block rate."""
    layers = Layers(spark, data_dir)
    return null_block.rank_zones_by_rate(layers.raw_trips, layers.source("zone_lookup"))


def profile_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null-block rate by month and by day."""
    return null_block.compute_rate_trend(Layers(spark, data_dir).raw_trips)


def null_block_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the null-block rate trend over twelve months."""
    return null_block.project_monthly_rates(Layers(spark, data_dir).raw_trips)


def profile_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distance percentiles for null-block and normal trips."""
    return distances.compute_exact_percentiles(Layers(spark, data_dir).raw_trips)


def approx_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distance percentiles per pickup zone and cohort."""
    return distances.compute_approx_percentiles(Layers(spark, data_dir).raw_trips)


def profile_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of distance outliers in null-block and normal trips."""
    return distances.compute_outlier_shares(Layers(spark, data_dir).raw_trips)


def profile_capped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much corrupt distances inflate the mean."""
    return distances.compute_capped_means(Layers(spark, data_dir).raw_trips)


def distance_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute corrupt distances from other trips on the same route, where possible."""
    layers = Layers(spark, data_dir)
    return distances.impute_corrupt_distances(layers.raw_trips, layers.silver)
