"""Merge micro-batches into warehouse tables, for results that must include all late data.

Without a watermark, Spark's state store would have to retain every key indefinitely. These merges
keep that state in tables instead, partitioned by date or key, and read only the partitions
affected by each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence, struct

from tripledger.functions.clock import (
    MINUTES_PER_HOUR,
    event_date,
    hour_start,
    minutes_interval,
    timestamp_ntz_literal,
)
from tripledger.functions.values import Expr, any_of
from tripledger.plans.bronze import BY_ARRIVAL_DATE
from tripledger.sources.warehouse import Release, collect_partition_values

EVENT_DATE_PARTITION = "event_date"
END_DATE_PARTITION = "end_date"
KEY_PARTITION = "key_part"

# Key ranges are assigned to partitions round-robin to distribute keys evenly. When keys increase
# over time, a batch touches only one or two partitions, plus one for an occasional old key.
KEYS_PER_RANGE = 65_536
NUM_KEY_PARTITIONS = 1024

_HOUR_COLUMN = "_hour"


def append_new_events(release: Release, table: str, events: DataFrame) -> DataFrame:
    """Append and return events with a new ``event_id``. The input must be staged and deduplicated.

    A redelivered event keeps its original arrival time, so only that date's partition is checked.
    """
    events = events.withColumn(BY_ARRIVAL_DATE, event_date("received_at"))
    if table in release:
        existing_df = release.read(
            table, collect_partition_values(events, BY_ARRIVAL_DATE)
        )
        # Semi-join on the batch's IDs first so a small batch doesn't shuffle the whole partition.
        duplicate_ids = existing_df.select("event_id").join(
            events, "event_id", "left_semi"
        )
        events = events.join(duplicate_ids, "event_id", "left_anti")
    release.append(table, events, BY_ARRIVAL_DATE)
    return events


def upsert_min_max(
    release: Release, table: str, df: DataFrame, key: str, greatest: bool = False
) -> DataFrame:
    """Upsert each column's running minimum per key, or its maximum if ``greatest`` is set.

    Both are unaffected by duplicates and arrival order. Returns the inserted and updated rows,
    each with a ``before`` struct holding its previous values (null for inserts).
    """
    agg_fn, merge_fn = (F.max, F.greatest) if greatest else (F.min, least)
    value_columns = [name for name in df.columns if name != key]
    incoming_df = release.stage(
        df.groupBy(key)
        .agg(*(agg_fn(name).alias(name) for name in value_columns))
        .withColumn(
            KEY_PARTITION,
            expr(f"int(pmod({key} div {KEYS_PER_RANGE}, {NUM_KEY_PARTITIONS}))"),
        )
    )
    if table not in release:
        changes = incoming_df.withColumn(
            "before", lit(None).cast(incoming_df.select(*value_columns).schema)
        )
    else:
        existing_df = release.read(
            table, collect_partition_values(incoming_df, KEY_PARTITION)
        )
        changes = release.stage(
            incoming_df.join(
                existing_df.select(key, struct(*value_columns).alias("before")),
                key,
                "left",
            )
            .withColumns(
                {name: merge_fn(name, f"before.{name}") for name in value_columns}
            )
            .filter(
                any_of(
                    f"{name} IS DISTINCT FROM before.{name}" for name in value_columns
                )
            )
        )
    outdated_df = changes.filter("before IS NOT NULL")
    release.upsert(table, changes.drop("before"), [key], KEY_PARTITION, outdated_df)
    return changes


def add_to_totals(
    release: Release,
    table: str,
    deltas: DataFrame,
    group_columns: Sequence[str],
    agg_fn: Callable[[GroupedData], DataFrame],
    partition_by: str = EVENT_DATE_PARTITION,
) -> DataFrame:
    """Aggregate ``deltas`` with the existing totals and overwrite the affected partitions.

    Returns the deltas, staged for cheap reuse if the table already existed.
    """
    affected_partitions, combined_df = [], deltas
    if table in release:
        deltas = release.stage(deltas)
        affected_partitions = collect_partition_values(deltas, partition_by)
        combined_df = deltas.union(
            release.read(table, affected_partitions).select(*deltas.columns)
        )
    release.append(
        table,
        agg_fn(combined_df.groupBy(*group_columns)),
        partition_by,
        instead_of=affected_partitions,
    )
    return deltas


@dataclass(frozen=True)
class RunsTable:
    """An incrementally updated table of per-entity runs (sessions), computed by ``find``.

    The source table is partitioned by ``event_date``, the date of its timestamp column ``at``. An
    hour without rows must end any run, and a row may affect only the rows and existing runs within
    ``reach_minutes`` of it.
    """

    name: str
    entity: str
    start: str
    end: str
    source: str
    at: str
    reach_minutes: int
    find: Callable[[DataFrame], DataFrame]

    def refresh(self, release: Release, changes: DataFrame) -> None:
        """Recompute the runs that the changed source rows may extend, split, merge or remove.

        Only the hours around those rows and the runs overlapping them are read from the source,
        so a late row reprocesses its own day rather than every day since.
        """
        if self.name not in release:
            self._store(release, self.find(release.read(self.source)))
            return
        event_time = col(self.at)
        margin = minutes_interval(self.reach_minutes)
        affected_hours = release.stage(
            self._hours(changes, event_time - margin, event_time + margin)
        )
        dates, _ = _collect_dates_and_first_hour(affected_hours)
        if not dates:
            return
        end_dates = [
            end_date
            for end_date in release.partitions(self.name)
            if end_date >= dates[0]
        ]
        outdated_runs = release.stage(
            self._during(release.read(self.name, end_dates), affected_hours)
        )

        required_hours = affected_hours.union(
            self._hours(outdated_runs, self.start, self.end)
        )
        dates, first_hour = _collect_dates_and_first_hour(required_hours)
        source_df = release.read(self.source, dates).filter(
            event_time >= timestamp_ntz_literal(first_hour)
        )
        source_df = self._within(
            source_df.withColumn(_HOUR_COLUMN, hour_start(event_time)), required_hours
        )
        self._store(
            release, self._during(self.find(source_df), affected_hours), outdated_runs
        )

    def _store(
        self, release: Release, runs: DataFrame, outdated_runs: DataFrame | None = None
    ) -> None:
        runs_with_end_date = runs.withColumn(END_DATE_PARTITION, event_date(self.end))
        release.upsert(
            self.name,
            runs_with_end_date,
            [self.entity, self.start],
            END_DATE_PARTITION,
            outdated_runs,
        )

    def _hours(self, df: DataFrame, start: Expr, end: Expr) -> DataFrame:
        return df.select(self.entity, _explode_hours(start, end)).distinct()

    def _during(self, runs: DataFrame, hours: DataFrame) -> DataFrame:
        """Return the runs that overlap any of the given hours for the same entity."""
        return self._within(
            runs.select("*", _explode_hours(self.start, self.end)), hours
        ).distinct()

    def _within(self, df: DataFrame, hours: DataFrame) -> DataFrame:
        return df.join(hours, [self.entity, _HOUR_COLUMN], "left_semi").drop(
            _HOUR_COLUMN
        )


def _explode_hours(start: Expr, end: Expr) -> Column:
    hours = sequence(
        hour_start(start), hour_start(end), minutes_interval(MINUTES_PER_HOUR)
    )
    return explode(hours).alias(_HOUR_COLUMN)


def _collect_dates_and_first_hour(hours: DataFrame) -> tuple[list[str], str | None]:
    """Collect the sorted distinct dates and the earliest hour, all as strings."""
    dates_expr = f"CAST(sort_array(collect_set(date({_HOUR_COLUMN}))) AS array<string>)"
    return hours.selectExpr(dates_expr, f"string(min({_HOUR_COLUMN}))").collect()[0]
