"""Command-line interface to ingest files, build or update a layer, or run a named query."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripledger.config import Calendar, Period, SilverPolicy
from tripledger.fleet import queries as fleet_queries
from tripledger.models import queries as model_queries
from tripledger.operators.checks import InvariantError
from tripledger.plans import bronze, gate, gold, gold_updates, silver, views, zones
from tripledger.plans import queries as layer_queries
from tripledger.plans.refresh import refresh, update
from tripledger.plans.reissue import reissue
from tripledger.profiling import queries as profile_queries
from tripledger.reports import queries as report_queries
from tripledger.session import build_session
from tripledger.sources.readers import read_trip_files, read_zone_csv
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming import queries as stream_queries

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show or save its result.

    The exit status is 1 if an invariant fails, and 2 if an input is missing or malformed.
    """
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in get_named_queries().items():
            print(f"{name:30}{_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripledger").setLevel(logging.INFO)
    try:
        result_df = options.command(build_session(options.master), options)
    except InvariantError as error:
        error.results.show(truncate=False)
        print(f"not published: {error}", file=sys.stderr)
        return 1
    except (AnalysisException, LookupError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
    return 0


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions of the ``queries`` modules, by name."""
    modules = (
        layer_queries,
        profile_queries,
        report_queries,
        fleet_queries,
        stream_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _land(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest monthly trip files into Bronze, skipping those already ingested."""
    warehouse = Warehouse(spark, options.warehouse)
    bronze.land_files(warehouse, _resolve_trip_files(options))
    return bronze.landing_report(warehouse)


def _offer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest the trip files and zone list that have all required columns, and log rejections."""
    warehouse = Warehouse(spark, options.warehouse)
    gate.ingest_trip_files(warehouse, _resolve_trip_files(options))
    if options.zones:
        file_name = options.zones.rstrip("/").rpartition("/")[2]
        gate.ingest_zone_csv(warehouse, file_name, options.zones, options.run_date)
        if gold.FACTS in warehouse:
            gold_updates.rekey_facts(warehouse)
    return gate.attempt_report(warehouse)


def _silver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild Silver from trip files, or from Bronze if none are given."""
    warehouse = Warehouse(spark, options.warehouse)
    raw_df = read_trip_files(spark, *options.trips) if options.trips else None
    return silver.build_silver(
        warehouse, raw_df, _resolve_policy(warehouse, options), options.run_date
    )


def _gold(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the Gold star schema from the stored Silver tables."""
    return gold.build_gold(
        Warehouse(spark, options.warehouse),
        read_zone_csv(spark, options.zones),
        _read_zone_changes(spark, options),
        _build_calendar(options),
        options.reset_zones,
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest new files, then rebuild Silver and the Gold star schema."""
    warehouse = Warehouse(spark, options.warehouse)
    return refresh(
        warehouse,
        _resolve_trip_files(options),
        options.zones,
        _read_zone_changes(spark, options),
        _resolve_policy(warehouse, options),
        options.run_date,
        _build_calendar(options),
        options.reset_zones,
    )


def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest new files and merge them incrementally into Silver and the facts, preserving keys."""
    warehouse = Warehouse(spark, options.warehouse)
    policy = _resolve_policy(warehouse, options)
    return update(
        warehouse,
        _resolve_trip_files(options),
        policy,
        options.run_date,
        _build_calendar(options),
    )


def _reissue(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace an ingested file with a corrected file of the same name, in every layer."""
    file_name = options.file.rstrip("/").rpartition("/")[2]
    return reissue(
        Warehouse(spark, options.warehouse), file_name, options.file, options.run_date
    )


def _rezone(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge zone list updates and rekey the affected facts."""
    warehouse = Warehouse(spark, options.warehouse)
    with warehouse.release() as release:
        zones.merge_zones(release, _read_zone_changes(spark, options))
    return gold_updates.rekey_facts(warehouse)


def _replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Move quarantined trips that pass the relaxed limits into Silver and the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    raw_df = bronze.read_trips(
        warehouse, bronze.delivery_names(warehouse.read(silver.MERGED_FILES))
    )
    policy = _resolve_policy(warehouse, options)
    return gold_updates.release_quarantined(warehouse, raw_df, policy, options.run_date)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a folder of source tables or a published warehouse."""
    query = get_named_queries()[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = _drop_none_values(user_name=options.user, report_date=options.report_date)
    if unsupported_args := kwargs.keys() - query_params:
        raise ValueError(
            f"{options.name} takes no {', '.join(sorted(unsupported_args))}"
        )
    if "warehouse_dir" in query_params:
        kwargs["warehouse_dir"] = options.warehouse
    return query(spark, options.data, **kwargs)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL over the published tables and the views bronze_typed and bronze_flagged."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.register_views()
    if bronze.BRONZE_TRIPS in warehouse:
        views.register_trip_views(
            bronze.read_trips(warehouse), silver.stored_policy(warehouse)
        )
    return spark.sql(options.statement)


def _resolve_trip_files(options: Namespace) -> dict[str, str]:
    return bronze.monthly_files(options.landing, options.months, options.file_name)


def _read_zone_changes(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return spark.read.parquet(options.zone_changes) if options.zone_changes else None


def _resolve_policy(warehouse: Warehouse, options: Namespace) -> SilverPolicy:
    """Return the stored policy with command-line overrides applied."""
    stored_policy = silver.stored_policy(warehouse)
    overrides = _drop_none_values(
        max_minutes=options.max_minutes,
        max_miles=options.max_miles,
        period=options.period and Period(*options.period),
    )
    if (
        options.add_period
        and (new_period := Period(*options.add_period)) not in stored_policy.periods
    ):
        overrides["later_periods"] = (*stored_policy.later_periods, new_period)
    return replace(stored_policy, **overrides)


def _build_calendar(options: Namespace) -> Calendar | None:
    if not options.calendar:
        if options.holidays is not None:
            raise ValueError("--holidays needs --calendar")
        return None
    calendar = Calendar.federal(Period(*options.calendar))
    return (
        calendar
        if options.holidays is None
        else replace(calendar, holidays=tuple(options.holidays))
    )


def _drop_none_values(**values: object) -> dict[str, object]:
    return {name: value for name, value in values.items() if value is not None}


def _add_period_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    metavars = ("FROM", "BEFORE")
    parser.add_argument(
        flag, nargs=2, type=date.fromisoformat, metavar=metavars, help=help_text
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    (
        warehouse_args,
        landing_args,
        policy_args,
        run_date_args,
        calendar_args,
        zone_args,
    ) = (ArgumentParser(add_help=False) for _ in range(6))
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the published tables"
    )
    landing_args.add_argument(
        "--landing", required=True, help="folder of the monthly trip files"
    )
    landing_args.add_argument("--months", required=True, nargs="+", metavar="YYYY-MM")
    landing_args.add_argument(
        "--file-name", default=bronze.TRIP_FILE_NAME, help="default: %(default)s"
    )
    policy_args.add_argument(
        "--max-minutes", type=int, help="default: as stored, at first 720"
    )
    policy_args.add_argument(
        "--max-miles", type=int, help="default: as stored, at first 200"
    )
    _add_period_argument(
        policy_args, "--period", "pickup dates that aren't flagged; default: as stored"
    )
    _add_period_argument(
        policy_args, "--add-period", "further pickup dates that aren't flagged"
    )
    run_date_args.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today"
    )
    zone_args.add_argument("--zones", required=True, help="the zone list, as CSV")
    zone_args.add_argument("--zone-changes", help="its later deliveries, as Parquet")
    zone_args.add_argument(
        "--reset-zones", action="store_true", help="discard the stored zone history"
    )
    _add_period_argument(
        calendar_args,
        "--calendar",
        "days of the date dimension; an update only adds them",
    )
    calendar_args.add_argument(
        "--holidays", nargs="*", type=date.fromisoformat, help="default: US federal"
    )

    parser = ArgumentParser(prog="tripledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=_get_doc_summary(command)
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("land", _land, warehouse_args, landing_args)
    add_command(
        "offer", _offer, warehouse_args, landing_args, run_date_args
    ).add_argument("--zones", help="a zone list, as CSV")
    add_command(
        "silver", _silver, warehouse_args, policy_args, run_date_args
    ).add_argument("--trips", nargs="+", metavar="GLOB")
    add_command("gold", _gold, warehouse_args, zone_args, calendar_args)
    add_command(
        "refresh",
        _refresh,
        warehouse_args,
        landing_args,
        zone_args,
        calendar_args,
        policy_args,
        run_date_args,
    )
    add_command(
        "update",
        _update,
        warehouse_args,
        landing_args,
        calendar_args,
        policy_args,
        run_date_args,
    )
    add_command("reissue", _reissue, warehouse_args, run_date_args).add_argument("file")
    add_command("rezone", _rezone, warehouse_args).add_argument(
        "--zone-changes", required=True, help="as Parquet"
    )
    add_command("replay", _replay, warehouse_args, policy_args, run_date_args)
    add_command("sql", _sql, warehouse_args).add_argument("statement")
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of source or published tables"
    )
    query_parser.add_argument(
        "--warehouse", help="where a query that stores tables publishes them"
    )
    query_parser.add_argument(
        "--user", help="limit a manager's report to this user's boroughs"
    )
    query_parser.add_argument(
        "--report-date", type=date.fromisoformat, help="the last day it covers"
    )
    return parser
