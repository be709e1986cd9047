"""End-to-end tests for building, updating and querying a warehouse through the CLI."""

import shlex
from unittest import mock

import pytest

from tests.builders import FEBRUARY, JANUARY, make_trip, write_parquet_file, zone
from tests.compare import assert_same_rows
from tripledger import cli
from tripledger.plans import silver
from tripledger.plans.trips import clean_trips


@pytest.fixture
def run(spark, tmp_path):
    write_parquet_file(
        tmp_path / JANUARY, "trip_file", [make_trip(), make_trip(minutes=800)]
    )
    write_parquet_file(tmp_path / FEBRUARY, "trip_file", [make_trip("2024-02-20")])
    write_parquet_file(
        tmp_path / "changes", "zone_snapshots", [zone(1, "2024-02-01", borough="South")]
    )
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Quay,Street"
    )

    def run_command(line):
        args = [*shlex.split(line), "--warehouse", "{}/wh"]
        return cli.main([arg.format(tmp_path) for arg in args])

    with mock.patch.object(cli, "build_session", return_value=spark):
        yield run_command


def test_builds_updates_and_queries_warehouse(spark, run, tmp_path):
    assert run("refresh --landing {} --months 2024-01 --zones {}/zones.csv") == 0
    assert run("update --landing {} --months 2024-01 2024-02") == 0
    assert run("rezone --zone-changes {}/changes") == 0
    assert run("query revenue_per_mile --data {}/wh --output {}/report") == 0
    report = spark.read.parquet(f"{tmp_path}/report").select("borough", "trips")
    assert_same_rows(report, [("North", 1), ("South", 1)])

    assert run("replay --max-minutes 1440") == 0
    assert (
        run("sql 'SELECT trip_sk, trip_duration_min FROM fact_trip' --output {}/keys")
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/keys"), [(1, 15), (2, 15), (3, 800)]
    )

    write_parquet_file(
        tmp_path / "tripdata_2025-01.parquet",
        "trip_file",
        [make_trip("2025-01-20", 900)],
    )
    new_year_args = (
        "--calendar 2025-01-01 2026-01-01 --add-period 2025-01-01 2025-02-01"
    )
    assert run(f"update --landing {{}} --months 2025-01 {new_year_args}") == 0
    write_parquet_file(
        tmp_path / "fixed" / FEBRUARY, "trip_file", [make_trip("2024-02-21")]
    )
    assert run(f"reissue {{}}/fixed/{FEBRUARY}") == 0
    facts_sql = "SELECT trip_sk, date_sk, is_us_holiday FROM fact_trip JOIN dim_date USING (date_sk)"
    assert (
        run(
            f"sql '{facts_sql} WHERE trip_sk > 3 AND dq_flag_count = 0' --output {{}}/later"
        )
        == 0
    )
    new_facts = spark.read.parquet(f"{tmp_path}/later")
    assert_same_rows(new_facts, [(4, 20250120, True), (5, 20240221, False)])
    assert run("query year_over_year --data {}/wh --output {}/years") == 0
    yoy_report = (
        spark.read.parquet(f"{tmp_path}/years").dropna().select("trips", "prior_trips")
    )
    assert_same_rows(yoy_report, [(1, 2)])
    flag_counts_sql = (
        "SELECT count(*), count_if(is_excessive_duration) AS n FROM bronze_flagged"
    )
    assert run(f"sql '{flag_counts_sql}' --output {{}}/verdicts") == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/verdicts"), [(4, 0)])


def test_builds_layers_separately_with_custom_calendar(spark, run, tmp_path):
    assert run("land --landing {} --months 2024-01 2024-02") == 0
    assert run("silver") == 0
    assert (
        run("gold --zones {}/zones.csv --calendar 2024-02-01 2026-01-01 --holidays")
        == 0
    )
    assert run("sql 'SELECT date_sk FROM fact_trip' --output {}/dates") == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/dates"), [(-1,), (20240220,)])


def test_failed_invariant_sets_exit_status(run, capsys):
    def drop_all_trips(raw, policy, **_kwargs):
        return clean_trips(raw, policy).filter("false")

    with mock.patch.object(silver, "clean_trips", drop_all_trips):
        assert run("silver --trips {}/tripdata_*.parquet") == 1
    assert "conservation (2)" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line, message",
    [
        ("land --landing {} --months 2024-09", "tripdata_2024-09.parquet"),
        ("land --landing {} --months 2024-9", "YYYY-MM"),
        ("query dim_date --data {} --user ann", "takes no user_name"),
        ("silver", "no table bronze_trip"),
    ],
)
def test_reports_missing_or_malformed_input(run, capsys, line, message):
    assert run(line) == 2
    assert message in capsys.readouterr().err


def test_lists_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "Raw trips per pickup month." in capsys.readouterr().out
