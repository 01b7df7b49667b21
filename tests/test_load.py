"""End-to-end tests for the CLI and for full loads from source files to the star schema."""

import json
import re
from pathlib import Path

import pytest

from farehouse import schemas
from farehouse.__main__ import main
from farehouse.operators.checks import DataQualityError
from farehouse.plans import catalog
from farehouse.sources.versions import VersionedTables
from farehouse.warehouse import load, star
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.rows import make_df, location, make_trip

# Synthetic trips and zones. Zones 3 and 4 share a name, and zone 5 is incomplete.
ZONE_EXPORT = {
    "LocationID": {"0": 1, "1": 2, "2": 3, "3": 4, "4": 5},
    "Borough": {"0": "North", "1": "East", "2": "East", "3": "East", "4": "Unknown"},
    "Zone": {
        "1": "Airfield",
        "0": "Dock/Pier",
        "2": "Twin",
        "3": "Twin",
        "4": "Nowhere",
    },
    "service_zone": {
        "0": "Outer",
        "1": "Airports",
        "2": "Outer",
        "3": "Outer",
        "4": None,
    },
    "latitude": {"0": 40.8, "1": 40.6, "2": 40.7, "3": 40.7},
    "longitude": {"0": -73.9, "1": -73.8, "2": -73.85, "3": -73.85, "4": -100.0},
}
TRIPS_CSV = f"""{",".join(schemas.RAW_TRIP_SCHEMA.names).upper()}
2,2020-01-01 08:00:00,2020-01-01 08:40:00,N,2,1,2,1,16.5,52,0,0.5,5,0,,0.3,57.8,1,1,0
2,2020-01-01 08:00:00,2020-01-01 08:40:00,N,2,1,2,1,16.5,52,0,0.5,5,0,,0.3,57.8,1,1,0
1,2020-01-02 09:00:00,2020-01-02 09:30:00,N,1,2,1,2,10.0,30,0,0.5,0,0,,0.3,30.8,2,1,0
1,2020-01-03 23:50:00,2020-01-04 00:15:00,N,1,1,1,1,9.5,28,0.5,0.5,0,0,,0.3,29.3,2,1,0
2,01/05/2020 01:05:00 PM,01/05/2020 01:35:00 PM,Y,5,3,4,0,10.04,0,0,0,0,0,,0,0,3,2,0
,2020-01-06 10:00:00,2020-01-06 10:45:00,N,1,1,2,1,20,55,0,0.5,0,0,,0.3,55.8,2,1,0
2,2020-01-07 11:00:00,2020-01-07 11:30:00,N,1,1,5,1,12,35,0,0.5,0,0,,0.3,35.8,2,1,0
2,2020-01-08 12:00:00,2020-01-08 12:05:00,N,99,99,2,1,1,-5,0,-0.5,0,0,,-0.3,-5.8,4,1,0
1.0,2020-03-08 02:30:00,2020-03-08 02:40:00,N,1.0,2,3,1.0,2,9,0,0.5,0,0,,0.3,9.8,2.0,1.0,0
"""


@pytest.fixture
def delivered(tmp_path):
    (tmp_path / "trips").mkdir()
    for name in ("january.csv", "january_again.csv"):
        (tmp_path / "trips" / name).write_text(TRIPS_CSV)
    (tmp_path / "zones.json").write_text(json.dumps(ZONE_EXPORT))
    return (
        str(tmp_path / "trips"),
        str(tmp_path / "zones.json"),
        str(tmp_path / "warehouse"),
    )


def test_build_from_files_writes_validated_star_schema(spark, delivered):
    result = load.build_from_files(spark, *delivered, strict=True)
    assert {name: df.count() for name, df in result.tables.items()} == {
        "payments": 7,
        "admin": 7,
        "trips": 5,
        "locations": 4,
    }
    assert result.report.filter("passed").count() == 24
    assert collect_sorted_rows(result.long_trips) == [
        (0, "Dock/Pier", "Airfield", 16.5, 57.8),
        (3, "Twin", "Twin", 10.04, 0.0),
    ]

    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(
        star.run_query(
            star.read_star_tables(reader_session, delivered[2]),
            star.LONG_TRIPS_QUERY,
            miles=10.0,
        )
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_directory_load_keeps_multiline_records_and_reports_stray_quote(
    spark, delivered, capsys
):
    header = TRIPS_CSV.splitlines()[0]
    record_template = '2,{0},{0},N,1,1,2,1,{1},9,0,0.5,0,0,,0.3,9.8,1,1,0,"two\n{1}"\n'
    multiline_csv = f"{header},note\n" + "".join(
        record_template.format("5.1.2020 8:00", n) for n in range(3000)
    )
    Path(delivered[0], "notes.csv").write_text(multiline_csv)
    Path(delivered[0], "stray.csv").write_text(multiline_csv.replace(",N,", ',N",', 2))
    assert (
        main(
            [
                "build",
                *delivered,
                "--piece-bytes",
                "2000",
                "--spellings",
                "d.M.yyyy H:mm",
            ]
        )
        == 0
    )
    assert re.search(r"stray\.csv\|stray_quote.*\|3 ", capsys.readouterr().out)
    assert sorted(
        star.read_star_tables(spark, delivered[2])["trips"]
        .toArrow()["distance"]
        .to_pylist()
    ) == list(range(3000))


def test_conflicting_zone_names_fail_unique_key_checks_after_write_without_publishing(
    spark, tmp_path
):
    raw_df = make_df(spark, [make_trip()], schemas.RAW_TRIP_SCHEMA)
    lookup_df = make_df(
        spark,
        [location(1), location(1, zone="Other"), location(2)],
        schemas.LOCATIONS_SCHEMA,
    )
    with pytest.raises(DataQualityError):
        load.build_warehouse(raw_df, lookup_df, str(tmp_path), strict=True)
    failed_checks_df = spark.read.parquet(str(tmp_path / "quality_report")).filter(
        "NOT passed"
    )
    assert collect_sorted_rows(failed_checks_df.select("check_name", "table_name")) == [
        ("unique_key", "locations"),
        ("unique_key", "trips"),
    ]
    assert VersionedTables(spark, str(tmp_path)).current() is None


def test_run_query_replaces_existing_views_and_prevents_sql_injection(spark):
    query = "SELECT count(*) FROM things WHERE name = :name"
    star.register_views({"things": make_df(spark, [("x",)], "name string")})
    tables = {"things": make_df(spark, [("x",), ("x",)], "name string")}
    assert star.run_query(tables, query, name="x").first()[0] == 2
    assert star.run_query(tables, query, name="' OR true --").first()[0] == 0


def test_cli_builds_and_queries_warehouse(spark, delivered, capsys):
    assert main(["build", *delivered]) == 0
    assert "Dock/Pier" in capsys.readouterr().out
    assert main(["sql", delivered[2], "SELECT sum(tripid) * 1000 FROM payments"]) == 0
    assert "21000" in capsys.readouterr().out


def test_cli_reports_failed_checks_and_invalid_options(spark, awkward_dir, capsys):
    assert main(["run", "check_stored_warehouse", awkward_dir, "--strict"]) == 1
    with pytest.raises(SystemExit):
        main(["run", "payment_mix", awkward_dir, "--miles", "3"])
    assert main(["list"]) == 0
    assert catalog.get_all_jobs().keys() <= set(capsys.readouterr().out.split())


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(catalog.get_all_jobs())
