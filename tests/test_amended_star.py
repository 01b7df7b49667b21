"""Test appending to and repairing a published star schema while it is being read. All trips are synthetic."""

import json
import re

import pytest

from farehouse import schemas
from farehouse.operators.checks import DataQualityError
from farehouse.sources.versions import VersionedTables, VersionError
from farehouse.warehouse import append, load, repair, star
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.rows import make_clean_trips_df, make_df, location, make_trip
from tests.test_load import TRIPS_CSV
from tests.test_updates import stopping_at


@pytest.fixture
def lookup(spark):
    return make_df(spark, [location(1), location(2)], schemas.LOCATIONS_SCHEMA)


def make_sample_trips_df(spark, num_trips: int):
    return make_clean_trips_df(
        spark, [make_trip(lasting=i + 1) for i in range(num_trips)]
    )


def sizes(spark, base_path) -> list[int]:
    tables = star.read_star_tables(spark, str(base_path))
    return [tables[name].count() for name in append.APPEND_TABLES]


def assert_joins_without_shuffle(spark, base_path) -> None:
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = star.read_star_tables(reader_session, str(base_path))
    plan = get_executed_plan(
        tables["payments"]
        .join(tables["trips"], "tripid")
        .join(tables["admin"], "tripid")
    )
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


def test_trip_ids_are_not_reused_after_interruption_rollback_or_larger_rerun(
    spark, lookup, tmp_path
):
    base_path = str(tmp_path)
    append.append_trips(make_sample_trips_df(spark, 1), lookup, base_path, "kept")
    with stopping_at("mark", "/log/"):
        append.append_trips(
            make_sample_trips_df(spark, 1), lookup, base_path, "grown_1"
        )
    assert sizes(spark, base_path) == [1, 1, 1]
    append.append_trips(make_sample_trips_df(spark, 1), lookup, base_path, "faulty")
    VersionedTables(spark, base_path).roll_back()

    append_report_df = append.append_trips(
        make_sample_trips_df(spark, 2), lookup, base_path, "grown_1"
    )
    assert collect_sorted_rows(append_report_df) == [
        (name, 1, 2, 3, 3, 4) for name in sorted(append.APPEND_TABLES)
    ]
    loads_df = append.read_loads(spark, base_path, "trips").select("tripid", "load")
    assert collect_sorted_rows(loads_df) == [
        (0, "kept"),
        (3, "grown_1"),
        (4, "grown_1"),
    ]


def test_failed_strict_append_writes_quality_report_without_publishing(spark, tmp_path):
    duplicate_key_lookup_df = make_df(
        spark,
        [location(1), location(1, zone="Other"), location(2)],
        schemas.LOCATIONS_SCHEMA,
    )
    with pytest.raises(DataQualityError):
        append.append_trips(
            make_sample_trips_df(spark, 1),
            duplicate_key_lookup_df,
            str(tmp_path),
            "first",
            strict=True,
        )
    failed_checks_df = (
        spark.read.parquet(str(tmp_path / "quality_report"))
        .filter("NOT passed")
        .select("table_name")
    )
    assert (
        collect_sorted_rows(failed_checks_df) == [("locations",), ("trips",)]
        and VersionedTables(spark, str(tmp_path)).current() is None
    )


def test_append_skips_ids_quarantined_by_repair(spark, lookup, tmp_path):
    tables = star.build_trip_tables(
        star.assign_trip_ids(make_sample_trips_df(spark, 2)), lookup
    )
    repair.repair_tables(
        tables | {"admin": tables["admin"].filter("tripid = 0")}, str(tmp_path)
    )
    append.append_trips(make_sample_trips_df(spark, 1), lookup, str(tmp_path), "next")
    loads_df = append.read_loads(spark, str(tmp_path), "payments").select(
        "tripid", "load"
    )
    assert collect_sorted_rows(loads_df) == [(0, None), (2, "next")]


def test_append_and_repair_reject_daily_load_warehouse(spark, lookup, tmp_path):
    draft = VersionedTables(spark, str(tmp_path)).draft()
    draft.notes["loads"] = 1
    draft.commit()
    with pytest.raises(VersionError, match="daily loads"):
        append.append_trips(
            make_sample_trips_df(spark, 1), lookup, str(tmp_path), "first"
        )
    with pytest.raises(VersionError, match="daily loads"):
        repair.repair_published(spark, str(tmp_path))
