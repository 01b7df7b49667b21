"""Test incremental warehouse loads: versioning, bucketing, rollback and file ingestion. All rows are synthetic."""

import csv
import io
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from farehouse import schemas
from farehouse.__main__ import main
from farehouse.operators.checks import DataQualityError
from farehouse.sources.versions import VersionedTables, VersionError
from farehouse.warehouse import star
from farehouse.warehouse.deliveries import IncrementalWarehouse
from farehouse.warehouse.refresh import DailyWarehouse
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.rows import (
    NOON,
    TWELVE_HOUR,
    add_parquet_file,
    make_df,
    location,
    make_submission,
    make_trip,
    make_zones_df,
)
from tests.test_updates import stopping_at
from tests.test_upkeep import make_zone_export, june_date, make_trip_file

DOTTED = "%d.%m.%Y %H:%M:%S"
DOTTED_SPELLING = "dd.MM.yyyy HH:mm:ss"


def make_trip_with_distance(miles: int, **overrides) -> dict:
    return make_trip(
        NOON + timedelta(minutes=miles), trip_distance=float(miles), **overrides
    )


def collect_distances(tables) -> list[float]:
    return [
        miles for (miles,) in collect_sorted_rows(tables["trips"].select("distance"))
    ]


def make_multiline_csv(trips: list[dict]) -> str:
    """Return CSV text in which each record spans two lines."""
    writer = csv.DictWriter(
        buffer := io.StringIO(), [*schemas.RAW_TRIP_SCHEMA.names, "note"]
    )
    writer.writeheader()
    writer.writerows(row | {"note": 'said "stop",\npaid'} for row in trips)
    return buffer.getvalue()


def write_file_with_mtime(path: Path, day: int, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (mtime := datetime(2020, 6, day, 1, tzinfo=UTC).timestamp(), mtime))


def test_interrupted_refresh_is_invisible_and_rolled_back_refresh_is_reprocessed(
    spark, tmp_path
):
    base_path = str(tmp_path / "star")
    feed_path = str(tmp_path / "trip_feed.parquet")
    warehouse = DailyWarehouse(
        spark, base_path, make_zones_df(spark, [location(1), location(2)])
    )
    warehouse.start(
        make_df(spark, [make_trip_with_distance(11)], schemas.RAW_TRIP_SCHEMA)
    )
    add_parquet_file(
        tmp_path,
        "trip_feed",
        0,
        [make_submission(n, NOON, make_trip_with_distance(n)) for n in (11, 12)],
    )
    with stopping_at("write_table", "/ledger/"):
        warehouse.refresh_from(feed_path)
    initial_snapshot = star.read_star_tables(spark, base_path)
    assert [initial_snapshot[name].count() for name in star.LAYOUTS] == [1, 1, 1]
    warehouse.refresh_from(feed_path)
    assert collect_distances(star.read_star_tables(spark, base_path)) == [
        11,
        12,
    ] and collect_distances(initial_snapshot) == [11]

    reverted_version = warehouse.versions.current()
    warehouse.versions.roll_back()
    assert (
        collect_distances(warehouse.tables()) == [11] and warehouse.ledger().isEmpty()
    )
    add_parquet_file(
        tmp_path,
        "trip_feed",
        1,
        [make_submission(13, NOON - timedelta(days=1), make_trip_with_distance(13))],
    )
    warehouse.refresh_from(feed_path, through=NOON.date() - timedelta(days=1))
    warehouse.refresh_from(feed_path)
    assert collect_sorted_rows(
        warehouse.ledger().select("received", "added", "warehouse_trips")
    ) == [(1, 1, 2), (2, 1, 3)]

    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = star.run_query(
        star.read_star_tables(reader_session, base_path),
        star.LONG_TRIPS_QUERY,
        miles=10.0,
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_sorted_rows(result_df.select("tripid", "distance")) == [
        (0, 11),
        (1, 13),
        (2, 12),
    ]

    warehouse.versions.roll_back(reverted_version)
    assert collect_distances(star.read_star_tables(spark, base_path)) == [11, 12]
    with pytest.raises(VersionError, match="loaded over"):
        warehouse.refresh_from(feed_path)


def test_start_rejects_path_with_incompatible_versions(spark, tmp_path):
    VersionedTables(spark, str(tmp_path)).publish({"payments": spark.range(1)})
    with pytest.raises(VersionError, match="another kind"):
        DailyWarehouse(spark, str(tmp_path)).start(
            make_df(spark, [], schemas.RAW_TRIP_SCHEMA)
        )


def test_extra_timestamp_format_is_persisted_and_loaded_trips_are_still_deduplicated(
    spark, tmp_path
):
    trips = [
        make_trip_with_distance(1, spelling=TWELVE_HOUR),
        make_trip_with_distance(2, spelling=DOTTED),
        make_trip_with_distance(3, spelling=DOTTED),
    ]
    default_warehouse = DailyWarehouse(spark, str(tmp_path))
    base_path = str(tmp_path)
    default_warehouse.start(make_df(spark, trips, schemas.RAW_TRIP_SCHEMA))
    for day, warehouse in (
        (2, DailyWarehouse(spark, base_path, spellings=[DOTTED_SPELLING])),
        (3, default_warehouse),
    ):
        feed_rows = [
            make_submission(10 * day + n, NOON.replace(day=day), row)
            for n, row in enumerate(trips[:day])
        ]
        warehouse.refresh(make_df(spark, feed_rows, schemas.TRIP_FEED_SCHEMA))
    assert collect_sorted_rows(
        default_warehouse.ledger().select("incomplete", "already_loaded", "added")
    ) == [(0, 1, 1), (0, 2, 1)]


def test_failed_strict_update_publishes_nothing_and_can_be_retried(spark, tmp_path):
    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    trip_files_df = make_df(
        spark,
        [make_trip_file(1, 2, make_trip_with_distance(11))],
        schemas.TRIP_FILES_SCHEMA,
    )
    zone_files_df = make_df(
        spark,
        [make_zone_export(1, 1, location(1)), make_zone_export(2, 3, location(2))],
        schemas.ZONE_FILES_SCHEMA,
    )
    with pytest.raises(DataQualityError):
        warehouse.update(
            trip_files_df, zone_files_df, through=june_date(2), strict=True
        )
    assert warehouse.versions.current() is None and warehouse.waiting().isEmpty()
    warehouse.update(trip_files_df, zone_files_df, strict=True)
    assert collect_distances(star.read_star_tables(spark, str(tmp_path))) == [11]


def test_update_from_directories_reads_only_pending_files_and_loads_corrected_file(
    spark, tmp_path, capsys
):
    trips_dir = tmp_path / "trips"
    zones_dir = tmp_path / "zones"
    base_path = str(tmp_path / "star")
    large_csv = make_multiline_csv([make_trip_with_distance(n) for n in range(300)])
    corrected_csv = make_multiline_csv(
        [make_trip_with_distance(0), make_trip_with_distance(300, spelling=DOTTED)]
    )
    write_file_with_mtime(
        zones_dir / "zones.json", 1, make_zone_export(0, 1, location(1), location(2))[2]
    )
    write_file_with_mtime(trips_dir / "june" / "large [1].csv", 2, large_csv)
    write_file_with_mtime(trips_dir / "cut.csv", 2, corrected_csv[:-4])
    write_file_with_mtime(
        trips_dir / "later.csv",
        3,
        make_multiline_csv([make_trip_with_distance(301, dolocationid=3)]),
    )
    write_file_with_mtime(
        trips_dir / "_uploading.csv",
        2,
        make_multiline_csv([make_trip_with_distance(999)]),
    )
    warehouse = IncrementalWarehouse(spark, base_path)
    warehouse.update_from(
        str(trips_dir), str(zones_dir), through=june_date(2), piece_bytes=1000
    )
    ledger_df = warehouse.file_ledger().select("status", "accepted", "fault_line")
    assert collect_sorted_rows(ledger_df) == [
        ("loaded", 300, None),
        ("unclosed_quote", 0, 4),
    ]

    # Corrupt the loaded file but keep its size and mtime, so any re-read would show up in the ledger.
    write_file_with_mtime(trips_dir / "june" / "large [1].csv", 2, "x" * len(large_csv))
    write_file_with_mtime(trips_dir / "cut.csv", 4, corrected_csv)
    assert (
        main(
            [
                "update",
                str(trips_dir),
                str(zones_dir),
                base_path,
                "--spellings",
                DOTTED_SPELLING,
                "--strict",
            ]
        )
        == 0
    )
    assert (
        "unclosed_quote" in capsys.readouterr().out and warehouse.waiting().count() == 1
    )
    write_file_with_mtime(
        zones_dir / "zones.json",
        5,
        make_zone_export(0, 5, location(1), location(2), location(3))[2],
    )
    warehouse.update_from(str(trips_dir), str(zones_dir))
    warehouse.update_from(str(trips_dir), str(zones_dir))

    assert sorted(collect_distances(star.read_star_tables(spark, base_path))) == list(
        range(302)
    )
    assert sorted(collect_sorted_rows(warehouse.file_ledger().select("accepted"))) == [
        (0,),
        (1,),
        (2,),
        (300,),
    ]
    last_trips_df = (
        warehouse.history()
        .filter("distance >= 299")
        .select("tripid", "loaded_on", "named_on")
    )
    assert collect_sorted_rows(last_trips_df) == [
        (299, june_date(2), june_date(2)),
        (300, june_date(3), june_date(5)),
        (301, june_date(4), june_date(4)),
    ]
    assert warehouse.versions.history().count() == 3
