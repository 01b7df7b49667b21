"""Test that incremental loads give the same result when split, rerun or resumed after a crash."""

import os
import re
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from farehouse import schemas, storage
from farehouse.operators import incremental
from farehouse.plans import catalog, updates
from farehouse.plans.inputs import Inputs
from farehouse.warehouse import append, monthly, star, zone_exports
from farehouse.warehouse.amendments import TripUpsertTable
from farehouse.warehouse.refresh import DailyWarehouse
from farehouse.warehouse.trips import clean_trips
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.rows import (
    NOON,
    add_parquet_file,
    make_clean_trips_df,
    make_df,
    location,
    make_submission,
    make_trip,
    write_inputs,
)

STATEMENTS = catalog.get_sql_statements()


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(function: str, pattern: str, damage=lambda path: None):
    """Patch a storage function to call `damage` on a path matching `pattern`, then simulate a crash."""
    original_function = getattr(storage, function)

    def crash_on_matching_path(df_or_spark, path, *args):
        if not re.search(pattern, path):
            return original_function(df_or_spark, path, *args)
        damage(Path(path))
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, function, crash_on_matching_path)
        yield


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_incremental_refresh_with_partial_day_and_crash_matches_single_run(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    warehouse = DailyWarehouse(spark, str(tmp_path), inputs.locations)
    warehouse.start(inputs["raw_trips"])
    warehouse.refresh(
        inputs["trip_feed"].filter("received_at < TIMESTAMP_NTZ '2020-03-08 02:45:00'")
    )
    warehouse.refresh(inputs["trip_feed"], through=date(2020, 3, 8))
    files_before_crash = list_data_files(tmp_path)
    rows_before_crash = collect_sorted_rows(
        warehouse.read("payments", schemas.PAYMENTS_SCHEMA)
    )
    assert max(day for day, *_ in collect_sorted_rows(warehouse.ledger())) == date(
        2020, 3, 8
    )

    with stopping_at("write_table", "ledger", damage=lambda path: path.mkdir()):
        warehouse.refresh(inputs["trip_feed"], through=date(2020, 11, 1))
    assert (
        collect_sorted_rows(warehouse.read("payments", schemas.PAYMENTS_SCHEMA))
        == rows_before_crash
    )
    warehouse.refresh(inputs["trip_feed"])
    files_after_recovery = list_data_files(tmp_path)
    warehouse.start(inputs["raw_trips"])
    warehouse.refresh(inputs["trip_feed"])

    assert files_before_crash < files_after_recovery == list_data_files(tmp_path)
    assert_matches_sql(
        warehouse.ledger(), connect_duckdb(awkward_dir), STATEMENTS["daily_refresh"]
    )
    expected_df = clean_trips(
        inputs["raw_trips"].unionByName(
            inputs["trip_feed"].select(*schemas.RAW_TRIP_SCHEMA.names)
        )
    )
    payments_df = warehouse.read("payments", schemas.PAYMENTS_SCHEMA)
    assert_same_rows(
        collect_sorted_rows(payments_df.drop("tripid")),
        collect_sorted_rows(expected_df.select(*schemas.PAYMENTS_SCHEMA.names[1:])),
    )
    assert sorted(
        tripid for (tripid,) in collect_sorted_rows(payments_df.select("tripid"))
    ) == list(range(expected_df.count()))
    assert (
        warehouse.read("trips", schemas.TRIPS_SCHEMA)
        .join(payments_df, "tripid", "left_anti")
        .isEmpty()
    )
    rejected_count = warehouse.read("rejected", schemas.TRIP_FEED_SCHEMA).count()
    assert rejected_count == sum(
        row[2] for row in collect_sorted_rows(warehouse.ledger())
    )


def test_refresh_accepts_date_partitioned_feed(spark, tmp_path):
    days = [NOON + timedelta(days=day) for day in range(3)]
    feed_df = make_df(
        spark,
        [make_submission(i, ts, make_trip(ts)) for i, ts in enumerate(days)],
        schemas.TRIP_FEED_SCHEMA,
    )
    partitioned_df = storage.write_table(
        feed_df.selectExpr("*", "date(received_at) AS load_date"),
        str(tmp_path / "feed"),
        ["load_date"],
    )
    warehouse = DailyWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.start(make_df(spark, [make_trip(days[0])], schemas.RAW_TRIP_SCHEMA))
    warehouse.refresh(partitioned_df, through=days[1].date())
    ledger_df = warehouse.ledger().select(
        "load_date", "already_loaded", "added", "warehouse_trips"
    )
    assert collect_sorted_rows(ledger_df) == [
        (days[0].date(), 1, 0, 1),
        (days[1].date(), 0, 1, 2),
    ]


def test_refresh_ingests_smaller_second_batch_for_loaded_date(spark, tmp_path):
    rows = [
        make_submission(i, NOON, make_trip(NOON + timedelta(minutes=i)))
        for i in range(12)
    ]
    warehouse = DailyWarehouse(spark, str(tmp_path))
    warehouse.start(make_df(spark, [], schemas.RAW_TRIP_SCHEMA))
    for batch in (rows[:10], rows[10:], rows[10:], rows):
        warehouse.refresh(make_df(spark, batch, schemas.TRIP_FEED_SCHEMA))
    assert collect_sorted_rows(
        warehouse.ledger().select("received", "added", "warehouse_trips")
    ) == [(12, 12, 12)]


def test_daily_refresh_skips_processed_files_and_maintains_trip_dimension(
    spark, tmp_path
):
    days = [NOON + timedelta(days=day) for day in range(3)]
    output_dir = str(tmp_path / "warehouse")
    rows = [
        make_submission(i, ts, make_trip(ts, trip_distance=11.0))
        for i, ts in enumerate(days)
    ]
    data_dir = write_inputs(
        tmp_path / "data", trip_feed=rows[:1], raw_locations=[location(1), location(2)]
    )
    [first_file] = Path(data_dir, "trip_feed.parquet").iterdir()
    add_parquet_file(data_dir, "trip_feed", 1, rows[1:])
    updates.daily_refresh(
        spark, data_dir, output_dir, through=days[1].date(), with_zones=True
    )

    # Corrupt the processed file so that rereading it would fail, but preserve its size and modification time.
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    updates.daily_refresh(spark, data_dir, output_dir, with_zones=True)
    add_parquet_file(
        data_dir,
        "trip_feed",
        2,
        [rows[2], make_submission(7, days[2], make_trip(NOON, trip_distance=12.0))],
    )
    ledger_df = updates.daily_refresh(spark, data_dir, output_dir, with_zones=True)

    assert [
        row[1:]
        for row in collect_sorted_rows(
            ledger_df.select("load_date", "received", "added")
        )
    ] == [(1, 1), (1, 1), (3, 2)]
    assert star.long_trips(star.read_star_tables(spark, output_dir)).count() == 4


def test_repeated_overwrites_leave_no_staging_data(spark, tmp_path):
    path = str(tmp_path / "table")
    table_df = storage.write_table(spark.range(3), path)
    for _ in range(3):
        incremental.overwrite_via_staging(
            storage.read_table(spark, path, table_df.schema).selectExpr("id + 1 AS id"),
            path,
        )
    assert collect_sorted_rows(storage.read_table(spark, path, table_df.schema)) == [
        (3,),
        (4,),
        (5,),
    ]
    assert not list((tmp_path / "table_staged").iterdir())


def test_release_materialized_deletes_only_temporary_tables(spark, tmp_path):
    temp_df = storage.materialize(spark.range(3))
    permanent_df = storage.write_table(spark.range(3), str(tmp_path))
    temp_dir = temp_df.inputFiles()[0].rpartition("/")[0]
    storage.release_materialized(temp_df, permanent_df, temp_df)
    assert not storage.exists(spark, temp_dir) and permanent_df.count() == 3


def test_append_resumes_after_crash_and_is_idempotent(spark, awkward_dir, tmp_path):
    with stopping_at("read_table", "version=2/admin"):
        updates.append_new_trips(spark, awkward_dir, str(tmp_path))
    updates.append_new_trips(spark, awkward_dir, str(tmp_path))
    files_after_recovery = list_data_files(tmp_path)
    summary_df = updates.append_new_trips(spark, awkward_dir, str(tmp_path))
    assert list_data_files(tmp_path) == files_after_recovery
    assert_matches_sql(
        summary_df, connect_duckdb(awkward_dir), STATEMENTS["append_new_trips"]
    )


def test_crashed_load_keeps_reserved_ids_when_later_load_completes_first(
    spark, tmp_path
):
    lookup_df = make_df(spark, [location(1), location(2)], schemas.LOCATIONS_SCHEMA)
    base_dir = str(tmp_path)
    first_df = make_clean_trips_df(spark, [make_trip(), make_trip(lasting=9)])
    second_df = make_clean_trips_df(spark, [make_trip(lasting=5)])
    with stopping_at("read_table", "version=1/(payments|admin|trips)"):
        append.append_trips(first_df, lookup_df, base_dir, "first")
    append.append_trips(second_df, lookup_df, base_dir, "second")
    append.append_trips(first_df, lookup_df, base_dir, "first")
    ids_df = append.read_loads(spark, base_dir, "admin").select("tripid", "load")
    assert collect_sorted_rows(ids_df) == [(0, "first"), (1, "first"), (2, "second")]


def test_trip_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    table = TripUpsertTable(spark, str(tmp_path))
    table.start(inputs.trips)
    for predicate in ("submission_id >= 500", "submission_id < 700", "true"):
        table.merge(inputs["trip_feed"].filter(predicate))
    assert_matches_sql(
        table.amended(), connect_duckdb(awkward_dir), STATEMENTS["upsert_amended_trips"]
    )
    join_keys = [
        "vendorid",
        "pickup_time",
        "dropoff_time",
        "pulocationid",
        "dolocationid",
        "fare_amount",
    ]
    unmatched_df = inputs.trips.join(table.amended(), join_keys, "left_anti")
    unchanged_df = table.read().filter("submission_id IS NULL")
    assert_same_rows(
        collect_sorted_rows(unchanged_df.select(*unmatched_df.columns)),
        collect_sorted_rows(unmatched_df),
    )


def test_completed_write_is_detected_when_success_markers_are_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    storage.write_table(session.range(1), str(tmp_path))
    assert storage.is_write_complete(session, str(tmp_path))


def test_crash_during_partition_swap_loses_no_trips(spark, tmp_path):
    table = TripUpsertTable(spark, str(tmp_path))
    table.start(
        make_clean_trips_df(
            spark, [make_trip(), make_trip(lasting=60), make_trip(datetime(2020, 6, 2))]
        )
    )
    next_day_files = list_data_files(tmp_path / "trips" / "pickup_date=2020-06-02")

    def delete_partition_files(path: Path) -> None:
        for file in list_data_files(path / "pickup_date=2020-06-01"):
            file.unlink()

    with stopping_at("replace_partitions", "trips", damage=delete_partition_files):
        table.merge(
            make_df(
                spark,
                [
                    make_submission(
                        1, NOON + timedelta(days=1), make_trip(tip_amount=3.0)
                    )
                ],
                schemas.TRIP_FEED_SCHEMA,
            )
        )
    stored_rows = collect_sorted_rows(table.read().select("tip_amount", "action"))
    assert_same_rows(stored_rows, [(3.0, "replaced"), (0.0, None), (0.0, None)])
    assert (
        next_day_files
        and list_data_files(tmp_path / "trips" / "pickup_date=2020-06-02")
        == next_day_files
    )


def test_zone_export_merges_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    for predicate in ("export_id >= 50", "export_id < 70", "export_id < 20"):
        merged_df = zone_exports.merge_exports(
            inputs.zones,
            inputs["zone_files"].filter(predicate),
            str(tmp_path / "locations"),
        )
    assert_matches_sql(
        merged_df, connect_duckdb(awkward_dir), STATEMENTS["upsert_locations"]
    )


def test_reloading_month_preserves_other_partitions(spark, tmp_path):
    march_pickup = datetime(2020, 3, 31, 23, 59)
    path = str(tmp_path)
    monthly.publish_all(
        make_clean_trips_df(
            spark,
            [make_trip(), make_trip(march_pickup), make_trip(march_pickup, lasting=5)],
        ),
        path,
    )
    june_files = list_data_files(tmp_path / "pickup_month=2020-06-01")
    monthly.publish_month(
        make_clean_trips_df(
            spark, [make_trip(march_pickup), make_trip(lasting=7), make_trip(lasting=8)]
        ),
        path,
        date(2020, 3, 15),
    )
    totals_df = monthly.compute_monthly_totals(
        monthly.read_monthly_trips(spark, path)
    ).select("pickup_month", "trips")
    assert collect_sorted_rows(totals_df) == [
        (date(2020, 3, 1), 1),
        (date(2020, 6, 1), 1),
    ]
    assert list_data_files(tmp_path / "pickup_month=2020-06-01") == june_files


def test_restated_dashboard_matches_final_daily_counts(spark, awkward_dir, tmp_path):
    updates.restate_dashboard_days(spark, awkward_dir, str(tmp_path))
    dashboard_df = spark.read.parquet(str(tmp_path / "dashboard")).select(
        "pickup_date", "trips"
    )
    feed_trips_df = clean_trips(Inputs(spark, awkward_dir)["trip_feed"]).selectExpr(
        "date(pickup_time) AS pickup_date"
    )
    assert collect_sorted_rows(dashboard_df) == collect_sorted_rows(
        feed_trips_df.groupBy("pickup_date").count()
    )
