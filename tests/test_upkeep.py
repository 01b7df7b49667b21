"""Test file ingestion, compaction, zone linking, imputation and drift monitoring. All test data is synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farehouse import schemas, storage
from farehouse.models import drift, recovery
from farehouse.operators.compaction import DatePartitionedTable
from farehouse.plans.inputs import Inputs
from farehouse.warehouse import linking
from farehouse.warehouse.zone_exports import JSON_KEYS
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import TWELVE_HOUR, make_clean_trips_df, make_df, location, make_trip
from tests.test_updates import SimulatedCrash, list_data_files, stopping_at


def june_date(day: int) -> date:
    return date(2020, 6, day)


def make_trip_file(file_id: int, day: int, *trips: dict) -> tuple:
    cells = [
        [
            "" if row[name] is None else str(row[name])
            for name in schemas.RAW_TRIP_SCHEMA.names
        ]
        for row in trips
    ]
    content = "\n".join(map(",".join, [schemas.RAW_TRIP_SCHEMA.names, *cells]))
    return file_id, "trips.csv", datetime(2020, 6, day, 9), content


def make_zone_export(export_id: int, day: int, *zones: dict) -> tuple:
    columns = zip(JSON_KEYS, schemas.LOCATIONS_SCHEMA.names)
    content = {
        key: {str(label): zone[name] for label, zone in enumerate(zones)}
        for key, name in columns
    }
    return export_id, datetime(2020, 6, day, 20), json.dumps(content)


@pytest.fixture
def crowded(spark, tmp_path) -> DatePartitionedTable:
    """Return a table with a 12-file partition containing duplicates and nulls, and a single-file partition."""
    path = f"{tmp_path}/table"
    df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "nullif(sha2(string(id DIV 2), 256), sha2('1', 256)) AS v"
    )
    df.withColumn("day", F.lit(june_date(1))).write.partitionBy("day").parquet(path)
    df.limit(3).withColumn("day", F.lit(june_date(2))).write.mode("append").partitionBy(
        "day"
    ).parquet(path)
    return DatePartitionedTable(spark, path, "day")


@pytest.mark.parametrize("target", [2**27, 80_000])
def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, crowded, target
):
    expected = collect_sorted_rows(spark.read.parquet(crowded.path))
    single_file_partition = list_data_files(Path(crowded.path, "day=2020-06-02"))
    partition_bytes = collect_sorted_rows(crowded.folder_sizes())[0][2]
    assert crowded.compact(target) == [june_date(1)]
    files = list_data_files(Path(crowded.path).parent)
    assert (
        len(files - single_file_partition) == -(-partition_bytes // target)
        and single_file_partition <= files
    )
    assert collect_sorted_rows(spark.read.parquet(crowded.path)) == expected
    assert (
        crowded.compact(target) == []
        and list_data_files(Path(crowded.path).parent) == files
    )


def test_compaction_resumes_after_crash_during_partition_swap(spark, crowded):
    expected = collect_sorted_rows(spark.read.parquet(crowded.path))
    with stopping_at(
        "replace_partitions",
        "table$",
        lambda path: min(list_data_files(path)).write_bytes(b""),
    ):
        crowded.compact()
    crowded.compact()
    assert collect_sorted_rows(spark.read.parquet(crowded.path)) == expected
    assert len(list_data_files(Path(crowded.path))) == 2


def append_rows(table: DatePartitionedTable, *values: str) -> list[tuple]:
    rows = [(value, june_date(1)) for value in values]
    make_df(table.spark, rows, "v string, day date").write.mode("append").partitionBy(
        "day"
    ).parquet(table.path)
    return rows


def crash_during_partition_swap(table: DatePartitionedTable, crash_point: str) -> None:
    original_replace_partitions = storage.replace_partitions

    def simulate_crash(df, path, *args):
        if crash_point == "during":
            min(list_data_files(Path(path))).unlink()
        if crash_point == "after":
            original_replace_partitions(df, path, *args)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "replace_partitions", simulate_crash)
        table.compact()


@pytest.mark.parametrize(
    "stops", [["before"], ["after"], ["during", "after"]], ids="+".join
)
def test_rows_appended_after_interrupted_swap_are_kept_exactly_once(
    spark, crowded, stops
):
    expected = collect_sorted_rows(spark.read.parquet(crowded.path))
    for crash_point in stops:
        crash_during_partition_swap(crowded, crash_point)
        expected += append_rows(crowded, crash_point, expected[0][0])
    crowded.compact()
    assert_same_rows(collect_sorted_rows(spark.read.parquet(crowded.path)), expected)
    assert len(list_data_files(Path(crowded.path))) == 2 and crowded.compact() == []


def test_concurrent_append_aborts_compaction(spark, crowded, monkeypatch):
    expected = collect_sorted_rows(spark.read.parquet(crowded.path))
    original_staging_table = storage.staging_table

    def append_and_stage(df, path):
        expected.extend(append_rows(crowded, "meanwhile"))
        return original_staging_table(df, path)

    monkeypatch.setattr(storage, "staging_table", append_and_stage)
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        crowded.compact()
    assert_same_rows(collect_sorted_rows(spark.read.parquet(crowded.path)), expected)


def test_mismatched_staging_data_does_not_replace_partition(
    spark, crowded, monkeypatch
):
    files = list_data_files(Path(crowded.path))
    expected = collect_sorted_rows(spark.read.parquet(crowded.path))
    original_staging_table = storage.staging_table
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="2020-06-01"
    ):
        patch.setattr(
            storage,
            "staging_table",
            lambda df, path: original_staging_table(df.dropDuplicates(["v"]), path),
        )
        crowded.compact()
    assert list_data_files(Path(crowded.path)) == files
    crowded.compact()
    assert collect_sorted_rows(spark.read.parquet(crowded.path)) == expected


def test_ambiguous_and_unknown_zone_names_are_reported_with_candidates(spark, tmp_path):
    zones = [
        location(1),
        location(1),
        location(2, zone="Park"),
        location(3, zone="Park"),
    ]
    lookup_df = make_df(spark, zones, schemas.LOCATIONS_SCHEMA)
    routes = [("Zone 1", "Park"), ("Park", "park"), ("Park", "park"), (None, "")]
    trips_df = make_df(
        spark,
        [
            {"pickup_location": pickup, "dropoff_location": dropoff}
            for pickup, dropoff in routes
        ],
        schemas.TRIPS_SCHEMA,
    )
    assert (
        linking.migrate(trips_df, lookup_df, str(tmp_path)).columns[
            : len(trips_df.columns)
        ]
        == trips_df.columns
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unlinked_names")) == [
        ("Park", "ambiguous", 2, 1, [2, 3]),
        ("park", "unknown", 0, 2, []),
    ]


def test_imputation_fills_only_imputable_columns_and_deduplicates(spark, tmp_path):
    overrides = {"vendorid": None, "store_and_fwd_flag": None, "passenger_count": 2.9}
    raw_rows = [
        make_trip(**overrides),
        make_trip(
            **overrides
            | {"vendorid": float("nan"), "store_and_fwd_flag": "", "ehail_fee": 1.0}
        ),
        make_trip(spelling=TWELVE_HOUR, **overrides),
        make_trip(**overrides, ratecodeid=float("inf")),
        make_trip(**overrides, fare_amount=None),
        make_trip(**overrides, lpep_pickup_datetime="soon"),
        make_trip(),
    ]
    raw_df = make_df(spark, raw_rows, schemas.RAW_TRIP_SCHEMA)
    imputed_df = recovery.impute_incomplete_trips(
        raw_df, make_clean_trips_df(spark, raw_rows), str(tmp_path)
    )
    actual_df = imputed_df.select("vendorid", "store_and_fwd", "passengers", "filled")
    assert (
        collect_sorted_rows(actual_df)
        == [(2, "N", 2, ["vendorid", "store_and_fwd"])] * 2
    )
    assert recovery.impute_incomplete_trips(
        raw_df, make_clean_trips_df(spark, []), str(tmp_path)
    ).isEmpty()


def test_imputed_payment_types_match_tips_and_charges_sum_to_total(
    spark, medium_dir, tmp_path
):
    inputs = Inputs(spark, medium_dir)
    imputed_df = recovery.impute_incomplete_trips(
        inputs["raw_trips"], inputs.trips, str(tmp_path)
    )

    def compute_match_rate(column: str, row_filter: str, condition: str) -> float:
        filtered_df = imputed_df.filter(
            f"array_contains(filled, '{column}') AND {row_filter}"
        )
        return filtered_df.selectExpr(f"avg(int({condition}))").first()[0]

    charges_sql = "fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge + congestion_surcharge"
    assert (
        compute_match_rate("payment_type", "tip_amount > 0", "payment_type = 1") >= 0.95
    )
    assert (
        compute_match_rate("payment_type", "tip_amount = 0", "payment_type = 2") >= 0.6
    )
    assert (
        compute_match_rate(
            "congestion_surcharge", "true", f"abs({charges_sql} - total_amount) < 0.005"
        )
        >= 0.95
    )
    report_df = spark.read.parquet(f"{tmp_path}/accuracy")
    accuracy_gains = dict(
        report_df.selectExpr("column_name", "accuracy - baseline_accuracy").collect()
    )
    assert (
        accuracy_gains.keys() == recovery.IMPUTATION_PREDICTORS.keys()
        and accuracy_gains["payment_type"] > 0.1
        and min(accuracy_gains.values()) > -0.02
    )


def test_recomputing_drift_overwrites_only_that_load_date(spark, tmp_path):
    def make_daily_trips_df(day: int, *distances: float):
        return make_clean_trips_df(
            spark, [make_trip(trip_distance=distance) for distance in distances]
        ).withColumn("load_date", F.lit(june_date(day)))

    monitor = drift.DriftMonitor(spark, str(tmp_path))
    monitor.start(make_daily_trips_df(1, 1.0, 2.0, 3.0, 4.0))
    monitor.judge(make_daily_trips_df(2, 9.0).union(make_daily_trips_df(3, 9.0)))
    monitor.judge(make_daily_trips_df(3, 2.5, 4.0))
    assert collect_sorted_rows(monitor.report().filter("drift > 0")) == [
        (june_date(2), "distance", 1, 4, 1.0),
        (june_date(3), "distance", 2, 4, 0.5),
    ]
