"""Test cleaning rules on handwritten rows with known results. The malformed values are synthetic."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nextafter

import pytest
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.functions.money import to_cents, sum_money
from farehouse.functions.spellings import parse_time_sql
from farehouse.functions.times import DURATION_S, floor_time_sql
from farehouse.operators import cleaning, profiling
from farehouse.warehouse import star
from farehouse.warehouse.trips import clean_trips, get_rejected_rows
from tests.comparison import collect_sorted_rows
from tests.rows import (
    NOON,
    TWELVE_HOUR,
    make_clean_trips_df,
    make_df,
    location,
    make_trip,
    make_zones_df,
)

NAN = float("nan")

EXPECTED_TIMESTAMPS = {
    "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
    "03/08/2020 02:30:00 AM": datetime(2020, 3, 8, 2, 30),
    "01/05/2020 12:05:00 AM": datetime(2020, 1, 5, 0, 5),
    "01/05/2020 12:05:00 PM": datetime(2020, 1, 5, 12, 5),
    "12/31/2199 11:59:59 PM": datetime(2199, 12, 31, 23, 59, 59),
    "2000-02-29 00:00:00": datetime(2000, 2, 29),
    "1900-02-29 00:00:00": None,
    "04/31/2020 01:00:00 AM": None,
    "01/05/2020 00:05:00 AM": None,
    "2020-01-05 12:05:00\n": None,
    "2020-01-05": None,
    "junk" * 5000: None,
}


def test_timestamp_parsing_preserves_wall_clock_time(spark):
    text_df = make_df(spark, [(text,) for text in EXPECTED_TIMESTAMPS], "text string")
    assert (
        dict(collect_sorted_rows(text_df.selectExpr("text", parse_time_sql("text"))))
        == EXPECTED_TIMESTAMPS
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    trips_df = make_clean_trips_df(
        spark, [make_trip(datetime(2020, 3, 8, 1, 50), lasting=2400)]
    )
    result_df = trips_df.selectExpr(DURATION_S, floor_time_sql("dropoff_time", 3600))
    assert collect_sorted_rows(result_df) == [(2400, datetime(2020, 3, 8, 2))]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([2.675], "2.68"),
        ([-1.005], "-1.01"),
        ([0.004] * 3, "0.00"),
        ([0.1] * 10, "1.00"),
        ([None], "0.00"),
    ],
)
def test_sum_money_rounds_to_cents_before_summing(spark, amounts, total):
    df = make_df(spark, [(amount,) for amount in amounts], "amount double")
    assert df.agg(sum_money("amount")).first()[0] == Decimal(total)


def test_to_cents_rounds_shortest_decimal_repr_near_half_cent_boundaries(spark):
    rng = random.Random(1)
    half_cents = [
        rng.randint(-(10**digits), 10**digits) / 200
        for digits in range(12)
        for _ in range(3000)
    ]
    amounts = [
        value
        for half in half_cents
        for value in (half, nextafter(half, inf), nextafter(half, -inf))
    ]
    cents_df = make_df(
        spark, [(amount,) for amount in amounts], "amount double"
    ).select("amount", to_cents("amount"))
    assert dict(collect_sorted_rows(cents_df)) == {
        amount: int(
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100
        )
        for amount in amounts
    }


def test_deduplicates_on_raw_values(spark):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(ehail_fee=1.0),
        make_trip(extra=-0.0),
        make_trip(spelling=TWELVE_HOUR),
        make_trip(vendorid=2.5),
    ]
    trips_df = make_clean_trips_df(spark, rows)
    assert trips_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in schemas.CLEAN_TRIP_SCHEMA
    ]
    assert (
        collect_sorted_rows(trips_df.select("vendorid", "pickup_time"))
        == [(2, NOON)] * 3
    )


def test_every_row_is_clean_or_rejected_with_reasons(spark):
    rows = [
        make_trip(total_amount=-5.0, ratecodeid=99.0),
        make_trip(vendorid=None, store_and_fwd_flag="", tip_amount=NAN),
        make_trip(lpep_dropoff_datetime="soon", extra=2.0**31, fare_amount=None),
    ]
    raw_df = make_df(spark, rows, schemas.RAW_TRIP_SCHEMA)
    assert collect_sorted_rows(
        clean_trips(raw_df).select("total_amount", "ratecodeid")
    ) == [(-5.0, 99)]
    assert collect_sorted_rows(
        get_rejected_rows(raw_df).select("missing_columns", "unreadable_columns")
    ) == [
        (["fare_amount"], ["lpep_dropoff_datetime", "extra"]),
        (["vendorid", "store_and_fwd_flag", "tip_amount"], []),
    ]


def test_empty_columns_must_be_dropped_before_incomplete_rows(spark):
    raw_df = make_df(
        spark, [make_trip(), make_trip(vendorid=NAN)], schemas.RAW_TRIP_SCHEMA
    )
    assert cleaning.drop_missing_rows(raw_df).isEmpty()
    assert cleaning.drop_missing_rows(cleaning.drop_empty_columns(raw_df)).count() == 1


def test_drop_empty_columns_keeps_required_columns(spark):
    raw_df = make_df(
        spark,
        [make_trip(tip_amount=NAN, store_and_fwd_flag="")],
        schemas.RAW_TRIP_SCHEMA,
    )
    assert cleaning.find_empty_columns(raw_df) == [
        "store_and_fwd_flag",
        "tip_amount",
        "ehail_fee",
    ]
    assert (
        cleaning.drop_empty_columns(
            raw_df, keep=schemas.TRIP_VALUES_SCHEMA.names
        ).columns
        == schemas.TRIP_VALUES_SCHEMA.names
    )


def test_profiling_handles_special_characters_in_column_names(spark):
    df = make_df(spark, [(1, ""), (1, None), (None, "x")], "a int, b string").toDF(
        "a.b", "it's `b`"
    )
    assert collect_sorted_rows(profiling.summarize_table(df)) == [(3, 2, 2, 1)]
    assert sorted(collect_sorted_rows(profiling.count_nulls_by_column(df))) == [
        ("a.b", 1, 1),
        ("it's `b`", 1, 2),
    ]
    assert sorted(
        collect_sorted_rows(profiling.count_distinct_by_column(df, df.columns))
    ) == [("a.b", 2), ("it's `b`", 3)]


def test_zone_deduplication_keeps_first_complete_row_in_sort_order(spark):
    rows = [
        location(1, zone="b"),
        location(1, zone="B"),
        location(1, zone="A", latitude=NAN),
        location(2, zone=""),
    ]
    assert collect_sorted_rows(
        make_zones_df(spark, rows).select("locationid", "zone")
    ) == [(1, "B")]


def test_trips_dimension_has_one_row_per_trip_and_zone_name_pair(spark):
    trips_df = star.assign_trip_ids(
        make_clean_trips_df(
            spark,
            [
                make_trip(dolocationid=2),
                make_trip(dolocationid=3),
                make_trip(dolocationid=4),
            ],
        )
    )
    lookup_rows = [
        location(1),
        location(1),
        location(2),
        location(4, zone="Old"),
        location(4, zone="New"),
    ]
    dimension_df = star.build_trips_dimension(
        trips_df, make_df(spark, lookup_rows, schemas.LOCATIONS_SCHEMA)
    )
    assert collect_sorted_rows(dimension_df.select("tripid", "dropoff_location")) == [
        (0, "Zone 2"),
        (2, "New"),
        (2, "Old"),
    ]


def test_trip_ids_are_independent_of_order_partitioning_and_duplicates(
    spark, awkward_dir
):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_trips.parquet")
    shuffled_df = (
        raw_df.unionByName(raw_df)
        .repartition(13)
        .sortWithinPartitions(F.desc("tip_amount"))
    )
    assert collect_sorted_rows(
        star.assign_trip_ids(clean_trips(shuffled_df))
    ) == collect_sorted_rows(star.assign_trip_ids(clean_trips(raw_df)))
