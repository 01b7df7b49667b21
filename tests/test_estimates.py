"""Test that sketch-based reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from farehouse.functions.times import DURATION_S, pickup_date, pickup_month
from farehouse.operators.cleaning import normalize_missing_values
from farehouse.operators.profiling import estimate_distinct
from farehouse.plans import analytics, audits
from farehouse.plans.inputs import Inputs
from farehouse.warehouse.zones import at_pickup
from tests.comparison import collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data(request, spark) -> Inputs:
    return Inputs(spark, request.getfixturevalue(request.param))


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 1)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    raw_df = normalize_missing_values(data["raw_trips"])
    rows = collect_sorted_rows(raw_df)
    values_by_column = dict(zip(raw_df.columns, zip(*rows)))
    fee_index = raw_df.columns.index("ehail_fee")
    exact = {
        name: (len(set(values)), values.count(None))
        for name, values in values_by_column.items()
    }
    exact["*"] = len(set(rows)), sum(
        None in row[:fee_index] + row[fee_index + 1 :] for row in rows
    )

    result = collect_sorted_rows(audits.approx_distinct_profile(spark, data.folder))
    assert {name: missing for name, _, missing in result} == {
        name: null_count for name, (_, null_count) in exact.items()
    }
    assert all(
        is_within_tolerance(estimate, exact[name][0]) for name, estimate, _ in result
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(200_000).selectExpr("id", "string(id % 50000) AS text")
    assert collect_sorted_rows(estimate_distinct(df)) == collect_sorted_rows(
        estimate_distinct(df.union(df).repartition(7))
    )


def test_approx_percentiles_are_within_rank_error(spark, data):
    measures = ["distance", "duration", "total_amount"]
    values_by_group = defaultdict(list)
    trips_df = at_pickup(data.trips, data.zones, "borough")
    for borough, *measure_values in collect_sorted_rows(
        trips_df.selectExpr("borough", "distance", DURATION_S, "total_amount")
    ):
        for measure, value in zip(measures, measure_values):
            values_by_group[borough, measure].append(value)

    result = collect_sorted_rows(analytics.approx_trip_percentiles(spark, data.folder))
    assert {row[:3] for row in result} == {
        (*key, percentile) for key in values_by_group for percentile in (50, 90, 99)
    }
    for borough, measure, percentile, trip_count, estimate in result:
        sorted_values = sorted(values_by_group[borough, measure])
        min_rank = max(math.floor((percentile / 100 - 0.002) * trip_count), 1)
        max_rank = min(
            math.ceil((percentile / 100 + 0.002) * trip_count) + 1, trip_count
        )
        assert (
            trip_count == len(sorted_values)
            and sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
        )


def test_approx_top_routes_finds_all_heavy_hitters(spark, data):
    exact = Counter(
        collect_sorted_rows(
            data.trips.select(pickup_month(), "pulocationid", "dolocationid")
        )
    )
    monthly_counts = Counter(month for month, _, _ in exact.elements())
    result = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(analytics.approx_top_routes(spark, data.folder))
    }
    assert {
        route
        for route, trip_count in exact.items()
        if trip_count >= 0.005 * monthly_counts[route[0]]
    } <= result.keys()
    for route, (month_trips, estimate) in result.items():
        assert (
            month_trips == monthly_counts[route[0]]
            and exact[route] >= 0.004 * month_trips
        )
        assert abs(estimate - exact[route]) <= 0.001 * month_trips


def test_approx_rolling_route_counts_are_within_tolerance(spark, data, tmp_path):
    routes_by_day = defaultdict(list)
    for day, *route in collect_sorted_rows(
        data.trips.select(pickup_date(), "pulocationid", "dolocationid")
    ):
        routes_by_day[day] += [tuple(route)] * (day.year == 2020)

    result = sorted(
        collect_sorted_rows(
            analytics.approx_rolling_routes(spark, data.folder, str(tmp_path))
        )
    )
    assert [row[0] for row in result] == [
        date(2020, 1, 1) + timedelta(days) for days in range(366)
    ]
    for day, trip_count, estimate in result:
        window_routes = [
            route for lag in range(28) for route in routes_by_day[day - timedelta(lag)]
        ]
        assert (
            trip_count == len(window_routes)
            and is_within_tolerance(estimate, len(set(window_routes)))
            and (estimate == 0) == (trip_count == 0)
        )
