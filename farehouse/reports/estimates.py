"""Approximate reports that shuffle small, mergeable sketches instead of rows, with documented error bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.times import (
    DURATION_S,
    is_pickup_in_year,
    pickup_date,
    pickup_month,
)
from farehouse.operators.frames import union_all
from farehouse.reports.dashboard import build_date_spine
from farehouse.warehouse.zones import at_pickup

_ROUTE_KEY_SQL = "concat(pulocationid, ' ', dolocationid)"

# The rank error of a percentile is 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Tracking this many routes bounds a count's error at about 0.02% of the month's trips.
_MAX_ROUTES_TRACKED = 10_000
# An HLL sketch with 2^14 registers takes 16 KB and has a relative error of about 0.8%.
_HLL_LG_K = 14


def estimate_trip_percentiles(
    trips: DataFrame, zones: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of distance, duration and total amount per pickup borough, within 0.01% rank error."""
    measures = {
        "distance": "distance",
        "duration": f"double({DURATION_S})",
        "total_amount": "total_amount",
    }
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentile_exprs = [
        f"struct('{name}' AS measure, percentile_approx({value}, array({quantiles}), {_PERCENTILE_ACCURACY}) AS estimates)"
        for name, value in measures.items()
    ]
    return (
        at_pickup(trips, zones, "borough")
        .groupBy("borough")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"array({', '.join(percentile_exprs)}) AS measures"),
        )
        .selectExpr("borough", "trips", "inline(measures)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "borough",
            "measure",
            f"array({', '.join(map(str, percentiles))})[place] AS percentile",
            "trips",
            "estimate",
        )
    )


def estimate_top_routes(trips: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find routes with at least ``min_share`` of each month's trips, using a frequent-items sketch."""
    # No more than 1 / min_share routes can qualify; twice that leaves room for the sketch's error.
    top_k_sql = f"approx_top_k({_ROUTE_KEY_SQL}, {int(2 / min_share)}, {_MAX_ROUTES_TRACKED}) AS routes"
    return (
        trips.groupBy(pickup_month())
        .agg(F.count("*").alias("month_trips"), F.expr(top_k_sql))
        .selectExpr("pickup_month", "month_trips", "inline(routes)")
        .filter(F.col("count") >= F.col("month_trips") * min_share)
        .selectExpr(
            "pickup_month",
            "bigint(substring_index(item, ' ', 1)) AS pulocationid",
            "bigint(substring_index(item, ' ', -1)) AS dolocationid",
            "month_trips",
            "count AS trips_estimate",
        )
    )


def build_daily_route_sketches(trips: DataFrame, year: int) -> DataFrame:
    """Return each day's trip count and an HLL sketch of its distinct routes."""
    return (
        trips.filter(is_pickup_in_year(year))
        .groupBy(pickup_date())
        .agg(
            F.count("*").alias("trips"),
            F.expr(
                f"hll_sketch_agg(xxhash64(pulocationid, dolocationid), {_HLL_LG_K}) AS routes"
            ),
        )
    )


def estimate_rolling_routes(
    sketches: DataFrame, year: int, days: int = 28
) -> DataFrame:
    """Merge daily sketches into trip counts and distinct route estimates over the trailing ``days``.

    Returns one row for every day of the year.
    """
    exploded_sketches = sketches.withColumn(
        "pickup_date",
        F.explode(F.expr(f"sequence(pickup_date, date_add(pickup_date, {days - 1}))")),
    )
    return (
        union_all(
            [
                exploded_sketches.filter(F.year("pickup_date") == year),
                build_date_spine(sketches.sparkSession, year),
            ]
        )
        .groupBy("pickup_date")
        .agg(
            F.expr(f"coalesce(sum(trips), 0) AS trips_{days}d"),
            F.expr(
                "coalesce(hll_sketch_estimate(hll_union_agg(routes, true)), 0) AS routes_estimate"
            ),
        )
    )
