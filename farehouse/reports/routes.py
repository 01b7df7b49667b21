"""How trips move: flows, speeds, travel times and fares by route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.codes import STANDARD_RATE
from farehouse.functions.geo import EARTH_RADIUS_MILES, haversine_distance
from farehouse.functions.money import (
    to_cents,
    sum_as_cents,
    from_cents,
    sum_cents_as_money,
)
from farehouse.functions.times import (
    DURATION_S,
    HOUR_S,
    trip_duration,
    pickup_hour,
    is_weekend,
)
from farehouse.operators.clipping import sigma_clip
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import compute_percentiles
from farehouse.schemas import ROUTE_KEY
from farehouse.storage import materialize
from farehouse.warehouse.trips import IS_PLAUSIBLE
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones, at_pickup


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, riders and revenue between every two boroughs, with zeros where nothing ran.

    ``return_trips`` counts the opposite direction, and ``origin_share`` is the pair's share of all
    trips from its pickup borough.
    """
    pair = ["pickup_borough", "dropoff_borough"]
    by_route = trips.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("trips"),
        F.sum("passengers").alias("passengers"),
        sum_as_cents("total_amount").alias("cents"),
    )
    # The matrix has a cell for every two boroughs of the lookup, however many trips there are.
    empty_cells = (
        zones.agg(F.collect_set("borough").alias("boroughs"))
        .selectExpr("boroughs", "explode(boroughs) AS pickup_borough")
        .selectExpr(
            "pickup_borough",
            "explode(boroughs) AS dropoff_borough",
            "0L AS trips",
            "0L AS passengers",
        )
    )
    both_ways = F.sum("trips").over(
        Window.partitionBy(F.least(*pair), F.greatest(*pair))
    )
    return (
        union_all(
            [
                join_pickup_and_dropoff_zones(by_route, zones, borough="borough"),
                empty_cells,
            ]
        )
        .groupBy(*pair)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("passengers").alias("passengers"),
            sum_cents_as_money("cents").alias("revenue"),
        )
        .withColumns(
            {
                "return_trips": both_ways
                - F.expr("IF(pickup_borough = dropoff_borough, 0, trips)"),
                "origin_share": F.try_divide(
                    "trips", F.sum("trips").over(Window.partitionBy(pair[0]))
                ),
            }
        )
    )


def compute_speed_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Average speed by pickup borough, weekend and hour, and how it compares with the borough's.

    A speed is total miles over total hours of plausible trips, so short rides can't dominate it.
    """
    borough = Window.partitionBy("borough")
    mph = F.col("miles") / F.col("hours")
    return (
        at_pickup(trips.filter(IS_PLAUSIBLE), zones, "borough")
        .groupBy("borough", is_weekend(), pickup_hour())
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(distance) AS miles"),
            F.expr(f"sum({DURATION_S}) / {HOUR_S} AS hours"),
        )
        .select(
            "borough",
            "weekend",
            "pickup_hour",
            "trips",
            mph.alias("mph"),
            F.try_divide(
                mph, F.sum("miles").over(borough) / F.sum("hours").over(borough)
            ).alias("relative_speed"),
        )
    )


def compute_duration_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The exact spread of travel times on every route between known zones."""
    histogram = (
        trips.groupBy(*ROUTE_KEY, trip_duration()).count().filter("duration_s > 0")
    )
    stats = compute_percentiles(
        histogram,
        ROUTE_KEY,
        "duration_s",
        {"min_s": 0, "median_s": 50, "p90_s": 90, "max_s": 100},
        [
            F.expr("sum(count) AS trips"),
            F.expr("sum(double(duration_s) * count) / sum(count) AS mean_s"),
        ],
    )
    return join_pickup_and_dropoff_zones(stats, zones, location="zone").select(
        *ROUTE_KEY,
        "pickup_location",
        "dropoff_location",
        "trips",
        "min_s",
        "median_s",
        "p90_s",
        "max_s",
        "mean_s",
    )


def compute_detour_ratios(
    trips: DataFrame, zones: DataFrame, min_miles: float = 0.5
) -> DataFrame:
    """Each route's median metered distance over the straight line between its zones' centres.

    Zones closer than ``min_miles`` say nothing and are left out. A ratio far below 1 points to a
    misplaced zone.
    """
    histogram = trips.filter("distance > 0").groupBy(*ROUTE_KEY, "distance").count()
    medians = compute_percentiles(
        histogram,
        ROUTE_KEY,
        "distance",
        {"median_miles": 50},
        [F.expr("sum(count) AS trips")],
    )
    straight = haversine_distance(
        ("pickup_lat", "pickup_lon"), ("dropoff_lat", "dropoff_lon"), EARTH_RADIUS_MILES
    )
    return (
        join_pickup_and_dropoff_zones(medians, zones, lat="latitude", lon="longitude")
        .select(*ROUTE_KEY, "trips", straight.alias("straight_miles"), "median_miles")
        .filter(F.col("straight_miles") >= min_miles)
        .withColumn("detour_ratio", F.expr("median_miles / straight_miles"))
    )


def find_fare_outliers(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Standard-rate trips whose fare lies over three interquartile ranges above their route's.

    The ``fence`` is the upper quartile plus that margin. Routes with few trips have none.
    """
    priced = materialize(
        trips.filter(f"ratecodeid = {STANDARD_RATE}")
        .select(
            *ROUTE_KEY, "pickup_time", "distance", to_cents("fare_amount").alias("fare")
        )
        .filter("fare > 0")
    )
    quartiles = compute_percentiles(
        priced.groupBy(*ROUTE_KEY, "fare").count(),
        ROUTE_KEY,
        "fare",
        {"q1": 25, "q3": 75},
        [F.expr("sum(count) AS trips")],
    )
    # Stored fences have a measured size, so they are broadcast if small and the trips stay put.
    fences = materialize(
        quartiles.filter(F.col("trips") >= min_trips).selectExpr(
            *ROUTE_KEY, "q3 + 3 * (q3 - q1) AS fence"
        )
    )
    return (
        priced.join(fences, ROUTE_KEY)
        .filter("fare > fence")
        .select(
            *ROUTE_KEY,
            "pickup_time",
            "distance",
            from_cents("fare").alias("fare"),
            from_cents("fence").alias("fence"),
        )
    )


def compute_trimmed_durations(trips: DataFrame) -> DataFrame:
    """Each pickup zone's typical duration, after clipping extremes such as meters left running."""
    durations = trips.selectExpr(
        "pulocationid AS key", f"{DURATION_S} AS value"
    ).filter("value > 0")
    return sigma_clip(durations).toDF(
        "pulocationid", "trips", "kept", "rounds", "mean_s", "max_s"
    )
