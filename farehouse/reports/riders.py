"""Reports on passenger counts, payment types and tipping."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.codes import CARD, PAYMENT_TYPES
from farehouse.functions.money import cents_sql, sum_as_cents, sum_cents_as_money
from farehouse.functions.times import pickup_hour, pickup_month, is_weekend
from farehouse.operators.ordered import compute_percentiles
from farehouse.warehouse.zones import at_pickup


def payment_mix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per pickup borough and month, pivoted by payment type."""
    known_codes = ", ".join(map(str, PAYMENT_TYPES))
    return (
        at_pickup(trips, zones, "borough")
        .groupBy("borough", pickup_month())
        .agg(
            F.count("*").alias("trips"),
            *[
                F.expr(f"count_if(payment_type = {code}) AS {name}")
                for code, name in PAYMENT_TYPES.items()
            ],
            F.expr(f"count_if(payment_type NOT IN ({known_codes})) AS other"),
        )
        .withColumn("card_share", F.expr("try_divide(card, card + cash)"))
    )


def compute_passenger_mix(trips: DataFrame) -> DataFrame:
    """Build a cube of trips by passenger count, trip type and weekend flag, with an exact median distance.

    The eight grouping sets are expanded from a distance histogram rather than from individual trips.
    """
    dimensions = ["passengers", "trip_type", "weekend"]
    grouping_sets = [
        [*subset, "distance"]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    histogram = (
        trips.groupBy("passengers", "trip_type", is_weekend(), "distance")
        .agg(
            F.count("*").alias("count"),
            sum_as_cents("total_amount").alias("cents"),
            F.expr(f"count_if(payment_type = {CARD}) AS by_card"),
        )
        .groupingSets(grouping_sets, *dimensions, "distance")
        .agg(*[F.sum(name).alias(name) for name in ("count", "cents", "by_card")])
    )
    aggs = [
        F.expr("sum(count) AS trips"),
        sum_cents_as_money("cents").alias("revenue"),
        F.expr("sum(by_card) / sum(count) AS card_share"),
    ]
    return compute_percentiles(
        histogram, dimensions, "distance", {"median_distance": 50}, aggs
    ).select(*dimensions, "trips", "revenue", "median_distance", "card_share")


def compute_card_tip_rates(trips: DataFrame) -> DataFrame:
    """Compute tip rates by pickup hour and distance band.

    Only card payments are included, because cash tips aren't recorded.
    """
    distance_band_sql = "CASE WHEN distance <= 2 THEN 'short' WHEN distance > 10 THEN 'long' ELSE 'medium' END"
    group_keys = ["pickup_hour", "distance_band"]
    histogram = (
        trips.filter(f"payment_type = {CARD}")
        .select(
            pickup_hour(),
            F.expr(f"{distance_band_sql} AS distance_band"),
            F.expr(f"{cents_sql('fare_amount')} AS fare"),
            F.expr(f"{cents_sql('tip_amount')} AS tip"),
        )
        .filter("fare > 0")
        .groupBy(*group_keys, F.expr("tip / fare AS rate"))
        .agg(
            F.count("*").alias("count"),
            F.sum("tip").alias("tips"),
            F.sum("fare").alias("fares"),
        )
    )
    aggs = [
        F.expr("sum(count) AS trips"),
        F.expr("sum(IF(rate > 0, count, 0)) / sum(count) AS tipped_share"),
        F.expr("sum(tips) / sum(fares) AS tip_rate"),
    ]
    return compute_percentiles(
        histogram, group_keys, "rate", {"median_tip_rate": 50}, aggs
    ).select(*group_keys, "trips", "tipped_share", "tip_rate", "median_tip_rate")
