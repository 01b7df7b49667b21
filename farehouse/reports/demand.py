"""Taxi demand reports by location and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.geo import EARTH_RADIUS_KM, grid_cell_index, haversine_distance
from farehouse.functions.times import (
    DAY_S,
    DURATION_S,
    HOUR_S,
    from_seconds_sql,
    is_pickup_in_year,
    pickup_date,
    pickup_hour,
    to_seconds_sql,
)
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import compute_percentiles
from farehouse.schemas import ROUTE_KEY
from farehouse.storage import materialize
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones, at_pickup

_PICKUP_SECONDS_SQL = to_seconds_sql("pickup_time")
_DROPOFF_SECONDS_SQL = to_seconds_sql("dropoff_time")


def find_busiest_zones(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` zones by pickup count for each hour of the week. Monday is weekday 1."""
    pickup_counts = trips.groupBy(
        F.expr("weekday(date(pickup_time)) + 1 AS weekday"),
        pickup_hour(),
        "pulocationid",
    ).agg(F.count("*").alias("pickups"))
    hour_window = Window.partitionBy("weekday", "pickup_hour")
    return (
        at_pickup(pickup_counts, zones, "zone")
        .select(
            "weekday",
            "pickup_hour",
            F.row_number()
            .over(hour_window.orderBy(F.desc("pickups"), "pulocationid"))
            .alias("position"),
            F.col("pulocationid").alias("locationid"),
            "zone",
            "pickups",
            (F.col("pickups") / F.sum("pickups").over(hour_window)).alias("share"),
        )
        .filter(F.col("position") <= top_n)
    )


def detect_surges(
    trips: DataFrame, year: int, days: int = 28, factor: int = 3
) -> DataFrame:
    """Find days when a zone's pickups reached ``factor`` times its daily mean over the preceding ``days``.

    Days without trips count as 0 in the ``baseline``, and a surge requires at least ``factor`` pickups.
    """
    baseline_window = (
        Window.partitionBy("pulocationid")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-days, -1)
    )
    return (
        trips.filter(is_pickup_in_year(year))
        .groupBy("pulocationid", pickup_date(), pickup_hour())
        .count()
        .groupBy("pulocationid", "pickup_date")
        .agg(
            F.expr("sum(count) AS pickups"),
            F.expr("max_by(pickup_hour, count * 24 - pickup_hour) AS peak_hour"),
        )
        .withColumn(
            "earlier", F.coalesce(F.sum("pickups").over(baseline_window), F.lit(0))
        )
        .filter(
            f"dayofyear(pickup_date) > {days} AND pickups >= {factor} AND pickups * {days} >= earlier * {factor}"
        )
        .selectExpr(
            "pulocationid",
            "pickup_date",
            "pickups",
            f"earlier / {days} AS baseline",
            f"try_divide(pickups * {days}, earlier) AS ratio",
            "peak_hour",
        )
    )


def compute_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute net taxi inflow (drop-offs minus pickups) and its running total per zone and hour of day."""
    endpoints_sql = (
        "stack(2, pulocationid, hour(pickup_time), true, dolocationid, hour(dropoff_time), false) "
        "AS (locationid, hour_of_day, is_pickup)"
    )
    hourly_counts = (
        trips.selectExpr(endpoints_sql)
        .groupBy("locationid", "hour_of_day")
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
    )
    return (
        zones.selectExpr("locationid", "explode(sequence(0, 23)) AS hour_of_day")
        .join(hourly_counts, ["locationid", "hour_of_day"], "left")
        .fillna(0)
        .withColumn("net", F.expr("dropoffs - pickups"))
        .withColumn(
            "running_net",
            F.sum("net").over(Window.partitionBy("locationid").orderBy("hour_of_day")),
        )
    )


def compute_peak_concurrency(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per pickup borough and day, and when it first occurred.

    Trips that cross midnight are split there, so the sweep line can process each day independently.
    Start and end events are summed per second, which caps each window partition at 86,400 rows.
    """
    midnight_sql = f"ends DIV {DAY_S} * {DAY_S}"
    deltas_sql = (
        f"stack(3, starts, 1, IF(starts < {midnight_sql} AND {midnight_sql} < ends, {midnight_sql}, NULL), 1, "
        f"nullif(ends, {midnight_sql}), -1) AS (second, change)"
    )
    day_window = Window.partitionBy("borough", "day").orderBy("second")
    return (
        at_pickup(trips.filter(f"{DURATION_S} BETWEEN 1 AND {DAY_S}"), zones, "borough")
        .selectExpr(
            "borough",
            f"{_PICKUP_SECONDS_SQL} AS starts",
            f"{_DROPOFF_SECONDS_SQL} AS ends",
        )
        .selectExpr("borough", deltas_sql)
        .filter("second IS NOT NULL")
        .groupBy("borough", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", F.expr(f"second DIV {DAY_S}"))
        .withColumn("under_way", F.sum("change").over(day_window))
        .groupBy("borough", "day")
        .agg(
            F.expr("max(under_way) AS peak_trips"),
            F.expr(
                f"{from_seconds_sql(f'max_by(second, under_way * {DAY_S} - second)')} AS peak_at"
            ),
        )
        .selectExpr("borough", "date(peak_at) AS service_date", "peak_trips", "peak_at")
    )


def compute_nearby_demand(
    trips: DataFrame, zones: DataFrame, radius_km: float = 2.0
) -> DataFrame:
    """Compute each zone's own pickups and the total for all zones within ``radius_km``.

    ``local_peak`` flags zones with pickups and no busier neighbour. Zones with identical coordinates
    are aggregated first, and the spatial join only compares points in the same or adjacent 3D grid cells.
    """
    pickups = trips.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.count("*").alias("own_pickups")
    )
    coords = ["latitude", "longitude"]
    zone_pickups = materialize(
        zones.select("locationid", *coords)
        .join(pickups, "locationid", "left")
        .fillna(0)
    )
    points = (
        zone_pickups.groupBy(*coords)
        .agg(
            F.count("*").alias("zones"),
            F.sum("own_pickups").alias("pickups"),
            F.max("own_pickups").alias("most"),
        )
        .select("*", *grid_cell_index(*coords, radius_km))
    )
    candidates = points.selectExpr(
        "latitude AS other_latitude",
        "longitude AS other_longitude",
        *points.columns[2:],
    )
    for axis in "xyz":
        candidates = candidates.withColumn(
            axis, F.explode(F.expr(f"sequence({axis} - 1, {axis} + 1)"))
        )
    distance = haversine_distance(
        ("latitude", "longitude"),
        ("other_latitude", "other_longitude"),
        EARTH_RADIUS_KM,
    )
    area_totals = (
        points.select(*coords, *"xyz")
        .join(candidates, list("xyz"))
        .filter(distance <= radius_km)
        .groupBy(*coords)
        .agg(
            F.sum("zones").alias("zones"),
            F.sum("pickups").alias("area_pickups"),
            F.max("most").alias("most"),
        )
    )
    return zone_pickups.join(area_totals, coords).selectExpr(
        "locationid",
        "int(zones - 1) AS neighbours",
        "own_pickups",
        "area_pickups",
        "own_pickups > 0 AND own_pickups >= most AS local_peak",
    )


def _get_overlapping_days(lookback_s: int, lookahead_s: int) -> Column:
    """Explode each row into every day that overlaps the given range around ``second``.

    This lets windows be partitioned by day without missing events across midnight.
    """
    return F.expr(
        f"explode(sequence((second - {lookback_s}) DIV {DAY_S}, (second + {lookahead_s}) DIV {DAY_S})) AS day"
    )


def compute_next_pickup_wait(trips: DataFrame, max_wait_s: int = HOUR_S) -> DataFrame:
    """Summarise the wait from a drop-off to the next pickup per zone, ignoring waits over ``max_wait_s``.

    Events are aggregated per zone and second, then windowed by day with an overlap into the next day.
    This avoids a range join between drop-offs and later pickups.
    """
    events = (
        trips.selectExpr(
            f"stack(2, pulocationid, {_PICKUP_SECONDS_SQL}, true, dolocationid, {_DROPOFF_SECONDS_SQL}, false) "
            "AS (dolocationid, second, is_pickup)"
        )
        .groupBy("dolocationid", "second")
        .agg(
            F.expr("bool_or(is_pickup) AS has_pickup"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .select("*", _get_overlapping_days(max_wait_s, 0))
    )
    lookahead_window = (
        Window.partitionBy("dolocationid", "day")
        .orderBy(F.desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        events.withColumn(
            "wait",
            F.min(F.expr("IF(has_pickup, second, NULL)")).over(lookahead_window)
            - F.col("second"),
        )
        .filter(f"dropoffs > 0 AND day = second DIV {DAY_S}")
        .groupBy(
            "dolocationid", F.expr(f"IF(wait <= {max_wait_s}, wait, NULL) AS wait")
        )
        .agg(F.sum("dropoffs").alias("dropoffs"))
        .withColumn("count", F.expr("IF(wait IS NULL, 0, dropoffs)"))
    )
    aggs = [
        F.expr("sum(dropoffs) AS dropoffs"),
        F.expr("sum(count) AS served"),
        F.expr("try_divide(sum(wait * count), sum(count)) AS mean_wait_s"),
    ]
    return compute_percentiles(
        histogram,
        ["dolocationid"],
        "wait",
        {"median_wait_s": 50},
        aggs,
        few_values=True,
    ).select("dolocationid", "dropoffs", "served", "mean_wait_s", "median_wait_s")


def count_shareable_trips(trips: DataFrame, within_s: int = 300) -> DataFrame:
    """Count the trips on each route that start within ``within_s`` of another, and the pairs they form.

    Pair counts come from running totals of trips per second, partitioned by day, so pairs are never materialized.
    """
    day_window = Window.partitionBy(*ROUTE_KEY, "day").orderBy("second")
    preceding_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = day_window.rangeBetween(Window.unboundedPreceding, -within_s - 1)
    return (
        trips.filter("total_amount > 0")
        .groupBy(*ROUTE_KEY, F.expr(f"{_PICKUP_SECONDS_SQL} AS second"))
        .count()
        .select("*", _get_overlapping_days(within_s, within_s))
        .withColumns(
            {
                "earlier": F.sum("count").over(preceding_window),
                "too_early": F.sum("count").over(expired_window),
                "next_second": F.lead("second").over(day_window),
            }
        )
        .filter(f"day = second DIV {DAY_S}")
        .withColumn(
            "just_before", F.expr("coalesce(earlier, 0) - coalesce(too_early, 0)")
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.expr("sum(count) AS trips"),
            F.expr("sum(count * just_before + count * (count - 1) DIV 2) AS pairs"),
            F.expr(
                f"sum(IF(count > 1 OR just_before > 0 OR next_second - second <= {within_s}, count, 0)) AS shareable"
            ),
        )
        .filter("pairs > 0")
    )


def compare_year_over_year(
    trips: DataFrame, zones: DataFrame, stored_trips: DataFrame, year: int
) -> DataFrame:
    """Compare monthly pickups per zone in ``year`` with the previous year's stored trips.

    Stored trips only have zone names, so zone ids that share a name are merged. For consistency
    with the stored trips, new trips count only if both of their zones are known.
    """
    current_col = f"trips_{year}"
    previous_col = f"trips_{year - 1}"
    month = F.expr("month(date(pickup_time)) AS month_of_year")
    current_counts = (
        join_pickup_and_dropoff_zones(
            trips.filter(is_pickup_in_year(year)), zones, location="zone"
        )
        .groupBy("pickup_location", month)
        .agg(F.count("*").alias(current_col))
    )
    previous_counts = (
        stored_trips.filter(is_pickup_in_year(year - 1))
        .dropna(subset=["tripid", "pickup_location"])
        .groupBy("pickup_location", month)
        .agg(F.count_distinct("tripid").alias(previous_col))
    )
    return (
        union_all([previous_counts, current_counts])
        .groupBy(F.col("pickup_location").alias("zone"), "month_of_year")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (previous_col, current_col)
            ]
        )
        .withColumn("change", F.expr(f"try_divide({current_col}, {previous_col}) - 1"))
    )
