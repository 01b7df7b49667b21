"""Data quality checks on clean trips, covering implausible values that cleaning intentionally keeps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.geo import EARTH_RADIUS_KM, haversine_distance
from farehouse.functions.money import (
    cents_sql,
    from_cents,
    from_cents_sql,
    total_revenue,
)
from farehouse.functions.times import DURATION_S, from_seconds_sql, to_seconds_sql
from farehouse.operators.clusters import find_proximity_clusters
from farehouse.storage import materialize
from farehouse.warehouse.star import CODE_LABELS
from farehouse.warehouse.trips import MAX_DURATION_S, MAX_MILES, clean_trips
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones, clean_locations

CITY_RADIUS_KM = 100.0
# The itemised charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# The columns that, together with the absolute amount, match a reversal to its original charge.
RIDE_KEY = ("vendorid", "pickup_time", "dropoff_time", "pulocationid", "dolocationid")


def find_unlisted_codes(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Find code and flag values missing from the reference lists, with the share of trips using each."""
    field_structs = [
        f"struct('{name}' AS field_name, string({name}) AS bad_value)"
        for name in CODE_LABELS
    ]
    field_structs.append(
        "struct('store_and_fwd' AS field_name, store_and_fwd AS bad_value)"
    )
    value_counts = materialize(
        trips.selectExpr(f"inline(array({', '.join(field_structs)}))")
        .groupBy("field_name", "bad_value")
        .agg(F.count("*").alias("trips"))
    )
    # Every trip has one value per field, so each field's counts sum to the total trip count.
    totals = value_counts.groupBy("field_name").agg(F.sum("trips").alias("all_trips"))
    valid_codes = codes.filter(F.col("field_name").isin(*CODE_LABELS)).selectExpr(
        "field_name", "string(code) AS bad_value"
    )
    return (
        value_counts.filter(
            "field_name <> 'store_and_fwd' OR bad_value NOT IN ('Y', 'N')"
        )
        .join(valid_codes, ["field_name", "bad_value"], "left_anti")
        .join(totals, "field_name")
        .selectExpr("field_name", "bad_value", "trips", "trips / all_trips AS share")
    )


def _filter_trips_by_zones(
    raw_trips: DataFrame, zones: DataFrame, inside: bool
) -> DataFrame:
    """Return clean trips with a pickup or drop-off in ``zones``, or outside them if ``inside`` is false.

    The filter runs before cleaning, so only matching trips are deduplicated.
    """
    flagged_trips = join_pickup_and_dropoff_zones(
        raw_trips, zones, how="left", listed="true"
    )
    null_check = "IS NOT NULL" if inside else "IS NULL"
    return clean_trips(
        flagged_trips.filter(
            f"pickup_listed {null_check} OR dropoff_listed {null_check}"
        )
    )


def find_orphan_zones(raw_trips: DataFrame, raw_locations: DataFrame) -> DataFrame:
    """Find unmatched zone ids that exclude trips from the trip dimension, with the affected revenue."""
    valid_zone_ids = clean_locations(raw_locations).select("locationid").distinct()
    raw_zone_ids = raw_locations.selectExpr(
        "locationid", "'incomplete' AS reason"
    ).distinct()
    endpoints_sql = "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (role, locationid)"
    return (
        _filter_trips_by_zones(raw_trips, valid_zone_ids, inside=False)
        .selectExpr(endpoints_sql, "pickup_time", "total_amount")
        .join(valid_zone_ids, "locationid", "left_anti")
        .groupBy("role", "locationid")
        .agg(
            F.count("*").alias("trips"),
            total_revenue(),
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
        )
        .join(raw_zone_ids, "locationid", "left")
        .fillna("absent", ["reason"])
        .select(
            "role",
            "locationid",
            "reason",
            "trips",
            "revenue",
            "first_pickup",
            "last_pickup",
        )
    )


def find_coordinate_outliers(
    zones: DataFrame, max_km: float = CITY_RADIUS_KM
) -> DataFrame:
    """Find zones more than ``max_km`` from the median coordinates of all zones.

    Zones with an out-of-range latitude or longitude are also returned, with a null distance.
    """
    median_exprs = [
        f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {axis})"
        for axis in ("latitude", "longitude")
    ]
    centre = tuple(
        f"({degrees or 0.0}D)" for degrees in zones.selectExpr(*median_exprs).first()
    )
    distance = haversine_distance(("latitude", "longitude"), centre, EARTH_RADIUS_KM)
    has_valid_coords = F.expr("abs(latitude) <= 90 AND abs(longitude) <= 180")
    return zones.select(
        "locationid",
        "zone",
        "latitude",
        "longitude",
        F.when(has_valid_coords, distance).alias("km_from_centre"),
    ).filter(f"km_from_centre IS NULL OR km_from_centre > {float(max_km)}D")


def find_misplaced_zones(
    raw_trips: DataFrame, zones: DataFrame, max_km: float = CITY_RADIUS_KM
) -> DataFrame:
    """Find zones located far outside the city and count the clean trips that start or end in each."""
    outlier_zones = find_coordinate_outliers(zones, max_km)
    trip_counts = (
        _filter_trips_by_zones(raw_trips, outlier_zones, inside=True)
        .selectExpr(
            "explode(array(pulocationid, nullif(dolocationid, pulocationid))) AS locationid"
        )
        .groupBy("locationid")
        .agg(F.count("*").alias("trips"))
    )
    return outlier_zones.join(trip_counts, "locationid", "left").fillna(0, ["trips"])


def count_range_violations(trips: DataFrame, year: int) -> DataFrame:
    """Count the trips that violate each range check, per vendor. No trips are filtered out."""
    rules = {
        "negative_total": "total_amount < 0",
        "no_distance": "distance <= 0",
        "huge_distance": f"distance > {MAX_MILES}",
        "no_duration": f"{DURATION_S} <= 0",
        "huge_duration": f"{DURATION_S} > {MAX_DURATION_S}",
        "no_passengers": "passengers <= 0",
        "outside_year": f"year(date(pickup_time)) <> {int(year)}",
    }
    counts = [
        f"struct('{name}' AS rule, count_if({condition}) AS violations)"
        for name, condition in rules.items()
    ]
    return (
        trips.groupBy("vendorid")
        .agg(
            F.expr(f"array({', '.join(counts)}) AS rules"), F.count("*").alias("trips")
        )
        .selectExpr("vendorid", "inline(rules)", "trips")
        .withColumn("passed", F.expr("violations = 0"))
    )


def find_unreconciled_totals(trips: DataFrame) -> DataFrame:
    """Find trips whose total differs from the sum of their charges, compared in cents.

    The ``cause`` column flags the common case of a total that omits the congestion surcharge.
    """
    id_columns = ["vendorid", "pickup_time", "pulocationid", "dolocationid"]
    return (
        trips.selectExpr(
            *id_columns,
            f"{cents_sql('total_amount')} AS total",
            f"{' + '.join(map(cents_sql, CHARGE_COLUMNS))} AS itemised",
            f"{cents_sql('congestion_surcharge')} AS congestion",
        )
        .filter("total <> itemised")
        .selectExpr(
            *id_columns,
            f"{from_cents_sql('total')} AS total",
            f"{from_cents_sql('itemised')} AS itemised",
            f"{from_cents_sql('total - itemised')} AS gap",
            "IF(itemised - total = congestion, 'congestion_left_out', 'other') AS cause",
        )
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Match reversals (negative totals) to charges with the same ride key and absolute amount.

    Both are counted in one aggregation, avoiding a self-join that would explode on heavily duplicated rides.
    """
    return (
        trips.selectExpr(*RIDE_KEY, f"{cents_sql('total_amount')} AS cents")
        .groupBy(*RIDE_KEY, F.expr("abs(cents) AS size"))
        .agg(
            F.expr("count_if(cents > 0) AS charges"),
            F.expr("count_if(cents < 0) AS reversals"),
        )
        .filter("reversals > 0")
        .select(
            *RIDE_KEY,
            from_cents("size").alias("amount"),
            "charges",
            "reversals",
            F.expr("greatest(reversals - charges, 0) AS unmatched"),
            from_cents("(charges - reversals) * size").alias("net"),
        )
    )


def find_near_duplicates(trips: DataFrame, tolerance_s: int = 30) -> DataFrame:
    """Cluster records of the same ride whose timestamps are within ``tolerance_s``. Matches are transitive."""
    match_keys = [
        "vendorid",
        "pulocationid",
        "dolocationid",
        "distance",
        "total_amount",
    ]
    points = trips.selectExpr(
        *match_keys,
        f"{to_seconds_sql('pickup_time')} AS x",
        f"{to_seconds_sql('dropoff_time')} AS y",
    )
    return find_proximity_clusters(points, match_keys, tolerance_s).selectExpr(
        *match_keys,
        f"{from_seconds_sql('min_x')} AS first_pickup",
        f"{from_seconds_sql('max_x')} AS last_pickup",
        f"{from_seconds_sql('min_y')} AS first_dropoff",
        "size AS trips",
    )
