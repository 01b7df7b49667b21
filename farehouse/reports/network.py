"""Graph reports that model zones as nodes and the trips between them as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.times import trip_duration
from farehouse.operators import graphs
from farehouse.operators.ordered import compute_percentiles
from farehouse.schemas import ROUTE_KEY
from farehouse.storage import materialize
from farehouse.warehouse.trips import HAS_PLAUSIBLE_DURATION
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones


def _build_edges(routes: DataFrame, zones: DataFrame, weight_col: str) -> DataFrame:
    """Convert routes to weighted edges, dropping self-loops and routes with an unknown zone."""
    valid_routes = join_pickup_and_dropoff_zones(
        routes.filter("pulocationid <> dolocationid"), zones
    )
    return valid_routes.selectExpr(
        "pulocationid AS src", "dolocationid AS dst", f"{weight_col} AS weight"
    )


def compute_zone_pagerank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count."""
    edges = materialize(_build_edges(trips.groupBy(*ROUTE_KEY).count(), zones, "count"))
    inbound_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("inbound_trips")
    )
    return (
        graphs.pagerank(zones.selectExpr("locationid AS node"), edges)
        .join(inbound_counts, "node", "left")
        .selectExpr(
            "node AS locationid", "coalesce(inbound_trips, 0) AS inbound_trips", "score"
        )
    )


def find_fastest_paths(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Find all-pairs shortest paths between zones, weighting each observed route by its median duration.

    A route needs at least ``min_trips`` trips of plausible duration to become an edge.
    ``direct_seconds`` is the weight of the direct edge between the pair, or null if there is none.
    """
    histogram = (
        trips.filter(HAS_PLAUSIBLE_DURATION)
        .groupBy(*ROUTE_KEY, trip_duration())
        .count()
    )
    medians = compute_percentiles(
        histogram,
        ROUTE_KEY,
        "duration_s",
        {"median_s": 50},
        [F.expr("sum(count) AS trips")],
        few_values=True,
    )
    edges = materialize(
        _build_edges(medians.filter(F.col("trips") >= min_trips), zones, "median_s")
    )
    return (
        graphs.shortest_paths(edges)
        .join(
            edges.withColumnRenamed("weight", "direct_seconds"), ["src", "dst"], "left"
        )
        .toDF(*ROUTE_KEY, "seconds", "legs", "direct_seconds")
    )


def detect_districts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Group zones into districts by community detection on the trip graph, seeded with the boroughs."""
    undirected_edges = materialize(
        _build_edges(trips.groupBy(*ROUTE_KEY).count(), zones, "count")
        .selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    initial_communities = zones.selectExpr("locationid AS node", "borough AS community")
    return graphs.refine_communities(
        undirected_edges, initial_communities
    ).withColumnRenamed("node", "locationid")
