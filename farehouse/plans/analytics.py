"""Analytics jobs for revenue, riders, demand, routes and the zone graph."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.inputs import LOAD_YEAR, Inputs
from farehouse.reports import (
    dashboard,
    demand,
    estimates,
    network,
    revenue,
    riders,
    routes,
)
from farehouse.storage import resolve_output_folder, write_table
from farehouse.warehouse import zone_exports


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and its components by borough, zone and month, with subtotals."""
    data = Inputs(spark, data_dir)
    return revenue.rollup(data.trips, data.zones)


def monthly_borough_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by monthly revenue, with their revenue share and growth."""
    data = Inputs(spark, data_dir)
    return revenue.compute_borough_growth(data.trips, data.zones)


def route_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes by revenue and flag the top routes that account for 80% of it."""
    return revenue.compute_route_concentration(Inputs(spark, data_dir).trips)


def revenue_by_zone_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the zone name and service zone in effect at each trip's pickup time."""
    data = Inputs(spark, data_dir)
    return revenue.compute_revenue_by_zone_version(
        data.trips, zone_exports.extract_zone_snapshots(data["zone_files"])
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly vendor scorecard from the stored fact and dimension tables."""
    data = Inputs(spark, data_dir)
    return revenue.build_vendor_scorecard(
        data.stored("payments", "trips", "admin"), data["trip_codes"]
    )


def daily_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = LOAD_YEAR
) -> DataFrame:
    """Write the dashboard's trip, rider and revenue metrics for every day of the year."""
    metrics_df = dashboard.compute_daily_metrics(Inputs(spark, data_dir).trips, year)
    return write_table(
        metrics_df, f"{resolve_output_folder(spark, output)}/daily_dashboard"
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment type distribution per pickup borough and month."""
    data = Inputs(spark, data_dir)
    return riders.payment_mix(data.trips, data.zones)


def passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by party size, trip type and weekend flag, with all subtotals."""
    return riders.compute_passenger_mix(Inputs(spark, data_dir).trips)


def card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip rates for card payments by hour of day and trip length."""
    return riders.compute_card_tip_rates(Inputs(spark, data_dir).trips)


def busiest_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three busiest pickup zones for each hour of the week."""
    data = Inputs(spark, data_dir)
    return demand.find_busiest_zones(data.trips, data.zones)


def zone_demand_surges(
    spark: SparkSession, data_dir: str, year: int = LOAD_YEAR
) -> DataFrame:
    """Detect days when a zone's pickups far exceeded its trailing four-week baseline."""
    return demand.detect_surges(Inputs(spark, data_dir).trips, year)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of taxis into and out of each zone over the day."""
    data = Inputs(spark, data_dir)
    return demand.compute_net_flow(data.trips, data.zones)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per borough and day, as a proxy for required fleet size."""
    data = Inputs(spark, data_dir)
    return demand.compute_peak_concurrency(data.trips, data.zones)


def nearby_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demand hotspots by summing the pickups within two kilometres of each zone."""
    data = Inputs(spark, data_dir)
    return demand.compute_nearby_demand(data.trips, data.zones)


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wait time from a drop-off to the next pickup in the same zone, per zone."""
    return demand.compute_next_pickup_wait(Inputs(spark, data_dir).trips)


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride-sharing candidates: trips on the same route that start within five minutes of each other."""
    return demand.count_shareable_trips(Inputs(spark, data_dir).trips)


def year_over_year_pickups(
    spark: SparkSession, data_dir: str, year: int = LOAD_YEAR
) -> DataFrame:
    """Compare each zone's monthly pickups in the new load with the stored prior year."""
    data = Inputs(spark, data_dir)
    return demand.compare_year_over_year(
        data.trips, data.zones, data["prior_trips"], year
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a borough origin-destination matrix of trips, riders and revenue."""
    data = Inputs(spark, data_dir)
    return routes.compute_borough_flows(data.trips, data.zones)


def borough_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion as average speed by pickup borough, hour and weekend flag."""
    data = Inputs(spark, data_dir)
    return routes.compute_speed_profile(data.trips, data.zones)


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration statistics for every route between known zones."""
    data = Inputs(spark, data_dir)
    return routes.compute_duration_stats(data.trips, data.zones)


def route_detour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's metered distance with the straight-line distance between its zones."""
    data = Inputs(spark, data_dir)
    return routes.compute_detour_ratios(data.trips, data.zones)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag standard-rate trips whose fare is far above the typical fare for their route."""
    return routes.find_fare_outliers(Inputs(spark, data_dir).trips)


def trimmed_zone_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup zone's typical trip duration after iteratively trimming outliers."""
    return routes.compute_trimmed_durations(Inputs(spark, data_dir).trips)


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the trip graph."""
    data = Inputs(spark, data_dir)
    return network.compute_zone_pagerank(data.trips, data.zones)


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the travel time between any two zones as the shortest path over observed routes."""
    data = Inputs(spark, data_dir)
    return network.find_fastest_paths(data.trips, data.zones)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into districts using community detection on the trip graph."""
    data = Inputs(spark, data_dir)
    return network.detect_districts(data.trips, data.zones)


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of distance, duration and total amount per pickup borough."""
    data = Inputs(spark, data_dir)
    return estimates.estimate_trip_percentiles(data.trips, data.zones)


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequent routes without counting every route."""
    return estimates.estimate_top_routes(Inputs(spark, data_dir).trips)


def approx_rolling_routes(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = LOAD_YEAR
) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct routes over a rolling 28-day window."""
    sketches_df = estimates.build_daily_route_sketches(
        Inputs(spark, data_dir).trips, year
    )
    return estimates.estimate_rolling_routes(
        write_table(
            sketches_df, f"{resolve_output_folder(spark, output)}/route_sketches"
        ),
        year,
    )
