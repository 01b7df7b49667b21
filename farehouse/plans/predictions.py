"""Model training jobs. Prediction jobs train on the trips before ``start`` and evaluate on the rest."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import (
    anomalies,
    destinations,
    drift,
    fares,
    forecast,
    profiles,
    recovery,
    regression,
    selection,
)
from farehouse.plans.inputs import LOAD_YEAR, TEST_START_DATE, Inputs
from farehouse.schemas import ROUTE_KEY
from farehouse.storage import resolve_output_folder
from farehouse.warehouse.trips import clean_feed_trips


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = TEST_START_DATE,
) -> DataFrame:
    """Predict trip duration from pickup time, zones and distance."""
    trips_df = Inputs(spark, data_dir).trips
    output_dir = resolve_output_folder(spark, output)
    return regression.train_and_test(
        regression.DURATION_MODEL, trips_df, start, output_dir, [*ROUTE_KEY, "distance"]
    )


def predict_payment_type(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = TEST_START_DATE,
) -> DataFrame:
    """Predict the probability that a trip is paid by card rather than in cash."""
    trips_df = Inputs(spark, data_dir).trips
    output_dir = resolve_output_folder(spark, output)
    return regression.train_and_test(
        regression.CARD_PAYMENT_MODEL, trips_df, start, output_dir, ROUTE_KEY
    )


def predict_passenger_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = TEST_START_DATE,
) -> DataFrame:
    """Predict a trip's passenger count from its time and location."""
    trips_df = Inputs(spark, data_dir).trips
    output_dir = resolve_output_folder(spark, output)
    return regression.train_and_test(
        regression.PARTY_SIZE_MODEL, trips_df, start, output_dir, ROUTE_KEY
    )


def predict_dropoff_zone(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = TEST_START_DATE,
) -> DataFrame:
    """Predict a trip's three most likely drop-off zones at pickup time."""
    return destinations.train_and_evaluate(
        Inputs(spark, data_dir).trips, start, resolve_output_folder(spark, output)
    )


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = date(LOAD_YEAR, 12, 1),
) -> DataFrame:
    """Forecast hourly pickups per zone for the two weeks from ``start``, training on the preceding year to date."""
    data = Inputs(spark, data_dir)
    train_start = date((start - timedelta(days=1)).year, 1, 1)
    return forecast.forecast_demand(
        data.trips,
        data.zones,
        train_start,
        start,
        14,
        resolve_output_folder(spark, output),
    )


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base fare, per-mile rate and per-minute rate."""
    return fares.fit_meter_tariffs(Inputs(spark, data_dir).trips)


def cluster_zone_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster zones by time-of-day demand and write each cluster's mean profile."""
    return profiles.cluster_zones(
        Inputs(spark, data_dir).trips,
        f"{resolve_output_folder(spark, output)}/cluster_profiles",
    )


def select_duration_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare duration models using monthly walk-forward validation and save the best one."""
    return selection.select_duration_model(
        Inputs(spark, data_dir).trips, resolve_output_folder(spark, output)
    )


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips for a revenue audit by a joint anomaly score over route, time and charges."""
    data = Inputs(spark, data_dir)
    return anomalies.rank_anomalies(data.trips, data.zones)


def recover_incomplete_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute the missing codes, passenger counts and surcharges of rejected trips, and flag them as imputed."""
    data = Inputs(spark, data_dir)
    return recovery.impute_incomplete_trips(
        data["raw_trips"], data.trips, resolve_output_folder(spark, output)
    )


def detect_trip_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure per-feature drift between each day's new trips and the stored baseline."""
    data = Inputs(spark, data_dir)
    monitor = drift.DriftMonitor(spark, resolve_output_folder(spark, output))
    monitor.start(data.trips)
    monitor.judge(clean_feed_trips(data["trip_feed"]))
    return monitor.report()
