"""Structured Streaming jobs. Rerunning a job with the same output processes only new files."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.inputs import Inputs
from farehouse.storage import resolve_output_folder
from farehouse.streaming import live, loading, monitors


def stream_clean_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming submissions and append each trip exactly once."""
    return loading.ingest_clean_trips(
        Inputs(spark, data_dir).stream("trip_feed"),
        resolve_output_folder(spark, output),
    )


def stream_long_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish incoming trips over 10 miles with their zone names and total amounts."""
    data = Inputs(spark, data_dir)
    return loading.long_trips(
        data.stream("trip_feed"), data.zones, resolve_output_folder(spark, output)
    )


def stream_trip_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each delivered trip file once and record a summary of its contents in the ledger."""
    return loading.ingest_delivered_files(
        Inputs(spark, data_dir).stream("trip_files"),
        resolve_output_folder(spark, output),
    )


def stream_duration_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming submissions with a duration model trained on the stored trips."""
    data = Inputs(spark, data_dir)
    return loading.predict_durations(
        data.stream("trip_feed"), data.trips, resolve_output_folder(spark, output)
    )


def stream_zone_hourly_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly pickups, riders and revenue per zone."""
    data = Inputs(spark, data_dir)
    return live.update_hourly_demand(
        data.stream("trip_feed"), data.zones, resolve_output_folder(spark, output)
    )


def backfill_zone_hourly_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the hourly demand stream, then backfill the trips it skipped for arriving too late or too early."""
    output_dir = resolve_output_folder(spark, output)
    stream_zone_hourly_demand(spark, data_dir, output_dir)
    return live.backfill_hourly_demand(Inputs(spark, data_dir).zones, output_dir)


def stream_crowded_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the zone with the most pickups in each one-hour window, sliding every 15 minutes."""
    return live.update_busiest_zones(
        Inputs(spark, data_dir).stream("trip_feed"),
        resolve_output_folder(spark, output),
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate revenue by day and payment type, updating past days with late-arriving trips."""
    return live.daily_revenue(
        Inputs(spark, data_dir).stream("trip_feed"),
        resolve_output_folder(spark, output),
    )


def stream_zone_busy_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect busy periods by grouping each zone's pickups into sessions with a ten-minute inactivity gap."""
    return live.update_busy_sessions(
        Inputs(spark, data_dir).stream("trip_feed"),
        resolve_output_folder(spark, output),
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check incoming submissions for missing values and unknown zones, reporting a result for each hour."""
    data = Inputs(spark, data_dir)
    return monitors.monitor_hourly_quality(
        data.stream("trip_feed"), data.zones, resolve_output_folder(spark, output)
    )


def stream_vendor_outages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect vendor outages (over an hour without submissions) and measure the resulting backlog."""
    return monitors.monitor_vendor_outages(
        Inputs(spark, data_dir).stream("trip_feed"),
        resolve_output_folder(spark, output),
    )


def stream_match_reversals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each incoming reversal to its candidate original charges and report unmatched reversals."""
    return monitors.update_reversal_matches(
        Inputs(spark, data_dir).stream("trip_feed"),
        resolve_output_folder(spark, output),
    )
