"""Profiling and data quality jobs for the raw inputs, the clean trips and the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators import profiling
from farehouse.operators.checks import raise_on_failure
from farehouse.operators.cleaning import count_copies
from farehouse.operators.frames import union_with_labels
from farehouse.plans.inputs import LOAD_YEAR, STORED_TABLE_NAMES, Inputs
from farehouse.quality import inputs, star, trips
from farehouse.schemas import RAW_TIME_COLUMNS
from farehouse.storage import resolve_output_folder, write_table
from farehouse.warehouse.trips import get_rejected_rows


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw trips, keeping an occurrence count for each record."""
    return count_copies(Inputs(spark, data_dir)["raw_trips"])


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every timestamp string in the raw trips and report the unparseable ones."""
    return inputs.profile_timestamp_strings(Inputs(spark, data_dir)["raw_trips"])


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw code, count and zone columns to 32-bit integers and profile the cast results."""
    return inputs.profile_integer_casts(Inputs(spark, data_dir)["raw_trips"])


def data_dictionary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, missing values, distinct values and range of every raw column."""
    data = Inputs(spark, data_dir)
    return union_with_labels(
        {
            name: profiling.describe_columns(data[name])
            for name in ("raw_trips", "raw_locations")
        }
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw trip column without shuffling the input rows."""
    return profiling.estimate_distinct(
        Inputs(spark, data_dir)["raw_trips"], optional=["ehail_fee"]
    )


def rejected_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the raw trips rejected by cleaning, listing their missing and unparseable columns."""
    rejected_df = get_rejected_rows(Inputs(spark, data_dir)["raw_trips"])
    return write_table(
        rejected_df, f"{resolve_output_folder(spark, output)}/rejected_trips"
    ).select(
        *RAW_TIME_COLUMNS,
        "pulocationid",
        "dolocationid",
        "missing_columns",
        "unreadable_columns",
    )


def cleaning_loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts from the raw trips through to the trip dimension."""
    data = Inputs(spark, data_dir)
    return inputs.compute_monthly_cleaning_loss(data["raw_trips"], data.zones)


def submission_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from drop-off to record arrival for each vendor."""
    return inputs.compute_submission_latency(Inputs(spark, data_dir)["trip_feed"])


def check_stored_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write row-count, key and null check results for the stored tables, then raise on any failure if ``strict``."""
    results_df = star.check_stored(Inputs(spark, data_dir).stored(), STORED_TABLE_NAMES)
    report_df = write_table(
        results_df, f"{resolve_output_folder(spark, output)}/quality_report"
    )
    if strict:
        raise_on_failure(report_df)
    return report_df


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the stored tables, distinguishing exact duplicates from conflicting rows."""
    return star.repeated_key_report(
        Inputs(spark, data_dir).stored(), STORED_TABLE_NAMES
    )


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by finding trip ids missing from any of the stored fact and dimension tables."""
    return star.unshared_ids(
        Inputs(spark, data_dir).stored("payments", "trips", "admin")
    )


def check_orphan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched zone ids that exclude trips from the trip dimension, with the revenue affected."""
    data = Inputs(spark, data_dir)
    return trips.find_orphan_zones(data["raw_trips"], data["raw_locations"])


def check_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and flags that are not listed in the data dictionary."""
    data = Inputs(spark, data_dir)
    return trips.find_unlisted_codes(data.trips, data["trip_codes"])


def check_zone_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones with coordinates far outside the city and count the affected trips."""
    data = Inputs(spark, data_dir)
    return trips.find_misplaced_zones(data["raw_trips"], data.zones)


def check_value_ranges(
    spark: SparkSession, data_dir: str, year: int = LOAD_YEAR
) -> DataFrame:
    """Count the clean trips with out-of-range values per vendor."""
    return trips.count_range_violations(Inputs(spark, data_dir).trips, year)


def reconcile_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips whose total differs from the sum of their itemised charges."""
    return trips.find_unreconciled_totals(Inputs(spark, data_dir).trips)


def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals (negative records) to their original charges and report unmatched reversals."""
    return trips.match_reversals(Inputs(spark, data_dir).trips)


def near_duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate trips that exact deduplication misses because their timestamps differ."""
    return trips.find_near_duplicates(Inputs(spark, data_dir).trips)
