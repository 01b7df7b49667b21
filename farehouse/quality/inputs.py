"""Data quality checks on raw inputs, showing how cleaning will affect them and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.spellings import is_twelve_hour_sql, parse_time_sql
from farehouse.functions.times import DAY_S, month_start_sql
from farehouse.functions.values import any_missing_sql, is_float, literal, missing_sql
from farehouse.operators.cleaning import count_copies
from farehouse.operators.frames import repartition_if_small, union_all
from farehouse.operators.ordered import compute_percentiles
from farehouse.schemas import RAW_TIME_COLUMNS, RAW_TRIP_SCHEMA, TRIP_VALUES_SCHEMA
from farehouse.sources.columnar_json import parse_document_sql
from farehouse.sources.csv_files import headers
from farehouse.warehouse.trips import IS_COMPLETE, parse_complete_submissions
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones

# The raw columns that hold codes, counts and zone ids.
INTEGER_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "payment_type",
    "trip_type",
)

# Required columns, named exactly as they appear in the source files.
REQUIRED_IN_TRIP_FILES = (
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "total_amount",
)
REQUIRED_IN_ZONE_FILES = ("LocationID", "Zone", "longitude", "latitude")


def profile_timestamp_strings(raw_trips: DataFrame) -> DataFrame:
    """Return each distinct timestamp string with its format, parsed value and occurrence count.

    Parsing runs after aggregation, so each string is parsed only once.
    """
    format_sql = (
        "CASE WHEN parsed IS NULL THEN 'unreadable' "
        f"WHEN {is_twelve_hour_sql('time_text')} THEN 'twelve_hour' ELSE 'iso' END"
    )
    return (
        raw_trips.selectExpr(
            f"explode(array({', '.join(RAW_TIME_COLUMNS)})) AS time_text"
        )
        .filter("time_text IS NOT NULL")
        .groupBy("time_text")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("parsed", F.expr(parse_time_sql("time_text")))
        .selectExpr("time_text", f"{format_sql} AS spelling", "parsed", "occurrences")
    )


def profile_integer_casts(raw_trips: DataFrame) -> DataFrame:
    """Count the values of each integer column by the outcome and result of casting them to a 32-bit integer."""

    def cast_result_sql(name: str) -> str:
        field = RAW_TRIP_SCHEMA[name]
        int_value_sql = f"try_cast({name} AS INT)"
        is_exact_sql = f"{name} = rint({name})" if is_float(field) else "true"
        outcome_sql = (
            f"CASE WHEN {missing_sql(field)} THEN 'missing' WHEN {int_value_sql} IS NULL THEN 'overflow' "
            f"WHEN {is_exact_sql} THEN 'exact' ELSE 'truncated' END"
        )
        return f"struct('{name}' AS column_name, {outcome_sql} AS outcome, {int_value_sql} AS int_value)"

    return (
        raw_trips.selectExpr(
            f"inline(array({', '.join(map(cast_result_sql, INTEGER_COLUMNS))}))"
        )
        .groupBy("column_name", "outcome", "int_value")
        .agg(F.count("*").alias("row_count"))
    )


def compute_monthly_cleaning_loss(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count raw rows per month by cleaning outcome: duplicate, missing value, unparseable, unknown zone or kept.

    Each row counts under the first outcome that applies. The month is null if the pickup time can't be parsed.
    """
    outcomes = ("missing", "unreadable", "unknown_zone", "kept")
    outcome_sql = (
        f"CASE WHEN {any_missing_sql(TRIP_VALUES_SCHEMA)} THEN 'missing' WHEN NOT {IS_COMPLETE} THEN 'unreadable' "
        "WHEN pickup_known AND dropoff_known THEN 'kept' ELSE 'unknown_zone' END"
    )
    deduplicated = count_copies(raw_trips.selectExpr(*TRIP_VALUES_SCHEMA.names))
    return (
        join_pickup_and_dropoff_zones(deduplicated, zones, how="left", known="true")
        .groupBy(
            F.expr(
                f"{month_start_sql(parse_time_sql(RAW_TIME_COLUMNS[0]))} AS pickup_month"
            ),
            F.expr(f"{outcome_sql} AS fate"),
        )
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("records"))
        .groupBy("pickup_month")
        .agg(
            F.expr("sum(copies) AS raw_rows"),
            F.expr("sum(copies - records) AS repeats"),
            *[
                F.expr(f"sum(IF(fate = '{name}', records, 0)) AS {name}")
                for name in outcomes
            ],
        )
    )


def validate_required_columns(
    trip_files: DataFrame, zone_files: DataFrame
) -> DataFrame:
    """Check each input file for each required column, using an exact, case-sensitive name match."""

    def check_columns(
        file_columns: DataFrame, source: str, required_columns: tuple[str, ...]
    ) -> DataFrame:
        return file_columns.selectExpr(
            "*",
            f"explode(array({', '.join(map(literal, required_columns))})) AS column_name",
        ).selectExpr(
            f"'{source}' AS source",
            "source_id",
            "column_name",
            "coalesce(array_contains(names, column_name), false) AS passed",
        )

    trip_file_columns = headers(trip_files).selectExpr(
        "file_id AS source_id", "header AS names"
    )
    zone_file_columns = repartition_if_small(
        zone_files, zone_files, "export_id"
    ).selectExpr(
        "export_id AS source_id", f"map_keys({parse_document_sql('content')}) AS names"
    )
    return union_all(
        [
            check_columns(trip_file_columns, "trip_files", REQUIRED_IN_TRIP_FILES),
            check_columns(zone_file_columns, "zone_files", REQUIRED_IN_ZONE_FILES),
        ]
    )


def find_duplicate_files(trip_files: DataFrame) -> DataFrame:
    """Find file contents delivered more than once, regardless of file name.

    Files are grouped by SHA-256 digest, so their contents are never shuffled.
    """
    return (
        trip_files.filter("content <> ''")
        .groupBy(F.expr("sha2(content, 256) AS digest"))
        .agg(
            F.expr("min_by(file_id, struct(received_at, file_id)) AS first_file_id"),
            F.expr("count(*) AS deliveries"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
        .filter("deliveries > 1")
    )


def compute_submission_latency(feed: DataFrame) -> DataFrame:
    """Summarise the latency from drop-off to submission arrival, per vendor and store-and-forward flag."""
    received_truncated_sql = (
        "received_at - make_dt_interval(0, 0, 0, extract(SECOND FROM received_at) % 1)"
    )
    lag_histogram = (
        parse_complete_submissions(feed)
        .selectExpr(
            "submission_id",
            "vendorid",
            "store_and_fwd = 'Y' AS held",
            f"bigint({received_truncated_sql} - dropoff_time) AS lag",
        )
        .distinct()
        .groupBy("vendorid", "held", "lag")
        .count()
    )
    return compute_percentiles(
        lag_histogram,
        ["vendorid", "held"],
        "lag",
        {"median_lag_s": 50, "p99_lag_s": 99},
        [
            F.expr("sum(count) AS submissions"),
            F.expr(f"sum(IF(lag > {DAY_S}, count, 0)) AS over_a_day"),
            F.expr("sum(IF(lag < 0, count, 0)) AS negative_lags"),
        ],
    ).select(
        "vendorid",
        "held",
        "submissions",
        "median_lag_s",
        "p99_lag_s",
        "over_a_day",
        "negative_lags",
    )
