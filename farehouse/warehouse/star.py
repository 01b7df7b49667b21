"""Star schema: the ``payments`` fact table and the ``trips``, ``admin`` and ``locations`` dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import schemas, storage
from farehouse.functions.times import trip_duration, hour_start, is_weekend
from farehouse.operators.ordered import add_row_numbers
from farehouse.sources.versions import (
    DraftVersion,
    TableLayout,
    VersionedTables,
    VersionError,
)
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones

_TIME_COLUMNS = ["pickup_time", "dropoff_time"]
TRIP_SORT_COLUMNS = _TIME_COLUMNS + [
    name for name in schemas.CLEAN_TRIP_SCHEMA.names if name not in _TIME_COLUMNS
]

# Clean trip columns used to build each table.
PAYMENT_COLUMNS = schemas.PAYMENTS_SCHEMA.names[1:]
ADMIN_COLUMNS = schemas.ADMIN_SCHEMA.names[1:]
TRIP_COLUMNS = [
    *_TIME_COLUMNS,
    "pulocationid",
    "dolocationid",
    "distance",
    "passengers",
    "trip_type",
]

# Bucket the three large tables on the same join key so queries can join them without a shuffle.
LAYOUTS = dict.fromkeys(["payments", "admin", "trips"], TableLayout(bucket_by="tripid"))

# Reports published with each load. Both apply only to the version they were built for.
REPORT_TABLES = ("quality_report", "long_trips")

# Maps each code column to its label column.
CODE_LABELS = {
    "vendorid": "vendor_name",
    "ratecodeid": "rate_name",
    "payment_type": "payment_name",
    "trip_type": "trip_type_name",
}

_WEEKDAY_NAMES_SQL = (
    "'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'"
)

LONG_TRIP_MILES = 10.0

# Spark treats NaN as greater than any number, so it must be filtered out explicitly.
LONG_TRIPS_QUERY = """
    SELECT tripid, pickup_location, dropoff_location, distance, total_amount
    FROM trips JOIN payments USING (tripid)
    WHERE distance > :miles AND NOT isnan(distance)
"""
# After a load each trip has exactly one payment, so the limit can be pushed below the join,
# which avoids a shuffle.
_FIRST_LONG_TRIPS_QUERY = """
    WITH first_trips AS (
        SELECT * FROM trips WHERE distance > :miles
        ORDER BY tripid, pickup_location, dropoff_location LIMIT :first
    )
    SELECT tripid, pickup_location, dropoff_location, distance, total_amount
    FROM first_trips JOIN payments USING (tripid)
    ORDER BY tripid, pickup_location, dropoff_location LIMIT :first
"""


def assign_trip_ids(
    trips_df: DataFrame, first_id: int = 0, keep_columns: Sequence[str] | None = None
) -> DataFrame:
    """Add a consecutive ``tripid`` surrogate key to clean trips, determined only by their values.

    The result is materialized, so all derived tables see the same IDs. ``keep_columns`` limits the output columns.
    """
    return add_row_numbers(
        trips_df, TRIP_SORT_COLUMNS, "tripid", first_id, keep_columns
    )


def build_payments_table(keyed_trips_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the itemised charges, one row per trip."""
    return keyed_trips_df.selectExpr(*schemas.PAYMENTS_SCHEMA.names, *extra_columns)


def build_admin_table(keyed_trips_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the vendor, store-and-forward flag and rate code, one row per trip."""
    return keyed_trips_df.selectExpr(*schemas.ADMIN_SCHEMA.names, *extra_columns)


def build_trips_dimension(
    keyed_trips_df: DataFrame, locations_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the trips dimension (times, distance, zone names), one row per trip and distinct zone name pair.

    Trips with unknown zones are dropped. Deduplicating the lookup instead of the joined rows
    gives the same result without shuffling the trips.
    """
    zone_names_df = locations_df.select("locationid", "zone").distinct()
    return join_pickup_and_dropoff_zones(
        keyed_trips_df, zone_names_df, location="zone"
    ).selectExpr(*schemas.TRIPS_SCHEMA.names, *extra_columns)


def build_trip_tables(
    keyed_trips_df: DataFrame, locations_df: DataFrame | None, *extra_columns: str
) -> dict[str, DataFrame]:
    """Build the tables keyed by ``tripid``, each with ``extra_columns``. Omit ``trips`` if ``locations_df`` is None."""
    tables = {
        "payments": build_payments_table(keyed_trips_df, *extra_columns),
        "admin": build_admin_table(keyed_trips_df, *extra_columns),
    }
    return (
        tables
        if locations_df is None
        else tables
        | {"trips": build_trips_dimension(keyed_trips_df, locations_df, *extra_columns)}
    )


def build_star_tables(
    keyed_trips_df: DataFrame, locations_df: DataFrame
) -> dict[str, DataFrame]:
    """Build all four star schema tables."""
    return build_trip_tables(keyed_trips_df, locations_df) | {"locations": locations_df}


def read_star_tables(
    spark: SparkSession, base_path: str, version: int | None = None
) -> dict[str, DataFrame]:
    """Read the star tables present in a version of the warehouse at ``base_path``, by default the current one."""
    snapshot = VersionedTables(spark, base_path).open(version)
    return {name: snapshot[name] for name in schemas.STAR_SCHEMAS if name in snapshot}


def create_amendment_draft(versions: VersionedTables, label: str) -> DraftVersion:
    """Create a draft from the current version, if any, excluding its report tables.

    Raises ``VersionError`` for a warehouse of daily loads, whose load ledgers would no longer match its rows.
    """
    current_version = None if versions.current() is None else versions.open()
    if current_version is not None and (
        "loads" in current_version.notes or "loads" in current_version
    ):
        raise VersionError(
            f"{versions.base} holds daily loads; change it by loading, withdrawing or rolling back"
        )
    draft = versions.draft(label, current_version)
    draft.leave_out(REPORT_TABLES)
    return draft


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view, replacing any existing view with the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_query(
    tables: Mapping[str, DataFrame], query: str, **parameters: object
) -> DataFrame:
    """Run a SQL query against the tables. Parameters are bound to ``:name`` markers, never interpolated."""
    register_views(tables)
    return next(iter(tables.values())).sparkSession.sql(query, args=parameters)


def long_trips(
    tables: Mapping[str, DataFrame],
    threshold_miles: float = LONG_TRIP_MILES,
    limit: int = 10,
) -> DataFrame:
    """Return the first trips over ``threshold_miles`` with zone names and total paid. Expects freshly built tables."""
    return run_query(
        tables, _FIRST_LONG_TRIPS_QUERY, miles=float(threshold_miles), first=limit
    )


def add_report_tables(draft: DraftVersion, check_results_df: DataFrame) -> DataFrame:
    """Add ``quality_report`` and ``long_trips`` to a load's draft so they are committed and rolled back with it.

    The report also overwrites ``<base>/quality_report``, so the check results remain available if the load is blocked.
    """
    versions = draft.location
    report_df, long_trips_df = storage.run_concurrently(
        versions.spark,
        lambda: storage.write_table(
            check_results_df, f"{versions.base}/quality_report"
        ),
        lambda: storage.materialize(
            long_trips({name: draft[name] for name in ("trips", "payments")})
        ),
    )
    draft.write(dict(zip(REPORT_TABLES, (report_df.coalesce(1), long_trips_df))))
    storage.release_materialized(long_trips_df)
    return draft["quality_report"]


def build_pickup_time_dimension(trips_df: DataFrame) -> DataFrame:
    """Build a time dimension with calendar attributes and a trip count for each hour that has a pickup."""
    hourly_counts_df = trips_df.groupBy(hour_start("pickup_time")).agg(
        F.count("*").alias("trips")
    )
    return hourly_counts_df.withColumns(
        {"on": F.to_date("hour_start"), "weekend": is_weekend("hour_start")}
    ).selectExpr(
        "hour_start",
        "year(on) AS year",
        "month(on) AS month",
        "day(on) AS day",
        "hour(hour_start) AS hour",
        "extract(YEAROFWEEK FROM on) AS iso_year",
        "weekofyear(on) AS iso_week",
        f"array({_WEEKDAY_NAMES_SQL})[weekday(on)] AS weekday_name",
        "weekend",
        "trips",
    )


def with_code_label(df: DataFrame, codes_df: DataFrame, code_column: str) -> DataFrame:
    """Add the label column for ``code_column``. Unknown codes get a null label."""
    labels_df = codes_df.filter(F.col("field_name") == code_column).selectExpr(
        f"code AS {code_column}", f"code_label AS {CODE_LABELS[code_column]}"
    )
    return df.join(labels_df, code_column, "left")


def denormalize_trips(
    trips_df: DataFrame, zones_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Return one wide row per trip, with zone IDs and codes replaced by boroughs and labels."""
    wide_df = join_pickup_and_dropoff_zones(
        trips_df, zones_df, how="left", borough="borough"
    )
    for code_column in CODE_LABELS:
        wide_df = with_code_label(wide_df, codes_df, code_column)
    return wide_df.select(
        "pickup_time",
        trip_duration(),
        "pickup_borough",
        "dropoff_borough",
        *CODE_LABELS.values(),
        "distance",
        "total_amount",
    )
