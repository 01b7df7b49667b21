"""Individual ETL steps exposed as standalone jobs, for inspecting each step's effect on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators import cleaning, profiling
from farehouse.operators.checks import check_table
from farehouse.operators.frames import union_with_labels, union_all
from farehouse.plans.inputs import STORED_TABLE_NAMES, Inputs
from farehouse.quality.star import FILLED, KEYS, REQUIRED_TRIP_COLUMNS
from farehouse.schemas import LOCATIONS_SCHEMA, TRIP_VALUES_SCHEMA
from farehouse.sources import datasets
from farehouse.sources.versions import VersionedTables
from farehouse.storage import resolve_output_folder
from farehouse.warehouse import star, trips, zone_exports, zones
from farehouse.warehouse.repair import get_conflict_free_rows

_RIDE_COLUMNS = ["pickup_time", "dropoff_time", "pulocationid", "dolocationid"]
_TRIP_TABLES = (
    "raw_trips",
    "trip_feed",
    "prior_payments",
    "prior_trips",
    "prior_admin",
)


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with no missing values from every zone lookup export, including duplicates."""
    locations_df = zone_exports.parse_complete_rows(
        Inputs(spark, data_dir)["zone_files"]
    )
    return locations_df.select("export_id", *LOCATIONS_SCHEMA.names)


def sink_json_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the zone exports as JSON Lines, preserving nulls, and count the records per export."""
    locations_df = zone_exports.rows(Inputs(spark, data_dir)["zone_files"]).drop(
        "exported_at"
    )
    written_df = datasets.write_dataset(
        locations_df, f"{resolve_output_folder(spark, output)}/zone_records", "json"
    )
    return written_df.groupBy("export_id").agg(
        F.count("*").alias("records"), F.count("locationid").alias("with_id")
    )


def scan_json_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the complete export rows as JSON and read back only the six fields in the lookup schema."""
    path = f"{resolve_output_folder(spark, output)}/zone_records"
    datasets.write_dataset(
        zone_exports.parse_complete_rows(Inputs(spark, data_dir)["zone_files"]),
        path,
        "json",
    )
    return datasets.read_dataset(spark, path, "json", LOCATIONS_SCHEMA)


def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored trip dimension as CSV with a header row, then read it back."""
    trips_df = Inputs(spark, data_dir)["prior_trips"]
    return datasets.write_dataset(
        trips_df, f"{resolve_output_folder(spark, output)}/trips", "csv"
    )


def publish_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored star schema tables by name as one version and return their row and column counts."""
    versions = VersionedTables(spark, resolve_output_folder(spark, output))
    published_tables = versions.publish(Inputs(spark, data_dir).stored(), star.LAYOUTS)
    return union_with_labels(
        {name: profiling.shape(df) for name, df in published_tables.items()}
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored star schema tables as views and count the rows in each view."""
    tables = Inputs(spark, data_dir).stored()
    count_queries = [
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in tables
    ]
    return star.run_query(tables, " UNION ALL ".join(count_queries))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty columns from the raw trips, then drop rows that still have missing values."""
    raw_df = Inputs(spark, data_dir)["raw_trips"]
    return cleaning.drop_missing_rows(
        cleaning.drop_empty_columns(raw_df, keep=TRIP_VALUES_SCHEMA.names)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw trip columns to match the warehouse schema."""
    return trips.rename_raw_columns(Inputs(spark, data_dir)["raw_trips"])


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required for loading from the clean trips."""
    return Inputs(spark, data_dir).trips.select(*REQUIRED_TRIP_COLUMNS[1:])


def project_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each trip's zone and borough names, aliased with pickup and drop-off prefixes."""
    data = Inputs(spark, data_dir)
    joined_df = zones.join_pickup_and_dropoff_zones(
        data.trips, data.zones, location="zone", borough="borough"
    )
    return joined_df.select(
        "pickup_time",
        "pickup_location",
        "pickup_borough",
        "dropoff_location",
        "dropoff_borough",
    )


def filter_threshold(
    spark: SparkSession, data_dir: str, miles: float = star.LONG_TRIP_MILES
) -> DataFrame:
    """Return the clean trips strictly longer than ``miles``. The predicate is pushed down to the Parquet scan."""
    return Inputs(spark, data_dir).trips.filter(F.col("distance") > miles)


def filter_is_null(
    spark: SparkSession, data_dir: str, column: str = "total_amount"
) -> DataFrame:
    """Return the stored payments where ``column`` is null, to investigate a failed null check."""
    return Inputs(spark, data_dir)["prior_payments"].filter(F.col(column).isNull())


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic ``tripid`` surrogate key to every clean trip."""
    return star.assign_trip_ids(Inputs(spark, data_dir).trips)


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pickup zone's name to each clean trip, dropping trips from unknown zones."""
    data = Inputs(spark, data_dir)
    return zones.at_pickup(data.trips, data.zones, "zone AS pickup_location").select(
        *_RIDE_COLUMNS, "pickup_location"
    )


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the drop-off zone's name to each clean trip, dropping trips to unknown zones."""
    data = Inputs(spark, data_dir)
    return zones.at_dropoff(data.trips, data.zones, "zone AS dropoff_location").select(
        *_RIDE_COLUMNS, "dropoff_location"
    )


def join_fact_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the stored trips to their payments, excluding trip ids with conflicting rows.

    Both tables are first published as bucketed tables, so this join and later ones avoid a shuffle.
    """
    versions = VersionedTables(spark, resolve_output_folder(spark, output))
    tables = versions.publish(
        Inputs(spark, data_dir).stored("payments", "trips"), star.LAYOUTS
    )
    return get_conflict_free_rows(tables["trips"]).join(
        get_conflict_free_rows(tables["payments"]).drop("trip_type"), "tripid"
    )


def distinct_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of vendor, flag and rate code in the stored trips."""
    return Inputs(spark, data_dir)["prior_admin"].select(*star.ADMIN_COLUMNS).distinct()


def limit_rows(spark: SparkSession, data_dir: str, first: int = 10) -> DataFrame:
    """Preview the stored payments with the lowest ids. Each task keeps only ``first`` rows, avoiding a full sort."""
    payments_df = Inputs(spark, data_dir)["prior_payments"]
    return payments_df.orderBy(
        *[F.asc_nulls_last(name) for name in payments_df.columns]
    ).limit(first)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each trip table."""
    data = Inputs(spark, data_dir)
    return union_with_labels(
        {name: data[name].selectExpr("count(*) AS row_count") for name in _TRIP_TABLES}
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct key count of each stored star schema table, counting null as a value."""
    return union_with_labels(
        {
            STORED_TABLE_NAMES[role]: profiling.count_distinct_by_column(
                df, [KEYS[role]]
            )
            for role, df in Inputs(spark, data_dir).stored().items()
        }
    )


def count_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and total missing-value count for every raw trip column."""
    return profiling.count_nulls_by_column(Inputs(spark, data_dir)["raw_trips"])


def _get_raw_and_clean_tables(data: Inputs) -> dict[str, DataFrame]:
    return {
        "raw_trips": data["raw_trips"],
        "clean_trips": data.trips,
        "raw_locations": data["raw_locations"],
        "clean_locations": data.locations,
    }


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the trips and the zone lookup, before and after cleaning."""
    tables = _get_raw_and_clean_tables(Inputs(spark, data_dir))
    return union_with_labels({name: profiling.shape(df) for name, df in tables.items()})


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each trip and zone lookup column has missing values, before and after cleaning."""
    tables = _get_raw_and_clean_tables(Inputs(spark, data_dir))
    null_counts_df = union_with_labels(
        {name: profiling.count_nulls_by_column(df) for name, df in tables.items()}
    )
    return null_counts_df.selectExpr(
        "table_name", "column_name", "missing_count > 0 AS has_missing"
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in the trips and the zone lookup, before and after cleaning."""
    tables = _get_raw_and_clean_tables(Inputs(spark, data_dir))
    summary_df = union_with_labels(
        {name: profiling.summarize_table(df) for name, df in tables.items()}
    )
    return summary_df.selectExpr(
        "table_name", "repeated_rows", "repeated_rows > 0 AS has_repeats"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every stored star schema table has unique keys."""
    tables = Inputs(spark, data_dir).stored()
    return union_all(
        check_table(df, STORED_TABLE_NAMES[role], unique=[KEYS[role]])
        for role, df in tables.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored payments and trips have no nulls in the columns analysts require."""
    tables = Inputs(spark, data_dir).stored(*FILLED)
    return union_all(
        check_table(df, STORED_TABLE_NAMES[role], not_null=FILLED[role])
        for role, df in tables.items()
    )


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every stored star schema table is non-empty."""
    tables = Inputs(spark, data_dir).stored()
    return union_all(
        check_table(df, STORED_TABLE_NAMES[role], not_empty=True)
        for role, df in tables.items()
    )
