"""Jobs that update stored tables. Rerunning a job with the same output resumes from the previous run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.spellings import DEFAULT_TIME_FORMATS
from farehouse.plans.inputs import LOAD_YEAR, Inputs
from farehouse.reports import dashboard
from farehouse.storage import resolve_output_folder
from farehouse.warehouse import append, linking, monthly, repair
from farehouse.warehouse.amendments import TripUpsertTable
from farehouse.warehouse.deliveries import IncrementalWarehouse
from farehouse.warehouse.refresh import DailyWarehouse


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: date | None = None,
    with_zones: bool = False,
    spellings: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Incrementally load feed dates up to ``through`` into the warehouse and return the ledger of all loads.

    ``with_zones`` also maintains ``trips`` and ``locations`` using the zone lookup; set it from the first run onwards.
    """
    data = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    warehouse = DailyWarehouse(
        spark, output_dir, data.locations if with_zones else None, spellings=spellings
    )
    warehouse.start(data["raw_trips"])
    warehouse.refresh_from(data.path("trip_feed"), through)
    return warehouse.ledger()


def update_star_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    through: date | None = None,
    strict: bool = False,
    spellings: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Update the four star schema tables from new trip files and zone exports, and return each trip's load history."""
    data = Inputs(spark, data_dir)
    warehouse = IncrementalWarehouse(
        spark, resolve_output_folder(spark, output), spellings=spellings
    )
    warehouse.update(data["trip_files"], data["zone_files"], through, strict)
    return warehouse.history()


def append_new_trips(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = LOAD_YEAR
) -> DataFrame:
    """Append the new year's trips to copies of the stored star schema tables, continuing the trip id sequence."""
    data = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    append.copy_tables(data.stored(*append.APPEND_TABLES), output_dir)
    return append.append_trips(data.trips, data.locations, output_dir, load=str(year))


def repair_stored_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the stored star schema tables without duplicate, conflicting or orphaned trip ids."""
    return repair.repair_tables(
        Inputs(spark, data_dir).stored(*append.APPEND_TABLES),
        resolve_output_folder(spark, output),
    )


def link_stored_trips_to_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve the stored trips' zone names to location ids, flagging unmatched or ambiguous names."""
    data = Inputs(spark, data_dir)
    linked_df = linking.migrate(
        data["prior_trips"], data.locations, resolve_output_folder(spark, output)
    )
    return linked_df.select("tripid", *linking.LINK_COLUMNS)


def upsert_amended_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert re-sent and amended submissions into the stored trips and return the submissions now in effect."""
    data = Inputs(spark, data_dir)
    table = TripUpsertTable(spark, resolve_output_folder(spark, output))
    table.start(data.trips)
    table.merge(data["trip_feed"])
    return table.amended()


def publish_monthly_trips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reload: date = date(LOAD_YEAR, 3, 1),
) -> DataFrame:
    """Publish clean trips partitioned by month, overwrite the ``reload`` partition and return monthly totals."""
    trips_df = Inputs(spark, data_dir).trips
    path = f"{resolve_output_folder(spark, output)}/monthly_trips"
    monthly.publish_all(trips_df, path)
    monthly.publish_month(trips_df, path, reload)
    return monthly.compute_monthly_totals(monthly.read_monthly_trips(spark, path))


def restate_dashboard_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate the dashboard days changed by submissions arriving after the 7am cutoff, and return the deltas."""
    feed_df = Inputs(spark, data_dir)["trip_feed"]
    return dashboard.publish_and_restate(
        feed_df, f"{resolve_output_folder(spark, output)}/dashboard"
    )
