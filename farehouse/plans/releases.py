"""Jobs that publish versioned releases of the star schema tables to analysts, and roll them back."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.money import sum_money
from farehouse.functions.values import in_range_sql
from farehouse.operators.frames import union_with_labels
from farehouse.plans.inputs import Inputs
from farehouse.quality.star import KEYS
from farehouse.sources.versions import VersionedTables
from farehouse.storage import resolve_output_folder, run_concurrently
from farehouse.warehouse import star
from farehouse.warehouse.withdrawals import RevocableWarehouse

FAULTY_LOAD_DATES = (date(2021, 1, 12), date(2021, 1, 13), date(2021, 1, 14))


def _summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and distinct key count, plus total revenue for the payments table."""
    revenue = sum_money(
        f"IF({in_range_sql('total_amount')}, total_amount, NULL)"
    ).alias("revenue")
    return union_with_labels(
        {
            name: tables[name].agg(
                F.count("*").alias("row_count"),
                F.count_distinct(key).alias("distinct_keys"),
                *([revenue] if name == "payments" else []),
            )
            for name, key in KEYS.items()
        }
    )


def publish_star_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate an interrupted release, a retry and a rollback, and summarise what readers see at each stage.

    The ``moment`` column is ``published``, ``stopped``, ``republished`` or ``rolled_back`` for a reader that opens
    the tables at that stage, and ``pinned`` for one that opens the first version and reads it after the republish.
    """
    data = Inputs(spark, data_dir)
    versions = VersionedTables(spark, resolve_output_folder(spark, output))
    stored_tables = data.stored("payments", "trips", "admin") | {
        "locations": data.zones
    }
    _, keyed_trips_df = run_concurrently(
        spark,
        lambda: versions.publish(stored_tables, star.LAYOUTS, "stored"),
        lambda: star.assign_trip_ids(data.trips),
    )
    reloaded_tables = star.build_star_tables(keyed_trips_df, data.locations)
    pinned_tables = versions.open()
    summaries = {"published": _summarize_tables(versions.open())}

    versions.draft("reloaded").write(
        {"payments": reloaded_tables["payments"]}, star.LAYOUTS
    )
    summaries["stopped"] = _summarize_tables(versions.open())
    versions.publish(reloaded_tables, star.LAYOUTS, "reloaded")
    summaries["republished"], summaries["pinned"] = _summarize_tables(
        versions.open()
    ), _summarize_tables(pinned_tables)
    versions.roll_back()
    summaries["rolled_back"] = _summarize_tables(versions.open())
    return union_with_labels(summaries, "moment")


def withdraw_faulty_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads: Sequence[date] = FAULTY_LOAD_DATES,
) -> DataFrame:
    """Load the feed in daily batches, roll back the given ``loads`` and return the status of every trip."""
    data = Inputs(spark, data_dir)
    warehouse = RevocableWarehouse(spark, resolve_output_folder(spark, output))
    warehouse.load(data["trip_feed"], data.zones)
    warehouse.withdraw(loads)
    return warehouse.statuses()
