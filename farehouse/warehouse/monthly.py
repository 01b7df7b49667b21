"""Clean trips partitioned by pickup month, so that each month can be read or reloaded independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse import storage
from farehouse.functions.money import total_revenue
from farehouse.functions.times import pickup_month
from farehouse.schemas import CLEAN_TRIP_SCHEMA

_SCHEMA = StructType(list(CLEAN_TRIP_SCHEMA)).add("pickup_month", "date")


def publish_all(trips: DataFrame, path: str) -> None:
    """Overwrite the whole table.

    The rebalance hint clusters rows by month and splits them into evenly sized tasks. Without it,
    every task would write a small file to every partition.
    """
    rebalanced = trips.select("*", pickup_month()).hint("rebalance", "pickup_month")
    storage.write_table(rebalanced, path, ["pickup_month"])


def publish_month(trips: DataFrame, path: str, month: date) -> None:
    """Overwrite one month's partition with the matching trips, leaving other partitions unchanged.

    The filter is applied before deduplication, so only that month is shuffled. Spark stages the
    new files and swaps the folder at the end, so a rerun never sees a partially written partition.
    If the input has no trips in that month, the existing partition is kept.
    """
    trips_with_month = trips.select("*", pickup_month())
    month_trips = trips_with_month.filter(F.col("pickup_month") == month.replace(day=1))
    storage.replace_partitions(month_trips, path, ["pickup_month"])


def read_monthly_trips(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_table(spark, path, _SCHEMA)


def compute_monthly_totals(published_trips: DataFrame) -> DataFrame:
    """Return the trip count, revenue, and first and last pickup time for each published month."""
    return published_trips.groupBy("pickup_month").agg(
        F.count("*").alias("trips"),
        total_revenue(),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
    )
