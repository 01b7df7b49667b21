"""Daily dashboard metrics and restatement of past days for late-arriving trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.functions.money import sum_as_cents, from_cents, sum_money
from farehouse.functions.times import is_pickup_in_year, pickup_date
from farehouse.operators.frames import get_task_count
from farehouse.warehouse.trips import RECORD_COLUMNS, parse_complete_records

# Each day's metrics are published at 07:00 on the following day.
_DEADLINE_SQL = "CAST(pickup_date AS TIMESTAMP_NTZ) + INTERVAL 31 HOURS"


def build_date_spine(spark: SparkSession, year: int) -> DataFrame:
    """Return one ``pickup_date`` row for every day of the year."""
    dates_sql = (
        f"sequence(make_date({int(year)}, 1, 1), make_date({int(year)}, 12, 31))"
    )
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode({dates_sql}) AS pickup_date"
    )


def compute_daily_metrics(trips: DataFrame, year: int) -> DataFrame:
    """Compute daily trips, passengers and revenue for a year, with rolling and week-over-week metrics.

    Days without trips are zero-filled. ``week_change`` compares a day's trips with those seven days earlier.
    """
    daily_totals = (
        trips.filter(is_pickup_in_year(year))
        .groupBy(pickup_date())
        .agg(
            F.count("*").alias("trips"),
            F.sum("passengers").alias("passengers"),
            sum_as_cents("total_amount").alias("cents"),
            sum_as_cents("tip_amount").alias("tip_cents"),
        )
    )
    year_window = Window.partitionBy(F.year("pickup_date")).orderBy("pickup_date")
    return (
        build_date_spine(trips.sparkSession, year)
        .join(daily_totals, "pickup_date", "left")
        .fillna(0)
        .withColumns(
            {
                "cents_7d": F.sum("cents").over(
                    year_window.rowsBetween(-6, Window.currentRow)
                ),
                "cents_ytd": F.sum("cents").over(year_window),
                "week_ago": F.lag("trips", 7).over(year_window),
            }
        )
        .select(
            "pickup_date",
            "trips",
            "passengers",
            from_cents("cents").alias("revenue"),
            from_cents("tip_cents").alias("tips"),
            from_cents("cents_7d").alias("revenue_7d"),
            from_cents("cents_ytd").alias("revenue_ytd"),
            F.expr("try_divide(trips, week_ago) - 1 AS week_change"),
        )
    )


def compute_deadline_metrics(feed: DataFrame) -> DataFrame:
    """Compute each pickup date's metrics as of the 07:00 deadline, along with their final values.

    Duplicate records count once, at their earliest ``received_at``.
    """
    return (
        parse_complete_records(feed, "received_at")
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min("received_at").alias("arrival"))
        .select(pickup_date(), "arrival", "total_amount")
        .withColumn("on_time", F.expr(f"arrival <= {_DEADLINE_SQL}"))
        .groupBy("pickup_date")
        .agg(
            F.count_if("on_time").alias("trips_at_7am"),
            sum_money("IF(on_time, total_amount, 0)").alias("revenue_at_7am"),
            F.count("*").alias("trips_final"),
            sum_money("total_amount").alias("revenue_final"),
            F.max("arrival").alias("last_arrival"),
        )
    )


def publish_and_restate(feed: DataFrame, path: str) -> DataFrame:
    """Write the 07:00 dashboard snapshot partitioned by date, then overwrite partitions with late data.

    Returns the restated days with their original and final metrics.
    """
    metrics = storage.materialize(compute_deadline_metrics(feed))
    restated = metrics.filter("trips_final > trips_at_7am")

    def build_snapshot(daily_metrics: DataFrame, suffix: str) -> DataFrame:
        snapshot = daily_metrics.selectExpr(
            "pickup_date", f"trips_{suffix} AS trips", f"revenue_{suffix} AS revenue"
        )
        return snapshot.repartition(get_task_count(metrics), "pickup_date")

    storage.replace_partitions(
        build_snapshot(metrics.filter("trips_at_7am > 0"), "at_7am"),
        path,
        ["pickup_date"],
    )
    storage.replace_partitions(build_snapshot(restated, "final"), path, ["pickup_date"])
    return restated
