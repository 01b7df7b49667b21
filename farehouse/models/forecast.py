"""Forecast hourly pickups per zone as the zone's recent level times its weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.times import hour_start
from farehouse.models.evaluation import report_errors
from farehouse.storage import materialize, write_table

_HOURS_PER_WEEK = 168
_HOUR_OF_WEEK_SQL = "weekday(date(hour_start)) * 24 + hour(hour_start)"
# The level is averaged over whole weeks so that every day of the week has equal weight.
_LEVEL_WEEKS = 6
# Smoothing pseudo-counts, in pickups. A zone's hour-of-day estimate is shrunk towards the citywide
# seasonality, and its hour-of-week estimate is shrunk towards that hour-of-day estimate.
_HOUR_PRIOR, _SLOT_PRIOR = 6.0, 40.0


def _on_or_after_sql(day: date) -> str:
    return f"hour_start >= TIMESTAMP_NTZ '{day}'"


def estimate_weekly_rates(
    history_df: DataFrame, zones: DataFrame, start: date
) -> DataFrame:
    """Estimate expected pickups per zone and hour-of-week ``slot`` from hourly counts before ``start``."""
    is_recent = _on_or_after_sql(start - timedelta(weeks=_LEVEL_WEEKS))
    slot_counts = history_df.groupBy(
        "locationid", F.expr(f"{_HOUR_OF_WEEK_SQL} AS slot")
    ).agg(
        F.expr("sum(pickups) AS pickups"),
        F.expr(f"sum(IF({is_recent}, pickups, 0)) AS recent"),
    )
    zone_window = Window.partitionBy("locationid")
    zone_hour_window = Window.partitionBy(
        "locationid", F.expr("slot % 24"), F.expr("slot >= 120")
    )
    grid_df = (
        zones.selectExpr(
            "locationid", f"explode(sequence(0, {_HOURS_PER_WEEK - 1})) AS slot"
        )
        .join(slot_counts, ["locationid", "slot"], "left")
        .fillna(0)
    )
    citywide_counts = grid_df.groupBy("slot").agg((F.sum("pickups") + 1).alias("city"))
    return (
        grid_df.join(citywide_counts, "slot")
        .withColumn(
            "by_city",
            F.sum("pickups").over(zone_window)
            * F.col("city")
            / F.sum("city").over(zone_window),
        )
        .withColumn(
            "by_hour",
            F.col("by_city")
            * (F.sum("pickups").over(zone_hour_window) + _HOUR_PRIOR)
            / (F.sum("by_city").over(zone_hour_window) + _HOUR_PRIOR),
        )
        .withColumn(
            "rhythm",
            F.expr(f"by_hour * (pickups + {_SLOT_PRIOR}) / (by_hour + {_SLOT_PRIOR})"),
        )
        .withColumn("share", F.try_divide("rhythm", F.sum("rhythm").over(zone_window)))
        .select(
            "locationid",
            "slot",
            F.coalesce(
                F.col("share") * F.sum("recent").over(zone_window) / _LEVEL_WEEKS,
                F.lit(0.0),
            ).alias("forecast"),
        )
    )


def forecast_demand(
    trips: DataFrame,
    zones: DataFrame,
    history_start: date,
    start: date,
    days: int,
    base_path: str,
) -> DataFrame:
    """Forecast hourly pickups per zone for ``days`` from ``start``, training on trips from ``history_start`` to ``start``.

    Writes ``forecast``, including the actual pickups, and ``errors`` under ``base_path``. The
    baseline is each zone's mean hourly pickups in the month before ``start``.
    """
    end = start + timedelta(days=days)
    hourly_counts = materialize(
        trips.groupBy(
            F.col("pulocationid").alias("locationid"), hour_start("pickup_time")
        )
        .agg(F.count("*").alias("pickups"))
        .filter(f"{_on_or_after_sql(history_start)} AND NOT {_on_or_after_sql(end)}")
    )
    history_df = hourly_counts.filter(f"NOT {_on_or_after_sql(start)}")
    week_start = start - timedelta(days=start.weekday())
    hour_offsets_sql = f"sequence(slot, {(end - week_start).days * 24 + _HOURS_PER_WEEK}, {_HOURS_PER_WEEK})"
    forecast_df = write_table(
        estimate_weekly_rates(history_df, zones, start)
        .selectExpr("*", f"explode({hour_offsets_sql}) AS hours")
        .withColumn(
            "hour_start",
            F.expr(f"TIMESTAMP_NTZ '{week_start}' + INTERVAL 1 HOUR * hours"),
        )
        .filter(f"{_on_or_after_sql(start)} AND NOT {_on_or_after_sql(end)}")
        .join(hourly_counts, ["locationid", "hour_start"], "left")
        .selectExpr(
            "locationid", "hour_start", "coalesce(pickups, 0) AS pickups", "forecast"
        ),
        f"{base_path}/forecast",
    )

    baseline_start = (start - timedelta(days=1)).replace(day=1)
    baseline_df = (
        history_df.filter(_on_or_after_sql(baseline_start))
        .groupBy("locationid")
        .agg((F.sum("pickups") / ((start - baseline_start).days * 24)).alias("mean"))
    )
    report_errors(
        forecast_df.join(baseline_df, "locationid", "left"),
        "mse",
        "pow(pickups - forecast, 2)",
        "pow(pickups - coalesce(mean, 0), 2)",
        base_path,
    )
    return forecast_df
