"""Streaming jobs that maintain the live aggregates: demand, revenue and busy sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.functions.money import (
    cents_sql,
    sum_as_cents,
    from_cents,
    sum_cents_as_money,
)
from farehouse.functions.times import floor_time_sql, hour_start, pickup_date
from farehouse.operators.frames import union_all
from farehouse.operators.incremental import filter_new_rows
from farehouse.schemas import RAW_TRIP_SCHEMA
from farehouse.streaming.batches import Batch, run_stream
from farehouse.warehouse.trips import (
    RECORD_COLUMNS,
    SUBMISSION_COLUMNS,
    parse_complete_records,
    cast_to_clean_schema,
)
from farehouse.warehouse.zones import at_pickup

# Evaluated per row, so one bad timestamp can't cause other rows to be treated as late.
IS_TIMELY = "received_at BETWEEN pickup_time AND pickup_time + INTERVAL 48 HOURS"

_HOURLY_DEMAND_SCHEMA = (
    "hour_start timestamp_ntz, pulocationid bigint, zone string, pickups bigint, "
    "passengers bigint, revenue decimal(20,2)"
)
_LEADING_ZONES_SCHEMA = (
    "period_start timestamp_ntz, period_end timestamp_ntz, pulocationid bigint, "
    "pickups bigint, all_pickups bigint"
)
_DAILY_REVENUE_SCHEMA = "pickup_date date, payment_type int, trips bigint, revenue decimal(20,2), tips decimal(20,2)"
_BUSY_SESSIONS_SCHEMA = (
    "pulocationid bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, "
    "pickups bigint, revenue decimal(20,2)"
)


def _get_new_trips(records_df: DataFrame, batch: Batch) -> DataFrame:
    return cast_to_clean_schema(
        batch.admit("seen", records_df, RECORD_COLUMNS, "pickup_time")
    )


def _get_new_timely_trips(batch_df: DataFrame, batch: Batch) -> DataFrame:
    return _get_new_trips(
        parse_complete_records(batch_df, "received_at")
        .filter(IS_TIMELY)
        .drop("received_at"),
        batch,
    )


def _aggregate_hourly_partials(trips_df: DataFrame) -> DataFrame:
    return trips_df.groupBy(hour_start("pickup_time"), "pulocationid").agg(
        F.count("*").alias("pickups"),
        F.sum("passengers").alias("passengers"),
        sum_as_cents("total_amount").alias("cents"),
    )


def _merge_hourly_partials(partials_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    totals_df = partials_df.groupBy("hour_start", "pulocationid").agg(
        F.sum("pickups").alias("pickups"),
        F.sum("passengers").alias("passengers"),
        sum_cents_as_money("cents").alias("revenue"),
    )
    return at_pickup(totals_df, zones_df, "zone").select(
        "hour_start", "pulocationid", "zone", *totals_df.columns[2:]
    )


def update_hourly_demand(
    feed_df: DataFrame, zones_df: DataFrame, output_path: str
) -> DataFrame:
    """Update ``hourly_demand`` with pickups, passengers and revenue per known zone and hour.

    Complete rows that fail ``IS_TIMELY`` are written to ``untimely`` for ``backfill_hourly_demand``.
    """

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        partials_df = _aggregate_hourly_partials(_get_new_timely_trips(batch_df, batch))
        batch.restate(
            "hourly_demand",
            partials_df,
            "hour_start",
            lambda df: _merge_hourly_partials(df, zones_df),
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        untimely_df = parse_complete_records(batch_df, *SUBMISSION_COLUMNS).filter(
            f"NOT ({IS_TIMELY})"
        )
        storage.run_concurrently(
            batch.spark,
            lambda: update_totals(batch_df, batch),
            lambda: batch.append("untimely", untimely_df),
        )

    return run_stream(
        feed_df, output_path, process_batch, "hourly_demand", _HOURLY_DEMAND_SCHEMA
    )


def backfill_hourly_demand(zones_df: DataFrame, output_path: str) -> DataFrame:
    """Write ``hourly_demand_backfilled`` by adding the untimely trips to the live totals under ``output_path``.

    Trips that also arrived on time are not counted twice. The live table is not modified.
    """
    spark = zones_df.sparkSession
    record_schema = parse_complete_records(
        storage.no_rows(spark, RAW_TRIP_SCHEMA)
    ).schema
    untimely_df, seen_df = (
        storage.read_or_empty(spark, f"{output_path}/{name}", record_schema)
        for name in ("untimely", "seen")
    )
    backfill_partials_df = _aggregate_hourly_partials(
        cast_to_clean_schema(
            filter_new_rows(
                untimely_df.select(*RECORD_COLUMNS).distinct(), seen_df, RECORD_COLUMNS
            )
        )
    )
    live_partials_df = storage.read_or_empty(
        spark, f"{output_path}/hourly_demand_parts", backfill_partials_df.schema
    )
    totals_df = _merge_hourly_partials(
        union_all([live_partials_df, backfill_partials_df]), zones_df
    )
    return storage.write_table(totals_df, f"{output_path}/hourly_demand_backfilled")


def update_busiest_zones(feed_df: DataFrame, output_path: str) -> DataFrame:
    """Update ``leading_zones`` with the zone that has the most pickups in each one-hour sliding window."""
    window_cols = ["period_start", "period_end"]

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return (
            partials_df.groupBy(*window_cols, "pulocationid")
            .agg(F.sum("count").alias("count"))
            .groupBy(*window_cols)
            .agg(
                F.expr(
                    "min_by(pulocationid, struct(-count, pulocationid)) AS pulocationid"
                ),
                F.expr("max(count) AS pickups"),
                F.expr("sum(count) AS all_pickups"),
            )
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        partials_df = (
            _get_new_timely_trips(batch_df, batch)
            .groupBy(
                F.window("pickup_time", "60 minutes", "15 minutes"), "pulocationid"
            )
            .count()
            .selectExpr(
                "window.start AS period_start",
                "window.end AS period_end",
                "pulocationid",
                "count",
            )
        )
        batch.restate("leading_zones", partials_df, "period_start", merge_partials)

    return run_stream(
        feed_df, output_path, process_batch, "leading_zones", _LEADING_ZONES_SCHEMA
    )


def daily_revenue(feed_df: DataFrame, output_path: str) -> DataFrame:
    """Update ``daily_revenue`` with revenue per day and payment type. Late trips update their pickup date's totals."""

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("pickup_date", "payment_type").agg(
            F.sum("trips").alias("trips"),
            sum_cents_as_money("cents").alias("revenue"),
            sum_cents_as_money("tip_cents").alias("tips"),
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        partials_df = (
            _get_new_trips(parse_complete_records(batch_df), batch)
            .groupBy(pickup_date(), "payment_type")
            .agg(
                F.count("*").alias("trips"),
                sum_as_cents("total_amount").alias("cents"),
                sum_as_cents("tip_amount").alias("tip_cents"),
            )
        )
        batch.restate("daily_revenue", partials_df, "pickup_date", merge_partials)

    return run_stream(
        feed_df, output_path, process_batch, "daily_revenue", _DAILY_REVENUE_SCHEMA
    )


def _aggregate_intervals(intervals_df: DataFrame, *keys: str | Column) -> DataFrame:
    return intervals_df.groupBy("pulocationid", *keys).agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("pickups").alias("pickups"),
        F.sum("cents").alias("cents"),
    )


def _sessionize(
    intervals_df: DataFrame, max_gap_s: int, *partition_cols: str
) -> DataFrame:
    """Merge each zone's consecutive pickup intervals into sessions, splitting on gaps longer than ``max_gap_s``."""
    zone_window = Window.partitionBy("pulocationid", *partition_cols).orderBy(
        "first_pickup"
    )
    is_new_session = F.col("first_pickup") > F.lag("last_pickup").over(
        zone_window
    ) + F.expr(f"INTERVAL {max_gap_s} SECONDS")
    numbered_df = intervals_df.withColumn("paused", is_new_session).withColumn(
        "spell", F.count_if("paused").over(zone_window)
    )
    return _aggregate_intervals(numbered_df, *partition_cols, "spell").drop("spell")


def update_busy_sessions(
    feed_df: DataFrame, output_path: str, max_gap_s: int = 600
) -> DataFrame:
    """Update ``spells`` with each zone's sessions of consecutive pickups at most ``max_gap_s`` seconds apart.

    A time slot of that length can't contain a longer gap, so pickups are pre-aggregated to one row per
    zone and slot, regardless of volume. A late trip can merge two sessions, so the slots of each affected
    day are sessionized again into ``stretches``, which are then merged across day boundaries.
    """
    slot = F.expr(f"{floor_time_sql('first_pickup', max_gap_s)} AS slot")

    def merge_partials(slots_df: DataFrame) -> DataFrame:
        return _sessionize(
            _aggregate_intervals(slots_df, "day", "slot"), max_gap_s, "day"
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        pickups_df = _get_new_timely_trips(batch_df, batch).selectExpr(
            "pulocationid",
            "pickup_time AS first_pickup",
            "pickup_time AS last_pickup",
            "1L AS pickups",
            f"{cents_sql('total_amount')} AS cents",
        )
        batch.restate(
            "stretches",
            _aggregate_intervals(pickups_df, slot),
            "first_pickup",
            merge_partials,
        )
        daily_sessions_df = storage.read_or_empty(
            batch.spark, f"{output_path}/stretches", pickups_df.schema
        )
        sessions_df = (
            _sessionize(daily_sessions_df, max_gap_s)
            .filter("pickups > 1")
            .withColumn("revenue", from_cents("cents"))
        )
        storage.write_table(sessions_df.drop("cents"), f"{output_path}/spells")

    return run_stream(
        feed_df, output_path, process_batch, "spells", _BUSY_SESSIONS_SCHEMA
    )
