"""Revenue reports by borough, zone, route and vendor."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.codes import DISPUTE
from farehouse.functions.money import (
    sum_as_cents,
    from_cents,
    sum_money,
    sum_cents_as_money,
)
from farehouse.functions.times import (
    DAY_S,
    from_seconds_sql,
    pickup_month,
    to_seconds_sql,
)
from farehouse.functions.values import in_range_sql
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import as_of_join, add_running_total
from farehouse.schemas import ROUTE_KEY
from farehouse.storage import materialize, run_concurrently
from farehouse.warehouse.repair import get_conflict_free_rows
from farehouse.warehouse.star import LONG_TRIP_MILES, with_code_label
from farehouse.warehouse.zones import at_pickup


def rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate revenue and its components by pickup borough, zone and month, with subtotals and a grand total.

    ``level`` is ``month``, ``zone``, ``borough`` or ``all``. Trips from unknown zones are excluded.
    """
    measures = {
        "revenue": "total_amount",
        "fares": "fare_amount",
        "tips": "tip_amount",
        "tolls": "tolls_amount",
    }
    monthly_totals = trips.groupBy("pulocationid", pickup_month()).agg(
        F.count("*").alias("trips"),
        *[sum_as_cents(column).alias(name) for name, column in measures.items()],
    )
    # A rollup of empty input has no grand total, so add a placeholder row and filter out its subtotals.
    placeholder_row = trips.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS trips"
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'zone' WHEN 3 THEN 'borough' ELSE 'all' END"
    return (
        union_all([at_pickup(monthly_totals, zones, "borough"), placeholder_row])
        .withColumnRenamed("pulocationid", "locationid")
        .rollup("borough", "locationid", "pickup_month")
        .agg(
            F.expr(f"{level_sql} AS level"),
            F.sum("trips").alias("trips"),
            *[sum_cents_as_money(name).alias(name) for name in measures],
        )
        .filter("trips > 0 OR level = 'all'")
        .select("level", "borough", "locationid", "pickup_month", "trips", *measures)
    )


def compute_borough_growth(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each borough's monthly revenue, rank, share and month-over-month growth.

    Ties share a rank. Share and growth are null unless their denominator is positive.
    """
    zone_revenue = trips.groupBy("pulocationid", pickup_month()).agg(
        sum_as_cents("total_amount").alias("cents")
    )
    month_window = Window.partitionBy("pickup_month")
    borough_window = Window.partitionBy("borough").orderBy("pickup_month")
    return (
        at_pickup(zone_revenue, zones, "borough")
        .groupBy("borough", "pickup_month")
        .agg(F.sum("cents").alias("cents"))
        .withColumns(
            {
                "revenue_rank": F.rank().over(month_window.orderBy(F.desc("cents"))),
                "month_cents": F.sum("cents").over(month_window),
                "last": F.lag(F.struct("pickup_month", "cents")).over(borough_window),
            }
        )
        .select(
            "borough",
            "pickup_month",
            from_cents("cents").alias("revenue"),
            "revenue_rank",
            F.expr("IF(month_cents > 0, cents / month_cents, NULL) AS share"),
            F.expr(
                "IF(last.pickup_month = add_months(pickup_month, -1) AND last.cents > 0, "
                "cents / last.cents - 1, NULL) AS growth"
            ),
        )
    )


def compute_route_concentration(trips: DataFrame) -> DataFrame:
    """Rank routes by revenue and flag those that make up the top 80% of cumulative revenue.

    Routes without positive revenue are excluded. The route that crosses the 80% threshold is also flagged.
    """
    route_revenue = (
        trips.groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("trips"), sum_as_cents("total_amount").alias("cents"))
        .filter("cents > 0")
    )
    return add_running_total(
        route_revenue, [], [F.desc("cents"), *ROUTE_KEY], "cents"
    ).select(
        *ROUTE_KEY,
        "trips",
        from_cents("cents").alias("revenue"),
        "position",
        F.expr("running / total AS cumulative_share"),
        F.expr("(running - cents) * 5BD < total * 4BD AS in_top_80"),
    )


def compute_revenue_by_zone_version(
    trips: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate revenue by the zone name and service zone in effect at pickup time, using an as-of join.

    Both are null for trips that started before their zone first appeared in an export.
    """
    pickups = trips.groupBy(
        "pulocationid", F.expr(f"{to_seconds_sql('pickup_time')} AS second")
    ).agg(F.count("*").alias("trips"), sum_as_cents("total_amount").alias("cents"))
    # Pickup times have second precision, so round export times up to a whole second.
    export_seconds_sql = to_seconds_sql("exported_at")
    zone_versions = observations.groupBy(
        F.col("locationid").alias("pulocationid"),
        F.expr(
            f"{export_seconds_sql} + int(exported_at > {from_seconds_sql(export_seconds_sql)}) AS second"
        ),
    ).agg(
        F.expr("max_by(struct(state.zone, state.service_zone), exported_at) AS names")
    )
    pickups, zone_versions = run_concurrently(
        trips.sparkSession,
        lambda: materialize(pickups),
        lambda: materialize(zone_versions),
    )
    return (
        as_of_join(
            pickups, zone_versions, "pulocationid", "second", "names", block_size=DAY_S
        )
        .selectExpr("*", "names.zone", "names.service_zone")
        .groupBy("pulocationid", "zone", "service_zone")
        .agg(
            F.sum("trips").alias("trips"),
            sum_cents_as_money("cents").alias("revenue"),
            F.expr(f"{from_seconds_sql('min(second)')} AS first_pickup"),
            F.expr(f"{from_seconds_sql('max(second)')} AS last_pickup"),
        )
    )


def build_vendor_scorecard(
    tables: Mapping[str, DataFrame], codes: DataFrame
) -> DataFrame:
    """Compute monthly vendor metrics from stored trips that have a conflict-free row in all three tables.

    Each table is shuffled once, by trip id, and the joins reuse that partitioning.
    """
    valid_amount_sql = f"IF({in_range_sql('total_amount')}, total_amount, NULL)"
    monthly_metrics = (
        get_conflict_free_rows(tables["payments"])
        .join(get_conflict_free_rows(tables["trips"]), "tripid")
        .join(get_conflict_free_rows(tables["admin"]), "tripid")
        .groupBy("vendorid", pickup_month())
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count_if(store_and_fwd = 'Y') / count(*) AS held_share"),
            F.expr(f"count_if(payment_type = {DISPUTE}) / count(*) AS dispute_share"),
            F.expr(
                f"count_if(distance > {LONG_TRIP_MILES}D AND NOT isnan(distance)) AS long_trips"
            ),
            sum_money(valid_amount_sql).alias("revenue"),
        )
    )
    return with_code_label(monthly_metrics, codes, "vendorid").select(
        "vendorid", "pickup_month", "vendor_name", *monthly_metrics.columns[2:]
    )
