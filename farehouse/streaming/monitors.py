"""Streaming jobs that monitor the feed for data quality issues, vendor outages and reversals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.functions.money import to_cents, from_cents
from farehouse.functions.times import hour_start
from farehouse.functions.values import any_missing_sql, in_range_sql
from farehouse.operators.frames import union_all
from farehouse.operators.incremental import collect_distinct_dates, build_date_filter
from farehouse.quality.inputs import REQUIRED_IN_TRIP_FILES
from farehouse.quality.trips import RIDE_KEY
from farehouse.schemas import RAW_TRIP_SCHEMA
from farehouse.streaming.batches import Batch, run_stream
from farehouse.streaming.loading import deduplicate_submissions
from farehouse.warehouse.trips import (
    IS_COMPLETE,
    SUBMISSION_COLUMNS,
    parse_complete_submissions,
)
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones

_QUALITY_SCHEMA = (
    "hour_start timestamp_ntz, submissions bigint, incomplete bigint, missing_required bigint, "
    "unknown_zone bigint, passed boolean"
)
_OUTAGES_SCHEMA = (
    "vendorid int, last_before timestamp_ntz, first_after timestamp_ntz, backlog bigint"
)
_MATCHES_SCHEMA = "reversal_id bigint, charge_id bigint, amount decimal(20,2)"

_BACKLOG_INTERVAL = "INTERVAL 10 MINUTES"
_MATCH_WINDOW_HOURS = 48
_MATCH_INTERVAL = f"INTERVAL {_MATCH_WINDOW_HOURS} HOURS"
_IDS_PER_BLOCK = 1024
_RIDE_SALT_BUCKETS = 16


def monitor_hourly_quality(
    feed_df: DataFrame, zones_df: DataFrame, output_path: str
) -> DataFrame:
    """Update ``hourly_quality`` with check results per hour of receipt. Failed checks don't stop the stream."""
    failure_conditions = {
        "incomplete": f"NOT {IS_COMPLETE}",
        "missing_required": any_missing_sql(
            RAW_TRIP_SCHEMA[name.lower()] for name in REQUIRED_IN_TRIP_FILES
        ),
        "unknown_zone": "(pulocationid IS NOT NULL AND pickup_known IS NULL) "
        "OR (dolocationid IS NOT NULL AND dropoff_known IS NULL)",
    }

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        totals_df = partials_df.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in ["submissions", *failure_conditions]]
        )
        return totals_df.withColumn("passed", F.expr("missing_required = 0"))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        flagged_df = join_pickup_and_dropoff_zones(
            batch_df, zones_df, how="left", known="true"
        ).selectExpr(
            *SUBMISSION_COLUMNS,
            *[
                f"{condition} AS {name}"
                for name, condition in failure_conditions.items()
            ],
        )
        partials_df = (
            deduplicate_submissions(batch, "seen", flagged_df)
            .groupBy(hour_start("received_at"))
            .agg(
                F.count("*").alias("submissions"),
                *[F.count_if(name).alias(name) for name in failure_conditions],
            )
        )
        batch.restate("hourly_quality", partials_df, "hour_start", merge_partials)

    return run_stream(
        feed_df, output_path, process_batch, "hourly_quality", _QUALITY_SCHEMA
    )


def _summarize_hourly_receipts(receipts_df: DataFrame, days: set[date]) -> DataFrame:
    """Return the first and last receipt time and the ``backlog`` per vendor and hour on the given days.

    The backlog counts receipts within ten minutes of the first. That window can extend into the
    next hour, so each hour is joined to its own receipts and those of the next hour.
    """
    receipts_df = receipts_df.select(
        "vendorid", "received_at", "day", hour_start("received_at")
    )
    hourly_df = (
        receipts_df.filter(build_date_filter("day", days))
        .groupBy("vendorid", "hour_start")
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )
    return (
        hourly_df.withColumn(
            "hour_start",
            F.explode(F.expr("array(hour_start, hour_start + INTERVAL 1 HOUR)")),
        )
        .join(receipts_df, ["vendorid", "hour_start"])
        .filter(f"received_at < first + {_BACKLOG_INTERVAL}")
        .groupBy("vendorid", "first", "last")
        .agg(F.count("*").alias("backlog"))
    )


def _find_outages(hourly_df: DataFrame) -> DataFrame:
    """Find gaps longer than an hour. These always cross an hour boundary, so hourly summaries are sufficient."""
    return (
        hourly_df.withColumn(
            "last_before",
            F.lag("last").over(Window.partitionBy("vendorid").orderBy("first")),
        )
        .filter("first > last_before + INTERVAL 1 HOUR")
        .selectExpr("vendorid", "last_before", "first AS first_after", "backlog")
    )


def monitor_vendor_outages(feed_df: DataFrame, output_path: str) -> DataFrame:
    """Update ``outages`` with each vendor's submission gaps longer than an hour and the backlog that followed.

    A late row can split or close a gap, so each batch recomputes the hourly summaries of the affected
    days. Outages are then derived from the summaries, of which there are at most 24 per vendor and day.
    """
    one_day = timedelta(days=1)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        submissions_df = batch_df.filter(in_range_sql("vendorid")).selectExpr(
            *SUBMISSION_COLUMNS, "int(vendorid) AS vendorid"
        )
        new_df = deduplicate_submissions(batch, "seen", submissions_df)
        # A backlog window can cross midnight, so also recompute the previous day and read the next day.
        affected_days = {
            day
            for batch_day in collect_distinct_dates(new_df, "day")
            for day in (batch_day - one_day, batch_day)
        }
        receipts_df = batch.on_days(
            "seen", new_df, affected_days | {day + one_day for day in affected_days}
        )
        hourly_df = _summarize_hourly_receipts(receipts_df, affected_days)
        batch.replace_days("hours", hourly_df, "first")
        all_hourly_df = storage.read_or_empty(
            batch.spark, f"{output_path}/hours", hourly_df.schema
        )
        storage.write_table(_find_outages(all_hourly_df), f"{output_path}/outages")

    return run_stream(feed_df, output_path, process_batch, "outages", _OUTAGES_SCHEMA)


def _group_into_blocks(submissions_df: DataFrame, prefix: str) -> DataFrame:
    """Collect submissions into arrays by ride, amount, time bucket and ID range. Unique IDs bound the array size."""
    time_bucket_sql = f"floor(timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at) / {_MATCH_WINDOW_HOURS * 3600}) AS span"
    id_block_sql = f"submission_id DIV {_IDS_PER_BLOCK} AS {prefix}_block"
    return submissions_df.groupBy(
        *RIDE_KEY,
        F.expr("-abs(cents) AS cents"),
        F.expr(time_bucket_sql),
        F.expr(id_block_sql),
    ).agg(
        F.expr(f"min(received_at) AS {prefix}_from"),
        F.expr(f"max(received_at) AS {prefix}_to"),
        F.expr(
            f"collect_list(struct(submission_id AS {prefix}_id, received_at AS {prefix}_at)) AS {prefix}s"
        ),
    )


def _find_matching_pairs(reversals_df: DataFrame, charges_df: DataFrame) -> DataFrame:
    """Match reversals to charges with a salted join. Block pairs are pruned by time and repartitioned to avoid skew."""
    reversal_blocks_df = (
        _group_into_blocks(reversals_df, "reversal")
        .withColumn("span", F.expr("explode(sequence(span - 1, span + 1))"))
        .withColumn("salt", F.expr(f"explode(sequence(0L, {_RIDE_SALT_BUCKETS - 1}L))"))
    )
    charge_blocks_df = _group_into_blocks(charges_df, "charge").withColumn(
        "salt", F.expr(f"pmod(coalesce(charge_block, 0), {_RIDE_SALT_BUCKETS})")
    )
    return (
        reversal_blocks_df.join(charge_blocks_df, [*RIDE_KEY, "cents", "span", "salt"])
        .filter(
            f"charge_from <= reversal_to + {_MATCH_INTERVAL} AND charge_to >= reversal_from - {_MATCH_INTERVAL}"
        )
        .repartition("pickup_time", "reversal_block", "charge_block")
        .selectExpr("pickup_time", "cents", "charges", "inline(reversals)")
        .selectExpr(
            "pickup_time", "cents", "reversal_id", "reversal_at", "inline(charges)"
        )
        .filter(
            f"charge_at BETWEEN reversal_at - {_MATCH_INTERVAL} AND reversal_at + {_MATCH_INTERVAL}"
        )
        .select("pickup_time", "reversal_id", "charge_id", "cents")
    )


def _find_new_pairs(seen_df: DataFrame, batch_id: int) -> DataFrame:
    """Return reversal-charge pairs with at least one side from this batch. Earlier pairs are not recomputed."""
    reversals_df = seen_df.filter("cents < 0")
    charges_df = seen_df.filter("cents > 0")
    is_new = F.col("batch") == batch_id
    pairs_df = _find_matching_pairs(reversals_df.filter(is_new), charges_df)
    return (
        pairs_df.unionByName(
            _find_matching_pairs(
                reversals_df.filter(~is_new), charges_df.filter(is_new)
            )
        )
        if batch_id
        else pairs_df
    )


def update_reversal_matches(feed_df: DataFrame, output_path: str) -> DataFrame:
    """Update ``matches`` with each reversal's candidate charges, or a null ``charge_id`` while it is unmatched.

    Either side may arrive first. Both have the same pickup time, so a batch only searches its own pickup dates.
    """

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        pairs_df = partials_df.filter("charge_id IS NOT NULL")
        matched_ids_df = pairs_df.select("reversal_id").distinct()
        unmatched_df = partials_df.filter("charge_id IS NULL").join(
            matched_ids_df, "reversal_id", "left_anti"
        )
        amount = from_cents("cents").alias("amount")
        return union_all([pairs_df, unmatched_df]).select(
            "pickup_time", "reversal_id", "charge_id", amount
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        amounts_df = parse_complete_submissions(batch_df).select(
            *SUBMISSION_COLUMNS, *RIDE_KEY, to_cents("total_amount").alias("cents")
        )
        new_df = batch.admit("seen", amounts_df, ["submission_id"], "pickup_time")
        pairs_df = _find_new_pairs(
            batch.on_days("seen", new_df, collect_distinct_dates(new_df, "day")),
            batch.number,
        )
        reversals_df = new_df.filter("cents < 0").selectExpr(
            "pickup_time", "submission_id AS reversal_id", "cents"
        )
        batch.restate(
            "matches",
            union_all([pairs_df, reversals_df]),
            "pickup_time",
            merge_partials,
        )

    return run_stream(feed_df, output_path, process_batch, "matches", _MATCHES_SCHEMA)
