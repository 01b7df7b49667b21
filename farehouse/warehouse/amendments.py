"""Upsert resent and amended submissions into stored trips, keeping the latest version of each trip."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse import storage
from farehouse.functions.times import pickup_date
from farehouse.operators import incremental
from farehouse.operators.frames import union_all
from farehouse.schemas import CLEAN_TRIP_SCHEMA
from farehouse.warehouse.trips import parse_complete_submissions

# Columns that an amendment never changes. A reversal has a different fare, so it counts as a separate trip.
MERGE_KEY = [
    "vendorid",
    "pickup_time",
    "dropoff_time",
    "pulocationid",
    "dolocationid",
    "fare_amount",
]

_UPDATABLE_COLUMNS = [name for name in CLEAN_TRIP_SCHEMA.names if name not in MERGE_KEY]
_PARTITION_COLUMNS = ["pickup_date"]
_STORED_SCHEMA = (
    StructType(list(CLEAN_TRIP_SCHEMA))
    .add("submission_id", "long")
    .add("submissions", "long")
    .add("action", "string")
    .add("pickup_date", "date")
)


@dataclass(frozen=True)
class TripUpsertTable:
    """A ``trips`` table under ``base``, partitioned by pickup date, and its log of ``submissions``.

    A merge reads and rewrites only the partitions affected by the incoming submissions.
    """

    spark: SparkSession
    base: str

    @property
    def _trips(self) -> str:
        return f"{self.base}/trips"

    def start(self, trips_df: DataFrame) -> None:
        """Initialize the table with clean trips, unless it is already initialized."""
        if not storage.is_write_complete(self.spark, self._trips):
            rebalanced_df = trips_df.select("*", pickup_date()).hint(
                "rebalance", *_PARTITION_COLUMNS
            )
            storage.write_table(rebalanced_df, self._trips, _PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        """Return all stored trips. Trips upserted from the feed have a non-null ``submission_id``."""
        incremental.resume_staged_overwrite(
            self.spark, self._trips, _STORED_SCHEMA, _PARTITION_COLUMNS
        )
        return storage.read_table(self.spark, self._trips, _STORED_SCHEMA)

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert submissions. The merge is idempotent and unaffected by arrival order or duplicates."""
        incoming_df = storage.materialize(
            parse_complete_submissions(feed_df).distinct().select("*", pickup_date())
        )
        days = incremental.collect_distinct_dates(incoming_df, "pickup_date")
        if days:
            partition_filter = incremental.build_date_filter("pickup_date", days)
            latest_df = _get_latest_versions(
                self._remember(incoming_df, partition_filter)
            )
            incremental.overwrite_via_staging(
                _replace(self.read().filter(partition_filter), latest_df),
                self._trips,
                _PARTITION_COLUMNS,
            )
        storage.release_materialized(incoming_df)

    def _remember(self, incoming_df: DataFrame, partition_filter: Column) -> DataFrame:
        """Append unseen submissions to the log and return all logged submissions in the affected partitions."""
        path = f"{self.base}/submissions"
        logged_df = storage.read_or_empty(self.spark, path, incoming_df.schema).filter(
            partition_filter
        )
        new_df = incremental.filter_new_rows(incoming_df, logged_df, ["submission_id"])
        new_df.write.mode("append").partitionBy(*_PARTITION_COLUMNS).parquet(path)
        return storage.read_table(self.spark, path, incoming_df.schema).filter(
            partition_filter
        )

    def amended(self) -> DataFrame:
        """Return the trips upserted from the feed, with an ``action`` showing whether each replaced an original."""
        upserted_df = self.read().filter("submission_id IS NOT NULL")
        return upserted_df.selectExpr(
            "submission_id", *CLEAN_TRIP_SCHEMA.names, "submissions", "action"
        )


def _get_latest_versions(submissions_df: DataFrame) -> DataFrame:
    latest_sql = f"max(struct(received_at, submission_id, {', '.join(_UPDATABLE_COLUMNS)})) AS latest"
    return (
        submissions_df.groupBy(*MERGE_KEY)
        .agg(F.expr(latest_sql), F.count("*").alias("submissions"))
        .select(*MERGE_KEY, "latest.*", "submissions", pickup_date())
        .drop("received_at")
    )


def _replace(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    update_keys_df = updates_df.select(*MERGE_KEY)
    # Original rows have a null action. Previously upserted rows carry their action forward.
    matched_df = (
        target_df.join(update_keys_df, MERGE_KEY, "left_semi")
        .groupBy(*MERGE_KEY)
        .agg(F.expr("bool_or(action IS NULL OR action = 'replaced') AS was_original"))
    )
    upserts_df = updates_df.join(matched_df, MERGE_KEY, "left").withColumn(
        "action", F.expr("IF(was_original, 'replaced', 'inserted')")
    )
    unchanged_df = target_df.join(update_keys_df, MERGE_KEY, "left_anti")
    return union_all([unchanged_df, upserts_df]).selectExpr(*_STORED_SCHEMA.names)
