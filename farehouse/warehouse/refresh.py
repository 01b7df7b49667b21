"""Daily refresh: incrementally load each day's submissions without rebuilding the warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse import storage
from farehouse.functions.money import sum_as_cents, sum_cents_as_money
from farehouse.functions.times import pickup_date
from farehouse.operators.frames import union_all
from farehouse.operators.incremental import collect_distinct_dates, build_date_filter
from farehouse.operators.ordered import add_row_numbers
from farehouse.schemas import LEDGER_ENTRY_SCHEMA, TRIP_FEED_SCHEMA
from farehouse.warehouse import star
from farehouse.warehouse.loads import LoadContext, SequentialLoadStore
from farehouse.warehouse.trips import (
    RECORD_COLUMNS,
    parse_complete_records,
    get_rejected_rows,
    cast_to_clean_schema,
)

_RECEIPT_SCHEMA = "load_date date, receipt struct<submission_id: bigint, digest: bigint>, copies bigint"
_FILE_METADATA_EXPRS = [
    "_metadata.file_path AS path",
    "_metadata.file_size AS size",
    "_metadata.file_modification_time AS modified",
]
_FILE_KEY_COLUMNS = ["path", "size", "modified"]
_FILE_DATE_SCHEMA = (
    "path string, size bigint, modified timestamp, load_date date, version int"
)


@dataclass(frozen=True)
class DailyWarehouse(SequentialLoadStore):
    """A warehouse under ``base``. Given ``locations``, it also stores the trip dimension and the initial zone lookup.

    Alongside the star tables it stores ``records`` (each trip as received, with its id, used to
    deduplicate later submissions), ``rejected`` (incomplete submissions) and
    ``receipts`` (how many times each submission has been received).
    """

    locations: DataFrame | None = None

    def ledger(self) -> DataFrame:
        """Return one row per load date with rows received, counts by outcome and the cumulative trip count."""
        # The unpartitioned window has only one row per date. The initial load has a null date, so it sorts first.
        running_total = F.sum("added").over(Window.orderBy("load_date"))
        return (
            self.read("ledger", LEDGER_ENTRY_SCHEMA)
            .groupBy("load_date")
            .agg(
                F.expr("sum(received) AS received"),
                F.expr("sum(incomplete) AS incomplete"),
                F.expr("sum(received - incomplete - added) AS already_loaded"),
                F.expr("sum(added) AS added"),
                sum_cents_as_money("added_cents").alias("added_revenue"),
            )
            .withColumn("warehouse_trips", running_total)
            .filter("load_date IS NOT NULL")
        )

    def start(self, raw_trips: DataFrame) -> None:
        """Run the initial load, unless the warehouse is already initialised."""
        if self._finished_loads():
            return
        load = self._begin()
        if self.locations is not None:
            load.draft.write({"locations": self.locations})
        records = (
            parse_complete_records(raw_trips, spellings=load.spellings)
            .distinct()
            .select("*", pickup_date())
        )
        keyed_records = self._store(records, load)
        self._finish(load, keyed_records.selectExpr("count(*) AS added"))
        storage.release_materialized(keyed_records)

    def refresh_from(self, feed_path: str, through: date | None = None) -> None:
        """Load the Parquet files under a path up to ``through``, skipping files that are fully processed.

        Files may be added, replaced or rotated out. A processed file is reread only if a new file
        contains one of its dates, so that a submission delivered in both is counted twice.
        """
        listing = (
            self.spark.read.format("binaryFile")
            .load(feed_path)
            .selectExpr(*_FILE_METADATA_EXPRS)
        )
        processed_files = storage.read_or_empty(
            self.spark, f"{self.base}/finished_files", _FILE_DATE_SCHEMA
        )
        processed_files = processed_files.filter(
            F.col("version").isin(self._finished_loads())
        ).drop("version")
        new_files = listing.join(processed_files, _FILE_KEY_COLUMNS, "left_anti")
        if not (new_paths := _collect_file_paths(new_files)):
            return
        read_options = (
            {"basePath": feed_path} if storage.is_folder(self.spark, feed_path) else {}
        )
        reader = self.spark.read.schema(TRIP_FEED_SCHEMA).options(**read_options)
        file_dates = storage.materialize(
            _ensure_load_date(reader.parquet(*new_paths))
            .selectExpr(*_FILE_METADATA_EXPRS, "load_date")
            .distinct()
        )
        is_due = F.col("load_date") <= (through or date.max)
        if dates := collect_distinct_dates(file_dates.filter(is_due), "load_date"):
            retained_files = processed_files.join(
                listing, _FILE_KEY_COLUMNS, "left_semi"
            )
            files_to_load = union_all([file_dates, retained_files]).filter(
                build_date_filter("load_date", dates)
            )
            self._load(
                _ensure_load_date(reader.parquet(*_collect_file_paths(files_to_load))),
                dates,
            )
            completed_files = file_dates.join(
                file_dates.filter(~is_due), "path", "left_anti"
            )
            completed_files = completed_files.withColumn(
                "version", F.lit(self._finished_loads()[-1])
            )
            completed_files.coalesce(1).write.mode("append").parquet(
                f"{self.base}/finished_files"
            )
        storage.release_materialized(file_dates)

    def refresh(self, feed: DataFrame, through: date | None = None) -> None:
        """Load the feed's rows up to ``through`` that no earlier load has received.

        The feed may contain its full history or only the latest delivery. Multiple dates are backfilled in
        one pass, with each trip attributed to the first date it arrived. This scans the whole feed up to
        ``through``, which ``refresh_from`` avoids.
        """
        dated_feed = _ensure_load_date(feed)
        self._load(
            dated_feed,
            collect_distinct_dates(
                dated_feed.filter(F.col("load_date") <= (through or date.max)),
                "load_date",
            ),
        )

    def _load(self, dated_feed: DataFrame, dates: list[date]) -> None:
        if not self._finished_loads():
            raise FileNotFoundError(f"no warehouse has been started under {self.base}")
        pending = storage.materialize(self._unreceived(dated_feed, dates))
        if not pending.isEmpty():
            load = self._begin()
            incoming = _deduplicate_incoming_records(pending, load.spellings)
            receipts = pending.select("load_date", "receipt", "copies")
            exploded_rejects = get_rejected_rows(pending, load.spellings).withColumn(
                "copies", F.expr("explode(sequence(1, copies))")
            )
            rejects_to_write = exploded_rejects.drop("receipt", "copies")
            keyed_records, rejected, _ = storage.run_concurrently(
                self.spark,
                lambda: self._store(self._unstored(incoming), load),
                lambda: storage.write_table(
                    rejects_to_write, self._folder("rejected", load.number)
                ),
                lambda: storage.write_table(
                    receipts, self._folder("receipts", load.number)
                ),
            )
            added_aggs = F.count("*").alias("added"), sum_as_cents(
                "total_amount"
            ).alias("added_cents")
            metrics = [
                pending.groupBy("load_date").agg(F.sum("copies").alias("received")),
                rejected.groupBy("load_date").agg(F.count("*").alias("incomplete")),
                keyed_records.groupBy("load_date").agg(*added_aggs),
            ]
            self._finish(load, union_all(metrics))
            storage.release_materialized(incoming, keyed_records)
        storage.release_materialized(pending)

    def _unreceived(self, dated_feed: DataFrame, dates: list[date]) -> DataFrame:
        """Return the distinct rows for ``dates``, with ``copies`` counting the occurrences not yet received."""
        date_filter = build_date_filter("load_date", dates)
        row_counts = (
            dated_feed.filter(date_filter)
            .groupBy(*TRIP_FEED_SCHEMA.names, "load_date")
            .count()
        )
        receipt_key = F.struct(
            "submission_id", F.xxhash64(*TRIP_FEED_SCHEMA.names).alias("digest")
        )
        receipts = self.read("receipts", StructType.fromDDL(_RECEIPT_SCHEMA)).filter(
            date_filter
        )
        received_counts = receipts.groupBy("receipt").agg(
            F.sum("copies").alias("copies")
        )
        return (
            row_counts.withColumn("receipt", receipt_key)
            .join(received_counts, "receipt", "left")
            .withColumn("copies", F.expr("count - coalesce(copies, 0)"))
            .filter("copies > 0")
            .drop("count")
        )

    def _store(self, records: DataFrame, load: LoadContext) -> DataFrame:
        keyed_records = add_row_numbers(
            records, [*star.TRIP_SORT_COLUMNS, "spelling"], "tripid", load.first_id
        )
        self._write_load(
            load,
            keyed_records,
            star.build_trip_tables(
                cast_to_clean_schema(keyed_records, "tripid"), self.locations
            ),
        )
        return keyed_records

    def _finish(self, load: LoadContext, metrics: DataFrame) -> None:
        """Write the load's ledger entries, filling missing metrics with 0, and commit the load."""
        empty_ledger = storage.no_rows(self.spark, LEDGER_ENTRY_SCHEMA)
        storage.write_table(
            union_all([empty_ledger, metrics]).fillna(0).coalesce(1),
            self._folder("ledger", load.number),
        )
        load.draft.commit()


def _collect_file_paths(files: DataFrame) -> list[str]:
    return [
        storage.escape_glob_path(uri)
        for (uri,) in files.select("path").distinct().collect()
    ]


def _ensure_load_date(feed: DataFrame) -> DataFrame:
    """Derive ``load_date`` from ``received_at`` if missing. A feed partitioned by ``load_date`` already has it."""
    return (
        feed
        if "load_date" in feed.columns
        else feed.withColumn("load_date", F.to_date("received_at"))
    )


def _deduplicate_incoming_records(
    pending: DataFrame, time_formats: Sequence[str]
) -> DataFrame:
    """Return the distinct complete records, each with its earliest load date."""
    grouped_records = parse_complete_records(
        pending, "load_date", spellings=time_formats
    ).groupBy(*RECORD_COLUMNS)
    return storage.materialize(
        grouped_records.agg(F.min("load_date").alias("load_date")).select(
            "*", pickup_date()
        )
    )
