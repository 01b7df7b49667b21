"""Shared streaming utilities: exactly-once appends, deduplication and incremental aggregation.

A watermark would bound Spark's state by dropping late rows, but vendors send trips weeks late.
Without one, state would grow indefinitely, and a heavily duplicated record would skew a single task.
These streams therefore avoid the state store and keep their state in Parquet tables. Each micro-batch
reads only the days it affects and writes to partitions keyed by its batch ID, so replaying it is
idempotent.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.functions.times import month_start_sql
from farehouse.operators.incremental import (
    collect_distinct_dates,
    build_date_filter,
    filter_new_rows,
)


@dataclass(frozen=True)
class Batch:
    """Reads and writes the tables under a job's output folder for a single micro-batch."""

    spark: SparkSession
    output: str
    number: int

    def folder(self, table: str) -> str:
        return f"{self.output}/{table}/batch={self.number}"

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Write this batch's partition of a table and return the written rows."""
        return storage.write_table(df, self.folder(table))

    def _add(self, table: str, df: DataFrame, partition_col: str) -> None:
        """Write this batch's rows under ``<partition_col>=<date>/batch=<n>``, so each date can be read on its own."""
        batch_df = df.withColumn("batch", F.lit(self.number))
        storage.replace_partitions(
            batch_df, f"{self.output}/{table}", [partition_col, "batch"]
        )

    def _periods(
        self,
        table: str,
        template_df: DataFrame,
        partition_col: str,
        dates: Collection[date],
    ) -> DataFrame:
        """Read the date partitions written by ``_add``, including ``batch``, without listing any other partition."""
        root = f"{self.output}/{table}"
        schema = template_df.withColumn("batch", F.lit(0).cast("long")).schema
        existing_dates = set(
            storage.list_partition_values(self.spark, root, partition_col)
        ) & set(map(str, dates))
        if not existing_dates:
            return storage.no_rows(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(
            *(f"{root}/{partition_col}={value}" for value in sorted(existing_dates))
        ).select(*schema.names)

    def on_days(
        self, table: str, template_df: DataFrame, days: Collection[date]
    ) -> DataFrame:
        """Read the rows written by ``admit`` for the given days."""
        return self._periods(
            table, template_df, "month", [day.replace(day=1) for day in days]
        ).filter(build_date_filter("day", days))

    def admit(
        self, table: str, df: DataFrame, key_cols: Sequence[str], time_col: str
    ) -> DataFrame:
        """Deduplicate rows within this batch and against earlier batches, then append and return the new ones.

        Rows with the same key must be exact duplicates. In particular they must agree on ``time_col``,
        which determines the ``day`` and ``month`` used for storage and lookup.
        """
        days = collect_distinct_dates(df.selectExpr(f"date({time_col}) AS day"), "day")
        dated_df = df.distinct().selectExpr(
            "*", f"date({time_col}) AS day", f"{month_start_sql(time_col)} AS month"
        )
        seen_df = self.on_days(table, dated_df, days).filter(
            F.col("batch") < self.number
        )
        new_df = (
            filter_new_rows(dated_df, seen_df, key_cols) if self.number else dated_df
        )
        self._add(table, new_df.sortWithinPartitions("month", "day"), "month")
        return (
            self.on_days(table, dated_df, days)
            .filter(F.col("batch") == self.number)
            .drop("batch")
        )

    def restate(
        self,
        table: str,
        partials_df: DataFrame,
        time_col: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Incrementally update an aggregate table from this batch's partial aggregates.

        Store ``partials_df``, then recompute each affected day (based on ``time_col``) by applying
        ``merge_fn`` to all stored partials for those days. Other days are not listed, read or written.
        """
        dated_df = _rebalance_by_day(partials_df, time_col)
        if days := collect_distinct_dates(
            partials_df.selectExpr(f"date({time_col}) AS day"), "day"
        ):
            self._add(f"{table}_parts", dated_df, "day")
            self.replace_days(
                table,
                merge_fn(self._periods(f"{table}_parts", dated_df, "day", days)),
                time_col,
            )

    def replace_days(self, table: str, df: DataFrame, time_col: str) -> None:
        """Overwrite the table's ``day`` partitions that have rows in ``df``."""
        storage.replace_partitions(
            _rebalance_by_day(df, time_col), f"{self.output}/{table}", ["day"]
        )


def _rebalance_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add a ``day`` column and rebalance on it to avoid small files. Large days are still split across tasks."""
    return df.withColumn("day", F.expr(f"date({time_col})")).hint("rebalance", "day")


def run_stream(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, Batch], object],
    table: str,
    schema: str,
) -> DataFrame:
    """Run ``process_batch`` on every available uncommitted micro-batch, then return ``table``."""
    query = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(
                df, Batch(df.sparkSession, output_path, batch_id)
            )
        )
        .option("checkpointLocation", f"{output_path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return storage.read_or_empty(
        stream_df.sparkSession, f"{output_path}/{table}", schema
    ).drop("batch", "month", "day")
