"""Small-file compaction for date-partitioned Parquet tables.

Rows from partitions with too many files are written to a staging copy next to the table, tagged with their
source file, and verified. Spark's partition overwrite then replaces only those partitions from the staging
copy, and they are verified again before the copy is deleted.

After an interrupted run, the staging copy is used for recovery. A partition that still has all its source
files is intact. Any other is restored from the copy, together with files appended since the interruption.
Appended files are those that are not source files and don't have the interrupted run's file name prefix.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.functions.values import quoted
from farehouse.operators.frames import create_literal_df, union_all
from farehouse.operators.incremental import collect_distinct_dates, build_date_filter
from farehouse.operators.profiling import hash_row

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

_CONFIRMED, _SETTLED = "_CONFIRMED", "_SETTLED"
# Metadata columns that the staging copy stores in addition to the table's columns.
_SOURCE_COLUMNS = ("_source", "_source_bytes", "_source_row")
_DESTINATION_COLUMNS = ("_file_name", "_file")


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table at ``path``, partitioned into ``<column>=<date>`` directories."""

    spark: SparkSession
    path: str
    column: str

    def folder_sizes(self) -> DataFrame:
        """Return the number of ``files`` and ``bytes`` per partition, without opening any file."""
        return (
            self._listing()
            .groupBy(self.column)
            .agg(F.count("*").alias("files"), F.sum("_bytes").alias("bytes"))
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
        """Compact partitions with more than ``1 + 2 * bytes / target_bytes`` files and return their dates.

        Rows are unchanged and stay in their partition, and other partitions aren't read. Concurrent writes are
        not supported; if one is detected before the overwrite, this raises and replaces nothing. After an
        interrupted run, files may be appended, but compaction must be rerun before the table is read.
        """
        if target_bytes < 1:
            raise ValueError("target_bytes must be positive")
        self._finish_stopped_run(target_bytes)
        needs_compaction = F.col("files") > 1 + 2 * F.col("bytes") / target_bytes
        compacted_dates = set()
        # Merging tiny files can shrink a partition so much that it still exceeds the file count threshold.
        while partitions := self.folder_sizes().filter(needs_compaction).collect():
            file_counts = {day: -(-size // target_bytes) for day, _, size in partitions}
            listing_df = self._listing()
            self._replace(
                _add_source_metadata(self._folders(list(file_counts))),
                file_counts,
                listing_df,
                f"part-{uuid.uuid4().hex}",
            )
            compacted_dates.update(file_counts)
        return sorted(compacted_dates)

    def _listing(self) -> DataFrame:
        """List the data files as of this call, regardless of when the result is evaluated."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        partition_date = F.try_to_date(
            F.regexp_extract("path", f"/{self.column}=([^/]+)/[^/]+$", 1)
        ).alias(self.column)
        metadata_exprs = (
            "_metadata.file_path AS _path",
            "_metadata.file_name AS _name",
            "length AS _bytes",
        )
        return files_df.select(partition_date, *map(F.expr, metadata_exprs)).dropna()

    def _read(self, paths: list[str]) -> DataFrame:
        """Read the given files or directories, merging their schemas."""
        return self.spark.read.options(basePath=self.path, mergeSchema=True).parquet(
            *paths
        )

    def _folders(self, dates: list[date]) -> DataFrame:
        return self._read([f"{self.path}/{self.column}={day}" for day in dates])

    def _copy(self, step: int) -> str:
        return f"{self.path.rstrip('/')}_compacting/step={step}"

    def _steps(self) -> list[int]:
        return sorted(
            map(
                int,
                storage.list_partition_values(
                    self.spark, self._copy(0).rpartition("/")[0], "step"
                ),
            )
        )

    def _settle(self, steps: list[int]) -> None:
        for step in steps:
            storage.mark(self.spark, f"{self._copy(step)}/{_SETTLED}")

    def _dealt(self, df: DataFrame, file_counts: dict[date, int]) -> DataFrame:
        """Assign each row an output file by hashing its source position, so duplicate rows are distributed too."""
        file_ranges, first_file_id = [], 0
        for day, num_files in file_counts.items():
            file_ranges.append((day, first_file_id, num_files))
            first_file_id += num_files
        file_ranges_df = create_literal_df(
            self.spark,
            file_ranges,
            f"{quoted(self.column)} date, _first int, _files int",
        )
        file_id_sql = (
            "int(_first + pmod(xxhash64(_source, _source_row), _files)) AS _file"
        )
        return df.join(file_ranges_df, self.column).selectExpr(
            *map(quoted, df.columns), file_id_sql
        )

    def _replace(
        self,
        df: DataFrame,
        file_counts: dict[date, int],
        listing_df: DataFrame,
        file_prefix: str,
    ) -> None:
        """Overwrite partitions with ``df``, split by ``file_counts``. Raise if they have files not in ``listing_df``."""
        previous_steps = self._steps()
        step = max(previous_steps, default=-1) + 1
        dates = list(file_counts)
        assigned_df = self._dealt(df, file_counts).withColumn(
            "_file_name", F.lit(file_prefix)
        )
        with storage.staging_table(assigned_df, self._copy(step)) as staged_df:
            self._confirm(df, staged_df)
            if (
                is_unmodified := self._listing()
                .filter(build_date_filter(quoted(self.column), dates))
                .exceptAll(listing_df)
                .isEmpty()
            ):
                storage.mark(self.spark, f"{self._copy(step)}/{_CONFIRMED}")
                self._settle(previous_steps)
                compacted_df = staged_df.repartitionById(
                    sum(file_counts.values()), "_file"
                ).drop(*_SOURCE_COLUMNS, *_DESTINATION_COLUMNS)
                storage.replace_partitions(
                    compacted_df, self.path, [self.column], file_prefix
                )
                self._confirm(
                    staged_df,
                    self._folders(
                        collect_distinct_dates(staged_df, self.column) or dates
                    ),
                )
                self._settle([step])
        if not is_unmodified:
            raise RuntimeError(
                f"{self.path} was written to while it was being compacted; nothing was replaced"
            )

    def _confirm(self, expected_df: DataFrame, actual_df: DataFrame) -> None:
        """Raise if the row count or checksum of any partition differs between the two DataFrames."""
        checksum = F.sum(
            hash_row(expected_df.drop(*_SOURCE_COLUMNS, *_DESTINATION_COLUMNS).columns)
        )
        summary_dfs = [
            df.groupBy(self.column).agg(F.count("*"), checksum)
            for df in (expected_df, actual_df)
        ]
        expected, actual = storage.run_concurrently(
            self.spark, *(summary_df.collect for summary_df in summary_dfs)
        )
        if mismatches := set(expected) ^ set(actual):
            raise RuntimeError(
                f"compacting {self.path} would change the rows of {min(mismatches)[0]}"
            )

    def _stopped_copy(self) -> DataFrame | None:
        """Return the latest verified staging copy, or None if there is none or its overwrite was also verified."""
        for path in map(self._copy, reversed(self._steps())):
            if storage.is_write_complete(self.spark, path) and storage.exists(
                self.spark, f"{path}/{_CONFIRMED}"
            ):
                return (
                    None
                    if storage.exists(self.spark, f"{path}/{_SETTLED}")
                    else self.spark.read.parquet(path)
                )
        return None

    def _finish_stopped_run(self, target_bytes: int) -> None:
        if (staged_df := self._stopped_copy()) is None:
            return
        listing_df, [file_prefix] = (
            self._listing(),
            staged_df.agg(F.max("_file_name")).first(),
        )
        source_files_df = staged_df.selectExpr(
            quoted(self.column), "_source AS _name", "_source_bytes AS _bytes"
        ).distinct()
        if incomplete_dates := collect_distinct_dates(
            source_files_df.join(listing_df, source_files_df.columns, "left_anti"),
            self.column,
        ):
            is_incomplete = build_date_filter(quoted(self.column), incomplete_dates)
            other_files_df = listing_df.filter(
                is_incomplete & ~F.col("_name").startswith(file_prefix)
            )
            appended_files_df = other_files_df.join(
                source_files_df, [self.column, "_name"], "left_anti"
            )
            paths = [
                storage.escape_glob_path(uri)
                for (uri,) in appended_files_df.select("_path").collect()
            ]
            recovery_dfs = [
                staged_df.filter(is_incomplete).drop(*_DESTINATION_COLUMNS),
                *([_add_source_metadata(self._read(paths))] if paths else []),
            ]
            partition_sizes = (
                union_all([source_files_df.filter(is_incomplete), appended_files_df])
                .groupBy(self.column)
                .sum("_bytes")
                .collect()
            )
            self._replace(
                union_all(recovery_dfs),
                {day: -(-size // target_bytes) for day, size in partition_sizes},
                listing_df,
                file_prefix,
            )
        self._settle(self._steps())
        log.warning(
            "finished a stopped compaction of %s; the copies beside it are no longer needed",
            self.path,
        )


def _add_source_metadata(scan_df: DataFrame) -> DataFrame:
    fields = "file_name", "file_size", "row_index"
    return scan_df.selectExpr(
        "*",
        *(
            f"_metadata.{field} AS {name}"
            for field, name in zip(fields, _SOURCE_COLUMNS)
        ),
    )
