"""Helpers for idempotent appends and overwrites of stored tables."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse import storage

_PUBLISHED_MARKER = "_PUBLISHED"


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the sorted distinct values of a date column. Their number depends on date range, not data volume."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def build_date_filter(column: str, dates: Iterable[date | str]) -> Column:
    """Build a filter on the given dates that allows partition and Parquet row group pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(set(dates)))
    return F.expr(f"{column} IN ({date_literals})" if date_literals else "false")


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Keys must not be null.

    An anti-join can only broadcast its right side, which here is the large one. Reducing it to the
    matching keys with a semi-join first lets a small batch be checked without shuffling the existing table.
    """
    matched_keys_df = existing_df.select(*keys).join(
        df.select(*keys), list(keys), "left_semi"
    )
    return df.join(matched_keys_df, list(keys), "left_anti").select(*df.columns)


def _list_staged_steps(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        map(int, storage.list_partition_values(spark, f"{path}_staged", "step"))
    )


def _publish(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the table or the affected partitions, then mark all staging copies as published."""
    if partition_by:
        storage.replace_partitions(df, path, partition_by)
    else:
        storage.write_table(df, path)
    for step in _list_staged_steps(df.sparkSession, path):
        storage.mark(df.sparkSession, f"{path}_staged/step={step}/{_PUBLISHED_MARKER}")


def overwrite_via_staging(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a table, or the partitions present in ``df``, with rows derived from that same table.

    The rows are first written in full to a staging copy under ``<path>_staged``, which is deleted
    at the end. If the job is interrupted during the overwrite, the staging copy remains and
    ``resume_staged_overwrite`` completes the overwrite from it.
    """
    steps = _list_staged_steps(df.sparkSession, path)
    with storage.staging_table(
        df, f"{path}_staged/step={steps[-1] + 1 if steps else 0}"
    ) as staged_df:
        _publish(staged_df, path, partition_by)


def resume_staged_overwrite(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> None:
    """Complete an interrupted ``overwrite_via_staging``. Call this before reading the table."""
    for step in _list_staged_steps(spark, path)[-1:]:
        staging_path = f"{path}_staged/step={step}"
        if storage.is_write_complete(spark, staging_path) and not storage.exists(
            spark, f"{staging_path}/{_PUBLISHED_MARKER}"
        ):
            _publish(
                storage.read_table(spark, staging_path, schema), path, partition_by
            )
