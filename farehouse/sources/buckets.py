"""Parquet tables bucketed and sorted by a key, so that joins and aggregations on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog. Each table is registered as an external table just long
enough to write or open it, so the files are self-contained and no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.functions.values import literal, quoted
from farehouse.storage import materialize, qualify_path

ROWS_PER_BUCKET = 1_000_000
# The largest power of two that Spark allows. Past this limit, buckets get larger and span multiple files.
MAX_BUCKETS = 2**16


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Return the smallest sufficient power of two, so Spark can still align tables with different bucket counts."""
    min_buckets = max(-(-rows // rows_per_bucket), 1)
    return min(2 ** (min_buckets - 1).bit_length(), MAX_BUCKETS)


def compute_bucket_count(
    current_buckets: int, rows: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> int:
    """Return ``current_buckets`` until buckets exceed twice their target size, then grow the count at least 4x,
    up to Spark's limit. This keeps the total cost of rebucketing proportional to the table size.
    """
    return (
        required
        if (required := bucket_count(rows, rows_per_bucket))
        > min(2 * current_buckets, MAX_BUCKETS - 1)
        else current_buckets
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"farehouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _save_bucketed_table(
    rows: DataFrame, path: str, key: str, num_buckets: int
) -> None:
    writer = rows.write.bucketBy(num_buckets, key).sortBy(key)
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(rows.sparkSession, path)
        )


def write_bucketed(rows: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a bucketed table to a new directory. Rebalance, unlike repartition, splits skewed buckets across tasks."""
    _save_bucketed_table(
        rows.hint("rebalance", num_buckets, quoted(key)), path, key, num_buckets
    )


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize rows as a bucketed table without a shuffle. Each task writes one file per bucket it has rows for."""

    def write_and_reload(df: DataFrame, path: str) -> DataFrame:
        _save_bucketed_table(df, path, key, num_buckets)
        return read_bucketed(df.sparkSession, path, df.schema, key, num_buckets)

    return materialize(rows, write_and_reload)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory, or a glob of directories, written by ``write_bucketed`` with the same key and bucket count."""
    bucket_spec = f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {int(num_buckets)} BUCKETS"
    location = literal(qualify_path(spark, path))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_spec} LOCATION {location}"
        )
        return spark.table(table_name)
