"""Read and write Parquet tables on any Hadoop-compatible file system.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they
survive the loss of the executor that computed them.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cache, partial
from typing import TypeVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

_SHARED_FOLDER = "spark.checkpoint.dir"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_ACTIONS = 12
# Recovery relies on static overwrites and _SUCCESS markers, so force both regardless of the session config.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Maps each DataFrame returned by ``materialize`` to its path. Only these tables can be released.
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(_SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(f"set {_SHARED_FOLDER} to a folder that all executors share")
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='farehouse-')}"


def resolve_output_folder(spark: SparkSession, requested: str | None = None) -> str:
    """Return the requested output path, defaulting to a unique path under the shared folder."""
    return (
        requested or f"{get_shared_folder(spark)}/farehouse-output-{uuid.uuid4().hex}"
    )


def _get_fs_and_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


@cache
def _get_scratch_folder(context: SparkContext, parent: str) -> str:
    """Return this application's scratch folder, which is deleted on exit."""
    folder = f"{parent}/farehouse-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def mark(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.createNewFile(hadoop_path)


def try_claim_marker(spark: SparkSession, path: str, prefix: str) -> bool:
    """Create a marker and return whether it won the race against sibling markers with the same prefix.

    Each writer lists the folder after creating its marker, so the later of two writers sees the earlier marker and
    deletes its own. No lock or rename is needed. Writers that see each other with equal timestamps both lose.
    """
    folder, _, name = path.rpartition("/")
    if not mark(spark, path):
        return False
    mtimes = get_modification_times(spark, folder)
    if all(
        mtime > mtimes[name]
        for other, mtime in mtimes.items()
        if other.startswith(prefix) and other != name
    ):
        return True
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    fs.delete(hadoop_path, False)
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without running a Spark job. Fail if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob_path(uri: str) -> str:
    """Decode a ``_metadata.file_path`` URI and escape its glob characters, since readers treat paths as globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def get_modification_times(spark: SparkSession, path: str) -> dict[str, datetime]:
    """Return the modification time of each direct child by name, or an empty dict if the path is missing."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {
        entry.getPath().getName(): datetime.fromtimestamp(
            entry.getModificationTime() / 1000, UTC
        )
        for entry in entries
    }


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions directly under a path, without running a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    if not fs.exists(hadoop_path):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
    return sorted(
        name.partition("=")[2] for name in names if name.startswith(f"{column}=")
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with an explicit schema, which skips schema inference and works without data files."""
    return spark.read.schema(schema).parquet(path)


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks run for it."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if the path does not exist."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else no_rows(spark, schema)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written files."""
    writer = rows.write.mode("overwrite").options(**_OVERWRITE_OPTIONS)
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily let each task keep one file writer open per output partition, up to ``partitions``.

    Otherwise a task buffers all its rows to sort them by partition. Spark only exposes this as a session-level
    setting, so it also applies to other writes that start in the meantime. It never changes which rows they write.
    """
    previous_limit = spark.conf.get(_MAX_FILE_WRITERS_KEY, None)
    if int(previous_limit or 0) > partitions:
        yield
        return
    # Add one because a task falls back to sorting as soon as it reaches the limit.
    spark.conf.set(_MAX_FILE_WRITERS_KEY, partitions + 1)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_MAX_FILE_WRITERS_KEY)
        else:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_limit)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], file_name: str = "part"
) -> None:
    """Overwrite only the partitions present in ``rows``, using ``file_name`` as the output file prefix."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("mapreduce.output.basename", file_name).partitionBy(
        *partition_by
    ).parquet(path)


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def materialize(
    rows: DataFrame,
    write_fn: Callable[[DataFrame, str], DataFrame] = _materialize_as_parquet,
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. ``write_fn`` writes it to a new folder and reads it back.

    Unlike an RDD checkpoint, the result is columnar and has accurate size statistics, so later steps
    benefit from column pruning and the planner broadcasts it only if it really is small.
    """
    spark = rows.sparkSession
    path = f"{_get_scratch_folder(spark.sparkContext, get_shared_folder(spark))}/{uuid.uuid4().hex}"
    materialized_df = write_fn(rows, path)
    _SCRATCH_TABLES[materialized_df] = path
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files behind DataFrames returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        if path := _SCRATCH_TABLES.pop(table, None):
            fs, hadoop_path = _get_fs_and_path(table.sparkSession.sparkContext, path)
            fs.delete(hadoop_path, True)


@contextmanager
def staging_table(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Stage rows at a path that must not exist yet. Delete it on success and keep it if the block raises."""
    rows.write.mode("errorifexists").options(**_OVERWRITE_OPTIONS).parquet(path)
    yield read_table(rows.sparkSession, path, rows.schema)
    # Delete the _SUCCESS marker first so a partially deleted table is never treated as complete.
    for path_to_delete in (f"{path}/_SUCCESS", path):
        fs, hadoop_path = _get_fs_and_path(
            rows.sparkSession.sparkContext, path_to_delete
        )
        fs.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_properties(step)) for step in steps]
    return [future.result() for future in futures]


def write_tables(
    tables: dict[str, DataFrame], get_path: Callable[[str], str]
) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    steps = [partial(write_table, df, get_path(name)) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *steps)))
