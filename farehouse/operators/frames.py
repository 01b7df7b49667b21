"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from farehouse.functions.values import literal, quoted

_LARGE_SOURCE_MIN_SPLITS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{literal(label)} AS {label_column}", "*")
        for label, df in dfs_by_label.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), F.expr(join_condition)
    ).drop(*right_aliases.values())


def get_task_count(source_df: DataFrame) -> int:
    """Return the default parallelism or the source's partition count, whichever is greater.

    Adaptive query execution sizes partitions by bytes, which gives CPU-heavy stages too few tasks.
    """
    return max(
        source_df.sparkSession.sparkContext.defaultParallelism,
        source_df.rdd.getNumPartitions(),
    )


def repartition_if_small(df: DataFrame, source_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to process evenly across all cores, unless their source is large.

    A source with many splits already uses every core, and no single cell can be a large share of it.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    num_splits = source_df.rdd.getNumPartitions()
    return (
        df
        if num_splits >= max(num_cores, _LARGE_SOURCE_MIN_SPLITS)
        else df.repartition(max(num_cores, num_splits), *keys)
    )
