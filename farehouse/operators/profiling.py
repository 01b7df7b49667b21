"""Table profiling: shape, missing values, duplicates and value ranges. Each profile is a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from farehouse.functions.values import (
    is_float,
    literal,
    missing_sql,
    null_if_missing_sql,
    quoted,
)
from farehouse.operators.cleaning import count_copies

# A theta sketch of 2^14 hashes is exact up to that many values and has about 0.8% error beyond that.
_SKETCH_LG_K = 14


def _unpivot_metrics_sql(
    fields: Sequence[StructField], metrics_fn: Callable[[StructField], str]
) -> str:
    """Build a SQL generator expression that unpivots per-column metrics, given as ``x AS a, y AS b``, into rows."""
    structs = [
        f"struct({literal(f.name)} AS column_name, {metrics_fn(f)})" for f in fields
    ]
    return f"inline(array({', '.join(structs)}))"


def hash_row(columns: Sequence[str]) -> Column:
    """Build a row hash that is sensitive to null positions. Its sum is an order-independent table checksum."""
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in sorted(map(quoted, columns))
    )
    return F.expr(f"CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0))")


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def count_nulls_by_column(df: DataFrame) -> DataFrame:
    """Count SQL nulls and all missing values (including NaN and empty strings) per column."""
    return df.selectExpr(
        _unpivot_metrics_sql(
            df.schema.fields,
            lambda f: f"count_if({quoted(f.name)} IS NULL) AS null_count, "
            f"count_if({missing_sql(f)}) AS missing_count",
        )
    )


def count_distinct_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count per column, counting null as a value."""
    return df.selectExpr(
        _unpivot_metrics_sql(
            [df.schema[name] for name in columns],
            lambda f: f"count(DISTINCT struct({quoted(f.name)})) AS distinct_count",
        )
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, columns, columns with nulls and duplicate rows."""
    columns_with_nulls_sql = " + ".join(
        f"int(count_if({quoted(name)} IS NULL) > 0)" for name in df.columns
    )
    return count_copies(df, "_copies").selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{columns_with_nulls_sql} AS columns_with_missing",
        "coalesce(sum(_copies - 1), 0) AS repeated_rows",
    )


def _typed_value_sql(field: StructField) -> str:
    """Build SQL that puts a value in the bigint, double or string column for its type, to avoid lossy casts."""
    value_sql = null_if_missing_sql(field)
    is_integral = isinstance(field.dataType, IntegralType)
    return (
        f"bigint({value_sql if is_integral else 'NULL'}) AS whole, "
        f"double({value_sql if is_float(field) else 'NULL'}) AS fraction, "
        f"string({'NULL' if is_integral or is_float(field) else value_sql}) AS text"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, missing count, exact distinct count, top value frequency, minimum and maximum."""
    fields = df.schema.fields
    frequencies_df = (
        df.selectExpr(_unpivot_metrics_sql(fields, _typed_value_sql))
        .groupBy("column_name", "whole", "fraction", "text")
        .count()
        .withColumn(
            "missing", F.expr("whole IS NULL AND fraction IS NULL AND text IS NULL")
        )
    )
    metrics_df = frequencies_df.groupBy("column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(missing, count, 0)) AS missing_count"),
        F.expr("count(*) AS distinct_count"),
        F.expr("max(IF(missing, 0, count)) AS top_count"),
        F.expr("min(coalesce(double(whole), fraction)) AS min_number"),
        F.expr("max(coalesce(double(whole), fraction)) AS max_number"),
        F.expr("min(text) AS min_text"),
        F.expr("max(text) AS max_text"),
    )
    data_types_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        _unpivot_metrics_sql(
            fields, lambda f: f"{literal(f.dataType.simpleString())} AS data_type"
        )
    )
    count_columns = ["row_count", "missing_count", "distinct_count", "top_count"]
    return data_types_df.join(metrics_df, "column_name", "left").fillna(
        0, count_columns
    )


def estimate_distinct(df: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Return approximate distinct counts and exact missing counts per column, and for whole rows under ``*``.

    Only sketches are shuffled. A theta sketch depends only on the set of values, so duplicates and
    input order don't affect the estimate. Missing values in ``optional`` columns are not counted for ``*``.
    """
    fields = df.schema.fields
    whole_row_index = len(fields)
    metric_structs = [
        f"struct({literal(name)} AS column_name, "
        f"theta_sketch_estimate(theta_sketch_agg(hash_{i}, {_SKETCH_LG_K})) AS distinct_estimate, "
        f"count_if(gap_{i}) AS missing_count)"
        for i, name in enumerate([*df.columns, "*"])
    ]
    # Hashing the column hashes distinguishes (1, null) from (null, 1), which a single xxhash64 would not.
    row_hash_sql = f"xxhash64({', '.join(f'hash_{i}' for i in range(whole_row_index))})"
    row_missing_sql = " OR ".join(
        f"gap_{i}" for i, f in enumerate(fields) if f.name not in optional
    )
    return (
        df.selectExpr(
            *[
                f"xxhash64({null_if_missing_sql(f)}) AS hash_{i}"
                for i, f in enumerate(fields)
            ],
            *[f"{missing_sql(f)} AS gap_{i}" for i, f in enumerate(fields)],
        )
        .selectExpr(
            "*",
            f"{row_hash_sql} AS hash_{whole_row_index}",
            f"{row_missing_sql or 'false'} AS gap_{whole_row_index}",
        )
        .selectExpr(f"inline(array({', '.join(metric_structs)}))")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once, and whether their rows are exact duplicates or conflict."""
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .withColumn("conflicting", F.expr("distinct_rows > 1"))
    )
