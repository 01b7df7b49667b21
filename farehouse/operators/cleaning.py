"""Remove duplicates, rows with missing values and empty columns from any DataFrame."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.values import (
    any_missing_sql,
    missing_sql,
    null_if_missing_sql,
    quoted,
    is_valid_sql,
)


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, so that all missing values group together."""
    return df.selectExpr(
        *[
            f"{null_if_missing_sql(field)} AS {quoted(field.name)}"
            for field in df.schema
        ]
    )


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return distinct rows with their occurrence counts. Duplicates are pre-aggregated before the shuffle."""
    return (
        normalize_missing_values(df)
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias(count_col))
    )


def drop_missing_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null, NaN or empty string."""
    return df.filter(f"NOT {any_missing_sql(df.schema)}")


def drop_invalid_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a missing value or an out-of-range float."""
    return df.filter(" AND ".join(is_valid_sql(field) for field in df.schema))


def find_empty_columns(df: DataFrame) -> list[str]:
    """Return the columns whose values are all missing, using a single pass."""
    count_exprs = [f"count_if(NOT {missing_sql(field)})" for field in df.schema]
    non_missing_counts = df.selectExpr(f"array({', '.join(count_exprs)})").first()[0]
    return [name for name, count in zip(df.columns, non_missing_counts) if count == 0]


def drop_empty_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop columns whose values are all missing, except those in ``keep`` that downstream steps need.

    Run this before ``drop_missing_rows``; otherwise a single empty column causes every row to be dropped.
    """
    return df.drop(*[name for name in find_empty_columns(df) if name not in keep])
