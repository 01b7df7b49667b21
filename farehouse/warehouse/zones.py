"""Clean the zone lookup and join it to trips.

These joins do not use broadcast hints. The planner estimates the lookup's size from its files and
broadcasts it when it is below ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it uses a shuffle
join, and adaptive query execution splits the partitions skewed by hot zones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.cleaning import drop_invalid_rows
from farehouse.schemas import LOCATIONS_SCHEMA

ATTRIBUTE_COLUMNS = tuple(LOCATIONS_SCHEMA.names[1:])


def clean_locations(raw_df: DataFrame) -> DataFrame:
    """Return the complete lookup rows. Duplicates are kept so the uniqueness check can report them."""
    return drop_invalid_rows(raw_df.select(*LOCATIONS_SCHEMA.names))


def zones(raw_df: DataFrame) -> DataFrame:
    """Deduplicate the lookup to the lowest-sorting complete row per ``locationid`` so joins do not fan out."""
    min_attributes = F.expr(f"min(struct({', '.join(ATTRIBUTE_COLUMNS)})) AS least")
    return (
        clean_locations(raw_df)
        .groupBy("locationid")
        .agg(min_attributes)
        .selectExpr("locationid", "least.*")
    )


def at_pickup(
    df: DataFrame, lookup_df: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the lookup on ``pulocationid`` and add ``columns``, given as SQL expressions."""
    return df.join(
        lookup_df.selectExpr("locationid AS pulocationid", *columns),
        "pulocationid",
        how,
    )


def at_dropoff(
    df: DataFrame, lookup_df: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the lookup on ``dolocationid`` and add ``columns``, given as SQL expressions."""
    return df.join(
        lookup_df.selectExpr("locationid AS dolocationid", *columns),
        "dolocationid",
        how,
    )


def join_pickup_and_dropoff_zones(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner", **columns: str
) -> DataFrame:
    """Add ``pickup_<name>`` and ``dropoff_<name>`` columns for each ``name=lookup_column`` keyword argument."""
    pickup_exprs = [f"{column} AS pickup_{name}" for name, column in columns.items()]
    dropoff_exprs = [f"{column} AS dropoff_{name}" for name, column in columns.items()]
    return at_dropoff(
        at_pickup(df, lookup_df, *pickup_exprs, how=how),
        lookup_df,
        *dropoff_exprs,
        how=how,
    )
