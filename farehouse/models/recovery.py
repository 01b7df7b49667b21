"""Impute the missing codes, passenger counts and surcharges that cause cleaning to drop a trip.

A missing value is filled with the mode among clean trips with the same predictor values, or with the
overall mode when that group is too small. A single pass counts values per predictor group; both the
model and its accuracy are derived from those counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.functions.money import cents_sql
from farehouse.functions.spellings import parse_time_sql
from farehouse.functions.values import (
    any_missing_sql,
    missing_sql,
    null_if_missing_sql,
    is_valid_sql,
)
from farehouse.schemas import (
    CLEAN_COLUMN_NAMES,
    CLEAN_TRIP_SCHEMA,
    RAW_TIME_COLUMNS,
    TRIP_VALUES_SCHEMA,
)
from farehouse.warehouse.trips import cast_to_clean_schema, rename_raw_columns

_OTHER_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
_UNEXPLAINED_CENTS = " - ".join(map(cents_sql, ("total_amount", *_OTHER_CHARGES)))
_RECORD_TYPE_SQL = "sign(total_amount), sign(distance)"
_TARIFF_SQL = "abs(mta_tax), abs(improvement_surcharge), floor(2 * log2(1 + abs(fare_amount) / (1 + abs(distance))))"

# Imputable columns, in schema order, mapped to their predictors. No predictor uses an imputable column.
IMPUTATION_PREDICTORS = {
    "vendorid": _RECORD_TYPE_SQL,
    "store_and_fwd": _RECORD_TYPE_SQL,
    "ratecodeid": _TARIFF_SQL,
    "passengers": "weekday(date(pickup_time)) >= 5, hour(pickup_time) DIV 3",
    "payment_type": "sign(tip_amount), sign(total_amount)",
    "trip_type": _TARIFF_SQL,
    "congestion_surcharge": _UNEXPLAINED_CENTS,
}

_MIN_SUPPORT = 5
_HOLDOUT_MODULUS = 10


def select_imputable_rows(raw_df: DataFrame) -> DataFrame:
    """Return distinct rows missing only imputable values, cast to the clean schema with those values as null."""
    imputable_fields = [
        field
        for field in TRIP_VALUES_SCHEMA
        if CLEAN_COLUMN_NAMES.get(field.name, field.name) in IMPUTATION_PREDICTORS
    ]
    validity_conditions = [
        (
            f"({missing_sql(field)} OR {is_valid_sql(field)})"
            if field in imputable_fields
            else is_valid_sql(field)
        )
        for field in TRIP_VALUES_SCHEMA
    ]
    incomplete_df = raw_df.filter(
        " AND ".join([any_missing_sql(imputable_fields), *validity_conditions])
    )
    normalized_df = incomplete_df.selectExpr(
        *[
            f"{null_if_missing_sql(field)} AS {field.name}"
            for field in TRIP_VALUES_SCHEMA
        ]
    )
    parsed_df = normalized_df.distinct().withColumns(
        {name: F.expr(parse_time_sql(name)) for name in RAW_TIME_COLUMNS}
    )
    return cast_to_clean_schema(rename_raw_columns(parsed_df)).dropna(
        subset=["pickup_time", "dropoff_time"]
    )


def _count_values_by_predictor(trips: DataFrame) -> DataFrame:
    """Count trips per column, predictor hash and value. Trips with the same route and pickup time are held out together."""
    holdout_sql = f"pmod(xxhash64(pickup_time, pulocationid, dolocationid), {_HOLDOUT_MODULUS}) = 0 AS held_out"
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, xxhash64({predictors}) AS clue, string({name}) AS value)"
        for name, predictors in IMPUTATION_PREDICTORS.items()
    )
    unpivoted_df = trips.selectExpr(holdout_sql, f"inline(array({structs_sql}))")
    return unpivoted_df.groupBy(*unpivoted_df.columns).count()


def _compute_mode(counts: DataFrame, output_col: str, *group_cols: str) -> DataFrame:
    """Return the mode as ``output_col`` and the ``support`` per column and group. Ties go to the smallest value."""
    totals = counts.groupBy("column_name", *group_cols, "value").agg(
        F.sum("count").alias("count")
    )
    return totals.groupBy("column_name", *group_cols).agg(
        F.expr(f"min_by(value, struct(-count, value)) AS {output_col}"),
        F.expr("sum(count) AS support"),
    )


def _compute_column_modes(counts: DataFrame) -> DataFrame:
    return _compute_mode(counts, "usual").drop("support")


def _compute_conditional_modes(counts: DataFrame) -> DataFrame:
    return (
        _compute_mode(counts, "estimate", "clue")
        .filter(F.col("support") >= _MIN_SUPPORT)
        .drop("support")
    )


def _evaluate_accuracy(counts: DataFrame) -> DataFrame:
    """Return the per-column holdout accuracy of the model and of the overall-mode baseline."""
    train_counts = counts.filter("NOT held_out")
    return (
        counts.filter("held_out")
        .join(_compute_conditional_modes(train_counts), ["column_name", "clue"], "left")
        .join(_compute_column_modes(train_counts), "column_name", "left")
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS test_rows"),
            F.expr(
                "sum(IF(value = coalesce(estimate, usual), count, 0)) / sum(count) AS accuracy"
            ),
            F.expr(
                "sum(IF(value = usual, count, 0)) / sum(count) AS baseline_accuracy"
            ),
        )
    )


def _impute_missing_values(
    incomplete_df: DataFrame, conditional_modes: DataFrame, column_modes: dict[str, str]
) -> DataFrame:
    missing_cols_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in IMPUTATION_PREDICTORS
    )
    df = incomplete_df.selectExpr(
        "*", f"array_compact(array({missing_cols_sql})) AS filled"
    )
    for name, predictors in IMPUTATION_PREDICTORS.items():
        lookup_df = conditional_modes.filter(F.col("column_name") == name).select(
            "clue", "estimate"
        )
        fill_value = F.coalesce("estimate", F.lit(column_modes.get(name))).cast(
            CLEAN_TRIP_SCHEMA[name].dataType
        )
        df = df.withColumn("clue", F.expr(f"xxhash64({predictors})")).join(
            lookup_df, "clue", "left"
        )
        df = df.withColumn(name, F.coalesce(name, fill_value)).drop("clue", "estimate")
    return df if column_modes else df.limit(0)


def impute_incomplete_trips(
    raw_df: DataFrame, trips: DataFrame, base_path: str
) -> DataFrame:
    """Write ``recovered_trips``, where ``filled`` lists the imputed columns, and the model's ``accuracy``.

    Imputed values come from the same column of the clean ``trips``, so the result is empty if there are
    none. Accuracy is measured on a 10% holdout; the imputation itself uses all clean trips.
    """
    spark = raw_df.sparkSession
    counts = storage.materialize(_count_values_by_predictor(trips))
    conditional_modes, column_modes, _ = storage.run_concurrently(
        spark,
        lambda: storage.write_table(
            _compute_conditional_modes(counts), f"{base_path}/estimates"
        ),
        lambda: dict(_compute_column_modes(counts).collect()),
        lambda: storage.write_table(
            _evaluate_accuracy(counts), f"{base_path}/accuracy"
        ),
    )
    storage.release_materialized(counts)
    return storage.write_table(
        _impute_missing_values(
            select_imputable_rows(raw_df), conditional_modes, column_modes
        ),
        f"{base_path}/recovered_trips",
    )
