"""Select a duration model using expanding-window cross-validation by month."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.times import month_start_sql
from farehouse.models.regression import DURATION_MODEL, TripModel, save
from farehouse.operators.frames import create_literal_df
from farehouse.storage import (
    materialize,
    release_materialized,
    run_concurrently,
    write_table,
)

# Duration models in order of increasing complexity.
CANDIDATE_MODELS = {
    "distance": replace(DURATION_MODEL, categories=[]),
    "distance_and_hour": replace(DURATION_MODEL, categories=["hour_and_weekend"]),
    "distance_hour_and_zones": DURATION_MODEL,
}

_TRIAL_SCHEMA = "test_month date, candidate string, training_trips bigint, test_trips bigint, mae_s double"


def _get_training_sizes_by_month(examples_df: DataFrame) -> dict[date, int]:
    """Map each month after the first to the number of earlier trips. Collects only one row per month."""
    monthly_counts = sorted(examples_df.groupBy("month").count().collect())
    return dict(
        zip(
            (month for month, _ in monthly_counts[1:]),
            accumulate(count for _, count in monthly_counts),
        )
    )


def select_duration_model(
    trips: DataFrame,
    base_path: str,
    candidates: Mapping[str, TripModel] = CANDIDATE_MODELS,
) -> DataFrame:
    """Evaluate each candidate on every month but the first, training on all earlier months.

    Bad timestamps create months with only a few trips, which are unreliable as test or training data.
    ``overall_mae_s`` therefore weights each month by the smaller of its training and test set sizes.

    The candidate with the lowest overall error is refitted on all trips and saved to ``base_path/model``.
    Returns one row per month and candidate, also written to ``base_path/comparison``. With fewer than two
    months there is nothing to compare: the result is empty, and the first candidate is saved if there
    are any trips.
    """
    spark = trips.sparkSession
    # All candidates use subsets of the full model's features, so they share one table. Sorting by
    # month lets Parquet skip the data that a given fold doesn't need.
    examples_df = DURATION_MODEL.examples(
        trips, f"{month_start_sql('pickup_time')} AS month"
    )
    examples_df = materialize(examples_df.sortWithinPartitions("month"))
    training_sizes = _get_training_sizes_by_month(examples_df)

    def evaluate_fold(name: str, month: date) -> tuple:
        candidate = candidates[name]
        pipeline_model = candidate.fit(examples_df.filter(F.col("month") < month))
        predictions_df = candidate.predict(
            pipeline_model, examples_df.filter(F.col("month") == month), "outcome"
        )
        return (
            month,
            name,
            training_sizes[month],
            *predictions_df.selectExpr(
                "count(*)", "avg(abs(outcome - predicted_s))"
            ).first(),
        )

    fold_results = run_concurrently(
        spark,
        *[
            partial(evaluate_fold, name, month)
            for name in candidates
            for month in training_sizes
        ],
    )
    candidate_window = Window.partitionBy("candidate")
    weight = F.least("training_trips", "test_trips")
    weighted_mae = F.sum(F.col("mae_s") * weight).over(candidate_window) / F.sum(
        weight
    ).over(candidate_window)
    errors_df = create_literal_df(spark, fold_results, _TRIAL_SCHEMA).withColumn(
        "overall_mae_s", weighted_mae
    )
    best_name = (
        errors_df.orderBy("overall_mae_s", "candidate").first().candidate
        if fold_results
        else next(iter(candidates))
    )
    if not examples_df.isEmpty():
        save(candidates[best_name].fit(examples_df), f"{base_path}/model")
    release_materialized(examples_df)
    return write_table(
        errors_df.withColumn("selected", F.col("candidate") == best_name),
        f"{base_path}/comparison",
    )
