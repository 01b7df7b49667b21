"""Rank trips by a multivariate anomaly score over route, distance, duration and charges.

Each trip is represented by features that are normally correlated. Its score is the Mahalanobis
distance from the inlier distribution, so a fare in the normal range still scores high when it
is inconsistent with the trip's distance and duration.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.geo import EARTH_RADIUS_MILES, haversine_distance
from farehouse.functions.times import trip_duration
from farehouse.operators.ordered import add_row_numbers
from farehouse.quality.trips import CHARGE_COLUMNS, find_coordinate_outliers
from farehouse.storage import materialize, release_materialized
from farehouse.warehouse.zones import join_pickup_and_dropoff_zones

# Feature expressions. If a zone is unknown or has outlier coordinates, the route falls back to the trip distance.
# Amounts are multiplied by the sign of the total, so a reversal scores the same as the charge it cancels.
_AMOUNT_SIGN_SQL = "IF(total_amount < 0, -1, 1)"
_MEASURES = {
    "route": "coalesce(straight_miles, distance)",
    "distance": "distance",
    "duration": "duration_s / 60",
    "fare": f"{_AMOUNT_SIGN_SQL} * fare_amount",
    "tip": f"{_AMOUNT_SIGN_SQL} * tip_amount",
    "surcharges": f"{_AMOUNT_SIGN_SQL} * (extra + tolls_amount + congestion_surcharge)",
    "itemisation": f"{_AMOUNT_SIGN_SQL} * (total_amount - ({' + '.join(CHARGE_COLUMNS)}))",
}
_OUTPUT_COLUMNS = [
    "vendorid",
    "pickup_time",
    "pulocationid",
    "dolocationid",
    "distance",
    "duration_s",
    "fare_amount",
    "tip_amount",
    "total_amount",
]
# Outliers inflate the covariance and mask themselves, so it is re-estimated from the trips
# whose score under the previous estimate is within this threshold.
_BULK_SCORE, _REFITS = 5.0, 2
# Assume about 10% noise in every feature, which also keeps the covariance matrix invertible.
_NOISE_VARIANCE = 0.01


def _estimate_mean_and_precision(
    features_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the mean vector and inverse covariance matrix of the features, or None for empty input."""
    feature_cols = [f"x_{name}" for name in _MEASURES]
    index_pairs = list(zip(*np.triu_indices(len(feature_cols))))
    means_sql = ", ".join(f"avg({name})" for name in feature_cols)
    products_sql = ", ".join(
        f"avg({feature_cols[i]} * {feature_cols[j]})" for i, j in index_pairs
    )
    mean, upper_triangle = features_df.selectExpr(
        f"array({means_sql})", f"array({products_sql})"
    ).first()
    if mean[0] is None:
        return None
    moments = np.zeros((len(feature_cols), len(feature_cols)))
    for (i, j), product in zip(index_pairs, upper_triangle):
        moments[i, j] = moments[j, i] = product
    covariance = (
        moments - np.outer(mean, mean) + _NOISE_VARIANCE * np.eye(len(feature_cols))
    )
    return np.array(mean), np.linalg.inv(covariance)


def _add_anomaly_scores(
    features_df: DataFrame, mean: np.ndarray, precision: np.ndarray
) -> DataFrame:
    """Add the Mahalanobis ``score`` and ``reason``, the feature least explained by the others."""
    deviations = [
        f"(x_{name} - ({feature_mean:.17e}))"
        for name, feature_mean in zip(_MEASURES, mean)
    ]
    weighted_sums = [
        " + ".join(
            f"({weight:.17e}) * {deviation}"
            for weight, deviation in zip(row, deviations)
        )
        for row in precision
    ]
    squared_distance = " + ".join(
        f"pull_{i} * {deviation}" for i, deviation in enumerate(deviations)
    )
    standardized_residuals = [
        f"struct(abs(pull_{i}) / {np.sqrt(precision[i, i]):.17e} AS size, '{name}' AS name)"
        for i, name in enumerate(_MEASURES)
    ]
    return features_df.selectExpr(
        "*", *[f"{expr} AS pull_{i}" for i, expr in enumerate(weighted_sums)]
    ).selectExpr(
        *features_df.columns,
        f"sqrt(abs({squared_distance})) AS score",
        f"greatest({', '.join(standardized_residuals)}).name AS reason",
    )


def rank_anomalies(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every trip with its anomaly ``score``, 1-based ``audit_rank`` and main ``reason``."""
    straight_miles = haversine_distance(
        ("pickup_lat", "pickup_lon"), ("dropoff_lat", "dropoff_lon"), EARTH_RADIUS_MILES
    )
    valid_zones = zones.join(find_coordinate_outliers(zones), "locationid", "left_anti")
    features_df = materialize(
        join_pickup_and_dropoff_zones(
            trips, valid_zones, how="left", lat="latitude", lon="longitude"
        )
        .select("*", trip_duration(), straight_miles.alias("straight_miles"))
        .selectExpr(
            *_OUTPUT_COLUMNS,
            *[f"asinh({expr}) AS x_{name}" for name, expr in _MEASURES.items()],
        )
    )
    model = _estimate_mean_and_precision(features_df) or (
        np.zeros(len(_MEASURES)),
        np.eye(len(_MEASURES)),
    )
    for _ in range(_REFITS):
        model = (
            _estimate_mean_and_precision(
                _add_anomaly_scores(features_df, *model).filter(
                    F.col("score") <= _BULK_SCORE
                )
            )
            or model
        )
    scored_df = _add_anomaly_scores(features_df, *model).select(
        *_OUTPUT_COLUMNS, "score", "reason"
    )
    ranked_df = add_row_numbers(
        scored_df, [F.desc("score"), *_OUTPUT_COLUMNS], "audit_rank", start=1
    )
    release_materialized(features_df)
    return ranked_df
