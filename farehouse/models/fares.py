"""Estimate each vendor's meter tariff from trip data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.codes import STANDARD_RATE
from farehouse.functions.times import DURATION_S
from farehouse.warehouse.trips import IS_PLAUSIBLE

# Miles and minutes are treated as collinear when 1 - r^2 is at or below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_meter_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit each vendor's base fare, per-mile rate and per-minute rate by least squares on standard-rate trips.

    The fit needs only means and covariances, which a single aggregation computes for all
    vendors. The estimates are null when miles and minutes are collinear or either is constant.
    """
    variables = ["miles", "minutes", "fare"]
    moments = [f"avg({name}) AS {name}" for name in variables] + [
        f"covar_pop({x}, {y}) AS {x}_{y}"
        for i, x in enumerate(variables)
        for y in variables[i:]
    ]
    # Compare min and max because merging partial means can give a constant column a tiny nonzero variance.
    both_vary = "max(miles) > min(miles) AND max(minutes) > min(minutes) AS both_vary"
    variance_product = "miles_miles * minutes_minutes"
    determinant = f"{variance_product} - pow(miles_minutes, 2)"
    residual_variance = "fare_fare - per_mile * miles_fare - per_minute * minutes_fare"
    return (
        trips.filter(
            f"ratecodeid = {STANDARD_RATE} AND fare_amount > 0 AND {IS_PLAUSIBLE}"
        )
        .selectExpr(
            "vendorid",
            "distance AS miles",
            f"{DURATION_S} / 60 AS minutes",
            "fare_amount AS fare",
        )
        .groupBy("vendorid")
        .agg(F.count("*").alias("trips"), F.expr(both_vary), *map(F.expr, moments))
        .filter(F.col("trips") >= min_trips)
        .withColumn(
            "is_unique",
            F.expr(
                f"both_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * {variance_product}"
            ),
        )
        .withColumn("determinant", F.expr(f"IF(is_unique, {determinant}, NULL)"))
        .selectExpr(
            "*",
            "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
            "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant AS per_minute",
        )
        .selectExpr(
            "vendorid",
            "trips",
            "fare - per_mile * miles - per_minute * minutes AS base_fare",
            "per_mile",
            "per_minute",
            f"sqrt(IF({residual_variance} < 0, 0, {residual_variance})) AS rmse",
        )
    )
