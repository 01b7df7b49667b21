"""Measure feature drift between each day's new trips and the baseline the models were trained on.

Both sides are pre-aggregated to one count per feature and value before any shuffle. The distance
between two distributions can peak only at a value present in the day's data, so each day joins only
the matching baseline rows, and the cost of additional days depends only on their own distinct values.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.functions.times import DURATION_S
from farehouse.operators.frames import union_all
from farehouse.operators.ordered import add_running_total

# Numeric features use the Kolmogorov-Smirnov distance; categorical features use total variation distance.
NUMERIC_FEATURES = {
    "distance": "distance",
    "duration": DURATION_S,
    "fare_amount": "fare_amount",
    "total_amount": "total_amount",
}
CATEGORICAL_FEATURES = {
    "pulocationid": "pulocationid",
    "dolocationid": "dolocationid",
    "passengers": "passengers",
    "payment_type": "payment_type",
    "pickup_hour": "hour(pickup_time)",
}

# A double can't represent every 64-bit id exactly, so numeric and categorical values use separate columns.
_VALUE_COLUMNS = ["amount", "code"]
_DISTRIBUTION_SCHEMA = "feature string, amount double, code bigint, count bigint"
_REPORT_SCHEMA = (
    "load_date date, feature string, trips bigint, baseline_trips bigint, drift double"
)


def compute_distributions(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``count`` of clean trips grouped by ``group_cols``, feature and value."""
    feature_exprs = [
        (name, f"double({sql}) + 0D", "0L") for name, sql in NUMERIC_FEATURES.items()
    ]
    feature_exprs += [
        (name, "0D", f"bigint({sql})") for name, sql in CATEGORICAL_FEATURES.items()
    ]
    structs_sql = ", ".join(
        "struct('{}' AS feature, {} AS amount, {} AS code)".format(*fields)
        for fields in feature_exprs
    )
    return (
        trips.selectExpr(*group_cols, f"inline(array({structs_sql}))")
        .groupBy(*group_cols, "feature", *_VALUE_COLUMNS)
        .count()
    )


def _scaled_share_diff_sql(day_count: str, baseline_count: str) -> str:
    """Build SQL for the day's share minus the baseline's, scaled by both totals so sums are exact in any order."""
    day, baseline = (
        f"CAST({count} AS DECIMAL(18, 0))" for count in (day_count, baseline_count)
    )
    return f"({day} * CAST(baseline_trips AS DECIMAL(18, 0)) - {baseline} * CAST(total AS DECIMAL(18, 0)))"


def compute_drift(baseline_counts: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return the exact distance (0 to 1) from the baseline distribution for each feature and ``load_date``."""
    zero_counts = daily_counts.select(
        "feature", *_VALUE_COLUMNS, F.lit(0).alias("count")
    )
    padded_baseline = (
        union_all([baseline_counts, zero_counts])
        .groupBy("feature", *_VALUE_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    expected_df, observed_df = storage.run_concurrently(
        daily_counts.sparkSession,
        lambda: add_running_total(
            padded_baseline, ["feature"], _VALUE_COLUMNS, "count"
        ),
        lambda: add_running_total(
            daily_counts, ["load_date", "feature"], _VALUE_COLUMNS, "count"
        ),
    )
    expected_df = expected_df.filter("total > 0").selectExpr(
        "feature",
        *_VALUE_COLUMNS,
        "count AS baseline_count",
        "running AS baseline_running",
        "total AS baseline_trips",
    )
    cdf_diff_at_value = _scaled_share_diff_sql("running", "baseline_running")
    cdf_diff_before_value = _scaled_share_diff_sql(
        "running - count", "baseline_running - baseline_count"
    )
    return (
        observed_df.join(expected_df, ["feature", *_VALUE_COLUMNS])
        .groupBy(
            "load_date", "feature", F.col("total").alias("trips"), "baseline_trips"
        )
        .agg(
            F.expr(
                f"max(greatest({cdf_diff_at_value}, -{cdf_diff_before_value})) AS widest"
            ),
            F.expr(
                f"sum(greatest({_scaled_share_diff_sql('count', 'baseline_count')}, 0)) AS moved"
            ),
        )
        .withColumn(
            "gap",
            F.when(F.col("feature").isin(*NUMERIC_FEATURES), F.col("widest")).otherwise(
                F.col("moved")
            ),
        )
        .withColumn("drift", F.expr("least(double(gap) / trips / baseline_trips, 1D)"))
        .drop("widest", "moved", "gap")
    )


@dataclass(frozen=True)
class DriftMonitor:
    """Manage the ``baseline`` distributions and the date-partitioned ``drift`` report under ``base``."""

    spark: SparkSession
    base: str

    def start(self, trips: DataFrame) -> None:
        """Write the baseline distributions of ``trips`` unless a complete baseline already exists."""
        if not storage.is_write_complete(self.spark, f"{self.base}/baseline"):
            storage.write_table(compute_distributions(trips), f"{self.base}/baseline")

    def judge(self, trips: DataFrame) -> None:
        """Compute drift for clean trips by ``load_date`` and overwrite those partitions of the report."""
        baseline_counts = storage.read_table(
            self.spark, f"{self.base}/baseline", _DISTRIBUTION_SCHEMA
        )
        daily_counts = storage.materialize(compute_distributions(trips, "load_date"))
        storage.replace_partitions(
            compute_drift(baseline_counts, daily_counts),
            f"{self.base}/drift",
            ["load_date"],
        )
        storage.release_materialized(daily_counts)

    def report(self) -> DataFrame:
        report_df = storage.read_or_empty(
            self.spark, f"{self.base}/drift", _REPORT_SCHEMA
        )
        return report_df.select(
            "load_date", "feature", "trips", "baseline_trips", "drift"
        )
