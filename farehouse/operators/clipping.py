"""Iterative sigma clipping: remove values too many standard deviations from their group's mean."""

from collections.abc import Callable
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import create_literal_df
from farehouse.storage import materialize

_RESULT_SCHEMA = (
    "key bigint, size bigint, kept bigint, passes int, mean double, max bigint"
)

BoundsFn = Callable[[int, int, int], tuple[int, int]]


def _make_bounds_fn(num_sigmas: int) -> BoundsFn:
    """Build a function that computes inclusive integer bounds from a group's count, sum and sum of squares.

    Python integer arithmetic is exact, so a value exactly on a bound is retained. The closure is
    serialized by value, so executors don't need to import this package.
    """

    def compute_bounds(row_count: int, total: int, sum_squares: int) -> tuple[int, int]:
        scaled_margin = isqrt(num_sigmas**2 * (row_count * sum_squares - total**2))
        return (
            -((scaled_margin - total) // row_count),
            (total + scaled_margin) // row_count,
        )

    return compute_bounds


def _clip_small_groups(histogram_df: DataFrame, bounds_fn: BoundsFn) -> DataFrame:
    """Run all passes for each group in a single task, using prefix sums of its sorted histogram."""

    def clip_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        exact_values = values.astype(object)
        counts = group["count"].to_numpy().astype(object)
        prefix_sums = [
            [0, *(counts * exact_values**power).cumsum()] for power in range(3)
        ]
        start, end, passes = 0, len(values), 0
        while True:
            row_count, total, sum_squares = (
                sums[end] - sums[start] for sums in prefix_sums
            )
            low, high = bounds_fn(row_count, total, sum_squares)
            if low <= values[start] and values[end - 1] <= high:
                break
            start = max(start, values.searchsorted(low))
            end = min(end, values.searchsorted(high, "right"))
            passes += 1
        return pa.table(
            {
                "key": group["key"][:1],
                "size": [prefix_sums[0][-1]],
                "kept": [row_count],
                "passes": pa.array([passes], pa.int32()),
                "mean": [total / row_count],
                "max": [values[end - 1]],
            }
        )

    return histogram_df.groupBy("key").applyInArrow(clip_group, _RESULT_SCHEMA)


def _clip_large_groups(
    histogram_df: DataFrame, group_sizes: dict[int, int], bounds_fn: BoundsFn
) -> DataFrame:
    """Run one distributed aggregation per pass for the few groups that are too large for a single task."""
    spark = histogram_df.sparkSession
    active_bounds = dict.fromkeys(group_sizes, (-(2**63), 2**63 - 1))
    results, passes = [], 0
    while active_bounds:
        bounds_df = create_literal_df(
            spark,
            [(key, *bounds) for key, bounds in active_bounds.items()],
            "key long, low long, high long",
        )
        # Safe to broadcast: there is one row per large group, which is tiny relative to the group itself.
        moments_df = (
            histogram_df.join(F.broadcast(bounds_df), "key")
            .filter("value BETWEEN low AND high")
            .selectExpr(
                "key",
                "value",
                "count",
                "CAST(count AS DECIMAL(38, 0)) * value AS total",
            )
            .groupBy("key")
            .agg(
                F.sum("count"),
                F.sum("total"),
                F.expr("sum(total * value)"),
                F.min("value"),
                F.max("value"),
            )
        )
        active_bounds = {}
        for (
            key,
            row_count,
            total,
            sum_squares,
            min_value,
            max_value,
        ) in moments_df.collect():
            low, high = bounds_fn(row_count, int(total), int(sum_squares))
            if low <= min_value and max_value <= high:
                results.append(
                    (
                        key,
                        group_sizes[key],
                        row_count,
                        passes,
                        int(total) / row_count,
                        max_value,
                    )
                )
            else:
                active_bounds[key] = max(low, min_value), min(high, max_value)
        passes += 1
    return create_literal_df(spark, results, _RESULT_SCHEMA)


def sigma_clip(
    df: DataFrame, num_sigmas: int = 3, values_per_task: int = 500_000
) -> DataFrame:
    """Sigma-clip the bigint ``value`` per bigint ``key`` until a pass removes no rows.

    Returns each key's original ``size``, the number of rows ``kept``, the number of ``passes`` that
    removed rows, and the ``mean`` and ``max`` of the remaining values. Rows are first aggregated into
    a histogram. A group with at most ``values_per_task`` distinct values is processed in one task;
    a larger group is aggregated across the cluster once per pass.
    """
    histogram_df = materialize(df.groupBy("key", "value").count())
    stats_df = histogram_df.groupBy("key").agg(
        F.sum("count").alias("size"), F.count("*").alias("width")
    )
    large_groups = dict(
        stats_df.filter(f"width > {int(values_per_task)}")
        .select("key", "size")
        .collect()
    )
    bounds_fn = _make_bounds_fn(num_sigmas)
    if not large_groups:
        return _clip_small_groups(histogram_df, bounds_fn)
    small_groups_df = histogram_df.filter(~F.col("key").isin(list(large_groups)))
    return _clip_small_groups(small_groups_df, bounds_fn).unionByName(
        _clip_large_groups(histogram_df, large_groups, bounds_fn)
    )
