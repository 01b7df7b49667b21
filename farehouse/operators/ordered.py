"""Order-dependent operators that avoid sorting a whole table or group in a single task.

A plain window function sends each window partition to one task. These operators split the ordering
into blocks, process the blocks in parallel, and propagate one summary row per block between them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.values import quoted
from farehouse.operators.frames import null_safe_join
from farehouse.storage import materialize


def _sort_by_range_partition(
    rows: DataFrame, order_by: Sequence[str | Column], *columns: str
) -> DataFrame:
    """Sort and materialize the rows with their partition id (``_task``) and an increasing row id (``_slot``).

    Range partitioning uses the full sort key, so a skewed leading value is spread over many tasks. The
    boundaries come from sampling, so the result is materialized to keep them consistent across readers.
    """
    position_exprs = [
        "spark_partition_id() AS _task",
        "monotonically_increasing_id() AS _slot",
    ]
    return materialize(rows.orderBy(*order_by).selectExpr(*position_exprs, *columns))


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Prepend a column of consecutive, globally ordered row numbers beginning at ``start``.

    Apart from the sort, this needs only one count per partition. The numbers are stable across
    readers and task retries. Order by all columns to make them independent of the input order
    as well.

    ``keep`` selects the columns that are materialized and returned.
    """
    columns = [quoted(column) for column in keep or rows.columns]
    sorted_df = _sort_by_range_partition(rows, order_by, *columns)
    partition_stats = sorted(
        sorted_df.groupBy("_task").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += row_count
    # A single string literal parses quickly for any number of partitions and is constant-folded into an array.
    offset_sql = (
        f"CAST(split('{','.join(map(str, offsets))}', ',') AS ARRAY<BIGINT>)[_task]"
    )
    return sorted_df.selectExpr(f"_slot + {offset_sql} AS {quoted(name)}", *columns)


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weight_column: str,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``running`` sum and group ``total`` of the weights."""
    sorted_df = _sort_by_range_partition(rows, [*keys, *order_by], "*")
    offset_window = Window.partitionBy(*keys).orderBy("_task")
    offsets_df = (
        sorted_df.groupBy(*keys, "_task")
        .agg(
            F.sum(weight_column).alias("_weight"),
            F.count("*").alias("_rows"),
            F.min("_slot").alias("_first_slot"),
        )
        .select(
            *keys,
            "_task",
            (
                F.sum("_rows").over(offset_window) - F.expr("_rows + _first_slot - 1")
            ).alias("_shift"),
            (F.sum("_weight").over(offset_window) - F.col("_weight")).alias("_before"),
            F.sum("_weight").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    local_running_sum = F.sum(weight_column).over(
        Window.partitionBy(*keys, "_task").orderBy("_slot")
    )
    return null_safe_join(sorted_df, offsets_df, [*keys, "_task"]).select(
        *map(quoted, rows.columns),
        F.expr("_slot + _shift AS position"),
        (local_running_sum + F.col("_before")).alias("running"),
        "total",
    )


def compute_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    wanted: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
    few_values: bool = False,
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    ``histogram_df`` has one row per group and value with its ``count``, so duplicate values are
    aggregated before any shuffle. ``wanted`` maps output column names to percentiles (0-100), and
    ``extra_aggs`` are additional aggregates over the histogram.

    By default, a large group is ranked across many tasks. ``few_values`` ranks each group in a single
    task, which is faster; set it only when the values come from a small fixed range.
    """
    if few_values:
        group_window = Window.partitionBy(*keys)
        ranked_df = histogram_df.select(
            "*",
            F.sum("count").over(group_window.orderBy(value_column)).alias("running"),
            F.sum("count").over(group_window).alias("total"),
        )
    else:
        ranked_df = add_running_total(histogram_df, keys, [value_column], "count")
    percentile_aggs = [
        F.expr(
            f"min(IF(running * 100 >= total * {int(percent)}, {value_column}, NULL)) AS {name}"
        )
        for name, percent in wanted.items()
    ]
    return ranked_df.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_column: str,
    value_column: str,
    block_size: int,
) -> DataFrame:
    """Add ``value_column`` to each event from its key's latest version at or before the event time.

    ``time_column`` is an integer in both DataFrames, and ``versions_df`` has at most one row per
    key and time. Events and versions are merged within blocks of ``block_size`` time units, and
    each block is seeded with the latest version from earlier blocks. No intermediate step pairs an
    event with more than one version, and events before the first version get null.
    """
    block_id = F.expr(f"{time_column} DIV {int(block_size)}")
    events_df = events_df.withColumn("_block", block_id)
    versions_df = versions_df.select(
        key, time_column, value_column, block_id.alias("_block")
    )

    def forward_fill(window: Window, frame_end: int) -> Column:
        return F.last(value_column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    block_seeds_df = (
        versions_df.unionByName(
            events_df.select(key, "_block").distinct(), allowMissingColumns=True
        )
        .groupBy(key, "_block")
        .agg(F.max_by(value_column, time_column).alias(value_column))
        .withColumn(
            value_column, forward_fill(Window.partitionBy(key).orderBy("_block"), -1)
        )
    )
    # A seed row has a null time, so it sorts first in its block.
    block_window = Window.partitionBy(key, "_block").orderBy(time_column, "_is_event")
    return (
        events_df.withColumn("_is_event", F.lit(True))
        .unionByName(versions_df, allowMissingColumns=True)
        .unionByName(block_seeds_df, allowMissingColumns=True)
        .withColumn(value_column, forward_fill(block_window, Window.currentRow))
        .filter("_is_event")
        .drop("_block", "_is_event")
    )
