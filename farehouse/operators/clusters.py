"""Connected components and proximity clustering, without enumerating all pairs within a cluster."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.storage import materialize, release_materialized

# Block side, in multiples of the radius. A point alone in its block and away from the boundary is pruned early.
_BLOCK_SIZE_IN_RADII = 120
# The x and y cell indexes are packed into one bigint, which leaves 31 bits for each.
_CELL_SHIFT = 31


def connected_components(input_edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each node of the undirected edges ``a``-``b`` (bigints) with its ``component``.

    Each group of ``keys`` is a separate graph. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): every node merges into the neighbour with the smallest hash, which shrinks the
    graph by a constant fraction per iteration, so even a path of n nodes takes about log n iterations.
    """
    keys = list(keys)
    edges_df = materialize(
        input_edges_df.selectExpr(
            *keys, "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
    )
    mapping_dfs = []
    for iteration in count():
        # For a fixed seed, xxhash64 is collision-free on bigints.
        min_hash = F.expr(
            f"min(least(xxhash64({iteration}, a), xxhash64({iteration}, b))) AS merged"
        )
        mapping_df = materialize(
            edges_df.groupBy(*keys, F.col("a").alias("node")).agg(min_hash)
        )
        mapping_dfs.append(mapping_df)
        contracted_df = materialize(
            edges_df.join(
                mapping_df.selectExpr(*keys, "node AS a", "merged AS merged_a"),
                [*keys, "a"],
            )
            .join(
                mapping_df.selectExpr(*keys, "node AS b", "merged AS merged_b"),
                [*keys, "b"],
            )
            .selectExpr(*keys, "merged_a AS a", "merged_b AS b")
            .filter("a <> b")
            .distinct()
        )
        release_materialized(edges_df)
        edges_df = contracted_df
        if edges_df.isEmpty():
            release_materialized(edges_df)
            break

    labels_df = None
    for iteration, mapping_df in reversed(list(enumerate(mapping_dfs))):
        component_sql = f"struct({iteration} AS step, merged)"
        if labels_df is not None:
            mapping_df = mapping_df.join(
                labels_df.withColumnRenamed("node", "merged"), [*keys, "merged"], "left"
            )
            component_sql = f"coalesce(component, {component_sql})"
        labels_df = mapping_df.selectExpr(
            *keys, "node", f"{component_sql} AS component"
        )
    labels_df = materialize(labels_df)
    release_materialized(*mapping_dfs)
    return labels_df


def _drop_isolated_points(
    points_df: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Prune points that cannot have a neighbour within ``reach``. In practice this removes nearly all points."""
    block_size = (reach + 1) * _BLOCK_SIZE_IN_RADII
    block_window = Window.partitionBy(
        *keys, F.expr(f"x DIV {block_size}"), F.expr(f"y DIV {block_size}")
    )
    near_boundary_sql = " OR ".join(
        f"({axis} + {reach}) % {block_size} < {2 * reach}" for axis in "xy"
    )
    return points_df.withColumn("_near", F.sum("count").over(block_window)).filter(
        f"_near > 1 OR {near_boundary_sql}"
    )


def find_proximity_clusters(
    points_df: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Summarise clusters of two or more points, transitively linking points within ``reach`` on both axes.

    ``points_df`` has ``keys`` and the non-negative integers ``x`` and ``y``. The result has one row
    per cluster: its keys, ``size``, ``min_x``, ``max_x`` and ``min_y``.

    Points are bucketed into grid cells small enough that all points in a cell are linked. Only
    adjacent cells are then compared, and the number of distinct points per cell is bounded
    regardless of its row count.
    """
    keys = list(keys)
    cell_size = reach + 1
    cells_df = materialize(
        _drop_isolated_points(points_df.groupBy(*keys, "x", "y").count(), keys, reach)
        .groupBy(
            *keys,
            F.expr(
                f"shiftleft(x DIV {cell_size}, {_CELL_SHIFT}) + y DIV {cell_size} AS node"
            ),
        )
        .agg(
            F.sum("count").alias("size"), F.expr("collect_list(struct(x, y)) AS points")
        )
    )
    x_stride = 1 << _CELL_SHIFT
    forward_neighbours_sql = f"explode(array(node + 1, node + {x_stride - 1}, node + {x_stride}, node + {x_stride + 1}))"
    within_radius_sql = f"exists(points, p -> exists(others, q -> greatest(abs(p.x - q.x), abs(p.y - q.y)) <= {reach}))"
    edges_df = (
        cells_df.selectExpr(
            *keys, "node AS a", "points", f"{forward_neighbours_sql} AS b"
        )
        .join(cells_df.selectExpr(*keys, "node AS b", "points AS others"), [*keys, "b"])
        .filter(within_radius_sql)
    )
    return (
        cells_df.join(connected_components(edges_df, keys), [*keys, "node"], "left")
        .groupBy(
            *keys,
            F.expr(
                "coalesce(component, struct(-1 AS step, node AS merged)) AS cluster"
            ),
        )
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("min(array_min(points.x)) AS min_x"),
            F.expr("max(array_max(points.x)) AS max_x"),
            F.expr("min(array_min(points.y)) AS min_y"),
        )
        .filter("size > 1")
        .drop("cluster")
    )
