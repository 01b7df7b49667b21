"""Iterative algorithms on weighted graphs, implemented as joins and aggregations.

Edges have ``src``, ``dst`` and ``weight`` columns, and node ids are bigints. Each loop materializes its
state to shared storage, which truncates lineage and limits recomputation after executor loss to one step.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import get_task_count, union_all
from farehouse.storage import materialize, release_materialized

_ITERATIONS_PER_CHECK = 12
# Upper bound on the variation in floating-point sums caused by task completion order.
_FLOAT_TOLERANCE = 1e-12


def _build_transitions(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float, num_nodes: int
) -> DataFrame:
    """Build the random walk's transition probabilities, routing teleports through a hub with a null id.

    The hub avoids an edge between every pair of nodes. Its self-loop retains half of its mass per
    iteration, which prevents oscillation without changing the relative scores of the real nodes.
    """
    out_weights_df = edges_df.groupBy("src").agg(F.sum("weight").alias("out"))
    return union_all(
        [
            edges_df.join(out_weights_df, "src").selectExpr(
                "src", "dst", f"{damping}D * weight / out AS p"
            ),
            nodes_df.selectExpr("node AS src")
            .join(out_weights_df, "src", "left")
            .selectExpr("src", f"IF(out IS NULL, 1D, 1 - {damping}D) AS p"),
            nodes_df.selectExpr("node AS dst", f"0.5D / {num_nodes} AS p"),
            nodes_df.sparkSession.range(1, numPartitions=1).selectExpr("0.5D AS p"),
        ]
    )


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return each ``node`` and its weighted PageRank ``score``, iterating until convergence.

    Dangling nodes (those without outgoing edges) teleport uniformly to all nodes.
    """
    num_nodes = nodes_df.count()
    if num_nodes == 0:
        return nodes_df.selectExpr("node", "0D AS score")
    transitions_df = materialize(
        _build_transitions(nodes_df, edges_df, damping, num_nodes)
    )
    scores_df = nodes_df.selectExpr("node", f"1D / {num_nodes} AS score")
    join_condition = F.expr("node <=> src")
    incoming_score = F.expr("sum(score * p) AS score")
    destination = F.expr("dst AS node")
    while True:
        previous_df = scores_df
        for _ in range(_ITERATIONS_PER_CHECK):
            scores_df = (
                scores_df.join(transitions_df, join_condition)
                .groupBy(destination)
                .agg(incoming_score)
            )
        scores_df = materialize(scores_df)
        signed_scores_df = scores_df.unionByName(
            previous_df.selectExpr("node", "-score AS score")
        )
        l1_delta, non_hub_mass = (
            signed_scores_df.groupBy("node")
            .agg(F.expr("sum(score) AS change"), F.expr("max(score) AS score"))
            .selectExpr("sum(abs(change))", "sum(IF(node IS NULL, 0, score))")
            .first()
        )
        release_materialized(previous_df)
        if l1_delta < tolerance:
            release_materialized(transitions_df)
            return scores_df.filter("node IS NOT NULL").withColumn(
                "score", F.col("score") / non_hub_mass
            )


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum total ``weight`` and the fewest ``hops`` that achieve it.

    Weights must be positive integers. Each iteration extends only the paths improved by the previous one.
    """
    # A shortest path has fewer hops than this, so weight and hops pack into one integer that sorts by both.
    base = edges_df.select("src").distinct().count() + 2
    edge_costs_df = edges_df.selectExpr(
        "src AS via", "dst", f"weight * {base} + 1 AS step"
    )
    paths_df = edge_costs_df.selectExpr(
        "via AS src", "dst", "step AS cost", "true AS improved"
    )
    num_tasks = get_task_count(edges_df)
    while not (frontier_df := paths_df.filter("improved")).isEmpty():
        extended_df = (
            frontier_df.selectExpr("src", "dst AS via", "cost")
            .repartition(num_tasks, "src")
            .join(edge_costs_df, "via")
            .filter("src <> dst")
            .selectExpr("src", "dst", "cost + step AS cost")
        )
        previous_df = paths_df
        paths_df = materialize(
            union_all(
                [
                    paths_df.selectExpr("src", "dst", "cost", "cost AS known"),
                    extended_df,
                ]
            )
            .groupBy("src", "dst")
            .agg(F.min("cost").alias("cost"), F.min("known").alias("known"))
            .selectExpr(
                "src", "dst", "cost", "known IS NULL OR cost < known AS improved"
            )
        )
        release_materialized(previous_df)
    return paths_df.selectExpr(
        "src", "dst", f"cost DIV {base} AS weight", f"int(cost % {base}) AS hops"
    )


def _find_best_moves(
    membership_df: DataFrame, edges_df: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    """Compute each node's modularity contribution (``part``) and the ``target`` and ``gain`` of its best move.

    A node's affinity to a community (``pull``) is the edge weight between them minus the weight expected
    from their degrees. A move's gain is twice the change in affinity, divided by the total weight.
    The candidates for each node are its neighbours' communities and a new, empty community.
    """
    volumes_df = membership_df.groupBy("community").agg(F.sum("degree").alias("volume"))
    with_volume_df = membership_df.join(volumes_df, "community")
    neighbours_df = with_volume_df.selectExpr(
        "node AS dst", "community AS target", "volume AS target_volume"
    )
    candidates_df = union_all(
        [
            edges_df.join(neighbours_df, "dst").selectExpr(
                "src AS node", "target", "target_volume", "weight"
            ),
            membership_df.selectExpr(
                "node",
                f"'{iteration}:' || node AS target",
                "0L AS target_volume",
                "0L AS weight",
            ),
        ]
    )
    affinity_sql = f"(weight - double(degree) * target_volume / {total_weight})"
    return (
        candidates_df.groupBy("node", "target", "target_volume")
        .agg(F.sum("weight").alias("weight"))
        .join(with_volume_df, "node")
        .groupBy("node", "community", "degree", "volume")
        .agg(
            F.expr("sum(IF(target = community, weight, 0)) AS inside"),
            F.expr(
                f"max(IF(target = community, NULL, struct({affinity_sql} AS pull, target))) AS best"
            ),
        )
        .selectExpr(
            "node",
            "community",
            "degree",
            "best.target",
            f"(inside - double(degree) * volume / {total_weight}) / {total_weight} AS part",
            f"2 * (best.pull - inside + double(degree) * (volume - degree) / {total_weight}) / {total_weight} AS gain",
        )
    )


def refine_communities(
    edges_df: DataFrame, initial_df: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Move nodes between communities until no single move improves modularity by more than ``tolerance``.

    ``edges_df`` lists each undirected edge in both directions, and ``initial_df`` assigns each ``node`` an
    initial ``community``. All moves with a positive gain are applied at once. They can conflict, so an
    iteration is accepted only if modularity increased, and is otherwise retried with the top quarter of
    its moves. A single move always succeeds, so the result is never worse than the initial assignment.

    Returns ``node``, ``degree`` and ``community``, which is the smallest node id in the community.
    """
    degrees_df = edges_df.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    candidate_df = degrees_df.join(initial_df, "node").selectExpr(
        "node", "degree", "'start:' || community AS community"
    )
    total_weight = edges_df.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return candidate_df.selectExpr("node", "degree", "node AS community")

    membership_df = candidate_df
    best_modularity = float("-inf")
    num_moves = 0
    for iteration in count():
        scored_df = materialize(
            _find_best_moves(candidate_df, edges_df, total_weight, iteration)
        )
        modularity, max_gain, num_improving = scored_df.selectExpr(
            "sum(part)", "max(gain)", "count_if(gain > 0)"
        ).first()
        if modularity > best_modularity + _FLOAT_TOLERANCE:
            release_materialized(membership_df)
            membership_df = scored_df
            best_modularity = modularity
            num_moves = num_improving
            if max_gain <= tolerance:
                break
        else:
            release_materialized(scored_df)
            num_moves = max(num_moves // 4, 1)
        moves_df = (
            membership_df.orderBy(F.desc("gain"), "node")
            .limit(num_moves)
            .selectExpr("node", "target AS moved_to")
        )
        candidate_df = membership_df.join(moves_df, "node", "left").selectExpr(
            "node", "degree", "coalesce(moved_to, community) AS community"
        )
    labels_df = membership_df.groupBy("community").agg(F.min("node").alias("least"))
    return membership_df.join(labels_df, "community").selectExpr(
        "node", "degree", "least AS community"
    )
