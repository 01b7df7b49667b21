"""Test iterative operators and the jobs that use them against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from farehouse import storage
from farehouse.functions.times import DURATION_S
from farehouse.operators import graphs
from farehouse.operators.clipping import sigma_clip
from farehouse.operators.clusters import connected_components, find_proximity_clusters
from farehouse.plans import analytics, audits
from farehouse.plans.inputs import Inputs
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import make_df

EDGES_SCHEMA = "src long, dst long, weight long"


def find_clusters(points: list[tuple], is_linked) -> list[list[tuple]]:
    """Return the connected components with at least two points, using `is_linked` to define edges."""
    components = [{i} for i in range(len(points))]
    for i, j in combinations(range(len(points)), 2):
        if components[i] is not components[j] and is_linked(points[i], points[j]):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        [points[i] for i in group]
        for group in {frozenset(group) for group in components}
        if len(group) > 1
    ]


def test_proximity_clusters_merge_transitively_across_cells_and_blocks(spark):
    rng = random.Random(1)
    points = [(1, rng.randrange(430, 530), rng.randrange(430, 530)) for _ in range(350)]
    points += (
        [(2, 3 * i, 600 - 3 * i) for i in range(60)]
        + [(2, 900, 900)] * 3
        + [(3, 479, 5), (3, 482, 8), (3, 0, 0)]
    )
    expected = [
        (
            group[0][0],
            len(group),
            min(p[1] for p in group),
            max(p[1] for p in group),
            min(p[2] for p in group),
        )
        for group in find_clusters(
            points,
            lambda p, q: p[0] == q[0] and max(abs(p[1] - q[1]), abs(p[2] - q[2])) <= 3,
        )
    ]
    result_df = find_proximity_clusters(
        make_df(spark, points, "key int, x long, y long"), ["key"], reach=3
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_near_duplicate_trip_clusters_match_reference(spark, awkward_dir):
    key_columns = [
        "vendorid",
        "pulocationid",
        "dolocationid",
        "distance",
        "total_amount",
    ]
    trips = collect_sorted_rows(
        Inputs(spark, awkward_dir).trips.select(
            "pickup_time", "dropoff_time", *key_columns
        )
    )

    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        return left[2:] == right[2:] and all(
            abs((left[i] - right[i]).total_seconds()) <= 30 for i in (0, 1)
        )

    expected = [
        (
            *group[0][2:],
            min(group)[0],
            max(group)[0],
            min(trip[1] for trip in group),
            len(group),
        )
        for group in find_clusters(trips, is_near_duplicate)
    ]
    assert len(expected) > 20
    assert_same_rows(
        collect_sorted_rows(audits.near_duplicate_trip_clusters(spark, awkward_dir)),
        expected,
    )


def clipped(key: int, values: list[int]) -> tuple:
    remaining, passes = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        max_squared_deviation = (
            9 * sum((value - mean) ** 2 for value in remaining) / len(remaining)
        )
        inliers = [
            value for value in remaining if (value - mean) ** 2 <= max_squared_deviation
        ]
        if len(inliers) == len(remaining):
            return key, len(values), len(remaining), passes, float(mean), max(remaining)
        remaining, passes = inliers, passes + 1


@pytest.mark.parametrize("values_per_task", [1000, 2])
def test_sigma_clip_is_exact_within_and_across_tasks(spark, values_per_task):
    rng = random.Random(2)
    groups = {
        1: [42],
        2: [100] * 9 + [9_000_000_007],
        3: [100] * 10 + [101],
        4: [int(rng.lognormvariate(6, 1)) for _ in range(300)] + [10**9, -(10**7)],
        -5: [7, 8, 9] * 3,
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key long, value long",
    )
    result_df = sigma_clip(df, values_per_task=values_per_task)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [clipped(key, values) for key, values in groups.items()],
    )


def test_trimmed_zone_durations_match_reference(spark, awkward_dir):
    durations_by_zone = defaultdict(list)
    for zone, seconds in collect_sorted_rows(
        Inputs(spark, awkward_dir).trips.selectExpr("pulocationid", DURATION_S)
    ):
        durations_by_zone[zone] += [seconds] * (seconds > 0)
    expected = [clipped(zone, values) for zone, values in durations_by_zone.items()]
    assert_same_rows(
        collect_sorted_rows(analytics.trimmed_zone_durations(spark, awkward_dir)),
        expected,
    )


def build_zone_graph(
    spark, data_dir: str
) -> tuple[dict[int, str], dict[tuple[int, int], list[int]]]:
    """Return each zone's borough and the trip durations for each route between distinct known zones."""
    inputs = Inputs(spark, data_dir)
    boroughs = dict(collect_sorted_rows(inputs.zones.select("locationid", "borough")))
    routes = defaultdict(list)
    for src, dst, seconds in collect_sorted_rows(
        inputs.trips.selectExpr("pulocationid", "dolocationid", DURATION_S)
    ):
        if src != dst and src in boroughs and dst in boroughs:
            routes[src, dst].append(seconds)
    return boroughs, routes


def solve_pagerank(
    nodes: list[int], weights: dict[tuple[int, int], int]
) -> list[float]:
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = adjacency / adjacency.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition.T, np.full(len(nodes), 0.15 / len(nodes))
    ).tolist()


@pytest.mark.parametrize("weights", [{}, {(1, 2): 3, (1, 3): 1, (3, 1): 2, (4, 2): 7}])
def test_pagerank_handles_dangling_and_isolated_nodes(spark, weights):
    nodes = [1, 2, 3, 4, 5]
    edges_df = make_df(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGES_SCHEMA
    )
    scores_df = graphs.pagerank(
        make_df(spark, [(node,) for node in nodes], "node long"), edges_df
    )
    assert_same_rows(
        collect_sorted_rows(scores_df), list(zip(nodes, solve_pagerank(nodes, weights)))
    )


def test_zone_pagerank_matches_reference(spark, awkward_dir):
    boroughs, routes = build_zone_graph(spark, awkward_dir)
    weights = {route: len(durations) for route, durations in routes.items()}
    expected = [
        (
            zone,
            sum(weight for (_, dst), weight in weights.items() if dst == zone),
            score,
        )
        for zone, score in zip(boroughs, solve_pagerank(list(boroughs), weights))
    ]
    assert_same_rows(
        collect_sorted_rows(analytics.zone_pagerank(spark, awkward_dir)), expected
    )


def compute_all_shortest_paths(
    weights: dict[tuple[int, int], int],
) -> dict[tuple[int, int], tuple[int, int]]:
    best = {edge: (weight, 1) for edge, weight in weights.items()}
    nodes = {node for edge in weights for node in edge}
    for via in nodes:
        for src, dst in [
            (a, b)
            for a in nodes
            for b in nodes
            if a != b and (a, via) in best and (via, b) in best
        ]:
            candidate = tuple(map(sum, zip(best[src, via], best[via, dst])))
            best[src, dst] = min(best.get((src, dst), candidate), candidate)
    return best


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    weights = {(i, i + 1): 1 for i in range(9)} | {
        (0, 4): 4,
        (2, 7): 6,
        (9, 0): 2,
        (20, 21): 5,
    }
    paths_df = graphs.shortest_paths(
        make_df(
            spark, [(*edge, weight) for edge, weight in weights.items()], EDGES_SCHEMA
        )
    )
    assert_same_rows(
        collect_sorted_rows(paths_df),
        [(*pair, *best) for pair, best in compute_all_shortest_paths(weights).items()],
    )


def test_fastest_zone_paths_match_reference(spark, awkward_dir):
    valid_durations = {
        route: sorted(seconds for seconds in durations if 60 <= seconds <= 10_800)
        for route, durations in build_zone_graph(spark, awkward_dir)[1].items()
    }
    median_durations = {
        route: seconds[(len(seconds) - 1) // 2]
        for route, seconds in valid_durations.items()
        if len(seconds) >= 3
    }
    expected = [
        (*pair, *best, median_durations.get(pair))
        for pair, best in compute_all_shortest_paths(median_durations).items()
    ]
    assert_same_rows(
        collect_sorted_rows(analytics.fastest_zone_paths(spark, awkward_dir)), expected
    )


def compute_modularity(edge_weights: Counter, communities: dict) -> float:
    total_weight = edge_weights.total()
    volumes = Counter()
    for (src, _), weight in edge_weights.items():
        volumes[communities[src]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in edge_weights.items()
        if communities[src] == communities[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_community_modularity_is_locally_optimal_and_no_worse_than_boroughs(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    boroughs, routes = build_zone_graph(spark, data_dir)
    edge_weights = Counter()
    for (src, dst), durations in routes.items():
        edge_weights.update({(src, dst): len(durations), (dst, src): len(durations)})
    rows = collect_sorted_rows(analytics.zone_communities(spark, data_dir))
    communities = {zone: community for zone, _, community in rows}

    assert {zone: degree for zone, degree, _ in rows} == {
        zone: sum(weight for (src, _), weight in edge_weights.items() if src == zone)
        for zone, _ in edge_weights
    }
    assert all(
        label == min(z for z in communities if communities[z] == label)
        for label in communities.values()
    )
    modularity = compute_modularity(edge_weights, communities)
    assert modularity >= compute_modularity(edge_weights, boroughs) - 1e-12
    targets = {*communities.values(), "alone"}
    assert (
        max(
            compute_modularity(edge_weights, communities | {zone: target})
            for zone in communities
            for target in targets
        )
        <= modularity + 0.001
    )


def test_refine_communities_merges_two_nodes_without_oscillating(spark):
    edges_df = make_df(spark, [(1, 2, 5), (2, 1, 5)], EDGES_SCHEMA)
    initial_df = make_df(spark, [(1, "a"), (2, "b")], "node long, community string")
    assert collect_sorted_rows(graphs.refine_communities(edges_df, initial_df)) == [
        (1, 5, 1),
        (2, 5, 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        audits.near_duplicate_trip_clusters,
        analytics.trimmed_zone_durations,
        analytics.zone_pagerank,
        analytics.fastest_zone_paths,
        analytics.zone_communities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_iterative_operators_clean_up_intermediate_scratch_tables(spark):
    def list_scratch_tables() -> set[Path]:
        return set(
            Path(storage.get_shared_folder(spark).removeprefix("file:")).glob(
                "farehouse-scratch-*/*"
            )
        )

    chain_df = make_df(spark, [(node, node + 1, 1) for node in range(6)], EDGES_SCHEMA)
    for run_operator in (
        lambda: connected_components(chain_df.toDF("a", "b", "w"), []),
        lambda: graphs.shortest_paths(chain_df),
    ):
        tables_before = list_scratch_tables()
        assert run_operator().count() > 0
        assert len(list_scratch_tables() - tables_before) == 1
