"""Test order-dependent operators against pure Python reference implementations."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from farehouse.operators.ordered import (
    as_of_join,
    add_row_numbers,
    compute_percentiles,
    add_running_total,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import make_df


@pytest.fixture
def many_tasks(spark):
    """Return a session with adaptive coalescing of shuffle partitions disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_row_numbers_are_contiguous_across_partitions_with_skewed_key(many_tasks):
    rng = random.Random(1)
    rows = [
        (rng.choice([5, 5, rng.randrange(100)]), rng.randrange(400))
        for _ in range(3000)
    ]
    numbered_df = add_row_numbers(
        make_df(many_tasks, rows, "a int, b int"), ["a", "b"], "n", start=7
    )
    assert sorted(collect_sorted_rows(numbered_df)) == [
        (n, *row) for n, row in enumerate(sorted(rows), 7)
    ]
    assert len(numbered_df.inputFiles()) == 8
    assert (
        numbered_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < len(rows) / 4
    )


def test_row_numbers_skip_empty_partitions(many_tasks):
    numbered_df = add_row_numbers(
        make_df(many_tasks, [(2,), (1,), (2,)], "a int"), [F.desc("a")], "n"
    )
    assert collect_sorted_rows(numbered_df) == [(0, 2), (1, 2), (2, 1)]


def test_running_totals_span_partitions_and_handle_null_keys(many_tasks):
    weights = list(range(-20, 80))
    rows = [(key, i, weight) for key in ("a", None) for i, weight in enumerate(weights)]
    totals_df = add_running_total(
        make_df(many_tasks, rows, "key string, i int, w long"), ["key"], ["i"], "w"
    )
    expected = [
        (key, i, weights[i], i + 1, running_total, sum(weights))
        for key in ("a", None)
        for i, running_total in enumerate(accumulate(weights))
    ]
    assert len(totals_df.inputFiles()) == 8
    assert_same_rows(collect_sorted_rows(totals_df), expected)


def test_percentiles_distribute_nearly_equal_values_across_partitions(many_tasks):
    histogram_df = many_tasks.range(1001).selectExpr(
        "'hot' AS key", "2.5D + id * 1e-12 AS x", "1L AS count"
    )
    median_df = compute_percentiles(histogram_df, ["key"], "x", {"median": 50})
    assert len(median_df.inputFiles()) == 8
    assert collect_sorted_rows(median_df) == [("hot", 2.5 + 500e-12)]


@pytest.mark.parametrize("few_values", [False, True])
def test_percentiles_use_nearest_rank(many_tasks, few_values):
    rng = random.Random(2)
    groups = {
        "one": [3.5],
        "even": [1.0, 2.0, 3.0, 4.0],
        "hot": [7.0] * 500 + [rng.gauss(0, 1e6) for _ in range(500)],
        None: [
            rng.choice([-1e300, -1e-9, 0.0, 1e-9, 1.0, 1.0000001, 1e300])
            for _ in range(100)
        ],
    }
    df = make_df(
        many_tasks,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    percentiles = {f"p{percent}": percent for percent in (0, 25, 50, 90, 99, 100)}
    result_df = compute_percentiles(
        df.groupBy("key", "x").count(), ["key"], "x", percentiles, few_values=few_values
    )
    assert {
        key: percentile_values
        for key, *percentile_values in collect_sorted_rows(result_df)
    } == {
        key: [
            sorted(values)[max(math.ceil(percent * len(values) / 100), 1) - 1]
            for percent in percentiles.values()
        ]
        for key, values in groups.items()
    }


def test_as_of_join_matches_latest_version_at_or_before_event(many_tasks):
    rng = random.Random(3)
    versions = {(rng.randrange(3), rng.randrange(-50, 300)): f"v{i}" for i in range(25)}
    events = [(rng.randrange(4), rng.randrange(-60, 400)) for _ in range(600)] + list(
        versions
    )

    def get_expected_version(key: int, time: int) -> str | None:
        candidates = [
            key_time
            for key_time in versions
            if key_time[0] == key and key_time[1] <= time
        ]
        return versions[max(candidates)] if candidates else None

    result_df = as_of_join(
        make_df(many_tasks, events, "key int, time long"),
        make_df(
            many_tasks,
            [(*key_time, name) for key_time, name in versions.items()],
            "key int, time long, name string",
        ),
        "key",
        "time",
        "name",
        block_size=10,
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*event, get_expected_version(*event)) for event in events],
    )
