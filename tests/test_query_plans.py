"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from farehouse import storage
from farehouse.operators import ordered
from farehouse.plans import analytics, audits, steps
from tests.comparison import get_executed_plan


@pytest.mark.parametrize(
    "job",
    [
        analytics.revenue_rollup,
        analytics.route_duration_stats,
        analytics.route_detour_ratio,
        analytics.route_revenue_concentration,
        analytics.passenger_mix,
        analytics.card_tip_rates,
        analytics.borough_flow_matrix,
        analytics.peak_concurrent_trips,
        analytics.next_pickup_wait,
        analytics.shareable_trips,
        audits.data_dictionary_profile,
        audits.check_orphan_zones,
    ],
)
def test_trips_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, job
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return storage.materialize(df)

    monkeypatch.setattr(ordered, "materialize", record_plan_and_materialize)
    final_plan = get_executed_plan(job(spark, small_dir))
    combined_plan = "".join([*plans, final_plan])
    assert len(re.findall(r"FileScan parquet \[vendorid", combined_plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", combined_plan)


def test_cleaning_uses_one_shuffle_with_map_side_deduplication_and_filter_pushdown(
    spark, small_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_executed_plan(steps.filter_threshold(session, small_dir))
    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2
    assert "GreaterThan(trip_distance,10.0)" in plan and "ehail_fee" not in plan


def test_lookup_is_broadcast_only_below_threshold(spark, small_dir):
    assert "BroadcastHashJoin" in get_executed_plan(
        steps.join_pickup_zone(spark, small_dir)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in get_executed_plan(
        steps.join_pickup_zone(session, small_dir)
    )


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        storage.get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(storage, "_SHARED_FOLDER", "farehouse.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.get_shared_folder(spark)
