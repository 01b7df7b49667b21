"""Test that streaming output is independent of batch boundaries, arrival order, restarts and replays."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from farehouse.plans import catalog, streams
from farehouse.plans.inputs import Inputs
from farehouse.streaming import live, loading, monitors
from farehouse.streaming.batches import Batch
from tests import awkward
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.rows import (
    NOON,
    add_parquet_file,
    location,
    make_submission,
    make_trip,
    write_inputs,
    make_zones_df,
)

STATEMENTS = catalog.get_sql_statements()
STREAMS = catalog.get_module_jobs(streams)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_instalments(spark, folder: Path, name: str) -> None:
    tables = awkward.tables()
    source_table = "trip_files" if name == "stream_trip_files" else "trip_feed"
    rows = tables[source_table]
    output_dir = folder / "output"
    data_dir = write_inputs(folder / "data", **tables | {source_table: rows[0::3]})
    STREAMS[name](spark, data_dir, str(output_dir))
    add_parquet_file(data_dir, source_table, 1, rows[1::3])
    STREAMS[name](spark, data_dir, str(output_dir))
    delete_last_commit(output_dir)
    add_parquet_file(data_dir, source_table, 2, rows[2::3])
    result_df = STREAMS[name](spark, data_dir, str(output_dir))
    if name in STATEMENTS:
        assert_matches_sql(result_df, connect_duckdb(data_dir), STATEMENTS[name])
    else:
        assert_same_rows(
            collect_sorted_rows(result_df),
            collect_sorted_rows(STREAMS[name](spark, data_dir)),
        )


@pytest.fixture(scope="module")
def instalments(request, spark, tmp_path_factory):
    """Run the selected streaming jobs concurrently and return their futures, keyed by job name."""
    selected_streams = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_restarts_and_replays_change_nothing.__name__
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                run_in_instalments,
                spark.newSession(),
                tmp_path_factory.mktemp(name),
                name,
            )
            for name in selected_streams
        }


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_and_replays_change_nothing(instalments, name):
    instalments[name].result()


def make_feed_stream(spark, folder: Path, *batches: list[dict]):
    """Create a trip feed stream that reads each list of rows as a separate micro-batch."""
    for part, rows in enumerate(batches):
        add_parquet_file(folder, "trip_feed", part, rows)
    return Inputs(spark, str(folder)).stream("trip_feed", files_per_batch=1)


def make_trip_submission(
    submission_id: int,
    pickup_time: datetime = NOON,
    after: timedelta = timedelta(minutes=20),
    **overrides,
) -> dict:
    return make_submission(
        submission_id, pickup_time + after, make_trip(pickup_time, **overrides)
    )


def test_late_trip_merges_two_sessions(spark, tmp_path):
    first_batch = [
        make_trip_submission(i, NOON + timedelta(minutes=m))
        for i, m in enumerate([0, 5, 25, 30])
    ]
    late_trip_offset = timedelta(minutes=15)
    sessions_df = live.update_busy_sessions(
        make_feed_stream(
            spark,
            tmp_path,
            first_batch,
            [],
            [make_trip_submission(9, NOON + late_trip_offset)],
        ),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(sessions_df) == [
        (1, NOON, NOON + timedelta(minutes=30), 5, Decimal("54.00"))
    ]


def test_late_rows_split_outage_and_extend_backlog_across_midnight(spark, tmp_path):
    outage_start = NOON.replace(hour=20)
    outage_end = NOON.replace(hour=23, minute=58)
    batch_times = [
        [outage_start, outage_end],
        [outage_end + timedelta(minutes=9), outage_end + timedelta(minutes=10)],
        [NOON.replace(hour=22)],
    ]
    batches = [
        [
            make_submission(10 * i + j, received_at, make_trip())
            for j, received_at in enumerate(times)
        ]
        for i, times in enumerate(batch_times)
    ]
    outages_df = monitors.monitor_vendor_outages(
        make_feed_stream(spark, tmp_path, *batches), str(tmp_path / "out")
    )
    assert_same_rows(
        collect_sorted_rows(outages_df),
        [
            (2, outage_start, batch_times[2][0], 1),
            (2, batch_times[2][0], outage_end, 2),
        ],
    )


def test_late_charge_resolves_unmatched_reversal(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    reversal_batch = [make_trip_submission(1, total_amount=-10.8)]
    assert collect_sorted_rows(
        monitors.update_reversal_matches(
            make_feed_stream(spark, tmp_path, reversal_batch), output_dir
        )
    ) == [(1, None, Decimal("-10.80"))]
    add_parquet_file(
        tmp_path,
        "trip_feed",
        1,
        [make_trip_submission(2), make_trip_submission(3, after=timedelta(days=3))],
    )
    matches_df = monitors.update_reversal_matches(
        make_feed_stream(spark, tmp_path), output_dir
    )
    assert collect_sorted_rows(matches_df) == [(1, 2, Decimal("-10.80"))]


def test_batch_overwrites_only_affected_day_partitions(spark, tmp_path):
    output_dir = tmp_path / "out"
    live.daily_revenue(
        make_feed_stream(
            spark,
            tmp_path,
            [make_trip_submission(1), make_trip_submission(2, datetime(2020, 7, 1))],
        ),
        str(output_dir),
    )
    june_files = sorted((output_dir / "daily_revenue" / f"day={NOON.date()}").iterdir())
    add_parquet_file(
        tmp_path, "trip_feed", 1, [make_trip_submission(3, datetime(2020, 7, 1, 9))]
    )
    totals_df = live.daily_revenue(make_feed_stream(spark, tmp_path), str(output_dir))
    assert [row[2] for row in collect_sorted_rows(totals_df)] == [1, 2]
    assert (
        sorted((output_dir / "daily_revenue" / f"day={NOON.date()}").iterdir())
        == june_files
    )


def test_files_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    file_counts, original_periods = [], Batch._periods

    def spy_periods(batch, *args):
        df = original_periods(batch, *args)
        file_counts.append((batch.number, len(df.inputFiles())))
        return df

    monkeypatch.setattr(Batch, "_periods", spy_periods)
    months = [NOON.replace(month=month) for month in range(1, 9)]
    late_rows = [
        make_trip_submission(2 * i + 1, months[max(i - 1, 0)], tip_amount=i + 1.0)
        for i in range(len(months))
    ]
    batches = [
        [make_trip_submission(2 * i, pickup_time), late_rows[i]]
        for i, pickup_time in enumerate(months)
    ]
    totals_df = live.daily_revenue(
        make_feed_stream(spark, tmp_path, *batches), str(tmp_path / "out")
    )
    assert sorted(row.trips for row in totals_df.collect()) == [1, 2, 2, 2, 2, 2, 2, 3]
    files_per_batch = [
        sum(file_count for batch_id, file_count in file_counts if batch_id == i)
        for i in range(len(batches))
    ]
    assert 0 < max(files_per_batch[4:]) <= max(files_per_batch[:4])


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    loading.ingest_clean_trips(
        make_feed_stream(spark, tmp_path, [make_trip_submission(1)]), output_dir
    )
    add_parquet_file(
        tmp_path, "trip_feed", 1, [make_trip_submission(2, tip_amount=1.0)]
    )
    os.utime(tmp_path / "trip_feed.parquet" / "part-1.parquet", (86_400, 86_400))
    assert (
        loading.ingest_clean_trips(
            make_feed_stream(spark, tmp_path), output_dir
        ).count()
        == 2
    )


def test_quarantines_invalid_and_late_rows(spark, tmp_path):
    rows = [
        make_trip_submission(1),
        make_trip_submission(2, vendorid=None),
        make_trip_submission(3, after=timedelta(hours=49), tip_amount=1.0),
    ]
    loading.ingest_clean_trips(
        make_feed_stream(spark, tmp_path, rows), str(tmp_path / "clean")
    )
    live.update_hourly_demand(
        make_feed_stream(spark, tmp_path),
        make_zones_df(spark, [location(1)]),
        str(tmp_path / "demand"),
    )
    rejected_df = spark.read.parquet(str(tmp_path / "clean" / "rejected"))
    assert collect_sorted_rows(
        rejected_df.select("submission_id", "missing_columns")
    ) == [(2, ["vendorid"])]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "demand" / "untimely")).select(
            "submission_id"
        )
    ) == [(3,)]


def test_heavily_resubmitted_trip_yields_only_matching_pairs(spark, tmp_path):
    def make_resubmission(index: int, total_amount: float) -> dict:
        return make_submission(
            index * 7,
            NOON + timedelta(minutes=index * 5),
            make_trip(total_amount=total_amount),
        )

    rows = [
        make_resubmission(i, -9.5 if i % 100 == 0 else 9.5) for i in range(3000)
    ] + [make_resubmission(9000, -9.5)]
    data_dir = write_inputs(tmp_path / "data", trip_feed=rows[0::3])
    output_dir = str(tmp_path / "output")
    streams.stream_match_reversals(spark, data_dir, output_dir)
    add_parquet_file(data_dir, "trip_feed", 1, rows[1::3] + rows[2::3])
    result_df = streams.stream_match_reversals(spark, data_dir, output_dir)
    assert_matches_sql(
        result_df, connect_duckdb(data_dir), STATEMENTS["stream_match_reversals"]
    )
