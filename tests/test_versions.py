"""Tests for versioned tables: reader isolation across crashes and rollbacks, and bucketed joins."""

import os
from datetime import date
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from farehouse import storage
from farehouse.__main__ import main
from farehouse.sources import buckets, datasets
from farehouse.sources.versions import (
    MOST_PARTS,
    TableLayout,
    VersionedTables,
    VersionError,
    select_parts_to_merge,
)
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.rows import make_df
from tests.test_updates import SimulatedCrash, list_data_files

LAYOUTS = {"facts": TableLayout(bucket_by="id"), "notes": TableLayout("csv")}


def tables(spark, marker: str, num_rows: int = 3) -> dict:
    return dict.fromkeys(
        LAYOUTS,
        make_df(
            spark, [(n, marker) for n in range(num_rows)], "id bigint, mark string"
        ),
    )


def collect_markers(version) -> dict:
    return {
        name: "".join(marker for _, marker in collect_sorted_rows(df))
        for name, df in version.items()
    }


@pytest.fixture
def versions(spark, tmp_path) -> VersionedTables:
    """Return a store with one published version, in which each table has three rows marked "a"."""
    store = VersionedTables(spark, str(tmp_path / "the star's"))
    store.publish(tables(spark, "a"), LAYOUTS, "first")
    return store


@pytest.mark.parametrize(
    "module, function, place",
    [
        (datasets, "write_dataset", "/notes"),
        (storage, "write_text", "manifest"),
        (storage, "mark", "/log/"),
    ],
)
def test_crash_at_any_publish_step_leaves_previous_version_intact(
    spark, versions, monkeypatch, module, function, place
):
    original_fn = getattr(module, function)
    files_before = list_data_files(Path(versions.base))

    def crash_on_matching_path(first_arg, path, *args):
        if place in path:
            raise SimulatedCrash
        return original_fn(first_arg, path, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(module, function, crash_on_matching_path)
        versions.publish(tables(spark, "b"), LAYOUTS, "second")
    assert collect_markers(versions.open()) == {"facts": "aaa", "notes": "aaa"}
    with pytest.raises(VersionError):
        versions.open(2)

    for _ in range(2):
        assert versions.publish(tables(spark, "b"), LAYOUTS, "second").number == 3
    assert collect_markers(versions.open()) == {"facts": "bbb", "notes": "bbb"}
    assert versions.unpublished() == [
        f"{versions.base}/version=2"
    ] and files_before <= list_data_files(Path(versions.base))


def test_rollback_is_metadata_only_and_readers_keep_their_snapshot(
    spark, versions, capsys
):
    v1 = versions.open()
    v2 = versions.publish(tables(spark, "b", 2), LAYOUTS)
    versions.publish(tables(spark, "c", 0), LAYOUTS)
    files_before = list_data_files(Path(versions.base))
    assert (
        collect_markers(versions.open()) == {"facts": "", "notes": ""}
        and collect_markers(v1)["facts"] == "aaa"
    )

    assert [
        versions.roll_back().number,
        versions.roll_back().number,
        versions.roll_back(to=1).number,
    ] == [2, 1, 1]
    assert (
        collect_markers(versions.open())["notes"] == "aaa"
        and collect_markers(v2)["notes"] == "bb"
    )
    assert (
        main(["rollback", versions.base]) == 2
        and "replaced no other" in capsys.readouterr().err
    )
    assert main(["rollback", versions.base, "--to", "3"]) == 0
    assert list_data_files(Path(versions.base)) == files_before
    assert collect_sorted_rows(
        versions.history().select("entry", "action", "version", "row_counts.facts")
    ) == [
        (1, "publish", 1, 3),
        (2, "publish", 2, 2),
        (3, "publish", 3, 0),
        (4, "rollback", 2, 2),
        (5, "rollback", 1, 3),
        (6, "rollback", 3, 0),
    ]


def test_publish_fails_on_row_count_mismatch(spark, versions, monkeypatch):
    original_write = datasets.write_dataset
    monkeypatch.setattr(
        datasets, "write_dataset", lambda df, *args: original_write(df.limit(1), *args)
    )
    with pytest.raises(VersionError, match="1 rows for 3"):
        versions.publish(tables(spark, "b"), LAYOUTS)
    assert versions.current() == 1


def test_commit_of_stale_draft_fails_with_conflict(spark, versions):
    stale_draft = versions.draft(amending=versions.open())
    stale_draft.write({"notes": tables(spark, "b")["notes"]})
    assert collect_markers(stale_draft) == {"facts": "aaa", "notes": "bbb"}
    versions.publish(tables(spark, "c"), LAYOUTS)
    with pytest.raises(VersionError, match="meanwhile"):
        stale_draft.commit()
    assert collect_markers(versions.open()) == {"facts": "ccc", "notes": "ccc"}


def test_at_most_one_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    versions = VersionedTables(spark, str(tmp_path))
    original_mark = storage.mark
    barrier = Barrier(4, timeout=30)

    def mark_after_barrier(session, path):
        if "/log/" in path:
            barrier.wait()
        return original_mark(session, path)

    def try_commit(draft) -> int | None:
        try:
            return draft.commit().number
        except VersionError:
            return None

    monkeypatch.setattr(storage, "mark", mark_after_barrier)
    published = []
    for _ in range(15):
        drafts = storage.run_concurrently(spark, *[versions.draft] * barrier.parties)
        assert len({draft.number for draft in drafts}) == len(drafts)
        commit_tasks = [partial(try_commit, draft) for draft in drafts]
        committed = list(filter(None, storage.run_concurrently(spark, *commit_tasks)))
        published += committed
        assert len(committed) <= 1 and versions.current() == max(
            published, default=None
        )
    assert [
        int(entry.name.split("-")[2]) for entry in sorted(tmp_path.glob("log/0*"))
    ] == published


def test_orphaned_log_entry_from_conflicting_writer_is_ignored(spark, tmp_path):
    versions = VersionedTables(spark, str(tmp_path))
    winning_draft = versions.draft()
    losing_draft = versions.draft()
    winning_draft.commit()
    os.utime(tmp_path / "log" / "000001-publish-1", (0, 0))
    (tmp_path / "log" / f"000001-publish-{losing_draft.number}").touch()
    assert versions.current() == 1 and versions.unpublished() == [
        f"{tmp_path}/version=2"
    ]
    versions.draft().commit()
    assert collect_sorted_rows(versions.history().select("entry", "version")) == [
        (1, 1),
        (2, 3),
    ]


def test_amendment_writes_only_changed_partitions(spark, tmp_path):
    versions = VersionedTables(spark, str(tmp_path))
    layouts = {"days": TableLayout(part_by="day")}
    days = [date(2020, 6, day) for day in (1, 2, 3)]
    schema = "id bigint, mark string, day date"
    v1 = versions.publish(
        {"days": make_df(spark, [(n, "a", day) for n, day in enumerate(days)], schema)},
        layouts,
    )
    draft = versions.draft(amending=v1)
    draft.write(
        {"days": make_df(spark, [(1, "b", days[1])], schema)},
        layouts,
        replacing=days[1:],
    )
    assert collect_sorted_rows(draft.commit()["days"]) == [
        (0, "a"),
        (1, "b"),
    ] and collect_markers(v1) == {"days": "aaa"}
    assert len(list_data_files(tmp_path / "version=2")) == 1
    with pytest.raises(ValueError, match="without nulls"):
        versions.publish({"days": make_df(spark, [(1, "b", None)], schema)}, layouts)


def test_bucketed_join_and_aggregation_avoid_shuffle_and_sort_in_new_session(
    spark, tmp_path
):
    large_df = spark.range(5000).selectExpr("id", "id * 2 AS v")
    small_df = spark.range(0, 5000, 7)
    draft = VersionedTables(spark, str(tmp_path)).draft()
    draft.write(
        {"large": large_df, "small": small_df},
        dict.fromkeys(["large", "small"], LAYOUTS["facts"]),
        (),
        1000,
    )
    draft.commit()

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    version = VersionedTables(session, str(tmp_path)).open()
    joined_df = version["large"].join(version["small"], "id").groupBy("id").sum("v")
    plan = get_executed_plan(joined_df)
    assert (
        plan.count("SelectedBucketsCount: 8 out of 8") == 2
        and "Exchange" not in plan
        and "Sort [" not in plan
    )
    assert sorted(collect_sorted_rows(joined_df)) == [
        (n, 2 * n) for n in range(0, 5000, 7)
    ]
    assert not [
        table
        for table in session.catalog.listTables()
        if table.name.startswith("farehouse_")
    ]


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 50_000)
    skewed_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS id", "xxhash64(id) AS v"
    )
    buckets.write_bucketed(skewed_df, str(tmp_path / "hot"), "id", 16)
    assert collect_sorted_rows(
        buckets.read_bucketed(
            session, str(tmp_path / "hot"), skewed_df.schema, "id", 16
        )
    ) == collect_sorted_rows(skewed_df)
    file_names_df = (
        session.read.parquet(str(tmp_path / "hot"))
        .filter("id IS NULL")
        .select("_metadata.file_name")
    )
    assert file_names_df.distinct().count() > 2


def test_bucket_count_scales_with_row_count_in_powers_of_two():
    row_counts = [0, 1, 10**6, 10**6 + 1, 5 * 10**6, 10**12]
    assert list(map(buckets.bucket_count, row_counts)) == [1, 1, 1, 2, 8, 2**16]


def test_appended_tables_join_without_shuffle_across_compaction_and_rebucketing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("farehouse.sources.versions.MOST_PARTS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    versions = VersionedTables(session, str(tmp_path / "the star's, grown"))
    published = [None]
    layouts = dict.fromkeys(["all", "some"], LAYOUTS["facts"]) | {
        "notes": LAYOUTS["notes"]
    }
    for start, stop, bucket_count in [
        (0, 150, 2),
        (150, 151, 2),
        (151, 152, 2),
        (152, 400, 2),
        (400, 410, 8),
    ]:
        draft = versions.draft(amending=published[-1])
        batch_df = session.range(start, stop).selectExpr("id", "-id AS v")
        reordered_df = batch_df.select("v", "id") if start else batch_df
        draft.append(
            {
                "all": batch_df,
                "some": batch_df.filter("id % 2 = 0").drop("v"),
                "notes": reordered_df,
            },
            layouts,
            100,
        )
        published.append(version := draft.commit())
        plan = get_executed_plan(
            joined_df := version["all"].join(version["some"], "id")
        )
        assert (
            plan.count(f"{bucket_count} out of {bucket_count}") == 2
            and "Exchange" not in plan
        )
        assert sorted(collect_sorted_rows(joined_df)) == [
            (n, -n) for n in range(0, stop, 2)
        ]
        assert version.appended("all").count() == stop - start

    assert sorted(collect_sorted_rows(version["notes"])) == [
        (n, -n) for n in range(410)
    ]
    assert [snapshot["all"].count() for snapshot in published[1:]] == [
        150,
        151,
        152,
        400,
        410,
    ]
    rewritten_counts = {
        path.parent.name: session.read.parquet(str(path)).count()
        for path in tmp_path.rglob("all.merged")
    }
    assert rewritten_counts == {"version=4": 2, "version=5": 400}


def test_append_rejects_schema_mismatch_and_table_already_written_in_draft(
    spark, versions
):
    draft = versions.draft(amending=versions.open())
    with pytest.raises(VersionError, match="holds struct"):
        draft.append({"facts": make_df(spark, [(1, 2)], "id bigint, mark int")})
    draft.append(tables(spark, "b", 1))
    with pytest.raises(ValueError, match="already"):
        draft.append(tables(spark, "c", 1))
    assert collect_markers(versions.open()) == dict.fromkeys(LAYOUTS, "aaa")
    assert collect_markers(draft.commit()) == dict.fromkeys(LAYOUTS, "abaa")


def test_part_count_and_write_amplification_stay_bounded_over_ten_years_of_daily_appends():
    part_sizes = {}
    bucket_count = 0
    rows_rewritten = 0
    rows_per_day = 10**6
    for day in range(3650):
        prev_bucket_count = bucket_count
        bucket_count = buckets.compute_bucket_count(
            bucket_count, (day + 1) * rows_per_day
        )
        if parts_to_merge := (
            sorted(part_sizes)
            if bucket_count != prev_bucket_count
            else select_parts_to_merge(part_sizes)
        ):
            part_sizes[parts_to_merge[0]] = sum(map(part_sizes.pop, parts_to_merge))
            rows_rewritten += part_sizes[parts_to_merge[0]]
        part_sizes[f"{day:09}"] = rows_per_day
        assert (
            len(part_sizes) <= MOST_PARTS
            and sum(part_sizes.values()) <= 2 * bucket_count * buckets.ROWS_PER_BUCKET
        )
    assert rows_rewritten < 10 * sum(part_sizes.values())
