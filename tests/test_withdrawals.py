"""Tests for withdrawing daily loads from a warehouse. All trip data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from farehouse import schemas
from farehouse.__main__ import main
from farehouse.sources.versions import DraftVersion, VersionError
from farehouse.warehouse import star, withdrawals
from farehouse.warehouse.withdrawals import RevocableWarehouse
from tests.comparison import collect_sorted_rows
from tests.rows import make_df, location, make_submission, make_trip, make_zones_df
from tests.test_updates import SimulatedCrash, list_data_files

# Delivery days for each trip, keyed by total_amount. The last trip has an unknown drop-off zone.
DELIVERIES = {
    1.0: [1],
    2.0: [1, 2],
    3.0: [2],
    4.0: [2, 3, 3],
    5.0: [2, 4],
    6.0: [3],
    7.0: [4],
    8.0: [3],
}
AFTER_WITHDRAWING_2_AND_3 = [
    (0, "untouched", 1, True, 1.0),
    (1, "retained", 1, True, 2.0),
    (2, "removed", None, False, 3.0),
    (3, "removed", None, False, 4.0),
    (4, "retained", 4, True, 5.0),
    (5, "removed", None, False, 6.0),
    (6, "removed", None, False, 8.0),
    (7, "untouched", 4, True, 7.0),
]


def june_date(day: int) -> date:
    return date(2020, 6, day)


def make_inputs(spark, deliveries: dict[float, list[int]]) -> tuple:
    delivered_trips = [
        (day, make_trip(total_amount=t, dolocationid=9 if t == 8 else 2))
        for t in deliveries
        for day in deliveries[t]
    ]
    rows = [
        make_submission(i, datetime(2020, 6, day, 23), trip)
        for i, (day, trip) in enumerate(delivered_trips)
    ]
    return make_df(spark, rows, schemas.TRIP_FEED_SCHEMA), make_zones_df(
        spark, [location(1), location(2)]
    )


def statuses(warehouse: RevocableWarehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.statuses().selectExpr(
            "tripid", "status", "day(loaded_on)", "in_trips", "total_amount"
        )
    )


def test_withdrawal_is_atomic_on_failure_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch
):
    warehouse = RevocableWarehouse(spark, str(tmp_path))
    bad_load_dates = [june_date(2), june_date(3)]
    warehouse.load(*make_inputs(spark, DELIVERIES))
    rows_before = {
        name: collect_sorted_rows(df) for name, df in warehouse.versions.open().items()
    }
    original_with_part = withdrawals._with_part

    def crash_on_commit(draft):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DraftVersion, "commit", crash_on_commit)
        warehouse.withdraw(bad_load_dates)
    with monkeypatch.context() as patch, pytest.raises(
        VersionError, match="admin, payments, quarantine, records"
    ):
        patch.setattr(
            withdrawals,
            "_with_part",
            lambda *args: original_with_part(*args).filter("tripid NOT IN (3, 4)"),
        )
        warehouse.withdraw(bad_load_dates)
    assert warehouse.versions.current() == 1

    warehouse.withdraw(bad_load_dates)
    warehouse.withdraw(bad_load_dates)
    version_after = warehouse.versions.open()
    assert (
        version_after.number == 4 and statuses(warehouse) == AFTER_WITHDRAWING_2_AND_3
    )
    for name in withdrawals.TRIP_TABLES:
        assert collect_sorted_rows(version_after[name]) == [
            row for row in rows_before[name] if row[0] in (0, 1, 4, 7)
        ]
    assert collect_sorted_rows(version_after["quarantine"]) == [
        row for row in rows_before["records"] if row[0] in (2, 3, 5, 6)
    ]
    assert {
        name: df.schema
        for name, df in star.read_star_tables(spark, str(tmp_path)).items()
    } == schemas.STAR_SCHEMAS
    assert {
        file.parent.name
        for file in list_data_files(Path(tmp_path, "version=4/payments"))
    } == {"first_load=2020-06-02"}


def test_incremental_loads_and_withdrawals_match_single_batch(spark, tmp_path):
    warehouse = RevocableWarehouse(spark, str(tmp_path))
    warehouse.load(*make_inputs(spark, DELIVERIES), through=june_date(2))
    warehouse.load(*make_inputs(spark, DELIVERIES))
    warehouse.withdraw([june_date(2), june_date(6)])
    assert main(["withdraw", str(tmp_path), "2020-06-03"]) == 0
    assert statuses(warehouse) == AFTER_WITHDRAWING_2_AND_3

    warehouse.load(*make_inputs(spark, DELIVERIES | {3.0: [2, 5], 9.0: [6]}))
    assert statuses(warehouse) == [
        *AFTER_WITHDRAWING_2_AND_3,
        (8, "untouched", 5, True, 3.0),
    ]
