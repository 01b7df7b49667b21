"""Base class for warehouses built from sequentially numbered loads, each producing one star schema version.

A load appends to the bucketed star tables of a draft version and writes its audit tables to ``<table>/load=<n>``.
Committing the draft completes the load. Until then it is invisible to readers, and the next run reuses its number
and overwrites its audit tables. The same applies to a rolled-back load, so its input becomes pending again.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse import schemas, storage
from farehouse.functions.spellings import DEFAULT_TIME_FORMATS
from farehouse.functions.times import pickup_month
from farehouse.operators.incremental import (
    collect_distinct_dates,
    build_date_filter,
    filter_new_rows,
)
from farehouse.sources.versions import (
    DraftVersion,
    Version,
    VersionedTables,
    VersionError,
)
from farehouse.warehouse import star
from farehouse.warehouse.trips import RECORD_COLUMNS


@dataclass(frozen=True)
class LoadContext:
    """State of an in-progress load, including the first ``tripid`` to assign and the accepted time formats."""

    number: int
    draft: DraftVersion
    first_id: int
    spellings: Sequence[str]


@dataclass(frozen=True)
class SequentialLoadStore:
    """Tables under ``base``, including ``records``, which stores each trip as received to deduplicate later loads.

    A load tries the time formats of earlier loads first, then those in ``spellings``. A string that parsed once
    therefore always parses to the same timestamp, so a resent trip is recognised as a duplicate.
    """

    spark: SparkSession
    base: str
    spellings: Sequence[str] = field(default=DEFAULT_TIME_FORMATS, kw_only=True)

    @property
    def versions(self) -> VersionedTables:
        return VersionedTables(self.spark, self.base)

    def read(self, table_name: str, schema: StructType) -> DataFrame:
        """Read the rows that committed loads added to a table."""
        if table_name in schemas.STAR_SCHEMAS:
            return self.tables()[table_name]
        partitioned_schema = StructType(list(schema)).add("load", "long")
        df = storage.read_or_empty(
            self.spark, f"{self.base}/{table_name}", partitioned_schema
        )
        return df.filter(F.col("load") < len(self._finished_loads())).drop("load")

    def tables(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the four star tables. Tables that no load has written are empty."""
        current = self._current() or {}
        create_empty = partial(storage.no_rows, self.spark)
        return {
            name: current[name] if name in current else create_empty(schema)
            for name, schema in schemas.STAR_SCHEMAS.items()
        }

    def _current(self) -> Version | None:
        return (
            None
            if (number := self.versions.current()) is None
            else self.versions.open(number)
        )

    def _folder(self, table_name: str, load_number: int) -> str:
        return f"{self.base}/{table_name}/load={load_number}"

    def _finished_loads(self) -> list[int]:
        """Return the version of each load included in the current one. Raise if their audit tables are unavailable."""
        current = self._current()
        markers = storage.get_modification_times(self.spark, f"{self.base}/begun")
        if (current is not None and "loads" not in current.notes) or (
            not markers and self._has_books()
        ):
            raise VersionError(
                f"{self.base} holds a warehouse of another kind; load into a location of its own"
            )
        latest_version_by_load = dict(
            sorted(tuple(map(int, marker.split("-"))) for marker in markers)
        )
        versions = [
            latest_version_by_load[load_number]
            for load_number in range(0 if current is None else current.notes["loads"])
        ]
        if versions and max(versions) > current.number:
            raise VersionError(
                f"version {current.number} of {self.base} was loaded over; it can only be read"
            )
        return versions

    def _has_books(self) -> bool:
        return storage.exists(self.spark, f"{self.base}/ledger")

    def _begin(self) -> LoadContext:
        current = self._current()
        load_number = len(self._finished_loads())
        draft = self.versions.draft(f"load {load_number}", current)
        time_formats = list(
            dict.fromkeys([*draft.notes.get("spellings", []), *self.spellings])
        )
        draft.notes |= {"loads": load_number + 1, "spellings": time_formats}
        storage.mark(self.spark, f"{self.base}/begun/{load_number}-{draft.number}")
        return LoadContext(
            load_number,
            draft,
            0 if current is None else current.row_count("payments"),
            time_formats,
        )

    def _unstored(self, incoming: DataFrame) -> DataFrame:
        """Return the incoming records not already stored, scanning only the partitions for their pickup months."""
        pickup_dates = collect_distinct_dates(incoming, "pickup_date")
        date_filter = build_date_filter(
            "pickup_month", [day.replace(day=1) for day in pickup_dates]
        ) & build_date_filter("pickup_date", pickup_dates)
        existing = self.read(
            "records", StructType(list(incoming.schema)).add("pickup_month", "date")
        )
        return filter_new_rows(incoming, existing.filter(date_filter), RECORD_COLUMNS)

    def _write_load(
        self, load: LoadContext, records: DataFrame, tables: dict[str, DataFrame]
    ) -> None:
        """Append the star tables in ``tables`` to the draft. Write the rest, and ``records``, to the load's partitions."""
        records_with_month = records.select("*", pickup_month())
        star_tables = {name: df for name, df in tables.items() if name in star.LAYOUTS}
        audit_tables = {
            self._folder(name, load.number): df
            for name, df in tables.items()
            if name not in star_tables
        }
        storage.run_concurrently(
            self.spark,
            lambda: load.draft.append(star_tables, star.LAYOUTS),
            lambda: storage.write_table(
                records_with_month,
                self._folder("records", load.number),
                ["pickup_month"],
            ),
            *(
                partial(storage.write_table, df, path)
                for path, df in audit_tables.items()
            ),
        )
