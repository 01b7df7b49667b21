"""Atomically publish multiple tables as one version, so readers always see a complete, consistent snapshot.

::

    <base>/version=<n>/<table>/           immutable data files, never deleted
    <base>/version=<n>/manifest.json      each table's schema, layout, directories and row counts
    <base>/log/<entry>-<action>-<n>       empty marker file; the latest identifies the current version

A commit is the creation of a single marker file. Nothing is renamed, so it is also atomic on object stores. A
rollback is another log entry. A version can inherit directories from its parent, so partition overwrites and
appends write only the new data. If multiple writers commit concurrently, at most one succeeds.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse import storage
from farehouse.functions.values import quoted
from farehouse.operators.frames import create_literal_df
from farehouse.sources import buckets, datasets

_LOG_ENTRY_PATTERN = re.compile(r"(\d+)-(publish|rollback)-(\d+)")
# Name of the single part of an unpartitioned table.
_UNPARTITIONED = ""
# Every append adds a file to each bucket, so the newest parts are compacted once a table has this many.
MOST_PARTS = 16


class VersionError(Exception):
    """Raised when a version can't be published, found or rolled back to. The current version is unaffected."""


@dataclass(frozen=True)
class TableLayout:
    """Physical storage layout of a table.

    Attributes:
        file_format: ``parquet``, ``csv`` or ``json``.
        bucket_by: Column by which Parquet files are bucketed and sorted.
        part_by: Non-null date column to partition by. It is excluded from the stored table's schema.
    """

    file_format: str = "parquet"
    bucket_by: str | None = None
    part_by: str | None = None

    def __post_init__(self) -> None:
        if self.bucket_by and (self.part_by or self.file_format != "parquet"):
            raise ValueError("only an undivided Parquet table can be bucketed")


@dataclass(frozen=True)
class _StoredTable:
    """A table's manifest entry. ``folders`` (relative to the base path) and ``rows`` (counts) are keyed by part."""

    schema: dict
    layout: TableLayout
    buckets: int | None
    folders: dict[str, str]
    rows: dict[str, int]

    def read(self, spark: SparkSession, base_path: str) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        paths = [f"{base_path}/{folder}" for folder in self.folders.values()]
        if not paths:
            return storage.no_rows(spark, schema)
        if self.buckets:
            path_glob = (
                paths[0]
                if len(paths) == 1
                else f"{base_path}/{{{','.join(self.folders.values())}}}"
            )
            return buckets.read_bucketed(
                spark, path_glob, schema, self.layout.bucket_by, self.buckets
            )
        return datasets.read_dataset(spark, paths, self.layout.file_format, schema)

    def only(self, parts: Collection[str]) -> "_StoredTable":
        selected = sorted(self.folders.keys() & set(parts))
        return replace(
            self,
            folders={p: self.folders[p] for p in selected},
            rows={p: self.rows[p] for p in selected},
        )

    def with_part(self, part: str, written: "_StoredTable") -> "_StoredTable":
        """Return a copy with the unpartitioned table ``written`` added as ``part``, adopting its bucket count."""
        folders = self.folders | {part: written.folders[_UNPARTITIONED]}
        row_counts = self.rows | {part: written.rows[_UNPARTITIONED]}
        return replace(written, folders=folders, rows=row_counts)


class Version(Mapping[str, DataFrame]):
    """An immutable snapshot of tables, keyed by name and unaffected by later commits.

    ``notes`` holds JSON metadata that the version's writer passes on to the next writer.
    """

    def __init__(
        self,
        location: "VersionedTables",
        number: int,
        parent: int | None,
        label: str | None,
    ):
        self.location = location
        self.number = number
        self.parent = parent
        self.label = label
        self.notes: dict[str, object] = {}
        self._tables: dict[str, _StoredTable] = {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._tables[name].read(
                self.location.spark, self.location.base
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def row_count(self, name: str) -> int:
        """Return a table's row count as recorded at write time."""
        return sum(self._tables[name].rows.values())

    def parts(self, name: str, dates: Collection[object]) -> DataFrame:
        """Read the given partitions of a table without listing any other directory."""
        return (
            self._tables[name]
            .only([str(day) for day in dates])
            .read(self.location.spark, self.location.base)
        )

    def appended(self, name: str) -> DataFrame:
        """Read only the rows that this version appended to a table, without listing any other directory."""
        return self.parts(name, [self._own_part])

    @property
    def _own_part(self) -> str:
        return f"{self.number:09}"


class DraftVersion(Version):
    """An uncommitted version, visible only to its writer until ``commit``."""

    def write(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, TableLayout] | None = None,
        replacing: Collection[object] = (),
        rows_per_bucket: int = buckets.ROWS_PER_BUCKET,
    ) -> None:
        """Write tables concurrently, once each, and raise if the written row counts don't match the sources.

        Bucketed tables in the same call share a bucket count. For an inherited partitioned table, partitions that
        receive rows are overwritten, and those in ``replacing`` are dropped if they receive none.
        Each source is counted before it is written, so materialize any that are expensive to compute.
        """
        spark = self.location.spark
        layouts = {name: (layouts or {}).get(name, TableLayout()) for name in tables}
        count_tasks = [
            partial(_count_rows_by_part, df, layouts[name])
            for name, df in tables.items()
        ]
        counts = dict(zip(tables, storage.run_concurrently(spark, *count_tasks)))
        max_rows = max(
            (
                counts[name][_UNPARTITIONED]
                for name in tables
                if layouts[name].bucket_by
            ),
            default=0,
        )
        num_buckets = buckets.bucket_count(max_rows, rows_per_bucket)
        write_tasks = [
            partial(
                self._write,
                name,
                tables[name],
                layouts[name],
                counts[name],
                num_buckets,
            )
            for name in tables
        ]
        for name, written in zip(tables, storage.run_concurrently(spark, *write_tasks)):
            if written.layout.part_by and (existing := self._tables.get(name)):
                retained = existing.only(
                    existing.folders.keys() - set(map(str, replacing))
                )
                written = replace(
                    written,
                    folders=retained.folders | written.folders,
                    rows=retained.rows | written.rows,
                )
            self._tables[name] = written
            self._opened.pop(name, None)

    def append(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, TableLayout] | None = None,
        rows_per_bucket: int = buckets.ROWS_PER_BUCKET,
    ) -> None:
        """Append to unpartitioned tables, validating row counts as in ``write``. ``layouts`` applies to new tables.

        New rows use the existing bucketing, so a table that grows daily still joins without a shuffle. Existing
        rows are rewritten in only two cases: all are rebucketed when the tables outgrow their bucket count, and
        the newest are compacted when there are too many parts. Earlier versions keep their files either way.
        """
        spark = self.location.spark
        requested_layouts = layouts or {}
        layouts = {
            name: (
                self._tables[name].layout
                if name in self
                else requested_layouts.get(name, TableLayout())
            )
            for name in tables
        }
        tables = {
            name: self._appendable(name, df, layouts[name])
            for name, df in tables.items()
        }
        counts = dict(
            zip(
                tables,
                storage.run_concurrently(spark, *(df.count for df in tables.values())),
            )
        )
        existing = {
            name: self._tables.get(name, _StoredTable({}, layouts[name], None, {}, {}))
            for name in tables
        }
        row_totals = [
            sum(existing[name].rows.values()) + counts[name]
            for name in tables
            if layouts[name].bucket_by
        ]
        current_buckets = max(
            (table.buckets or 0 for table in existing.values()), default=0
        )
        num_buckets = buckets.compute_bucket_count(
            current_buckets, max(row_totals, default=0), rows_per_bucket
        )

        def append_to_table(name: str) -> _StoredTable:
            table = self._merged(name, existing[name], num_buckets)
            if name in self and not counts[name]:
                return table
            written = self._write(
                name,
                tables[name],
                table.layout,
                {_UNPARTITIONED: counts[name]},
                num_buckets,
            )
            return table.with_part(self._own_part, written)

        for name, table in zip(
            tables,
            storage.run_concurrently(
                spark, *(partial(append_to_table, name) for name in tables)
            ),
        ):
            self._tables[name] = table
            self._opened.pop(name, None)

    def leave_out(self, names: Collection[str]) -> None:
        """Drop inherited tables from this draft. Earlier versions are unaffected."""
        self._tables = {
            name: table for name, table in self._tables.items() if name not in names
        }
        self._opened = {}

    def _appendable(self, name: str, rows: DataFrame, layout: TableLayout) -> DataFrame:
        """Validate that the rows can be appended and reorder their columns to match the stored schema."""
        if layout.part_by:
            raise ValueError(f"{name} is divided by date; write its parts instead")
        if storage.exists(
            self.location.spark, f"{self.location.base}/version={self.number}/{name}"
        ):
            raise ValueError(f"this draft has written {name} already")
        target_schema = (
            StructType.fromJson(self._tables[name].schema)
            if name in self
            else rows.schema
        )
        if sorted(
            (field.name, field.dataType.simpleString()) for field in target_schema
        ) != sorted(rows.dtypes):
            raise VersionError(
                f"{name} holds {target_schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        return rows.select(*map(quoted, target_schema.names))

    def _merged(self, name: str, table: _StoredTable, num_buckets: int) -> _StoredTable:
        """Rebucket the table to ``num_buckets``, or compact it to make room for another part, if needed."""
        needs_rebucketing = table.layout.bucket_by and table.buckets != num_buckets
        if not (
            parts := (
                sorted(table.rows)
                if needs_rebucketing
                else select_parts_to_merge(table.rows)
            )
        ):
            return table
        df = table.only(parts).read(self.location.spark, self.location.base)
        written = self._write(
            f"{name}.merged",
            df,
            table.layout,
            {_UNPARTITIONED: sum(map(table.rows.get, parts))},
            num_buckets,
        )
        return table.only(table.rows.keys() - parts).with_part(parts[0], written)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout,
        expected_counts: dict[str, int],
        num_buckets: int,
    ) -> _StoredTable:
        folder = f"version={self.number}/{name}"
        path = f"{self.location.base}/{folder}"
        if layout.bucket_by:
            buckets.write_bucketed(rows, path, layout.bucket_by, num_buckets)
            written_df = storage.read_table(self.location.spark, path, rows.schema)
        else:
            written_df = datasets.write_dataset(
                rows,
                path,
                layout.file_format,
                [layout.part_by] if layout.part_by else [],
            )
        if (
            actual_counts := _count_rows_by_part(written_df, layout)
        ) != expected_counts:
            raise VersionError(
                f"{path} holds {sum(actual_counts.values())} rows for {sum(expected_counts.values())} in its source"
            )
        schema = StructType(
            [field for field in rows.schema if field.name != layout.part_by]
        ).jsonValue()
        folders = {
            part: f"{folder}/{layout.part_by}={part}" if layout.part_by else folder
            for part in expected_counts
        }
        return _StoredTable(
            schema,
            layout,
            num_buckets if layout.bucket_by else None,
            folders,
            expected_counts,
        )

    def commit(self) -> Version:
        """Publish all tables atomically. Raises if another version has become current in the meantime."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {
            "parent": self.parent,
            "label": self.label,
            "notes": self.notes,
            "tables": tables,
        }
        storage.write_text(
            self.location.spark,
            self.location._manifest(self.number),
            json.dumps(manifest, indent=1),
        )
        self.location._record("publish", self.number, instead_of=self.parent)
        return self.location.open(self.number)


def select_parts_to_merge(rows: Mapping[str, int]) -> list[str]:
    """Select parts to compact, or none below ``MOST_PARTS``. Start with the two newest and add older parts while
    each is no larger than the selection's total row count, so that large parts are rarely rewritten.
    """
    if len(parts := sorted(rows)) < MOST_PARTS:
        return []
    selected = [parts.pop(), parts.pop()]
    while parts and rows[parts[-1]] <= sum(map(rows.get, selected)):
        selected.append(parts.pop())
    return selected[::-1]


def _count_rows_by_part(rows: DataFrame, layout: TableLayout) -> dict[str, int]:
    if not layout.part_by:
        return {_UNPARTITIONED: rows.count()}
    counts = dict(rows.groupBy(F.col(layout.part_by).cast("string")).count().collect())
    if None in counts or rows.schema[layout.part_by].dataType.simpleString() != "date":
        raise ValueError(f"{layout.part_by} must be a date column without nulls")
    return dict(sorted(counts.items()))


class _LogEntry(NamedTuple):
    entry: int
    action: str
    version: int
    at: datetime


@dataclass(frozen=True)
class VersionedTables:
    """A versioned set of tables under ``base``, which can be any URI with a Hadoop connector."""

    spark: SparkSession
    base: str

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, TableLayout] | None = None,
        label: str | None = None,
    ) -> Version:
        """Publish the tables as the current version. Safe to retry after an interruption.

        ``label`` is an idempotency key: if the current version already has it, nothing is written.
        """
        if (
            label is not None
            and self.current() is not None
            and (current := self.open()).label == label
        ):
            return current
        draft = self.draft(label)
        draft.write(tables, layouts)
        return draft.commit()

    def draft(
        self, label: str | None = None, amending: Version | None = None
    ) -> DraftVersion:
        """Create a draft version in its own directory, either empty or inheriting the tables of ``amending``."""
        parent = self.current() if amending is None else amending.number
        number = max(self._begun(), default=0) + 1
        while not storage.try_claim_marker(
            self.spark,
            f"{self.base}/version={number}/_BEGUN-{uuid.uuid4().hex}",
            "_BEGUN",
        ):
            number += 1
        draft = DraftVersion(self, number, parent, label)
        if amending is not None:
            draft.notes, draft._tables = dict(amending.notes), dict(amending._tables)
        return draft

    def current(self) -> int | None:
        """Return the current version number, or None if nothing has been published."""
        return log[-1].version if (log := self._log()) else None

    def open(self, number: int | None = None) -> Version:
        """Open a published version by number, defaulting to the current version."""
        published = [entry.version for entry in self._log()]
        number = published[-1] if number is None and published else number
        if number not in published:
            raise VersionError(
                f"{self.base} has no published version{'' if number is None else f' {number}'}"
            )
        manifest = json.loads(storage.read_text(self.spark, self._manifest(number)))
        version = Version(self, number, manifest["parent"], manifest["label"])
        version.notes = manifest.get("notes", {})
        for name, table in manifest["tables"].items():
            version._tables[name] = _StoredTable(
                **table | {"layout": TableLayout(**table["layout"])}
            )
        return version

    def roll_back(self, to: int | None = None) -> Version:
        """Roll back to a published version, by default the current version's parent. No data is rewritten.

        Rolling back to the current version is a no-op, so calls that specify ``to`` are idempotent.
        """
        current = self.open()
        if to is None and current.parent is None:
            raise VersionError(
                f"version {current.number} of {self.base} replaced no other"
            )
        target = self.open(current.parent if to is None else to)
        if target.number != current.number:
            self._record("rollback", target.number, instead_of=current.number)
        return target

    def history(self) -> DataFrame:
        """Return one row per publish or rollback, with the label and row counts of the version it made current."""
        log = self._log()
        versions = {
            number: self.open(number) for number in {entry.version for entry in log}
        }
        metadata = {
            n: (version.label, {name: version.row_count(name) for name in version})
            for n, version in versions.items()
        }
        schema = "entry int, action string, version int, at timestamp, label string, row_counts map<string, bigint>"
        return create_literal_df(
            self.spark, [(*entry, *metadata[entry.version]) for entry in log], schema
        )

    def unpublished(self) -> list[str]:
        """List the directories of in-progress, interrupted or failed drafts. No published version references them."""
        draft_numbers = set(self._begun()) - {entry.version for entry in self._log()}
        return [f"{self.base}/version={number}" for number in sorted(draft_numbers)]

    def _begun(self) -> list[int]:
        return [
            int(number)
            for number in storage.list_partition_values(
                self.spark, self.base, "version"
            )
        ]

    def _manifest(self, number: int) -> str:
        return f"{self.base}/version={number}/manifest.json"

    def _log(self) -> list[_LogEntry]:
        """Read the commit log, keeping the oldest entry per number. Duplicates come from writers that lost a race."""
        mtimes = storage.get_modification_times(self.spark, f"{self.base}/log")
        newest_first = sorted(
            mtimes, key=lambda name: (mtimes[name], name), reverse=True
        )
        matches = {
            int(match[1]): match
            for match in map(_LOG_ENTRY_PATTERN.fullmatch, newest_first)
            if match
        }
        return sorted(
            _LogEntry(entry, match[2], int(match[3]), mtimes[match[0]])
            for entry, match in matches.items()
        )

    def _record(self, action: str, number: int, instead_of: int | None) -> None:
        log = self._log()
        if log and log[-1].version != instead_of:
            raise VersionError(
                f"version {log[-1].version} of {self.base} became current meanwhile"
            )
        entry_prefix = f"{log[-1].entry + 1 if log else 1:06}-"
        if not storage.try_claim_marker(
            self.spark, f"{self.base}/log/{entry_prefix}{action}-{number}", entry_prefix
        ):
            raise VersionError(f"another writer changed {self.base} meanwhile")
