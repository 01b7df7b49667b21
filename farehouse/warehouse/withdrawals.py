"""A warehouse of incremental daily loads, any of which can be withdrawn.

Every delivery of a trip is tracked, and the trip is stored in the partition of its first load. A trip is deleted
only when all of its loads are withdrawn, so it is always in a withdrawn load's partition. A withdrawal therefore
rewrites only those partitions, reuses the rest, and commits atomically across all tables as a new version.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import schemas, storage
from farehouse.operators.frames import create_literal_df, union_with_labels, union_all
from farehouse.operators.incremental import collect_distinct_dates, build_date_filter
from farehouse.operators.ordered import add_row_numbers
from farehouse.operators.profiling import hash_row
from farehouse.sources.versions import (
    DraftVersion,
    TableLayout,
    Version,
    VersionedTables,
    VersionError,
)
from farehouse.warehouse import star
from farehouse.warehouse.trips import (
    RECORD_COLUMNS,
    parse_complete_records,
    cast_to_clean_schema,
)

# Tables that a removed trip is deleted from. ``records`` holds each trip's full original values.
TRIP_TABLES = ("payments", "admin", "trips", "records")
_LAYOUTS = dict.fromkeys(
    [*TRIP_TABLES, "quarantine"], TableLayout(part_by="first_load")
) | {"deliveries": TableLayout(part_by="load_date")}
_LOADS_SCHEMA = "load_date date, withdrawn boolean"


@dataclass(frozen=True)
class RevocableWarehouse:
    """A versioned warehouse under ``base``. In addition to the star tables, each version contains:

    * ``deliveries``: one row per trip and load that delivered it, with ``tripid``, ``delivered_on`` and ``stored_in``.
    * ``loads``: one row per load date, with a ``withdrawn`` flag.
    * ``records`` and ``quarantine``: the full records of active and removed trips, respectively.
    """

    spark: SparkSession
    base: str

    @property
    def versions(self) -> VersionedTables:
        return VersionedTables(self.spark, self.base)

    def load(
        self, feed_df: DataFrame, zones: DataFrame, through: date | None = None
    ) -> None:
        """Ingest each new received date up to and including ``through`` as one load. Pass complete days only.

        An existing trip only gets a new delivery row. A previously removed trip is reinserted with a new ID.
        """
        current_version = (
            None if self.versions.current() is None else self.versions.open()
        )
        withdrawn_by_date = (
            {} if current_version is None else dict(current_version["loads"].collect())
        )
        dated_feed_df = feed_df.withColumn("load_date", F.to_date("received_at"))
        new_dates = [
            day
            for day in collect_distinct_dates(dated_feed_df, "load_date")
            if day not in withdrawn_by_date and day <= (through or date.max)
        ]
        if current_version is not None and not new_dates:
            return
        incoming_df = storage.materialize(
            _match_incoming_records(
                dated_feed_df.filter(build_date_filter("load_date", new_dates)),
                current_version,
            )
        )
        first_id = (
            0
            if current_version is None
            else current_version.row_count("records")
            + current_version.row_count("quarantine")
        )
        unmatched_df = incoming_df.filter("tripid IS NULL").select(
            *RECORD_COLUMNS, "loads", F.array_min("loads").alias("first_load")
        )
        new_trips_df = add_row_numbers(
            unmatched_df,
            ["first_load", *star.TRIP_SORT_COLUMNS, "spelling"],
            "tripid",
            first_id,
        )

        records_df = new_trips_df.selectExpr(
            "tripid", "first_load AS stored_in", *RECORD_COLUMNS, "first_load"
        )
        delivered_trips_df = union_all(
            [
                new_trips_df.withColumnRenamed("first_load", "stored_in"),
                incoming_df.filter("tripid IS NOT NULL"),
            ]
        )
        deliveries_df = delivered_trips_df.select(
            "tripid", F.explode("loads").alias("delivered_on"), "stored_in"
        )
        tables = star.build_trip_tables(
            cast_to_clean_schema(new_trips_df, "tripid", "first_load"),
            zones,
            "first_load",
        ) | {
            "locations": zones,
            "records": records_df,
            "deliveries": deliveries_df.withColumn(
                "load_date", F.col("delivered_on")
            ).hint("rebalance", "load_date"),
            "loads": self._loads(withdrawn_by_date | dict.fromkeys(new_dates, False)),
        }
        draft = self.versions.draft(f"load {len(new_dates)} dates", current_version)
        draft.write(
            tables
            | ({"quarantine": records_df.limit(0)} if current_version is None else {}),
            _LAYOUTS,
        )
        draft.commit()
        storage.release_materialized(incoming_df)

    def withdraw(self, dates: Collection[date]) -> None:
        """Withdraw the loads for ``dates`` and quarantine trips left with no active load. Does not read the feed.

        Already withdrawn dates are skipped, so an interrupted call is safe to retry. A date that was never
        loaded is also marked as withdrawn, which prevents it from being loaded later.
        """
        current_version = self.versions.open()
        withdrawn_by_date = dict(current_version["loads"].collect())
        if not (
            pending_dates := sorted(
                day for day in set(dates) if not withdrawn_by_date.get(day)
            )
        ):
            return
        withdrawn_by_date |= dict.fromkeys(pending_dates, True)
        to_delete_df = storage.materialize(
            _find_trips_to_delete(
                current_version,
                pending_dates,
                [
                    day
                    for day, is_withdrawn in withdrawn_by_date.items()
                    if is_withdrawn
                ],
            )
        )
        partitions = collect_distinct_dates(to_delete_df, "stored_in")

        deleted_ids_df = to_delete_df.select("tripid")
        tables = {
            name: _with_part(current_version, name, partitions).join(
                deleted_ids_df, "tripid", "left_anti"
            )
            for name in TRIP_TABLES
        }
        deleted_records_df = _with_part(current_version, "records", partitions).join(
            deleted_ids_df, "tripid", "left_semi"
        )
        tables |= {
            "quarantine": _with_part(current_version, "quarantine", partitions).union(
                deleted_records_df
            ),
            "loads": self._loads(withdrawn_by_date),
        }
        draft = self.versions.draft(
            f"withdraw {', '.join(map(str, pending_dates))}", current_version
        )
        draft.write(tables, _LAYOUTS, replacing=partitions)
        _confirm(current_version, draft, deleted_ids_df, partitions)
        draft.commit()
        storage.release_materialized(to_delete_df)

    def statuses(self) -> DataFrame:
        """Return every active or removed trip with its withdrawal status (``untouched``, ``retained`` or ``removed``),
        its earliest active load date, and whether it is in the trips dimension."""
        current_version = self.versions.open()
        is_withdrawn = build_date_filter(
            "delivered_on",
            collect_distinct_dates(
                current_version["loads"].filter("withdrawn"), "load_date"
            ),
        )
        first_active_load = F.min(F.when(~is_withdrawn, F.col("delivered_on"))).alias(
            "loaded_on"
        )
        load_summary_df = (
            current_version["deliveries"]
            .groupBy("tripid")
            .agg(F.bool_or(is_withdrawn).alias("touched"), first_active_load)
        )
        return (
            union_with_labels(
                {name: current_version[name] for name in ("records", "quarantine")},
                "place",
            )
            .join(load_summary_df, "tripid")
            .join(
                current_version["trips"]
                .select("tripid")
                .distinct()
                .withColumn("in_trips", F.lit(True)),
                "tripid",
                "left",
            )
            .selectExpr(
                "tripid",
                "IF(place = 'quarantine', 'removed', IF(touched, 'retained', 'untouched')) AS status",
                "loaded_on",
                "in_trips IS NOT NULL AS in_trips",
                "pickup_time",
                *schemas.ROUTE_KEY,
                "total_amount",
            )
        )

    def _loads(self, withdrawn_by_date: dict[date, bool]) -> DataFrame:
        return create_literal_df(
            self.spark, sorted(withdrawn_by_date.items()), _LOADS_SCHEMA
        ).coalesce(1)


def _match_incoming_records(
    dated_feed_df: DataFrame, current_version: Version | None
) -> DataFrame:
    """Deduplicate incoming records, collect their ``loads``, and look up ``tripid`` and ``stored_in`` for existing ones."""
    load_dates = F.collect_set("load_date").alias("loads")
    records_df = (
        parse_complete_records(dated_feed_df, "load_date")
        .groupBy(*RECORD_COLUMNS)
        .agg(load_dates)
    )
    if current_version is None:
        return records_df.selectExpr(
            "*", "bigint(NULL) AS tripid", "date(NULL) AS stored_in"
        )
    # Semi-join first so that a daily load can be matched without shuffling the full records table.
    matched_df = current_version["records"].join(
        records_df.select(*RECORD_COLUMNS), list(RECORD_COLUMNS), "left_semi"
    )
    return records_df.join(matched_df, list(RECORD_COLUMNS), "left")


def _find_trips_to_delete(
    current_version: Version,
    pending_dates: Sequence[date],
    withdrawn_dates: Sequence[date],
) -> DataFrame:
    """Return ``tripid`` and ``stored_in`` for trips losing their last active load. The filter prunes unrelated files."""
    all_withdrawn = F.bool_and(build_date_filter("delivered_on", withdrawn_dates))
    any_pending = F.bool_or(build_date_filter("delivered_on", pending_dates))
    grouped_candidates = (
        current_version["deliveries"]
        .filter(build_date_filter("stored_in", withdrawn_dates))
        .groupBy("tripid", "stored_in")
    )
    return (
        grouped_candidates.agg((all_withdrawn & any_pending).alias("leaves"))
        .filter("leaves")
        .drop("leaves")
    )


def _with_part(version: Version, name: str, parts: Sequence[date]) -> DataFrame:
    """Read the given partitions of a table and add the ``first_load`` partition column."""
    return union_all(
        version.parts(name, [day]).withColumn("first_load", F.lit(day).cast("date"))
        for day in parts or [None]
    )


def _confirm(
    before: Version,
    after: DraftVersion,
    deleted_ids_df: DataFrame,
    parts: Sequence[date],
) -> None:
    """Raise unless exactly the deleted trips were dropped from the rewritten partitions and added to quarantine,
    with all other rows unchanged. Row counts and hashes are summed with opposite signs and must net to zero.
    """
    delete_flags_df = deleted_ids_df.withColumn("leaves", F.lit(True))

    def compute_signed_hashes(
        version: Version, name: str, sign: int, condition: str = "true"
    ) -> DataFrame:
        df = version.parts(name, parts)
        hashes_df = df.select("tripid", hash_row(df.columns).alias("digest")).join(
            delete_flags_df, "tripid", "left"
        )
        return hashes_df.filter(condition).selectExpr(
            f"{sign} AS rows", f"{sign} * digest AS sum"
        )

    hashes_by_table = {
        name: [
            compute_signed_hashes(before, name, 1, "leaves IS NULL"),
            compute_signed_hashes(after, name, -1),
        ]
        for name in TRIP_TABLES
    }
    hashes_by_table["quarantine"] = [
        compute_signed_hashes(before, "quarantine", 1),
        compute_signed_hashes(before, "records", 1, "leaves"),
        compute_signed_hashes(after, "quarantine", -1),
    ]
    diffs_df = (
        union_with_labels(
            {name: union_all(dfs) for name, dfs in hashes_by_table.items()}
        )
        .groupBy("table_name")
        .sum()
    )
    if mismatched_tables := sorted(
        name
        for name, count_diff, checksum_diff in diffs_df.collect()
        if count_diff or checksum_diff
    ):
        raise VersionError(
            f"the withdrawal would leave the wrong rows in {', '.join(mismatched_tables)}; nothing has changed"
        )
