"""Incrementally load all four star tables from delivered trip files and zone exports.

A trip's payment is loaded immediately, but the trip enters ``trips`` only on the first date by the end of which
both of its zones are known, with the zone names as of that date. Zone snapshots are stored per day, so any
number of dates can be backfilled in one pass with the same result as loading them one by one.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse import schemas, storage
from farehouse.functions.times import pickup_date
from farehouse.operators.checks import (
    CHECK_RESULT_SCHEMA,
    aggregate_check_results,
    raise_on_failure,
)
from farehouse.operators.frames import union_with_labels, union_all
from farehouse.operators.ordered import as_of_join, add_row_numbers
from farehouse.quality.star import check_stored
from farehouse.schemas import (
    DELIVERY_SCHEMA,
    HELD_TRIP_SCHEMA,
    ZONE_NAME_DATE_SCHEMA,
    ZONE_SNAPSHOT_SCHEMA,
)
from farehouse.sources import csv_files, folders
from farehouse.warehouse import star, trip_files, zone_exports
from farehouse.warehouse.loads import LoadContext, SequentialLoadStore
from farehouse.warehouse.trips import (
    RECORD_COLUMNS,
    parse_complete_records,
    get_rejected_rows,
    cast_to_clean_schema,
)
from farehouse.warehouse.zones import ATTRIBUTE_COLUMNS, join_pickup_and_dropoff_zones

_ZONE_NAME_COLUMNS = {
    "pulocationid": "pickup_location",
    "dolocationid": "dropoff_location",
}
_LOAD_ORDER = ["loaded_on", *star.TRIP_SORT_COLUMNS, "spelling"]
_DAYS_PER_BLOCK = 366
_APPEND_TABLES = ("payments", "admin", "trips")
_FILE_ENTRY_SCHEMA = """
    file_id bigint, file_name string, status string, records bigint, accepted bigint, rejected bigint, fault_line bigint
"""


class IncrementalWarehouse(SequentialLoadStore):
    """Versioned star tables under ``base``. Each version includes its ``quality_report`` and ``long_trips``.

    Invalid input is quarantined in ``deliveries``, ``rejected_trips`` and ``invalid_exports``, and
    ``delivery_ledger`` records the outcome of each file. ``held`` stores trips that arrived before their zones.
    """

    def update(
        self,
        files: DataFrame,
        exports: DataFrame,
        through: date | None = None,
        strict: bool = False,
    ) -> None:
        """Load the deliveries up to ``through`` whose ids have not been loaded yet, and run the quality checks.

        With ``strict``, a failed check raises after the report is written. Readers then keep the previous
        version, and the deliveries remain pending.
        """
        sources = {
            "file": files.select("file_id", "received_at"),
            "export": exports.select("export_id", "exported_at"),
        }
        pending = self._due(
            {kind: df.toDF("delivery_id", "at") for kind, df in sources.items()},
            through,
        )
        self._load(
            pending,
            lambda: _filter_pending_deliveries(
                files, "file_id", pending.filter("kind = 'file'")
            ),
            lambda: _filter_pending_deliveries(
                exports, "export_id", pending.filter("kind = 'export'")
            ),
            strict,
        )

    def update_from(
        self,
        trip_folder: str,
        zone_folder: str,
        through: date | None = None,
        strict: bool = False,
        piece_bytes: int = folders.PIECE_BYTES,
    ) -> None:
        """Like ``update``, but read from folders of trip CSV files (of any size) and zone JSON files.

        A delivery is identified by a file's path, size and modification time, and dated by that time in UTC. Only
        pending files are opened, so the others may be rotated out. A file with malformed quoting is rejected
        entirely, and ``delivery_ledger`` records why. A file that is fixed or appended to counts as a new delivery,
        from which only trips not already stored are loaded. Upload under a name that starts with an underscore
        or a dot, so that partially written files are not read.
        """
        delivery_exprs = (
            "xxhash64(uri, bytes, modified) AS delivery_id",
            "modified AS at",
            "path_id",
            "uri",
        )
        paths = {"file": trip_folder, "export": zone_folder}
        sources = {
            kind: folders.list_files(self.spark, path).selectExpr(*delivery_exprs)
            for kind, path in paths.items()
        }
        pending = self._due(sources, through)
        read_csv = partial(folders.read_csv_files, piece_bytes=piece_bytes)
        files = pending.filter("kind = 'file'")
        exports = pending.filter("kind = 'export'")
        self._load(
            pending,
            lambda: _read_pending_files(
                read_csv, schemas.TRIP_FILES_SCHEMA, "received_at", files
            ),
            lambda: _read_pending_files(
                folders.read_json_files,
                schemas.ZONE_FILES_SCHEMA,
                "exported_at",
                exports,
            ),
            strict,
        )

    def file_ledger(self) -> DataFrame:
        """Return the status of each delivered trip file, with the line at which any malformed quoting was found."""
        return self.read("delivery_ledger", StructType.fromDDL(_FILE_ENTRY_SCHEMA))

    def waiting(self) -> DataFrame:
        """Return the trips whose pickup or dropoff zone has not appeared in any export yet."""
        return self.read("held", HELD_TRIP_SCHEMA).join(
            self.read("namings", ZONE_NAME_DATE_SCHEMA), "tripid", "left_anti"
        )

    def history(self) -> DataFrame:
        """Return each trip with its load and zone resolution dates. Unresolved trips have null zone names."""
        tables = self.tables()
        record_columns = ("tripid", "loaded_on", "pickup_time", "distance")
        return (
            self.read(
                "records",
                StructType([HELD_TRIP_SCHEMA[name] for name in record_columns]),
            )
            .join(tables["payments"].select("tripid", "total_amount"), "tripid")
            .join(
                tables["trips"].select("tripid", *_ZONE_NAME_COLUMNS.values()),
                "tripid",
                "left",
            )
            .join(self.read("namings", ZONE_NAME_DATE_SCHEMA), "tripid", "left")
            .select(
                "tripid",
                "loaded_on",
                "named_on",
                "pickup_time",
                *_ZONE_NAME_COLUMNS.values(),
                "distance",
                "total_amount",
            )
        )

    def _due(self, sources: dict[str, DataFrame], through: date | None) -> DataFrame:
        """Return the pending deliveries, given each kind's ``delivery_id`` values and arrival times (``at``)."""
        deliveries = union_with_labels(sources, "kind").withColumn(
            "delivered_on", F.to_date("at")
        )
        eligible = deliveries.filter(F.col("delivered_on") <= (through or date.max))
        return storage.materialize(
            eligible.join(
                self.read("ledger", DELIVERY_SCHEMA),
                ["kind", "delivery_id"],
                "left_anti",
            )
        )

    def _load(
        self,
        pending: DataFrame,
        read_files: Callable[[], DataFrame],
        read_exports: Callable[[], DataFrame],
        strict: bool,
    ) -> None:
        """Load, check and publish the ``pending`` deliveries, using the two callbacks to read their contents."""
        check_results = self.read("checks", CHECK_RESULT_SCHEMA)
        if pending.isEmpty():
            report = storage.write_table(
                _build_quality_report(self.tables(), check_results),
                f"{self.base}/quality_report",
            )
            if strict:
                raise_on_failure(report)
        else:
            load = self._begin()
            keyed_records, new_snapshots = storage.run_concurrently(
                self.spark,
                lambda: self._load_files(read_files(), load),
                lambda: self._load_exports(read_exports(), load.number),
            )
            zone_snapshots = union_all(
                [self.read("zone_days", ZONE_SNAPSHOT_SCHEMA), new_snapshots]
            )
            storage.run_concurrently(
                self.spark,
                lambda: self._add_trips(keyed_records, zone_snapshots, load),
                lambda: load.draft.write(
                    {
                        "locations": _get_latest_zone_records(zone_snapshots).select(
                            *schemas.LOCATIONS_SCHEMA.names
                        )
                    }
                ),
                lambda: storage.write_table(
                    pending.select(*DELIVERY_SCHEMA.names),
                    self._folder("ledger", load.number),
                ),
            )
            new_results = storage.write_table(
                self._check_load(load), self._folder("checks", load.number)
            )
            check_results = check_results.unionByName(
                new_results.select(*CHECK_RESULT_SCHEMA.names)
            )
            report = star.add_report_tables(
                load.draft, _build_quality_report(load.draft, check_results)
            )
            if strict:
                raise_on_failure(report)
            load.draft.commit()
            storage.release_materialized(keyed_records)
        storage.release_materialized(pending)

    def _load_files(self, files: DataFrame, load: LoadContext) -> DataFrame:
        """Return the files' new records with trip ids that don't depend on how dates are batched into loads."""
        delivery = trip_files.load(files, self._folder("deliveries", load.number))

        def assign_ids_to_new_records() -> DataFrame:
            file_dates = csv_files.first_pieces(files).selectExpr(
                "file_id", "date(received_at) AS loaded_on"
            )
            records = parse_complete_records(
                delivery.accepted.join(file_dates, "file_id"),
                "loaded_on",
                spellings=load.spellings,
            )
            deduplicated = records.groupBy(*RECORD_COLUMNS).agg(
                F.min("loaded_on").alias("loaded_on")
            )
            incoming = storage.materialize(deduplicated.select("*", pickup_date()))
            keyed_records = add_row_numbers(
                self._unstored(incoming), _LOAD_ORDER, "tripid", load.first_id
            )
            storage.release_materialized(incoming)
            return keyed_records

        def write_audit_tables() -> None:
            rejected = get_rejected_rows(delivery.accepted, load.spellings)
            audit_tables = {
                "delivery_ledger": delivery.ledger(files),
                "rejected_trips": rejected,
            }
            storage.write_tables(
                audit_tables, lambda name: self._folder(name, load.number)
            )

        return storage.run_concurrently(
            self.spark, assign_ids_to_new_records, write_audit_tables
        )[0]

    def _load_exports(self, exports: DataFrame, load_number: int) -> DataFrame:
        """Quarantine invalid exports, then write and return the latest snapshot per zone and day."""
        zone_exports.quarantine_invalid_exports(
            exports, self._folder("invalid_exports", load_number)
        )
        snapshots = zone_exports.extract_zone_snapshots(exports).select(
            "locationid", "state.*", "exported_at", "export_id"
        )
        daily_snapshots = _get_latest_zone_records(
            snapshots, F.to_date("exported_at")
        ).withColumn("seen_in", F.lit(load_number).cast("long"))
        return storage.write_table(
            daily_snapshots.select(*ZONE_SNAPSHOT_SCHEMA.names),
            self._folder("zone_days", load_number),
        )

    def _add_trips(
        self, keyed_records: DataFrame, zone_snapshots: DataFrame, load: LoadContext
    ) -> None:
        """Write the new trips, along with any held trips whose last missing zone arrived in this load."""
        new_trips = cast_to_clean_schema(keyed_records, "tripid", "loaded_on")
        first_seen = F.expr("date(min(exported_at)) AS day"), F.expr(
            "min(seen_in) AS load"
        )
        known_zones = storage.materialize(
            zone_snapshots.groupBy("locationid").agg(*first_seen)
        )
        incoming = join_pickup_and_dropoff_zones(
            new_trips.select(*HELD_TRIP_SCHEMA.names),
            known_zones,
            how="left",
            day="day",
        )
        has_both_zones = "pickup_day IS NOT NULL AND dropoff_day IS NOT NULL"
        held = join_pickup_and_dropoff_zones(
            self.read("held", HELD_TRIP_SCHEMA), known_zones, day="day", load="load"
        )
        newly_resolved = held.filter(
            F.greatest("pickup_load", "dropoff_load") == load.number
        )
        resolved = union_all([incoming.filter(has_both_zones), newly_resolved])
        resolved = resolved.withColumn(
            "named_on", F.greatest("loaded_on", "pickup_day", "dropoff_day")
        )

        zone_names = storage.materialize(
            _get_zone_names_as_of(resolved, zone_snapshots)
        )
        enriched = resolved
        for id_column, name_column in _ZONE_NAME_COLUMNS.items():
            lookup = zone_names.selectExpr(
                f"locationid AS {id_column}", "named_on", f"zone AS {name_column}"
            )
            enriched = enriched.join(lookup, [id_column, "named_on"])
        tables = {
            "trips": enriched.select(*schemas.TRIPS_SCHEMA.names),
            "namings": resolved.select(*ZONE_NAME_DATE_SCHEMA.names),
            "held": incoming.filter(f"NOT ({has_both_zones})").select(
                *HELD_TRIP_SCHEMA.names
            ),
        }
        self._write_load(
            load, keyed_records, star.build_trip_tables(new_trips, None) | tables
        )
        storage.release_materialized(known_zones, zone_names)

    def _check_load(self, load: LoadContext) -> DataFrame:
        """Compute check results for the rows this load wrote, so that later runs don't have to rescan them."""
        appended = {name: load.draft.appended(name) for name in _APPEND_TABLES}
        id_collisions = (
            [self._ids_stored_before(name, df) for name, df in appended.items()]
            if load.number
            else []
        )
        return union_all([check_stored(appended), *id_collisions]).repartition(1)

    def _ids_stored_before(self, table_name: str, appended: DataFrame) -> DataFrame:
        """Count the appended ids that already exist. The id range filter lets the scan skip nearly all older files."""
        min_id, max_id = appended.agg(F.min("tripid"), F.max("tripid")).first()
        existing = self.versions.open()[table_name].filter(
            F.col("tripid").between(F.lit(min_id), F.lit(max_id))
        )
        check_exprs = (
            "'unique_key' AS check_name",
            f"'{table_name}' AS table_name",
            "'tripid' AS column_name",
        )
        return existing.join(appended, "tripid", "left_semi").selectExpr(
            *check_exprs, "count(DISTINCT tripid) AS observed"
        )


def _build_quality_report(
    tables: Mapping[str, DataFrame], check_results: DataFrame
) -> DataFrame:
    """Aggregate the per-load ``check_results`` together with the checks on the current locations."""
    baseline_tables = {name: tables[name].limit(0) for name in _APPEND_TABLES} | {
        "locations": tables["locations"]
    }
    return aggregate_check_results(
        check_stored(baseline_tables).unionByName(check_results)
    )


def _read_pending_files(
    read_files: Callable[[SparkSession, list[str]], DataFrame],
    schema: StructType,
    time_column: str,
    pending: DataFrame,
) -> DataFrame:
    """Read the pending files and tag their rows with the delivery id and timestamp."""
    if not (
        paths := [
            storage.escape_glob_path(uri) for (uri,) in pending.select("uri").collect()
        ]
    ):
        return storage.no_rows(pending.sparkSession, schema)
    id_column = schema.names[0]
    contents = (
        read_files(pending.sparkSession, paths)
        .withColumnRenamed(id_column, "path_id")
        .drop(time_column)
    )
    return contents.join(
        pending.selectExpr(
            "path_id", f"delivery_id AS {id_column}", f"at AS {time_column}"
        ),
        "path_id",
    ).drop("path_id")


def _filter_pending_deliveries(
    deliveries: DataFrame, id_column: str, pending: DataFrame
) -> DataFrame:
    """Keep only the pending deliveries. The id range filter lets the scan skip the content of older ones."""
    min_id, max_id = pending.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    in_range = deliveries.filter(F.col(id_column).between(F.lit(min_id), F.lit(max_id)))
    return in_range.join(
        pending.selectExpr(f"delivery_id AS {id_column}"), id_column, "left_semi"
    )


def _get_latest_zone_records(snapshots: DataFrame, *periods: Column) -> DataFrame:
    """Return the most recently exported record for each zone, overall or per period."""
    latest = F.expr(
        f"max(struct(exported_at, export_id, {', '.join(ATTRIBUTE_COLUMNS)})) AS last"
    )
    return (
        snapshots.groupBy("locationid", *periods)
        .agg(latest)
        .select("locationid", "last.*")
    )


def _get_zone_names_as_of(trips: DataFrame, zone_snapshots: DataFrame) -> DataFrame:
    """Look up the trips' zone names as of the end of ``named_on``. Returns one row per zone and date, not per trip."""
    lookup_keys = trips.selectExpr(
        f"explode(array({', '.join(_ZONE_NAME_COLUMNS)})) AS locationid", "named_on"
    ).distinct()
    daily_snapshots = _get_latest_zone_records(zone_snapshots, F.to_date("exported_at"))
    name_history = daily_snapshots.selectExpr(
        "locationid", "unix_date(date(exported_at)) AS day", "zone"
    )
    lookup_keys = lookup_keys.withColumn("day", F.unix_date("named_on"))
    return as_of_join(
        lookup_keys, name_history, "locationid", "day", "zone", _DAYS_PER_BLOCK
    )
