"""Append named loads of trips to a published star schema, continuing its trip ID sequence.

Each load is a single version that adds rows to the buckets of the three trip tables. It is atomic, keeps joins
on ``tripid`` shuffle-free, and can be rolled back. ID reservations are stored outside the versions, so IDs
that readers may have seen before a rollback are never reused by another load.
"""

from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import storage
from farehouse.operators.checks import raise_on_failure
from farehouse.operators.frames import union_all
from farehouse.quality.star import check_load
from farehouse.sources.versions import Version, VersionedTables
from farehouse.warehouse import star

APPEND_TABLES = ("payments", "admin", "trips")

# Key of the version metadata entry that maps each load to its first and last trip ID.
_ID_RANGES = "appended"

# Returns a load's trips (from ``star.assign_trip_ids``) and zone lookup. Called only if the load isn't published yet.
LoadReader = Callable[[], tuple[DataFrame, DataFrame]]


def copy_tables(source_tables: Mapping[str, DataFrame], base_path: str) -> None:
    """Initialize a warehouse by copying existing tables, unless one is already published at ``base_path``."""
    versions = VersionedTables(source_tables["payments"].sparkSession, base_path)
    if versions.current() is None:
        versions.publish(source_tables, star.LAYOUTS, "copied")


def _get_load_name_column(version: Version) -> Column:
    """Return a column with the name of the load that appended each row, or null for pre-existing rows."""
    id_ranges = version.notes.get(_ID_RANGES, {})
    load_name_exprs = [
        F.when(F.col("tripid").between(*id_range), load)
        for load, id_range in id_ranges.items()
    ]
    return F.coalesce(*load_name_exprs, F.lit(None).cast("string"))


def read_loads(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    """Read the current version of a table, adding the name of the ``load`` that appended each row, if any."""
    version = VersionedTables(spark, base_path).open()
    return version[table].withColumn("load", _get_load_name_column(version))


def _reserve_ids(version: Version, load: str, num_trips: int) -> int:
    """Reserve an ID range above all stored, quarantined and reserved IDs, and return its first ID.

    A rerun reuses the load's previous reservation if it is large enough and the IDs are still unused.
    """
    spark = version.location.spark
    folder = f"{version.location.base}/reserved_ids"
    encoded_load = quote(load, safe="")
    reservations = [
        marker.split("_", 2) for marker in storage.get_modification_times(spark, folder)
    ]
    previous_first_id = max(
        (
            int(start)
            for start, size, name in reservations
            if name == encoded_load and int(size) >= num_trips
        ),
        default=None,
    )
    id_dfs = [
        version[name].select("tripid")
        for name in version
        if "tripid" in version[name].columns
    ]
    ids_df = union_all([storage.no_rows(spark, "tripid bigint"), *id_dfs])
    in_previous_range = (
        F.lit(False)
        if previous_first_id is None
        else F.col("tripid").between(
            previous_first_id, previous_first_id + num_trips - 1
        )
    )
    max_id, conflict_count = ids_df.agg(
        F.max("tripid"), F.count_if(in_previous_range)
    ).first()
    if previous_first_id is not None and not conflict_count:
        return previous_first_id
    first_id = max(
        [
            0 if max_id is None else max_id + 1,
            *(int(start) + int(size) for start, size, _ in reservations),
        ]
    )
    storage.mark(spark, f"{folder}/{first_id}_{num_trips}_{encoded_load}")
    return first_id


def _publish_load(
    versions: VersionedTables, load: str, read_load: LoadReader, strict: bool
) -> Version:
    draft = star.create_amendment_draft(versions, f"append {load}")
    trips_df, locations_df = read_load()
    first_id = _reserve_ids(draft, load, num_trips := trips_df.count())
    new_tables = star.build_trip_tables(
        trips_df.withColumn("tripid", F.col("tripid") + first_id), locations_df
    )
    storage.run_concurrently(
        versions.spark,
        lambda: draft.append(new_tables, star.LAYOUTS),
        lambda: draft.write({"locations": locations_df}),
    )
    if strict:
        written_tables = {name: draft.appended(name) for name in APPEND_TABLES} | {
            "locations": draft["locations"]
        }
        raise_on_failure(
            storage.write_table(
                check_load(trips_df, written_tables), f"{versions.base}/quality_report"
            )
        )
    draft.notes[_ID_RANGES] = draft.notes.get(_ID_RANGES, {}) | {
        load: [first_id, first_id + num_trips - 1]
    }
    storage.release_materialized(trips_df)
    return draft.commit()


def append_trips(
    trips_df: DataFrame,
    locations_df: DataFrame,
    base_path: str,
    load: str,
    strict: bool = False,
) -> DataFrame:
    """Assign IDs to clean trips and append them with their zone lookup. See ``append_load``."""
    return append_load(
        trips_df.sparkSession,
        base_path,
        load,
        lambda: (star.assign_trip_ids(trips_df), locations_df),
        strict,
    )


def append_load(
    spark: SparkSession,
    base_path: str,
    load: str,
    read_load: LoadReader,
    strict: bool = False,
) -> DataFrame:
    """Append trips as a named load and return per-table row counts and new ID ranges from the published data.

    ``base_path`` may be empty or contain a full load, copied tables or earlier appends. The load's zone lookup
    replaces ``locations``. Nothing is written if the current version already has a load with this name, so the call
    is safe to retry. With ``strict``, the new rows are published only if they pass the full-load quality checks.
    """
    versions = VersionedTables(spark, base_path)
    version = None if versions.current() is None else versions.open()
    if version is None or load not in version.notes.get(_ID_RANGES, {}):
        version = _publish_load(versions, load, read_load, strict)
    return union_all(
        version[table]
        .select(
            F.when(_get_load_name_column(version) == load, F.col("tripid")).alias(
                "new_id"
            )
        )
        .selectExpr(
            f"'{table}' AS table_name",
            "count(*) - count(new_id) AS rows_before",
            "count(new_id) AS rows_added",
            "count(*) AS rows_after",
            "min(new_id) AS first_new_id",
            "max(new_id) AS last_new_id",
        )
        for table in APPEND_TABLES
    )
