"""Full loads: build, write and validate the star schema from raw inputs.

The four star tables are written as a new version, checked, and only then published atomically along with their
quality report and long trips. Every other step overwrites its own folder under the base path. An interrupted load
therefore leaves the previous version intact and can be recovered by rerunning it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.money import total_revenue
from farehouse.functions.spellings import DEFAULT_TIME_FORMATS
from farehouse.operators.checks import raise_on_failure
from farehouse.operators.frames import union_all
from farehouse.operators.profiling import summarize_table
from farehouse.quality.star import check_load
from farehouse.sources.datasets import write_datasets
from farehouse.sources.folders import PIECE_BYTES, read_csv_files, read_json_files
from farehouse.sources.versions import TableLayout, Version, VersionedTables
from farehouse.storage import (
    materialize,
    release_materialized,
    run_concurrently,
    write_table,
)
from farehouse.warehouse import append, star, trip_files, zone_exports
from farehouse.warehouse.trips import clean_trips, get_rejected_rows
from farehouse.warehouse.zones import clean_locations

_STAGING_FORMATS = {"trips": "csv", "locations": "json"}


@dataclass(frozen=True)
class LoadResult:
    """The outputs of a load, read back from storage."""

    tables: dict[str, DataFrame]
    report: DataFrame
    long_trips: DataFrame


def publish_clean_tables(
    raw_trips: DataFrame, raw_locations: DataFrame, base_path: str
) -> Version:
    """Publish clean ``trips`` (CSV with a header) and clean ``locations`` (JSON records) as one version."""
    clean_tables = {
        "trips": materialize(clean_trips(raw_trips)),
        "locations": clean_locations(raw_locations),
    }
    layouts = {
        name: TableLayout(file_format) for name, file_format in _STAGING_FORMATS.items()
    }
    published = VersionedTables(raw_trips.sparkSession, base_path).publish(
        clean_tables, layouts
    )
    release_materialized(clean_tables["trips"])
    return published


def summarize_staging(
    raw: dict[str, DataFrame], staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize each dataset's size, missing values and duplicates before and after cleaning."""
    return union_all(
        summarize_table(df).selectExpr(
            f"'{name}' AS dataset", f"'{stage}' AS stage", "*"
        )
        for stage, datasets in {"raw": raw, "clean": staged}.items()
        for name, df in datasets.items()
    )


def _finish(
    keyed_trips: DataFrame, locations: DataFrame, base_path: str, strict: bool
) -> LoadResult:
    draft = VersionedTables(keyed_trips.sparkSession, base_path).draft("full load")
    draft.write(star.build_star_tables(keyed_trips, locations), star.LAYOUTS)
    report = star.add_report_tables(draft, check_load(keyed_trips, draft))
    if strict:
        raise_on_failure(report)
    published = draft.commit()
    tables = {name: draft[name] for name in published if name not in star.REPORT_TABLES}
    return LoadResult(tables, report, published["long_trips"])


def build_warehouse(
    raw_trips: DataFrame,
    raw_locations: DataFrame,
    base_path: str,
    strict: bool = False,
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> LoadResult:
    """Clean, stage, model and check the inputs, and build the long trips report.

    Rows dropped by cleaning go to ``rejected_trips``. By default a failed check doesn't stop the load; with
    ``strict`` it raises once everything is written, and readers keep the previous version.
    """
    clean_tables = {
        "trips": clean_trips(raw_trips, time_formats),
        "locations": clean_locations(raw_locations),
    }
    staged, _ = run_concurrently(
        raw_trips.sparkSession,
        lambda: write_datasets(
            {name: (df, _STAGING_FORMATS[name]) for name, df in clean_tables.items()},
            f"{base_path}/staged",
        ),
        lambda: write_table(
            get_rejected_rows(raw_trips, time_formats), f"{base_path}/rejected_trips"
        ),
    )
    # Assigning ids samples the input and then rereads it, so materialize to avoid parsing the CSV twice.
    parsed_trips = materialize(staged["trips"])
    keyed_trips = star.assign_trip_ids(parsed_trips)
    release_materialized(parsed_trips)
    return _finish(keyed_trips, staged["locations"], base_path, strict)


def build_from_deliveries(
    delivered_trips: DataFrame,
    delivered_zones: DataFrame,
    base_path: str,
    strict: bool = False,
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> LoadResult:
    """Build the warehouse from delivered trip CSV files and the latest valid zone export.

    Files and records that don't match the schema are quarantined under ``deliveries`` and counted in
    ``delivery_ledger``. Incomplete trips go to ``rejected_trips`` and unreadable exports to
    ``invalid_exports``.
    """
    return _finish(
        *_ingest_deliveries(delivered_trips, delivered_zones, base_path, time_formats),
        base_path,
        strict,
    )


def _ingest_deliveries(
    delivered_trips: DataFrame,
    delivered_zones: DataFrame,
    base_path: str,
    time_formats: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the trips with ids and the zone lookup. Write rejected input and the ledger under ``base_path``."""
    spark = delivered_trips.sparkSession

    def load_trips() -> DataFrame:
        delivery = trip_files.load(delivered_trips, f"{base_path}/deliveries")
        return run_concurrently(
            spark,
            lambda: star.assign_trip_ids(clean_trips(delivery.accepted, time_formats)),
            lambda: write_table(
                delivery.ledger(delivered_trips), f"{base_path}/delivery_ledger"
            ),
            lambda: write_table(
                get_rejected_rows(delivery.accepted, time_formats),
                f"{base_path}/rejected_trips",
            ),
        )[0]

    def load_zones() -> DataFrame:
        zone_exports.quarantine_invalid_exports(
            delivered_zones, f"{base_path}/invalid_exports"
        )
        latest_locations = clean_locations(
            zone_exports.rows(zone_exports.get_latest_valid_export(delivered_zones))
        )
        return write_table(latest_locations, f"{base_path}/staged/locations")

    return tuple(run_concurrently(spark, load_trips, load_zones))


def build_from_files(
    spark: SparkSession,
    trip_folder: str,
    zone_file: str,
    base_path: str,
    strict: bool = False,
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    piece_bytes: int = PIECE_BYTES,
) -> LoadResult:
    """Build the warehouse from a folder of trip CSV files of any size and a column-oriented zone JSON file.

    A file with malformed quoting is rejected entirely. ``delivery_ledger`` records the reason and line number.
    """
    files = read_csv_files(spark, trip_folder, piece_bytes), read_json_files(
        spark, zone_file
    )
    return build_from_deliveries(*files, base_path, strict, time_formats)


def append_from_files(
    spark: SparkSession,
    trip_folder: str,
    zone_file: str,
    base_path: str,
    load_name: str,
    strict: bool = False,
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Append files in the ``build_from_files`` format to an existing warehouse as one load, and report its growth.

    The trips are assumed to be new, e.g. from another year. The ledger and rejected input are written under
    ``get_load_audit_path``. If the warehouse already has a load named ``load_name``, no files are opened.
    """

    def read_inputs() -> tuple[DataFrame, DataFrame]:
        files = read_csv_files(spark, trip_folder, piece_bytes), read_json_files(
            spark, zone_file
        )
        return _ingest_deliveries(
            *files, get_load_audit_path(base_path, load_name), time_formats
        )

    return append.append_load(spark, base_path, load_name, read_inputs, strict)


def get_load_audit_path(base_path: str, load_name: str) -> str:
    """Return the folder that holds an appended load's ledger and rejected input."""
    return f"{base_path}/appends/load={quote(load_name, safe='')}"


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each star table, plus total revenue for ``payments`` and ``trips``."""
    amounts = tables["payments"].select("tripid", "total_amount")
    revenue_tables = {
        "payments": amounts,
        "trips": tables["trips"].select("tripid").join(amounts, "tripid"),
    }
    return union_all(
        revenue_tables.get(name, df).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *([total_revenue()] if name in revenue_tables else []),
        )
        for name, df in tables.items()
    )
