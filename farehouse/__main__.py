"""Command-line interface: ``python -m farehouse <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.spellings import DEFAULT_TIME_FORMATS, parse_time_sql
from farehouse.operators.checks import DataQualityError
from farehouse.operators.compaction import TARGET_FILE_BYTES, DatePartitionedTable
from farehouse.plans import catalog
from farehouse.session import create_session
from farehouse.sources.folders import PIECE_BYTES
from farehouse.sources.versions import VersionedTables, VersionError
from farehouse.warehouse import load, repair, star
from farehouse.warehouse.deliveries import IncrementalWarehouse
from farehouse.warehouse.trip_csv import load_trip_csv
from farehouse.warehouse.withdrawals import RevocableWarehouse


def _read_options(path: str) -> dict[str, str]:
    """Read ``name=value`` options from a file, which keeps passwords out of the process list."""
    lines = [
        line.partition("=")
        for line in Path(path).read_text(encoding="utf-8").splitlines()
    ]
    return {
        name.strip(): value.strip() for name, separator, value in lines if separator
    }


def _validate_time_format(text: str) -> str:
    try:
        parse_time_sql("text", [text])
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc
    return text


# Job-specific options of the "run" command, keyed by job parameter name.
_JOB_OPTIONS = {
    "output": {
        "help": "where the job writes; reuse it to resume a stream or a refresh"
    },
    "through": {"type": date.fromisoformat, "help": "the last date to load"},
    "year": {"type": int, "help": "the year that the raw trips belong to"},
    "start": {
        "type": date.fromisoformat,
        "help": "the first date that a model predicts",
    },
    "reload": {
        "type": date.fromisoformat,
        "help": "a date in the month to publish again",
    },
    "loads": {
        "type": date.fromisoformat,
        "nargs": "*",
        "help": "the dates whose loads to withdraw",
    },
    "miles": {"type": float, "help": "the distance beyond which a trip is long"},
    "spellings": {
        "type": _validate_time_format,
        "nargs": "+",
        "help": "the accepted times, beside those of earlier loads",
    },
    "url": {"help": "the JDBC address to load"},
    "jdbc": {
        "type": _read_options,
        "help": "a file of name=value lines with JDBC options such as the login",
    },
    "with_zones": {
        "action": "store_true",
        "default": None,
        "help": "also keep the trip dimension",
    },
    "strict": {
        "action": "store_true",
        "default": None,
        "help": "fail once a failed check is reported",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farehouse", description="A warehouse for taxi trip records."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=catalog.get_all_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="the folder with raw_trips.parquet and the other tables"
    )
    for name, settings in _JOB_OPTIONS.items():
        run_parser.add_argument(f"--{name.replace('_', '-')}", **settings)

    csv_parent = argparse.ArgumentParser(add_help=False)
    csv_parent.add_argument("trips", help="a trip CSV file or a folder of them")
    csv_parent.add_argument(
        "--piece-bytes",
        type=int,
        default=PIECE_BYTES,
        help="how much text is parsed at a time",
    )
    csv_parent.add_argument(
        "--spellings",
        type=_validate_time_format,
        nargs="+",
        default=DEFAULT_TIME_FORMATS,
        help="the accepted times, as in 'd.M.yyyy HH:mm'",
    )

    load_csv_parser = subparsers.add_parser(
        "load-csv",
        parents=[csv_parent],
        help="type and number the records of trip CSV files",
    )
    load_csv_parser.add_argument("output", help="where to write")
    load_csv_parser.add_argument(
        "--extra-columns",
        help="the sender's own columns, as in 'note string, batch bigint'",
    )

    build_parser = subparsers.add_parser(
        "build",
        parents=[csv_parent],
        help="build the star schema from CSV and JSON files",
    )
    append_parser = subparsers.add_parser(
        "append",
        parents=[csv_parent],
        help="add another period's CSV files to a built star",
    )
    append_parser.add_argument(
        "--name",
        required=True,
        help="what to call the load; a name is loaded only once",
    )
    for subparser in (build_parser, append_parser):
        subparser.add_argument("zones", help="the column-oriented zone JSON file")
    update_parser = subparsers.add_parser(
        "update",
        parents=[csv_parent],
        help="add newly delivered CSV and JSON files to the star",
    )
    update_parser.add_argument(
        "zones", help="a column-oriented zone JSON file or a folder of them"
    )
    update_parser.add_argument("--through", **_JOB_OPTIONS["through"])
    for subparser in (build_parser, append_parser, update_parser):
        subparser.add_argument("warehouse", help="where to write")
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="report a failed check, and then publish nothing",
        )

    versions_parser = subparsers.add_parser(
        "versions", help="list a warehouse's publications and rollbacks"
    )
    rollback_parser = subparsers.add_parser(
        "rollback", help="make an earlier version of a warehouse current again"
    )
    withdraw_parser = subparsers.add_parser(
        "withdraw", help="take daily loads back out of a warehouse"
    )
    repair_parser = subparsers.add_parser(
        "repair", help="publish a warehouse again without repeated or dangling trip ids"
    )
    for subparser in (versions_parser, rollback_parser, withdraw_parser, repair_parser):
        subparser.add_argument("warehouse", help="where the versions were published")
    rollback_parser.add_argument(
        "--to", type=int, help="the version, if not the one before the current"
    )
    withdraw_parser.add_argument(
        "dates",
        type=date.fromisoformat,
        nargs="+",
        help="the dates of the faulty loads",
    )

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files of a table that has one folder per date"
    )
    compact_parser.add_argument("table", help="the folder that holds the date folders")
    compact_parser.add_argument(
        "--column", default="pickup_date", help="the column that names the folders"
    )
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the file size to aim for",
    )

    sql_parser = subparsers.add_parser(
        "sql", help="query payments, trips, admin and locations"
    )
    sql_parser.add_argument("warehouse", help="where the star schema was written")
    sql_parser.add_argument("question", help="the SQL text")
    sql_parser.add_argument(
        "--version", type=int, help="the version to read, if not the current one"
    )
    return parser


def _print_jobs() -> None:
    for module in catalog.JOB_MODULES:
        print(f"\n{module.__doc__}")
        for name, job in catalog.get_module_jobs(module).items():
            print(f"  {name:<30}{job.__doc__.splitlines()[0]}")


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _run_command(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    match args.command:
        case "load-csv":
            read_options = args.spellings, args.piece_bytes, args.extra_columns
            load_result = load_trip_csv(spark, args.trips, args.output, *read_options)
            return [load_result.ledger, load_result.set_aside.groupBy("reason").count()]
        case "build":
            read_options = args.spellings, args.piece_bytes
            build_result = load.build_from_files(
                spark,
                args.trips,
                args.zones,
                args.warehouse,
                args.strict,
                *read_options,
            )
            rejected_files = spark.read.parquet(
                f"{args.warehouse}/delivery_ledger"
            ).filter("status <> 'loaded'")
            return [rejected_files, build_result.report, build_result.long_trips]
        case "append":
            options = args.name, args.strict, args.spellings, args.piece_bytes
            append_summary = load.append_from_files(
                spark, args.trips, args.zones, args.warehouse, *options
            )
            ledger = spark.read.parquet(
                f"{load.get_load_audit_path(args.warehouse, args.name)}/delivery_ledger"
            )
            return [ledger.filter("status <> 'loaded'"), append_summary]
        case "update":
            warehouse = IncrementalWarehouse(
                spark, args.warehouse, spellings=args.spellings
            )
            warehouse.update_from(
                args.trips, args.zones, args.through, args.strict, args.piece_bytes
            )
            report = spark.read.parquet(f"{args.warehouse}/quality_report")
            return [
                warehouse.file_ledger().filter("status <> 'loaded'"),
                report,
                star.long_trips(warehouse.tables()),
            ]
        case "repair":
            return [
                repair.repair_published(spark, args.warehouse).orderBy(
                    "table_name", "outcome"
                )
            ]
        case "compact":
            table = DatePartitionedTable(spark, args.table, args.column)
            table.compact(args.target_bytes)
            return [table.folder_sizes().orderBy(args.column)]
        case "sql":
            return [
                star.run_query(
                    star.read_star_tables(spark, args.warehouse, args.version),
                    args.question,
                )
            ]
        case "run":
            return [
                catalog.get_all_jobs()[args.job](
                    spark, args.data_dir, **_get_job_options(args)
                )
            ]
        case "rollback":
            VersionedTables(spark, args.warehouse).roll_back(args.to)
        case "withdraw":
            RevocableWarehouse(spark, args.warehouse).withdraw(args.dates)
    return [
        VersionedTables(spark, args.warehouse)
        .history()
        .orderBy("entry", ascending=False)
    ]


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return 0
    if args.command == "run":
        job_params = inspect.signature(catalog.get_all_jobs()[args.job]).parameters
        for name in _get_job_options(args).keys() - job_params.keys():
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    try:
        for result in _run_command(create_session(args.master), args):
            result.show(args.rows, truncate=False)
    except DataQualityError as exc:
        print(f"checks failed: {exc}", file=sys.stderr)
        return 1
    except VersionError as exc:
        print(exc, file=sys.stderr)
        return 2
    except AnalysisException as exc:
        print(exc.getMessage(), file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
