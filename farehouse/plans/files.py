"""Jobs that process delivered files: trip CSVs and zone lookup exports."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.inputs import Inputs
from farehouse.quality import inputs
from farehouse.sources import csv_files
from farehouse.storage import resolve_output_folder, run_concurrently, write_table
from farehouse.warehouse import trip_files, zone_exports


def scan_csv_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read trip files with the declared raw schema, quarantining data that does not conform."""
    files_df = Inputs(spark, data_dir)["trip_files"]
    return trip_files.load(
        files_df, f"{resolve_output_folder(spark, output)}/deliveries"
    ).accepted


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip file's column types from all its records to reveal schema drift between deliveries."""
    return csv_files.infer_types(Inputs(spark, data_dir)["trip_files"])


def scan_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trip files as string fields, preserving quoted line breaks, commas and quotes."""
    return csv_files.text_records(Inputs(spark, data_dir)["trip_files"])


def drop_empty_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each trip file independently, write the complete records and return a per-file summary."""
    summary_df, records_df = csv_files.clean_each_file(
        Inputs(spark, data_dir)["trip_files"]
    )
    write_table(records_df, f"{resolve_output_folder(spark, output)}/complete_records")
    return summary_df


def coerce_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long trips per zone directly from untyped CSV fields, coercing them to numbers for comparison."""
    data = Inputs(spark, data_dir)
    return trip_files.long_records(data["trip_files"], data.zones)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivered file has the columns required for loading."""
    data = Inputs(spark, data_dir)
    return inputs.validate_required_columns(data["trip_files"], data["zone_files"])


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip files with duplicate content so that the sender can be notified."""
    return inputs.find_duplicate_files(Inputs(spark, data_dir)["trip_files"])


def scan_json_columnar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse column-oriented zone exports into rows, quarantining invalid exports."""
    exports_df = Inputs(spark, data_dir)["zone_files"]
    zone_exports.quarantine_invalid_exports(
        exports_df, f"{resolve_output_folder(spark, output)}/invalid_exports"
    )
    return zone_exports.rows(exports_df).drop("exported_at")


def zone_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each zone's version history with validity periods (SCD Type 2)."""
    history_df = zone_exports.history(Inputs(spark, data_dir)["zone_files"])
    return write_table(
        history_df, f"{resolve_output_folder(spark, output)}/zone_history"
    )


def upsert_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all exports into the location dimension and flag new or changed zones."""
    data = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    merged_df, _ = run_concurrently(
        spark,
        lambda: zone_exports.merge_exports(
            data.zones, data["zone_files"], f"{output_dir}/locations"
        ),
        lambda: zone_exports.quarantine_invalid_exports(
            data["zone_files"], f"{output_dir}/invalid_exports"
        ),
    )
    return merged_df
