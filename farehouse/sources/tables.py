"""Reader for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.storage import read_table

SCHEMAS = {
    "raw_trips": schemas.RAW_TRIP_SCHEMA,
    "raw_locations": schemas.LOCATIONS_SCHEMA,
    "trip_codes": schemas.TRIP_CODES_SCHEMA,
    "trip_feed": schemas.TRIP_FEED_SCHEMA,
    "trip_files": schemas.TRIP_FILES_SCHEMA,
    "zone_files": schemas.ZONE_FILES_SCHEMA,
    "prior_payments": schemas.PAYMENTS_SCHEMA,
    "prior_trips": schemas.TRIPS_SCHEMA,
    "prior_admin": schemas.ADMIN_SCHEMA,
}

# Process a backlog in micro-batches of this size, so that an interruption doesn't lose all progress.
_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class TableReader:
    """Reads input tables by name, with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source that picks up new files as they arrive."""
        # By default, the file source silently skips files more than a week older than the newest one.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": _BATCH_BYTES}
        )
        # The file source requires a directory or a glob, and only a glob can also match a single file.
        return reader.options(**rate_limit).parquet(f"{self.folder}/{{{name}.parquet}}")
