"""Read and write named datasets under a base path, as CSV with a header, JSON Lines or Parquet.

The path can be any URI with a Hadoop connector. Credentials must be configured on the cluster.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.storage import run_concurrently

# Spark's CSV defaults trim whitespace, escape quotes with a backslash and drop quoted NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Multiline CSV files aren't splittable, so cap each file at a size suitable for one task.
_CSV_RECORDS_PER_FILE = 2_000_000
# An unquoted empty field is always read as null. Setting nullValue to a sentinel that never occurs
# (Unicode noncharacters) preserves quoted empty fields as empty strings.
_NULL_SENTINEL = "\uffff\ufdd0\uffff"

_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS | {"maxRecordsPerFile": _CSV_RECORDS_PER_FILE},
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
_READ_OPTIONS = {
    # Without enforceSchema=False, a file with swapped columns would load silently.
    "csv": _CSV_OPTIONS
    | {
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": _NULL_SENTINEL,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def read_dataset(
    spark: SparkSession, path: str | list[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read a dataset with an explicit schema, failing on malformed records."""
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(schema).load(path)


def write_dataset(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a dataset and read it back with the same schema."""
    writer = rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.option("partitionOverwriteMode", "static").save(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    return read_dataset(rows.sparkSession, path, file_format, rows.schema)


def write_datasets(
    datasets: Mapping[str, tuple[DataFrame, str]], base_path: str
) -> dict[str, DataFrame]:
    """Write ``{name: (df, format)}`` to ``base_path/name`` concurrently and read each dataset back.

    Datasets are overwritten in place, which suits intermediate output. Use ``versions`` to publish to other readers.
    """
    spark = next(iter(datasets.values()))[0].sparkSession
    write_tasks = [
        partial(write_dataset, df, f"{base_path}/{name}", file_format)
        for name, (df, file_format) in datasets.items()
    ]
    return dict(zip(datasets, run_concurrently(spark, *write_tasks)))
