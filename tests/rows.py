"""Builders for small input tables. All values are synthetic test data."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from farehouse import schemas
from farehouse.sources.tables import SCHEMAS
from farehouse.warehouse.trips import clean_trips
from farehouse.warehouse.zones import zones

ISO = "%Y-%m-%d %H:%M:%S"
TWELVE_HOUR = "%m/%d/%Y %I:%M:%S %p"
NOON = datetime(2020, 6, 1, 12)

_TRIP_DEFAULTS = {
    "vendorid": 2.0,
    "store_and_fwd_flag": "N",
    "ratecodeid": 1.0,
    "pulocationid": 1,
    "dolocationid": 2,
    "passenger_count": 1.0,
    "trip_distance": 2.5,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "ehail_fee": None,
    "improvement_surcharge": 0.3,
    "total_amount": 10.8,
    "payment_type": 1.0,
    "trip_type": 1.0,
    "congestion_surcharge": 0.0,
}


def make_trip(
    at: datetime = NOON, lasting: int = 600, spelling: str = ISO, **overrides
) -> dict:
    """Build a raw trip record from default values and optional overrides."""
    timestamps = {
        "lpep_pickup_datetime": at.strftime(spelling),
        "lpep_dropoff_datetime": (at + timedelta(seconds=lasting)).strftime(spelling),
    }
    return _TRIP_DEFAULTS | timestamps | overrides


def make_submission(submission_id: int, received_at: datetime, row: dict) -> dict:
    return row | {"submission_id": submission_id, "received_at": received_at}


def location(locationid: int | None, **overrides) -> dict:
    """Build a location lookup record from default values and optional overrides."""
    return {
        "locationid": locationid,
        "borough": "North",
        "zone": f"Zone {locationid}",
        "service_zone": "Outer",
        "latitude": 40.0 + (locationid or 0) % 50 / 100,
        "longitude": -73.0,
    } | overrides


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_clean_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_trips(make_df(spark, rows, schemas.RAW_TRIP_SCHEMA))


def make_zones_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return zones(make_df(spark, rows, schemas.LOCATIONS_SCHEMA))


def add_parquet_file(
    data_dir: Path | str, table_name: str, part_number: int, rows: list[dict]
) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{part_number}.parquet",
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, 0, tables.get(name, []))
    return str(data_dir)
