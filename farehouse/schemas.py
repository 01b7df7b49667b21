"""Explicit schemas for the input tables and the star schema built from them."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Raw trip record as submitted by vendors. Codes are doubles because exports write them as "1.0".
RAW_TRIP_SCHEMA = _build_schema(
    vendorid=_DOUBLE,
    lpep_pickup_datetime=_TEXT,
    lpep_dropoff_datetime=_TEXT,
    store_and_fwd_flag=_TEXT,
    ratecodeid=_DOUBLE,
    pulocationid=_LONG,
    dolocationid=_LONG,
    passenger_count=_DOUBLE,
    trip_distance=_DOUBLE,
    fare_amount=_DOUBLE,
    extra=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    ehail_fee=_DOUBLE,
    improvement_surcharge=_DOUBLE,
    total_amount=_DOUBLE,
    payment_type=_DOUBLE,
    trip_type=_DOUBLE,
    congestion_surcharge=_DOUBLE,
)

# No vendor populates ehail_fee, so it is excluded from completeness checks.
TRIP_VALUES_SCHEMA = StructType(
    [field for field in RAW_TRIP_SCHEMA if field.name != "ehail_fee"]
)
RAW_TIME_COLUMNS = ("lpep_pickup_datetime", "lpep_dropoff_datetime")

# Maps raw column names to the shorter names used in the warehouse.
CLEAN_COLUMN_NAMES = {
    "lpep_pickup_datetime": "pickup_time",
    "lpep_dropoff_datetime": "dropoff_time",
    "store_and_fwd_flag": "store_and_fwd",
    "passenger_count": "passengers",
    "trip_distance": "distance",
}

CLEAN_TRIP_SCHEMA = _build_schema(
    vendorid=_INT,
    pickup_time=_TIME,
    dropoff_time=_TIME,
    store_and_fwd=_TEXT,
    ratecodeid=_INT,
    pulocationid=_LONG,
    dolocationid=_LONG,
    passengers=_INT,
    distance=_DOUBLE,
    fare_amount=_DOUBLE,
    extra=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    improvement_surcharge=_DOUBLE,
    total_amount=_DOUBLE,
    payment_type=_INT,
    trip_type=_INT,
    congestion_surcharge=_DOUBLE,
)

ROUTE_KEY = ["pulocationid", "dolocationid"]

LOCATIONS_SCHEMA = _build_schema(
    locationid=_LONG,
    borough=_TEXT,
    zone=_TEXT,
    service_zone=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
)

PAYMENTS_SCHEMA = _build_schema(
    tripid=_LONG,
    fare_amount=_DOUBLE,
    extra=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    improvement_surcharge=_DOUBLE,
    total_amount=_DOUBLE,
    payment_type=_INT,
    trip_type=_INT,
    congestion_surcharge=_DOUBLE,
)

ADMIN_SCHEMA = _build_schema(
    tripid=_LONG, vendorid=_INT, store_and_fwd=_TEXT, ratecodeid=_INT
)

TRIPS_SCHEMA = _build_schema(
    tripid=_LONG,
    pickup_time=_TIME,
    dropoff_time=_TIME,
    pickup_location=_TEXT,
    dropoff_location=_TEXT,
    distance=_DOUBLE,
    passengers=_INT,
    trip_type=_INT,
)

STAR_SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "admin": ADMIN_SCHEMA,
    "trips": TRIPS_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
}

# Incremental metrics from a single load for one feed date.
LEDGER_ENTRY_SCHEMA = _build_schema(
    load_date=DateType(),
    received=_LONG,
    incomplete=_LONG,
    added=_LONG,
    added_cents=_LONG,
)

# State tables stored alongside the star schema when the warehouse is loaded from file deliveries.
DELIVERY_SCHEMA = _build_schema(kind=_TEXT, delivery_id=_LONG, delivered_on=DateType())
ZONE_NAME_DATE_SCHEMA = _build_schema(tripid=_LONG, named_on=DateType())
ZONE_SNAPSHOT_SCHEMA = StructType(
    LOCATIONS_SCHEMA.fields
    + _build_schema(exported_at=_TIME, export_id=_LONG, seen_in=_LONG).fields
)
HELD_TRIP_SCHEMA = _build_schema(
    tripid=_LONG,
    loaded_on=DateType(),
    pickup_time=_TIME,
    dropoff_time=_TIME,
    pulocationid=_LONG,
    dolocationid=_LONG,
    distance=_DOUBLE,
    passengers=_INT,
    trip_type=_INT,
)

TRIP_CODES_SCHEMA = _build_schema(field_name=_TEXT, code=_INT, code_label=_TEXT)
TRIP_FEED_SCHEMA = StructType(
    _build_schema(submission_id=_LONG, received_at=_TIME).fields
    + RAW_TRIP_SCHEMA.fields
)
TRIP_FILES_SCHEMA = _build_schema(
    file_id=_LONG, file_name=_TEXT, received_at=_TIME, content=_TEXT
)
ZONE_FILES_SCHEMA = _build_schema(export_id=_LONG, exported_at=_TIME, content=_TEXT)
