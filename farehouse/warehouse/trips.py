"""Validate, parse and deduplicate trip records.

A raw row is *complete* if it has no missing or unparseable values. A *record* is a complete row with
parsed timestamps. Records with identical raw values, including timestamp format, are deduplicated into
one *clean trip*. No business range checks are applied: negative amounts and unknown zones are kept.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from farehouse.functions.spellings import (
    DEFAULT_TIME_FORMATS,
    parse_time_sql,
    format_pair_id_sql,
)
from farehouse.functions.times import DURATION_S
from farehouse.functions.values import (
    in_range_sql,
    is_float,
    literal,
    missing_sql,
    is_valid_sql,
)
from farehouse.schemas import (
    CLEAN_COLUMN_NAMES,
    CLEAN_TRIP_SCHEMA,
    RAW_TIME_COLUMNS,
    TRIP_VALUES_SCHEMA,
)

# Deduplication key: two records match on these columns if and only if their raw values are identical.
RECORD_COLUMNS = (*CLEAN_TRIP_SCHEMA.names, "spelling")
# Ingestion metadata that the feed adds to each trip.
SUBMISSION_COLUMNS = ("submission_id", "received_at")

# Plausibility bounds for a trip. Applied by speed calculations and models, not during cleaning.
MIN_DURATION_S = 60
MAX_DURATION_S = 10_800
MAX_MILES = 100
HAS_PLAUSIBLE_DURATION = f"{DURATION_S} BETWEEN {MIN_DURATION_S} AND {MAX_DURATION_S}"
IS_PLAUSIBLE = f"{HAS_PLAUSIBLE_DURATION} AND distance > 0 AND distance <= {MAX_MILES}"

_NON_TIME_FIELDS = [
    field for field in TRIP_VALUES_SCHEMA if field.name not in RAW_TIME_COLUMNS
]
_NON_TIME_FIELDS_USABLE = " AND ".join(
    is_valid_sql(field) for field in _NON_TIME_FIELDS
)


def _is_complete_sql(spellings: Sequence[str]) -> str:
    times_parseable_sql = " AND ".join(
        f"{parse_time_sql(name, spellings)} IS NOT NULL" for name in RAW_TIME_COLUMNS
    )
    return f"coalesce({_NON_TIME_FIELDS_USABLE} AND {times_parseable_sql}, false)"


IS_COMPLETE = _is_complete_sql(DEFAULT_TIME_FORMATS)


def _unreadable_sql(field: StructField, spellings: Sequence[str]) -> str:
    if field.name in RAW_TIME_COLUMNS:
        return f"(NOT {missing_sql(field)} AND {parse_time_sql(field.name, spellings)} IS NULL)"
    if is_float(field):
        return f"(NOT {missing_sql(field)} AND NOT {in_range_sql(field.name)})"
    return "false"


def rename_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the five long raw column names to their warehouse names."""
    return raw_df.withColumnsRenamed(CLEAN_COLUMN_NAMES)


def parse_complete_records(
    raw_df: DataFrame,
    *extra_columns: str,
    spellings: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Parse complete rows into records, keeping duplicates and prepending the ``extra_columns`` expressions.

    Timestamp strings are replaced by their parsed values and a numeric format ID, ``spelling``. This
    is lossless and makes the rows shuffled during deduplication about 20% smaller.
    """
    format_id_sql = format_pair_id_sql(*RAW_TIME_COLUMNS, spellings)
    parsed_times_sql = ", ".join(
        f"{parse_time_sql(name, spellings)} AS {CLEAN_COLUMN_NAMES[name]}"
        for name in RAW_TIME_COLUMNS
    )
    non_time_exprs = [
        f"{field.name} AS {CLEAN_COLUMN_NAMES.get(field.name, field.name)}"
        for field in _NON_TIME_FIELDS
    ]
    # Parse once in a generator: with a plain projection, predicate pushdown would repeat the parsing in every time filter.
    inline_times_sql = f"inline(array(struct({parsed_times_sql})))"
    return (
        raw_df.filter(_NON_TIME_FIELDS_USABLE)
        .selectExpr(
            *extra_columns,
            *non_time_exprs,
            f"{format_id_sql} AS spelling",
            inline_times_sql,
        )
        .filter("pickup_time IS NOT NULL AND dropoff_time IS NOT NULL")
    )


def cast_to_clean_schema(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast records to the clean schema, truncating codes to integers and prepending ``extra_columns``."""
    columns = [
        (
            f"int({field.name}) AS {field.name}"
            if field.dataType == IntegerType()
            else field.name
        )
        for field in CLEAN_TRIP_SCHEMA
    ]
    return records_df.selectExpr(*extra_columns, *columns)


def clean_trips(
    raw_df: DataFrame, spellings: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Return the deduplicated, complete trips as 19 typed columns.

    This takes one scan and one shuffle keyed on the whole record, so hot zones or vendors cannot cause
    skew. Map-side aggregation emits each record once per task, however often it is duplicated.
    """
    return cast_to_clean_schema(
        parse_complete_records(raw_df, spellings=spellings).distinct()
    )


def clean_feed_trips(feed_df: DataFrame) -> DataFrame:
    """Return the feed's deduplicated, complete trips, with each trip's earliest ``load_date`` as the first column."""
    records_df = parse_complete_records(feed_df, "date(received_at) AS load_date")
    return cast_to_clean_schema(
        records_df.groupBy(*RECORD_COLUMNS).agg(F.min("load_date").alias("load_date")),
        "load_date",
    )


def parse_complete_submissions(feed_df: DataFrame) -> DataFrame:
    """Parse complete feed rows into typed trips with ``submission_id`` and ``received_at``, keeping duplicates."""
    return cast_to_clean_schema(
        parse_complete_records(feed_df, *SUBMISSION_COLUMNS), *SUBMISSION_COLUMNS
    )


def get_rejected_rows(
    raw_df: DataFrame,
    spellings: Sequence[str] = DEFAULT_TIME_FORMATS,
    required_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Return the incomplete rows with all original columns plus ``missing_columns`` and ``unreadable_columns``.

    ``required_fields`` lists additional fields that must have a value for a row to be complete.
    """

    def failing_columns_sql(
        failure_sql: Callable[[StructField], str], fields: Iterable[StructField]
    ) -> str:
        names_sql = ", ".join(
            f"IF({failure_sql(field)}, {literal(field.name)}, NULL)" for field in fields
        )
        return f"array_compact(array({names_sql}))"

    return raw_df.filter(
        " OR ".join(
            [f"NOT {_is_complete_sql(spellings)}", *map(missing_sql, required_fields)]
        )
    ).selectExpr(
        "*",
        f"{failing_columns_sql(missing_sql, [*TRIP_VALUES_SCHEMA, *required_fields])} AS missing_columns",
        f"{failing_columns_sql(lambda field: _unreadable_sql(field, spellings), TRIP_VALUES_SCHEMA)} AS unreadable_columns",
    )
