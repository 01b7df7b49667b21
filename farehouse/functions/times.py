"""Date and time arithmetic on wall-clock (TIMESTAMP_NTZ) values.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time
zone, which shifts 02:30 on a DST transition day. These expressions are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 86400

# The epoch is the earliest parseable timestamp, so second offsets are never negative.
_EPOCH_SQL = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"

DURATION_S = "bigint(dropoff_time - pickup_time)"


def to_seconds_sql(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since 1900, for integer arithmetic and window range frames."""
    return f"bigint({timestamp} - {_EPOCH_SQL})"


def from_seconds_sql(seconds: str) -> str:
    """Convert seconds since 1900 to a timestamp; the inverse of ``to_seconds_sql``."""
    return f"({_EPOCH_SQL} + INTERVAL 1 SECOND * ({seconds}))"


def floor_time_sql(timestamp: str, seconds: int) -> str:
    """Round a timestamp down to a multiple of ``seconds`` since midnight."""
    second_of_day = (
        f"hour({timestamp}) * {HOUR_S} + minute({timestamp}) * 60 + second({timestamp})"
    )
    floored_seconds = f"({second_of_day}) DIV {seconds} * {seconds}"
    return f"(CAST(date({timestamp}) AS TIMESTAMP_NTZ) + INTERVAL 1 SECOND * ({floored_seconds}))"


def month_start_sql(timestamp: str) -> str:
    return f"trunc(date({timestamp}), 'month')"


def hour_start(timestamp: str) -> Column:
    return F.expr(f"{floor_time_sql(timestamp, HOUR_S)} AS hour_start")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return F.expr(f"{month_start_sql('pickup_time')} AS pickup_month")


def pickup_date() -> Column:
    return F.expr("date(pickup_time) AS pickup_date")


def pickup_hour() -> Column:
    return F.expr("hour(pickup_time) AS pickup_hour")


def is_weekend(timestamp: str = "pickup_time") -> Column:
    """True on Saturday and Sunday."""
    return F.expr(f"weekday(date({timestamp})) >= 5 AS weekend")


def trip_duration() -> Column:
    """Return the seconds from pickup to drop-off. Clock errors can make this zero or negative."""
    return F.expr(f"{DURATION_S} AS duration_s")


def is_pickup_in_year(year: int) -> Column:
    return F.expr(f"year(date(pickup_time)) = {int(year)}")
