"""SQL helpers for quoting and for detecting missing or invalid values."""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# Floats of this magnitude can't be cast to 32-bit codes and aren't plausible amounts either.
FLOAT_LIMIT = 2**31


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_float(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_string(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def missing_sql(field: StructField) -> str:
    """True for null, NaN and empty strings. Never evaluates to null."""
    name = quoted(field.name)
    if is_float(field):
        return f"({name} IS NULL OR isnan({name}))"
    if is_string(field):
        return f"({name} IS NULL OR {name} = '')"
    return f"({name} IS NULL)"


def any_missing_sql(fields: Iterable[StructField]) -> str:
    return "(" + " OR ".join(missing_sql(field) for field in fields) + ")"


def null_if_missing_sql(field: StructField) -> str:
    """Normalize all missing values to null so that they group together."""
    name = quoted(field.name)
    return (
        f"IF({missing_sql(field)}, NULL, {name})"
        if is_float(field) or is_string(field)
        else name
    )


def in_range_sql(value: str) -> str:
    """True for a float with magnitude below ``FLOAT_LIMIT``. NaN sorts above every number, so it fails too."""
    return f"({value} > -{FLOAT_LIMIT}D AND {value} < {FLOAT_LIMIT}D)"


def is_valid_sql(field: StructField) -> str:
    """True for values that are neither missing nor out of range. Supports Parquet predicate pushdown."""
    name = quoted(field.name)
    if is_float(field):
        return in_range_sql(name)
    return f"{name} <> ''" if is_string(field) else f"{name} IS NOT NULL"
