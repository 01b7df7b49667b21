"""Parser for column-oriented JSON, ``{column: {row label: value}}``, the default pandas ``to_json`` format.

Each ``content`` value holds one document. It is parsed as a VARIANT, because only that type distinguishes
the number 12 from the string "12", and its columns are zipped by row label without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from farehouse.functions.cells import parse_bigint_sql
from farehouse.functions.values import literal, quoted

_COLUMN_TYPE = "MAP<STRING, VARIANT>"

# Variant types accepted for each target column type.
_NUMERIC_TYPE_PATTERN = "BIGINT|DOUBLE|DECIMAL.*"
_VARIANT_TYPE_PATTERNS = {
    "bigint": _NUMERIC_TYPE_PATTERN,
    "double": _NUMERIC_TYPE_PATTERN,
    "string": "STRING",
}


def parse_document_sql(json_expr: str) -> str:
    """Build SQL that parses JSON into a map of column name to cells, or null unless it is a single object of objects.

    Spark's parser ignores trailing content after the first value, so the input is wrapped in an array
    ending in a sentinel element, which only parses intact if there is no trailing content. The sentinel's
    key is the SHA-256 hash of the input, so the input itself can't contain it.
    """
    sentinel_key = f"sha2({json_expr}, 256)"
    wrapped = f"""try_parse_json(concat('[', {json_expr}, ', {{"', {sentinel_key}, '": {{}}}}]'))"""
    parsed = f"try_cast({wrapped} AS ARRAY<MAP<STRING, {_COLUMN_TYPE}>>)"
    is_valid = (
        f"size(parts) = 2 AND map_contains_key(get(parts, 1), {sentinel_key}) "
        "AND forall(map_values(get(parts, 0)), cells -> cells IS NOT NULL)"
    )
    return (
        f"transform(array({parsed}), parts -> IF({is_valid}, get(parts, 0), NULL))[0]"
    )


def find_invalid_documents(documents: DataFrame) -> DataFrame:
    """Return the rows whose content is null, truncated or not a JSON object of objects."""
    return documents.where(f"{parse_document_sql('content')} IS NULL")


def _cast_cell_sql(field: StructField, cell_expr: str) -> str:
    type_name = field.dataType.simpleString()
    type_matches = f"schema_of_variant({cell_expr}) RLIKE '^({_VARIANT_TYPE_PATTERNS[type_name]})$'"
    cast_expr = (
        parse_bigint_sql(f"try_cast({cell_expr} AS STRING)")
        if type_name == "bigint"
        else f"try_cast({cell_expr} AS {type_name})"
    )
    return f"IF({type_matches}, {cast_expr}, NULL)"


def explode_documents(
    documents: DataFrame, fields_by_key: Mapping[str, StructField], keep: Sequence[str]
) -> DataFrame:
    """Explode each valid document into one row per ``row_label``, passing through the ``keep`` columns.

    ``fields_by_key`` maps JSON keys to output fields. Missing, null or wrongly typed cells become null.
    A bigint field accepts any whole number in range, because pandas writes 74 as 74.0 in columns with nulls.
    """
    empty_map = f"CAST(map() AS {_COLUMN_TYPE})"
    rows_expr = "CAST(map() AS MAP<STRING, ARRAY<VARIANT>>)"
    for position, key in enumerate(fields_by_key):
        column_expr = f"coalesce(try_element_at(document, {literal(key)}), {empty_map})"
        previous_cells = (
            f"coalesce(row, array_repeat(CAST(NULL AS VARIANT), {position}))"
        )
        rows_expr = f"map_zip_with({rows_expr}, {column_expr}, (label, row, cell) -> {previous_cells} || array(cell))"
    value_exprs = [
        f"{_cast_cell_sql(field, f'get(cells, {i})')} AS {quoted(field.name)}"
        for i, field in enumerate(fields_by_key.values())
    ]
    return (
        documents.selectExpr(*keep, f"{parse_document_sql('content')} AS document")
        .selectExpr(*keep, f"explode({rows_expr}) AS (row_label, cells)")
        .selectExpr(*keep, "row_label", *value_exprs)
    )
