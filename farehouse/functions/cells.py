"""SQL expressions for parsing CSV text into records, fields and numbers.

The regexes use possessive quantifiers, so they run in linear time and constant stack space on any input.
"""

# Cell values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# An unterminated quote, e.g. in a truncated file, extends to the end of the text.
_QUOTED_PATTERN = r'"[^"]*+"?+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_PATTERN}|\r(?!\n))++'
_FIELD_PATTERN = rf'(?!\z)((?:[^",]++|{_QUOTED_PATTERN})*+)(?:,|\z)'
_NUMBER_PATTERN = r"\A[+-]?+\d++(?:\.\d++)?+(?:[eE][+-]?+\d++)?+\z"


def _strip_bom_sql(text: str) -> str:
    return rf"IF(startswith({text}, '\uFEFF'), substr({text}, 2), {text})"


def split_records_sql(text: str) -> str:
    """Split a file into records, including the header. Empty lines and quoted line breaks don't start a record."""
    return f"regexp_extract_all({_strip_bom_sql(text)}, r'{_RECORD_PATTERN}', 0)"


def header_record_sql(text: str) -> str:
    """Extract a file's header record, or null if it has none."""
    return f"regexp_substr({_strip_bom_sql(text)}, r'{_RECORD_PATTERN}')"


def split_fields_sql(record: str) -> str:
    """Split a record into unquoted fields."""
    inner = "substr(field, 2, length(field) - 2)"
    unquoted = f"""IF(startswith(field, '"'), replace({inner}, '""', '"'), field)"""
    fields = f"regexp_extract_all({record} || ',', r'{_FIELD_PATTERN}', 1)"
    return (
        f"""IF(contains({record}, '"'), transform({fields}, field -> {unquoted}), """
        f"split({record}, ',', -1))"
    )


def is_missing_sql(cell: str) -> str:
    return f"{cell} IN ({', '.join(repr(token) for token in NULL_TOKENS)})"


def null_if_missing_sql(cell: str) -> str:
    return f"IF({is_missing_sql(cell)}, NULL, {cell})"


def is_number_sql(cell: str) -> str:
    """True for a numeric cell. Stricter than a cast, which accepts ``Infinity``, ``1d`` and surrounding spaces."""
    return f"{cell} RLIKE r'{_NUMBER_PATTERN}'"


def is_integer_sql(cell: str) -> str:
    """True for optionally signed digits that fit in a 64-bit integer."""
    return (
        rf"({cell} RLIKE r'\A[+-]?+\d++\z' AND try_cast({cell} AS BIGINT) IS NOT NULL)"
    )


def parse_double_sql(cell: str) -> str:
    """Parse the cell as a double, or null if it is not numeric."""
    return f"IF({is_number_sql(cell)}, try_cast({cell} AS DOUBLE), NULL)"


def parse_bigint_sql(cell: str) -> str:
    """Parse the cell as a bigint if that is lossless, e.g. ``74``, ``74.0`` or ``7.4e1``; otherwise null."""

    def significant_digits(text: str) -> str:
        return f"btrim(regexp_replace({text}, '[eE].*|[+.-]', ''), '0')"

    # The decimal cast rounds off any fraction, so the cell is an integer only if its significant digits are unchanged.
    rounded = f"try_cast(try_cast({cell} AS DECIMAL(38, 0)) AS BIGINT)"
    return (
        rf"CASE WHEN {cell} RLIKE r'\A[+-]?+\d++(?:\.0++)?+\z' "
        f"THEN try_cast(substring_index({cell}, '.', 1) AS BIGINT) "
        f"WHEN NOT {is_number_sql(cell)} THEN NULL "
        f"WHEN {significant_digits(cell)} = '' THEN 0L "
        f"WHEN abs(try_cast({cell} AS DOUBLE)) NOT BETWEEN 1 AND 1e19 THEN NULL "
        f"WHEN {significant_digits(cell)} = {significant_digits(f'string({rounded})')} "
        f"THEN {rounded} END"
    )
