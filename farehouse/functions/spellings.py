"""Parse wall-clock timestamps against a list of accepted formats.

A format (``spelling``) is a Java-style date pattern made of the fields below and literal characters; literal
letters go in single quotes. Two-letter fields are zero-padded and one-letter fields never are,
so a timestamp has exactly one representation in each format.

Spark's built-in parser either raises on a mismatch or converts through the session time zone, which shifts 02:30
on a DST transition day. Instead, a regex validates the format and a cast validates the calendar date.
"""

import re
from collections.abc import Sequence
from functools import cache

from farehouse.functions.values import literal

ISO = "yyyy-MM-dd HH:mm:ss"
TWELVE_HOUR = "MM/dd/yyyy hh:mm:ss a"
# Formats a load accepts unless others are specified.
DEFAULT_TIME_FORMATS = (ISO, TWELVE_HOUR)

# Regex for each format field. Years are limited to 1900-2199.
_TOKEN_PATTERNS = {
    "yyyy": r"(?:19|20|21)\d\d",
    "MM": r"\d\d",
    "M": r"[1-9]\d?",
    "dd": r"\d\d",
    "d": r"[1-9]\d?",
    "HH": r"[01]\d|2[0-3]",
    "H": r"1?\d|2[0-3]",
    "hh": r"0[1-9]|1[0-2]",
    "h": r"[1-9]|1[0-2]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "a": "[AP]M",
}
_UNPADDED_TOKENS = {"M", "d", "H", "h"}
_FORMAT_TOKEN_RE = re.compile(r"'[^']+'|([A-Za-z])\1*|.", re.DOTALL)


@cache
def _tokens(spelling: str) -> tuple[str, ...]:
    tokens = tuple(match.group() for match in _FORMAT_TOKEN_RE.finditer(spelling))
    if unknown := [
        token
        for token in tokens
        if token.isascii() and token.isalpha() and token not in _TOKEN_PATTERNS
    ]:
        raise ValueError(
            f"{spelling!r} has the unknown field {unknown[0]}; fields are {', '.join(_TOKEN_PATTERNS)}"
        )
    letters = sorted(token[0] for token in tokens if token in _TOKEN_PATTERNS)
    if letters not in [
        sorted(f"yMd{clock}m{seconds}")
        for clock in ("H", "ha")
        for seconds in ("s", "")
    ]:
        raise ValueError(
            f"{spelling!r} needs one year, month, day, hour and minute, and 'a' with a twelve-hour clock"
        )
    return tokens


def _parse_with_format_sql(text: str, spelling: str) -> str:
    """Parse the text as a timestamp in a single format, or null if it is invalid."""
    tokens = _tokens(spelling)
    literals = {
        token: token[1:-1] or token for token in tokens if token not in _TOKEN_PATTERNS
    }
    parts = [
        (
            re.escape(literals[token])
            if token in literals
            else f"({_TOKEN_PATTERNS[token]})"
        )
        for token in tokens
    ]
    pattern = literal(rf"\A{''.join(parts)}\z")

    # Fields before the first unpadded one are at fixed offsets, so substr avoids another regex match.
    fields, position = {"s": "'00'"}, 1
    for index, token in enumerate(tokens):
        width = len(literals[token]) if token in literals else max(len(token), 2)
        if token in _TOKEN_PATTERNS and _UNPADDED_TOKENS.isdisjoint(
            tokens[: index + 1]
        ):
            fields[token[0]] = f"substr({text}, {position}, {width})"
        elif token in _TOKEN_PATTERNS:
            group = sum(
                preceding in _TOKEN_PATTERNS for preceding in tokens[: index + 1]
            )
            fields[token[0]] = f"regexp_extract({text}, {pattern}, {group})"
        position += width

    hour = fields.get("H") or fields["h"]
    iso_text = (
        "concat({y}, '-', {M}, '-', {d}, ' ', {hour}, ':', {m}, ':', {s})".format(
            hour=hour, **fields
        )
    )
    timestamp = f"try_cast({text if spelling == ISO else iso_text} AS TIMESTAMP_NTZ)"
    if "a" in fields:
        timestamp += (
            f" + INTERVAL 12 HOURS * (int({fields['a']} = 'PM') - int({hour} = '12'))"
        )
    return f"IF({text} RLIKE {pattern}, {timestamp}, NULL)"


def parse_time_sql(text: str, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> str:
    """Parse the text with the first format that yields a valid timestamp, or null if none does."""
    if isinstance(formats, str) or not formats:
        raise ValueError("give a list of at least one time spelling")
    return (
        f"coalesce({', '.join(_parse_with_format_sql(text, fmt) for fmt in formats)})"
    )


def is_twelve_hour_sql(text: str) -> str:
    """True for the 12-hour format. Assumes a valid timestamp in one of the two default formats."""
    return f"endswith({text}, 'M')"


def format_index_sql(text: str, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> str:
    """Return the zero-based index of the format that a valid timestamp is written in."""
    if tuple(formats) == DEFAULT_TIME_FORMATS:
        return f"int({is_twelve_hour_sql(text)})"
    cases = [
        f"WHEN {_parse_with_format_sql(text, fmt)} IS NOT NULL THEN {index}"
        for index, fmt in enumerate(formats)
    ]
    return f"CASE {' '.join(cases)} END"


def format_pair_id_sql(
    first: str, second: str, formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> str:
    """Encode the formats of two valid timestamps as one id, which is stable when more formats are appended."""
    count = len(formats)
    pair_index = f"{format_index_sql(first, formats)} * {count} + {format_index_sql(second, formats)}"
    pair_ids = [
        b * b + a if a < b else a * a + a + b
        for a in range(count)
        for b in range(count)
    ]
    return (
        pair_index
        if pair_ids == sorted(pair_ids)
        else f"array({', '.join(map(str, pair_ids))})[{pair_index}]"
    )
