"""Test timestamp format parsing against Python's strftime output."""

import random
from datetime import datetime, timedelta

import pytest

from farehouse import schemas
from farehouse.functions.spellings import ISO, parse_time_sql, format_index_sql
from farehouse.warehouse.trips import clean_trips, get_rejected_rows
from tests.comparison import collect_sorted_rows
from tests.rows import make_df, make_trip

STRFTIME_FORMATS = {
    "dd.MM.yyyy HH:mm:ss": "%d.%m.%Y %H:%M:%S",
    "yyyy-MM-dd'T'HH:mm:ss'Z'": "%Y-%m-%dT%H:%M:%SZ",
    "yyyyMMddHHmmss": "%Y%m%d%H%M%S",
    "M/d/yyyy H:mm": "%-m/%-d/%Y %-H:%M",
    "a h:mm:ss (d\\MM'yyyy)": "%p %-I:%M:%S (%-d\\%m'%Y)",
    "yyyy年MM月dd日 hh:mma": "%Y年%m月%d日 %I:%M%p",
}


def read(spark, texts: list[str], *expressions: str) -> dict:
    rows = collect_sorted_rows(
        make_df(spark, [(text,) for text in texts], "text string").selectExpr(
            "text", *expressions
        )
    )
    return {
        text: values[0] if len(values) == 1 else tuple(values) for text, *values in rows
    }


@pytest.mark.parametrize("spelling", STRFTIME_FORMATS)
def test_timestamps_round_trip_and_invalid_strings_parse_to_null(spark, spelling):
    rng = random.Random(1)
    timestamps = [
        datetime(1900, 1, 1) + timedelta(seconds=rng.randrange(9_400_000_000))
        for _ in range(200)
    ]
    timestamps += [
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 2, 29, 0, 5),
        datetime(2199, 12, 31, 12),
    ]
    expected = {
        ts.strftime(STRFTIME_FORMATS[spelling]): (
            ts if "ss" in spelling else ts.replace(second=0)
        )
        for ts in timestamps
    }
    leap_day = datetime(2020, 2, 29).strftime(STRFTIME_FORMATS[spelling])
    invalid_texts = [
        "",
        f" {leap_day}",
        f"{leap_day}\n",
        leap_day.replace("2020", "2021"),
        leap_day.replace("2020", "1896"),
    ]
    assert read(
        spark, [*expected, *invalid_texts], parse_time_sql("text", [spelling])
    ) == expected | dict.fromkeys(invalid_texts)


def test_first_format_yielding_valid_timestamp_is_used(spark):
    formats = ["MM/dd/yyyy HH:mm", "dd/MM/yyyy HH:mm"]
    expressions = parse_time_sql("text", formats), format_index_sql("text", formats)
    assert read(
        spark, ["01/02/2020 10:00", "13/02/2020 10:00", "1/2/2020 10:00"], *expressions
    ) == {
        "01/02/2020 10:00": (datetime(2020, 1, 2, 10), 0),
        "13/02/2020 10:00": (datetime(2020, 2, 13, 10), 1),
        "1/2/2020 10:00": (None, None),
    }


@pytest.mark.parametrize(
    "spellings",
    [[], ISO, ["yy-MM-dd HH:mm"], ["yyyy-MM-dd"], ["yyyy-MM-dd hh:mm"], [ISO + " a"]],
)
def test_invalid_or_ambiguous_formats_raise(spellings):
    with pytest.raises(ValueError):
        parse_time_sql("text", spellings)


def test_cleaning_deduplicates_per_accepted_format_and_rejects_other_formats(spark):
    formats = ["dd.MM.yyyy HH:mm:ss", "yyyyMMddHHmmss"]
    rows = [
        make_trip(spelling=STRFTIME_FORMATS[time_format]) for time_format in formats
    ] * 2 + [make_trip()]
    raw_df = make_df(spark, rows, schemas.RAW_TRIP_SCHEMA)
    assert clean_trips(raw_df, formats).count() == 2
    assert collect_sorted_rows(
        get_rejected_rows(raw_df, formats).select("unreadable_columns")
    ) == [(list(schemas.RAW_TIME_COLUMNS),)]
