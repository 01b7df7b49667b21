"""Test readers and writers against Python's parsers and with exact round trips. All test data is synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from farehouse import schemas
from farehouse.functions.cells import parse_double_sql, parse_bigint_sql
from farehouse.quality.inputs import validate_required_columns
from farehouse.sources import columnar_json, datasets
from farehouse.warehouse import zone_exports
from tests.comparison import collect_sorted_rows
from tests.rows import NOON, make_df

TEXTS = ["", " ", "plain", " padded ", "NA", "#", "é😀", "two\nlines", "cr\r\nlf"]
TEXTS += ['"', '""', 'a,"b"', "back\\", '\\"', '"\0']


def make_trip_files_df(spark, contents: list[str | None]):
    return make_df(
        spark,
        [(i, "trips.csv", NOON, text) for i, text in enumerate(contents)],
        schemas.TRIP_FILES_SCHEMA,
    )


def make_zone_exports_df(spark, contents: list[str | None]):
    return make_df(
        spark,
        [(i, NOON, text) for i, text in enumerate(contents)],
        schemas.ZONE_FILES_SCHEMA,
    )


def format_csv(records: list[list], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def make_trips_csv(rows: list[dict]) -> str:
    return format_csv(
        [schemas.RAW_TRIP_SCHEMA.names]
        + [[row[name] for name in schemas.RAW_TRIP_SCHEMA.names] for row in rows]
    )


EXPECTED_NUMBERS = {
    "74": (74.0, 74),
    "+74.00": (74.0, 74),
    "7.4e1": (74.0, 74),
    "7400E-2": (74.0, 74),
    "-0.0e7": (0.0, 0),
    "74.5": (74.5, None),
    "74.0000000000000000000000001": (74.0, None),
    "9223372036854775807": (2.0**63, 2**63 - 1),
    "9223372036854775808": (2.0**63, None),
    "1e-999999999": (0.0, None),
    "1e999": (float("inf"), None),
} | dict.fromkeys(
    ["74.", ".5", " 74", "74\n", "1d", "0x1p3", "Infinity", "７４"], (None, None)
)


def test_numeric_cells_are_parsed_strictly(spark):
    cells_df = make_df(spark, [(text,) for text in EXPECTED_NUMBERS], "cell string")
    parsed_rows = collect_sorted_rows(
        cells_df.selectExpr("cell", parse_double_sql("cell"), parse_bigint_sql("cell"))
    )
    assert {
        cell: (double_value, bigint_value)
        for cell, double_value, bigint_value in parsed_rows
    } == EXPECTED_NUMBERS


def test_json_cells_align_by_row_label_and_type_mismatches_become_null(spark):
    document = r"""{"Zone": {"b": 5, "a": "Dock\/Pier é"}, "LocationID": {"a": 1, "b": "2", "c": 3.5},
                    "latitude": {"a": 40, "c": 1e-2}, "other": {"z": 0}}"""
    parsed_df = zone_exports.rows(make_zone_exports_df(spark, [document])).select(
        "row_label", "locationid", "zone", "latitude"
    )
    assert collect_sorted_rows(parsed_df) == [
        ("a", 1, "Dock/Pier é", 40.0),
        ("b", None, None, None),
        ("c", None, None, 0.01),
    ]


def test_json_id_accepts_any_integral_value_in_bigint_range(spark):
    expected_ids = {
        "74.0": 74,
        "7.4e1": 74,
        "1E18": 10**18,
        "-0.0": 0,
        "9223372036854775807.0": 2**63 - 1,
    }
    expected_ids |= dict.fromkeys(
        [
            "74.5",
            "74.00000000000000000001",
            "9223372036854775808",
            "1e19",
            "1e999",
            '"74"',
            "true",
        ]
    )
    cells = ", ".join(f'"{label}": {text}' for label, text in enumerate(expected_ids))
    parsed_df = zone_exports.rows(
        make_zone_exports_df(spark, [f'{{"LocationID": {{{cells}}}}}'])
    ).select("row_label", "locationid")
    assert {
        list(expected_ids)[int(label)]: value
        for label, value in collect_sorted_rows(parsed_df)
    } == expected_ids


def test_invalid_exports_are_quarantined(spark, tmp_path):
    valid_json = '{"Zone": {"0": "x"}}'
    contents = [
        valid_json,
        "{}",
        None,
        "",
        valid_json[:-1],
        valid_json + "x",
        valid_json + ",{}",
        valid_json + "]",
        '{"Zone": 1}',
        "[]",
    ]
    quarantined_df = zone_exports.quarantine_invalid_exports(
        make_zone_exports_df(spark, contents), str(tmp_path)
    )
    assert collect_sorted_rows(quarantined_df.select("export_id")) == [
        (i,) for i in range(2, len(contents))
    ]


def test_export_with_injected_end_sentinel_is_invalid(spark):
    crafted_df = make_zone_exports_df(spark, ['{"Zone":{"0":"a"}}, {"end":{}}] junk'])
    assert columnar_json.find_invalid_documents(crafted_df).count() == 1
    assert zone_exports.rows(crafted_df).isEmpty()
    assert (
        collect_sorted_rows(
            validate_required_columns(make_trip_files_df(spark, []), crafted_df).select(
                "passed"
            )
        )
        == [(False,)] * 4
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_dataset_round_trips_and_overwrites_previous_output(
    spark, tmp_path, file_format
):
    rows = [
        (i, text, 0.1 * i, datetime(2020, 3, 8, 2, 30)) for i, text in enumerate(TEXTS)
    ] + [(9, None, None, None)]
    df = make_df(spark, rows, "id bigint, text string, amount double, at timestamp_ntz")
    datasets.write_dataset(df.repartition(5), str(tmp_path), file_format)
    assert collect_sorted_rows(
        datasets.write_dataset(df, str(tmp_path), file_format)
    ) == collect_sorted_rows(df)


def test_reading_csv_with_swapped_columns_raises(spark, tmp_path):
    df = make_df(spark, [(1, 2)], "a int, b int")
    datasets.write_dataset(df.select("b", "a"), str(tmp_path), "csv")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        datasets.read_dataset(spark, str(tmp_path), "csv", df.schema).collect()
