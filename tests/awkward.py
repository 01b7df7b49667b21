"""Generate small input tables full of edge cases. All text and corrupt values are synthetic.

Values are sampled from short lists so that ties, duplicates and exact boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta

from farehouse.schemas import (
    ADMIN_SCHEMA,
    PAYMENTS_SCHEMA,
    RAW_TRIP_SCHEMA,
    TRIPS_SCHEMA,
)
from tests.rows import ISO, TWELVE_HOUR, location, make_submission, make_trip

NAN, INF = float("nan"), float("inf")
HUGE_ID = 2**62 + 1

# Timestamps near midnight, month ends, both DST transitions and the limits of the supported year range.
_BASE_TIMES = [
    datetime(2019, 12, 31, 23, 55),
    datetime(2020, 1, 28, 23, 55),
    datetime(2020, 2, 29, 11, 55),
    datetime(2020, 3, 1, 23, 50),
    datetime(2020, 3, 8, 1, 55),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 10, 31, 23, 55),
    datetime(2020, 11, 1, 1, 30),
    datetime(2020, 12, 1, 0, 0),
    datetime(2020, 12, 31, 23, 55),
]
_OUTLIER_TIMES = [
    datetime(1900, 1, 2),
    datetime(1969, 12, 31, 23, 55),
    datetime(2199, 12, 28),
]
_OFFSETS = [0, 0, 1, 29, 30, 31, 60, 299, 300, 301, 600, 601, 1200, 3600, 3601, 4200]
_DURATIONS = [
    -5,
    0,
    1,
    59,
    60,
    300,
    300,
    300,
    330,
    600,
    600,
    631,
    10_800,
    10_801,
    86_400,
    86_401,
]
_ZONES = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 99, -3, HUGE_ID]
_AMOUNTS = [
    10.0,
    10.0,
    10.0,
    10.5,
    11.0,
    -10.0,
    0.0,
    -0.0,
    0.004,
    0.005,
    2.675,
    -2.675,
    1.005,
    95.0,
    2147483647.99,
]
_FLAGS = [
    "Y",
    "y",
    " N",
    "N ",
    " ",
    "NA",
    '"',
    '""',
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "back\\",
    "é😀",
    "#",
]
_BAD_TIMES = [
    None,
    "",
    "2020-02-30 10:00:00",
    "2100-02-29 10:00:00",
    "2020-06-01 24:00:00",
    "2020-06-01 12:00:60",
    "2020-6-01 12:00:00",
    "2020-06-01T12:00:00",
    "2020-06-01 12:00:00\n",
    " 2020-06-01 12:00:00",
    "2020-06-01 12:00:00.5",
    "2020-06-01",
    "1899-12-31 23:59:59",
    "2200-01-01 00:00:00",
    "06/01/2020 00:30:00 AM",
    "06/01/2020 13:30:00 PM",
    "06/01/2020 01:30:00 pm",
    "13/01/2020 01:30:00 PM",
    "٢٠٢٠-06-01 12:00:00",
]
_BAD_FLOATS = [None, NAN, INF, -INF, 2.0**31, -(2.0**31), 1e300]
_HEADER = [
    {
        "vendorid": "VendorID",
        "pulocationid": "PULocationID",
        "dolocationid": "DOLocationID",
    }.get(name, name)
    for name in RAW_TRIP_SCHEMA.names
]
_JSON_KEYS = {"locationid": "LocationID", "borough": "Borough", "zone": "Zone"}


def _generate_trip(
    rng: random.Random, base_times: list[datetime]
) -> tuple[datetime, dict]:
    choice = rng.choice
    pickup_time = choice(base_times) + timedelta(seconds=choice(_OFFSETS))
    row = make_trip(
        pickup_time,
        choice(_DURATIONS),
        choice([ISO, ISO, TWELVE_HOUR]),
        vendorid=choice([1.0, 2.0, 2.0, 2.0, 2.9, -0.5, 6.0]),
        store_and_fwd_flag=choice(_FLAGS) if rng.random() < 0.2 else "N",
        ratecodeid=choice([1.0] * 6 + [5.0, 99.0]),
        pulocationid=choice(_ZONES),
        dolocationid=choice(_ZONES),
        passenger_count=choice([0.0, 1.0, 1.0, 1.5, 2.0, 9.0, 2147483647.5]),
        trip_distance=choice(
            [-1.0, -0.0, 0.0, 0.7, 2.0, 2.5, 2.5, 2.5, 9.5, 10.0, 10.04, 100.0, 100.5]
        ),
        fare_amount=choice(_AMOUNTS[:-1]),
        tip_amount=choice([0.0, 0.0, 0.004, 1.005, 2.0, -1.0]),
        total_amount=choice([10.8, 10.8, 10.8, -10.8, choice(_AMOUNTS)]),
        payment_type=choice([1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 0.0]),
        trip_type=choice([1.0, 1.0, 2.0, 3.0]),
        congestion_surcharge=choice([0.0, 0.0, 2.75]),
    )
    if rng.random() < 0.15:
        name = choice(
            [name for name in RAW_TRIP_SCHEMA.names if name != "ehail_fee"]
            + ["lpep_pickup_datetime"] * 8
        )
        type_name = RAW_TRIP_SCHEMA[name].dataType.simpleString()
        invalid_values = (
            _BAD_TIMES
            if "lpep" in name
            else {"double": _BAD_FLOATS, "string": [None, ""], "bigint": [None]}[
                type_name
            ]
        )
        row[name] = choice(invalid_values)
    return pickup_time, row


def _generate_trip_variant(rng: random.Random, row: dict) -> dict:
    """Return a copy of the trip that is an exact duplicate, amended, a fare reversal or has a negative zero."""
    reversed_amounts = {
        name: row[name] and -row[name] for name in ("fare_amount", "total_amount")
    }
    return row | rng.choice(
        [
            {},
            {},
            {"tip_amount": 3.0},
            {"extra": -0.0},
            {"vendorid": 2.5},
            reversed_amounts,
        ]
    )


def _generate_raw_trips(rng: random.Random) -> list[dict]:
    rows = [
        _generate_trip(rng, _BASE_TIMES * 4 + _OUTLIER_TIMES)[1] for _ in range(1500)
    ]
    rows += [_generate_trip_variant(rng, rng.choice(rows)) for _ in range(300)]
    return (
        rows
        + [make_trip(lpep_dropoff_datetime=bad_time) for bad_time in _BAD_TIMES]
        + [rows[0]] * 200
    )


def _generate_feed(rng: random.Random, existing_trips: list[dict]) -> list[dict]:
    delays = [
        -1,
        0,
        0.5,
        600,
        600.25,
        1200,
        3600,
        4200,
        25_500,
        111_900,
        172_800,
        172_800.001,
        400_000,
    ]
    trips = [
        _generate_trip(rng, _BASE_TIMES[3:] * 4 + _OUTLIER_TIMES) for _ in range(500)
    ]
    trips += [
        (event_time, _generate_trip_variant(rng, row))
        for event_time, row in rng.choices(trips, k=400)
    ]
    trips += [
        (_BASE_TIMES[-1], _generate_trip_variant(rng, row))
        for row in rng.choices(existing_trips, k=100)
    ]
    rng.shuffle(trips)
    rows = [
        make_submission(i, event_time + timedelta(seconds=rng.choice(delays)), row)
        for i, (event_time, row) in enumerate(trips)
    ]
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _build_locations() -> list[dict]:
    return [
        location(1, zone='Dock/Pier, "Old"'),
        location(1, zone='Dock/Pier, "Old"'),
        location(2, zone="Twin ", borough="East"),
        location(2, zone="Annex\nEast", borough="East", latitude=40.5),
        location(3, zone="Twin ", borough="East", latitude=40.01),
        location(
            4, zone="Ünïcode 😀", borough="east", latitude=10.0, longitude=179.999
        ),
        location(5, latitude=10.0, longitude=-179.999),
        location(6, latitude=130.0),
        location(7, service_zone=""),
        location(8, latitude=NAN),
        location(8, latitude=-0.0, longitude=0.0),
        location(9, longitude=INF),
        location(10, borough="Nobody Goes"),
        location(HUGE_ID, latitude=40.02),
        location(None),
        location(None),
    ]


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return rng.choice(["", "NA", "N/A", "NULL", "null", "NaN", '""'])
    text = str(value)
    if isinstance(value, int) and abs(value) < 1000:
        text = rng.choice(
            [text] * 12 + [f"{text}.0", f"{text}0e-1", f"{text}.5", f" {text}"]
        )
    elif isinstance(value, float) and rng.random() < 0.01:
        text = rng.choice(["1.", ".5", "1d", "Infinity", "0x10", "+7", "1E2", "na"])
    needs_quotes = any(char in text for char in '",\r\n') or rng.random() < 0.03
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _format_csv(
    rng: random.Random, header: list[str], num_records: int, line_ending: str = "\n"
) -> str:
    lines = [",".join(header)]
    for _ in range(num_records):
        row = _generate_trip(rng, _BASE_TIMES)[1] | {
            "note": rng.choice([None] * 5 + _FLAGS)
        }
        cells = [
            _format_csv_field(rng, row.get(name.strip('"').lower())) for name in header
        ]
        lines += [
            ",".join(rng.choice([cells] * 25 + [cells[:-1], cells + ["x"], header]))
        ] * rng.choice([1, 1, 2])
        lines += [""] * (rng.random() < 0.05)
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _generate_trip_files(rng: random.Random) -> list[dict]:
    standard_csv = _format_csv(rng, _HEADER, 40)
    contents = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        ",".join(_HEADER),
        "a,b\nNA,\n,null\n",
        "n,m\n1,9223372036854775808\n-2,+3\n",
        standard_csv,
        standard_csv,
        _format_csv(rng, _HEADER, 1100),
        "\ufeff" + _format_csv(rng, _HEADER, 30, "\r\n"),
        "\n\n" + _format_csv(rng, [name.upper() for name in reversed(_HEADER)], 30),
        _format_csv(rng, [f'"{name}"' for name in _HEADER] + ["note"], 40, "\r\n"),
        _format_csv(
            rng, [name for name in _HEADER if name != "ehail_fee"] + ["VendorID"], 30
        ),
        _format_csv(rng, [name for name in _HEADER if name != "fare_amount"], 60),
    ]
    return [
        {
            "file_id": i,
            "file_name": f"trips_{i % 5}.csv",
            "received_at": _BASE_TIMES[0],
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def _generate_zone_export(rng: random.Random) -> str:
    columns = {"shape_area": {"unlabelled": 1}}
    for row_label, row in enumerate(_build_locations() + [location(99)]):
        row = row | rng.choice(
            [{}] * 6 + [{"zone": "Renamed"}, {"latitude": 41}, {"service_zone": "Core"}]
        )
        for name, value in row.items():
            json_safe_value = value if value != INF and value is not NAN else None
            cell = rng.choice(
                [json_safe_value] * 60 + [None, "12", 12.5, True, [1], {"a": 1}]
            )
            if rng.random() < 0.98:
                columns.setdefault(_JSON_KEYS.get(name, name), {})[
                    f'{row_label}"é'
                ] = cell
    shuffled_columns = {
        key: dict(rng.sample(list(cells.items()), len(cells)))
        for key, cells in columns.items()
    }
    return json.dumps(shuffled_columns, indent=rng.choice([None, 1])).replace(
        "/", "\\/"
    )


def _generate_zone_files(rng: random.Random) -> list[dict]:
    valid_json = _generate_zone_export(rng)
    invalid_contents = [
        None,
        "",
        "[]",
        "7",
        valid_json[:-20],
        valid_json + " x",
        valid_json + valid_json,
        valid_json + "]",
        '{"Zone": null}',
        '{"Zone": [1]}',
    ]
    contents = (
        ["{}", '{"Zone": {"0": "Alone"}, "zone": {}}']
        + invalid_contents
        + [_generate_zone_export(rng) for _ in range(40)]
    )
    candidate_times = [
        base_time + timedelta(seconds=offset)
        for base_time in _BASE_TIMES[1:]
        for offset in (0, 29.5, 30, 4200)
    ]
    export_times = [rng.choice(candidate_times) for _ in contents]
    export_times[2], export_times[-1] = datetime(2021, 6, 1), datetime(2021, 5, 1)
    export_ids = rng.sample(range(-5, 100), len(contents))
    return [
        {"export_id": i, "exported_at": exported_at, "content": content}
        for i, exported_at, content in zip(export_ids, export_times, contents)
    ]


def _generate_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    tables = {"prior_payments": [], "prior_trips": [], "prior_admin": []}
    for tripid in [None, None, None, *range(-5, 900, 3)]:
        trip_time = choice(
            [
                None,
                datetime(2018, 12, 31, 23),
                datetime(2019, 3, 10, 2, 30),
                datetime(2019, 12, 31, 23, 59),
            ]
        )
        values = dict.fromkeys(PAYMENTS_SCHEMA.names, 0.5) | {
            "tripid": tripid,
            "fare_amount": choice([10.0, 10.0, None, NAN]),
            "total_amount": choice(_AMOUNTS + _BAD_FLOATS),
            "payment_type": choice([1, 4, None]),
            "trip_type": 1,
            "pickup_time": trip_time,
            "dropoff_time": trip_time,
            "pickup_location": choice(["Twin ", "Twin", "Zone 5", "", None, 'a,"b"\n']),
            "dropoff_location": choice(["Zone 5", None]),
            "distance": choice([1.0, 10.0, 10.5, INF, NAN, None]),
            "passengers": 1,
            "vendorid": choice([1, 2, 6, None]),
            "store_and_fwd": choice(["Y", "N", "y", None]),
            "ratecodeid": 1,
        }
        for rows, schema in zip(
            tables.values(), (PAYMENTS_SCHEMA, TRIPS_SCHEMA, ADMIN_SCHEMA)
        ):
            row = {name: values[name] for name in schema.names}
            rows += choice(
                [[row]] * 12 + [[], [row, row], [row, row | {schema.names[-1]: None}]]
            )
    return tables


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from ``seed``."""
    rng = random.Random(seed)
    raw_trips = _generate_raw_trips(rng)
    codes_by_field = {
        "vendorid": [1, 2],
        "ratecodeid": [1, 5],
        "payment_type": [1, 2, 3, 4],
        "trip_type": [1, 2],
    }
    return {
        "raw_trips": raw_trips,
        "raw_locations": _build_locations(),
        "trip_codes": [
            {"field_name": name, "code": code, "code_label": f"{name} {code}"}
            for name, codes in codes_by_field.items()
            for code in codes
        ],
        "trip_feed": _generate_feed(rng, raw_trips),
        "trip_files": _generate_trip_files(rng),
        "zone_files": _generate_zone_files(rng),
    } | _generate_stored_tables(rng)
