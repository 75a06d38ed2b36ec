"""Small test tables covering edge cases: ties, nulls, NaN, poles, boundary values and malformed payloads.

All data is synthetic, including the people, their addresses and the corrupted text.
"""

from __future__ import annotations

import json
import math
import random

from skytally.schemas import AIRPORTS, RUNWAYS
from tests.support import timestamp_at

# Coordinates on the antimeridian, at both poles, at (0, 0), near the Web Mercator limit and in a typical location.
COORDINATES = [
    (0.0, 0.0),
    (45.3, 7.7),
    (45.9, 8.4),
    (-16.5, 180.0),
    (-16.5, -180.0),
    (90.0, 0.0),
    (-90.0, 55.0),
    (85.0, 5.0),
]

ADDRESSES = [
    "a1b2c0",
    "a1b2c1",
    "A1B2C1",
    " a1b2c1 ",
    "ffff04",
    "00beef",
    "é00005",
    "77aa09",
    "",
    "  ",
    None,
]
CALLSIGNS = [
    "VQA101  ",
    "VQA101",
    "vqa7    ",
    "ZKM8    ",
    "XKWWYTBA",
    "AB1",
    "QQQ1\n",
    "        ",
    "",
    None,
]
COUNTRIES = [
    "Veldoria",
    "Veldoria",
    "veldoria",
    "Žarnovec",
    "Côte d'Or",
    "\U0001f30d",
    "～",
    "",
    None,
]
NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]

# Intervals between snapshots at, just below and just above every time threshold used by the jobs.
TIME_STEPS_SECONDS = [
    0.000001,
    10,
    10,
    10,
    20,
    59.999999,
    60,
    60.000001,
    300,
    300.000001,
    600,
    600.5,
    899.5,
    900,
    900.000001,
    3600,
    7300,
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "positions": generate_positions(rng),
        "airports": generate_airports(rng),
        "runways": generate_runways(rng),
        "position_messages": generate_messages(rng, generate_snapshot_payloads(rng)),
        "airport_messages": generate_messages(rng, generate_page_payloads(rng)),
        "aircraft_refs": aircraft_refs(rng),
        "aircraft_files": [
            {
                "file_id": file_id,
                "received_at": timestamp_at(file_id),
                "content": content,
            }
            for file_id, content in enumerate(AIRCRAFT_FILES)
        ],
        "contact_files": [
            {"file_id": file_id, "file_type": file_type, "content": content}
            for file_id, (file_type, content) in enumerate(CONTACT_FILES)
        ],
        "airlines": [
            {"airline_code": code, "airline_name": name, "active": active}
            for code, name, active in [
                ("VQA", "Alpha", False),
                ("VQA", "Zulu", True),
                ("VQA", None, True),
                ("ZKM", "Bravo", None),
                ("ZKM", "Charlie", False),
                (None, "Nameless", True),
            ]
        ],
        "countries": [
            {"country_code": "XA", "country_name": "Veldoria", "continent": "North"},
            {"country_code": "XB", "country_name": "Žarnovec", "continent": "North"},
            {"country_code": "XC", "country_name": "Côte d'Or", "continent": "South"},
        ],
    }


def place(rng: random.Random, jitter: float) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    if rng.random() < 0.85:
        latitude += rng.uniform(-jitter, jitter)
        latitude = math.copysign(90 - abs(90 - abs(latitude)), latitude)
        longitude += (
            rng.uniform(-180, 180)
            if abs(latitude) > 89
            else rng.uniform(-jitter, jitter)
        )
        longitude = (longitude + 180) % 360 - 180
    if rng.random() < 0.05:
        latitude = rng.choice([*NULL_AND_NON_FINITE, 90.5])
    if rng.random() < 0.05:
        longitude = rng.choice([*NULL_AND_NON_FINITE, -180.5])
    return {"latitude": latitude, "longitude": longitude}


def generate_position_values(rng: random.Random) -> dict:
    return {
        "icao24": "000001" if rng.random() < 1 / 3 else rng.choice(ADDRESSES),
        "callsign": rng.choice(CALLSIGNS),
        "origin_country": rng.choice(COUNTRIES),
        **place(rng, rng.choice([0.02, 0.3])),
        "baro_altitude": rng.choice(
            [
                *NULL_AND_NON_FINITE,
                -500.0,
                -501.0,
                0.0,
                900.0,
                1199.0,
                1200.0,
                5000.5,
                20000.0,
                4e5,
            ]
        ),
        "on_ground": rng.choice([True, False, False, None]),
        "velocity": rng.choice([*NULL_AND_NON_FINITE, 0.0, 61.25, 240.5, 3900.0]),
        "true_track": rng.choice([*NULL_AND_NON_FINITE, 0.0, 181.5]),
        "vertical_rate": rng.choice([*NULL_AND_NON_FINITE, 0.0, -5.5, 12.0]),
        "geo_altitude": rng.choice(
            [*NULL_AND_NON_FINITE, -600.0, 900.0, 1200.0, 1500.5]
        ),
        "squawk": rng.choice(["7500", "7600", "7700", "7700 ", "1000", None]),
        "spi": rng.choice([True, False, None]),
        "position_source": rng.choice([0, 3, None]),
    }


def generate_positions(rng: random.Random) -> list[dict]:
    rows, seconds = [], -30_000.0
    for _ in range(90):
        seconds = round(seconds + rng.choice(TIME_STEPS_SECONDS), 6)
        snapshot = [
            generate_position_values(rng) for _ in range(rng.choice([1, 6, 25]))
        ] + [{}] * rng.choice([0, 0, 1])
        rows += [
            {**row, "ingestion_time": timestamp_at(seconds)}
            for row in snapshot * rng.choice([1, 1, 2])
        ]
    rows += [
        {**generate_position_values(rng), "ingestion_time": timestamp_at(seconds + 10)}
        for _ in range(60)
    ]
    rng.shuffle(rows)
    return rows + _generate_circling_positions()


def _generate_circling_positions() -> list[dict]:
    """Generate turns across an hour boundary: exactly 360 degrees, half turns, a pause, 359.99 degrees, and a gap over the limit."""
    flights = {
        None: (60, [350.0, 80.0, 80.004, 170.0, 260.0, 350.0]),
        "HALF": (120, [0.0, 180.0, 360.0, 190.0, 20.0, 210.0, 211.0]),
        "SHORT": (60, [0.0, 120.0, 240.0, 359.99]),
        "SLOW": (61, [0.0, 120.0, 120.0, 240.0, 360.0]),
    }
    base_row = {
        "icao24": " Ring",
        "latitude": 48.0,
        "longitude": 11.0,
        "on_ground": False,
    }
    return [
        {
            **base_row,
            "callsign": callsign,
            "true_track": heading,
            "ingestion_time": timestamp_at(-28_930 + step * interval_seconds),
        }
        for callsign, (interval_seconds, headings) in flights.items()
        for step, heading in enumerate(headings)
    ]


def _random_values(rng: random.Random, schema: dict[str, str]) -> dict:
    values_by_type = {
        "string": ["a", "B", "", "it's ", "\U0001f6eb"],
        "bigint": [0, 1, 2],
        "double": [-1.0, 0.0, 1499.5, 1500.0, 4921.0, 4922.0, math.inf, math.nan],
        "boolean": [True, False],
        "timestamp": [
            timestamp_at(-90_000),
            timestamp_at(-3600),
            timestamp_at(-0.000001),
            timestamp_at(0),
            timestamp_at(1800),
        ],
    }
    return {
        name: rng.choice([*values_by_type[data_type], None])
        for name, data_type in schema.items()
    }


def _random_airport_id(rng: random.Random) -> str | None:
    return rng.choice(
        [None, "", "hub", "hub", "HUB", *[f"field{rng.randrange(60):02d}"] * 8]
    )


def generate_airports(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_random_values(rng, AIRPORTS),
            **place(rng, 0.02),
            "api_id": _random_airport_id(rng),
        }
        for _ in range(200)
    ]
    rows = [row for row in rows if row["longitude"] != -180]
    return (
        rows
        + rows[:20]
        + [
            {**row, "updated_at": timestamp_at(5000 + 1800 * (i % 3))}
            for i, row in enumerate(rows[:10] * 3)
        ]
    )


def generate_runways(rng: random.Random) -> list[dict]:
    rows = [
        {**_random_values(rng, RUNWAYS), "airport_api_id": _random_airport_id(rng)}
        for _ in range(250)
    ]
    return [*rows, *rows[:30], {"airport_api_id": "unknown"}, {}]


def aircraft_refs(rng: random.Random) -> list[dict]:
    return [
        {
            "icao24": rng.choice([*ADDRESSES, "000001", "never1"]),
            "registration": rng.choice(["XA-1", "XA-2", None]),
            "model": rng.choice(["JV-250", "", None]),
            "category": rng.choice(["jet", "glider", None]),
            "operator_code": rng.choice(["VQA", "ZKM", "vqa", None]),
            "seats": rng.choice([2, 180, None]),
            "updated_at": rng.choice(
                [
                    None,
                    timestamp_at(-99_000),
                    timestamp_at(-20_000),
                    timestamp_at(0),
                    timestamp_at(10),
                    timestamp_at(9000),
                    timestamp_at(999_000),
                ]
            ),
        }
        for _ in range(45)
    ]


def generate_messages(rng: random.Random, payloads: list[str | None]) -> list[dict]:
    payloads = payloads + rng.sample(payloads, 10)
    arrival_seconds = [-3600, -60.5, -0.000001, 0, 30, 30.000001, 59, 60, 4000]
    return [
        {
            "message_id": message_id,
            "received_at": timestamp_at(rng.choice(arrival_seconds)),
            "json_value": payload,
        }
        for message_id, payload in enumerate(payloads)
    ]


def generate_malformed_payloads(key: str, element: str) -> list[str | None]:
    valid_json = f'{{"time":1741996800,"{key}":[{element}]}}'
    empty_or_mistyped = [
        f'{{"{key}":{value},"time":1741996700}}'
        for value in ("null", "[]", "{}", '{"time":1}', '""', '"text"', "5")
    ]
    invalid_json = [
        valid_json[:-1],
        valid_json[:-2],
        valid_json[:25],
        valid_json + " trailing",
        valid_json + "}",
        valid_json + ',"more":1',
        valid_json.replace('"', "'"),
    ]
    unexpected_payloads = [
        None,
        "",
        " ",
        "<html>503</html>",
        "null",
        "5",
        '"text"',
        f"[{valid_json}]",
        f'{{"inner":{valid_json}}}',
        '{"status":429}',
    ]
    return [
        *empty_or_mistyped,
        *invalid_json,
        *unexpected_payloads,
        valid_json.replace(key, key.upper()),
    ]


def generate_snapshot_payloads(rng: random.Random) -> list[str | None]:
    def generate_state_vector() -> list | None:
        values = [
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in generate_position_values(rng).values()
        ]
        position_time = rng.choice(
            [
                1741996790,
                1741996800,
                1741990000,
                "1741996790",
                1741996790.5,
                10**18,
                None,
            ]
        )
        state = [*values[:3], position_time, 0, *values[3:10], [1, 2], *values[10:], 99]
        corrupt_index = rng.choice([5, 6, 7, 8, 9, 10, 11, 13, 15, 16])
        state[corrupt_index] = rng.choice(
            [
                state[corrupt_index],
                json.dumps(state[corrupt_index]),
                "n/a",
                "--",
                "12,5",
                "",
                [1],
                {"a": 1},
            ]
        )
        state[16] = rng.choice([state[16], state[16], 3.0, "3.0", 2.5])
        return rng.choice(
            [
                state,
                state[:17],
                state[:17],
                state[:17],
                state[: rng.randrange(17)],
                None,
            ]
        )

    duplicate_states = [generate_state_vector() for _ in range(4)]
    well_formed_payloads = [
        json.dumps(
            {
                "time": rng.choice([1741996800, 1741996800, "1741996800", 1.5, None]),
                "states": [generate_state_vector() for _ in range(9)]
                + duplicate_states,
            },
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        for _ in range(30)
    ]
    invalid_state_payloads = [
        '{"states":[["a"],5],"time":1741996000}',
        '{"states":[{"a":[1]},["b"]]}',
        '{"states":[null]}',
        '{"states":[[]]}',
    ]
    return (
        well_formed_payloads
        + invalid_state_payloads
        + generate_malformed_payloads("states", '["abc123","X",null,1,1,2.5,3.5]')
    )


def generate_page_payloads(rng: random.Random) -> list[str | None]:
    def corrupt_randomly(value):
        if rng.random() < 0.06:
            return rng.choice(
                [None, "junk", "7", 7, 2.5, True, [], ["x"], {}, {"value": "deep"}]
            )
        if isinstance(value, dict):
            return {
                key: corrupt_randomly(child)
                for key, child in value.items()
                if rng.random() > 0.04
            }
        return (
            [corrupt_randomly(child) for child in value]
            if isinstance(value, list)
            else value
        )

    def generate_runway() -> dict:
        length = {"value": rng.choice([800, 2500.5]), "unit": rng.choice([0, 1])}
        return {
            "_id": f"runway{rng.randrange(5)}",
            "designator": "09L",
            "trueHeading": 88,
            "mainRunway": True,
            "operations": 2,
            "surface": {"composition": [12, 4], "mainComposite": 12, "condition": 0},
            "dimension": {"length": length, "width": {"value": 45, "unit": 0}},
            "declaredDistance": {"tora": length, "lda": length},
            "pilotCtrlLighting": False,
        }

    def generate_airport_item() -> dict:
        timestamps = [
            "2025-03-15T00:00:00.000Z",
            "2025-03-15T02:30:00+02:00",
            "2020-01-01T00:00:00.123456Z",
            "2025-02-30T00:00:00Z",
            "2025",
        ]
        return {
            "_id": _random_airport_id(rng),
            "name": rng.choice(['TRÉITH "OLD"', "{braced", "x" * 5000]),
            "type": 3,
            "trafficType": rng.choice([[0, 1], []]),
            "magneticDeclination": -1.787,
            "country": "XA",
            "geometry": {
                "type": "Point",
                "coordinates": rng.choice(
                    [[7.7, 45.3], [180, -90, 12], [7.7], [], [7.7, 91]]
                ),
            },
            "elevation": {"value": 148, "unit": 0, "referenceDatum": 1},
            "private": False,
            "runways": [generate_runway() for _ in range(rng.randrange(4))],
            "createdAt": rng.choice(timestamps),
            "updatedAt": rng.choice(timestamps),
            "__v": rng.randrange(3),
            rng.choice(["remarks", "Name", "a.b"]): "extra",
        }

    well_formed_payloads = [
        json.dumps(
            {
                "page": 1,
                "items": [corrupt_randomly(generate_airport_item()) for _ in range(6)],
            },
            indent=rng.choice([None, 2]),
        )
        for _ in range(30)
    ]
    non_object_items_payload = json.dumps(
        {
            "items": [
                json.dumps({"_id": "in text"}),
                None,
                5,
                "withheld",
                [generate_airport_item()],
            ]
        }
    )
    return [
        *well_formed_payloads,
        non_object_items_payload,
        *generate_malformed_payloads("items", '{"_id":"lost","runways":[{}]}'),
    ]


_HEADER = "icao24,registration,model,category,operator_code,seats,updated_at"
AIRCRAFT_FILES = [
    "",
    _HEADER,
    f'{_HEADER}\r\n A1B2C0 ,XA-9,"JV-250, long ""range""",jet,VQA,101,2031-01-01T00:00:00Z\r\n\r\nnew001,,"",,,,\r\n',
    f"{_HEADER}\nffff04,XA-0,old,jet,,1,2001-01-01T01:00:00+01:00\n\nnew002,a,b\n   \nnew002,a,b,c,d,1,,\n,a,b,c,d,1,",
    f"{_HEADER}\n  ,a,b,c,d,many,\nnew003,a,b,c,d,many,\nnew003,a,b,c,d,2.5,\n"
    "new003,a,b,c,d,3,last spring\nnew003,a,b,c,d,3,2024",
    f"{_HEADER}\n#new04,back\\slash, padded ,c,d,-3,2024-12-24T02:17:07.5Z\n"
    f"{_HEADER}\nnew001,XA-5,,,,,\nnew001,XA-5,,,,,\n",
]
CONTACT_FILES = [
    (
        "json",
        '[\n {"id":1,"nom":"Ång","prenom":"","email":"one@example.invalid","age":51,"ville":"Yra"},\n'
        ' {"id":1},\n {}\n]',
    ),
    (
        "json",
        '[{"id":2,"age":"adult","nom":7,"ville":"Ost"},{"id":"3","prenom":"{Ith"},{"id":null},{"id":4},{"id":5}]',
    ),
    ("json", '[{"id":1,"nom":"cut off"},{"id":'),
    ("json", '{"id":1,"nom":"not in an array"}'),
    ("json", "[]"),
    ("json", ""),
    ("JSON", '[{"id":1}]'),
    (
        "csv",
        "id,email\n1,zz@example.invalid\n2,old@example.invalid\n4,kept@example.invalid\n",
    ),
    (
        "csv",
        "id,email\r\n1,a@example.invalid\r\n\r\n1,b@example.invalid\r\n2,\r\n4,x,y\r\nfive,x\r\n,x\r\n5.0,x\r\n5\r\n",
    ),
    ("txt", "id,email\n5,ignored@example.invalid\n"),
]
