"""Generate a small snapshot in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text and messages.
Time gaps are sampled from the jobs' thresholds and from values one microsecond on either side,
so ties and exact boundary values are common.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pacewatch.schemas import VIOLATION_DETAIL_SCHEMA
from pacewatch.sources.snapshot import TABLE_SCHEMAS
from tests.builders import make_arrow_table, time_at

NAN, INF = math.nan, math.inf

# (camera ID, km marker, speed limit, coordinates)
CAMERAS = [
    (-4, 0.1, 80, [10.0, 50.0]),
    (1, 0.3, 90, [10.01, 50.0]),
    (2, 1.3, 110, [10.05, 50.01]),
    (3, 2.3, 90, [10.1, 50.06]),
    (5, 2.3, 60, [-0.01, -0.01]),
    (8, 0.0, 100, [179.99, 89.0]),
    (9, 150.0, 100, [-179.99, 89.0]),
    (10, 151.0, 0, [200.0, 10.0]),
    (11, NAN, 70, [NAN, 1.0]),
    (12, 153.0, -5, [1.0, 2.0, 3.0]),
    (13, INF, 50, None),
    (2**40, 1.0, 50, [None, 1.0]),
]

PLATES = [
    *(
        "NOREAD",
        "NOREAD",
        "NOREAD",
        "AB 12",
        "AB 13",
        "AB 23",
        "BA 12",
        "AB 1",
        "AB12",
        "ab-12",
    ),
    *(
        "ＡＢ １２",
        "AB 1😀",
        "AB 122",
        " ",
        "  ",
        "",
        "A",
        "É 7",
        "É 7",
        "ſ 7",
        "S 7",
        "END",
    ),
    *('Q"1,\\', "L1\nL2", "Z" * 300, "Z" * 150 + "Y" + "Z" * 149, "￿", "😀"),
]
SPEEDS = [
    NAN,
    INF,
    -INF,
    -1.0,
    0.0,
    30.0,
    60.0,
    80.0,
    90.0,
    90.1,
    110.0,
    131.7,
    300.0,
    300.1,
]
THRESHOLDS_S = [0, 1, 2, 8, 32.727272, 40, 300, 600, 1800, 3600, 5400, 7200]
GAPS_S = [
    threshold + delta for threshold in THRESHOLDS_S for delta in (-1e-6, 0, 0, 1e-6)
] + [5, 25, 70] * 14

INTEGERS = [
    None,
    "",
    " ",
    "x",
    "1.0",
    "1e1",
    " +2 ",
    "003",
    "-4",
    "٣",
    str(2**63),
    "2\n",
]
NUMBERS = [
    None,
    "",
    "88,5",
    "1.5d",
    "0x1p3",
    ".5",
    "95.",
    " 1.2E2 ",
    "NaN",
    "inf",
    "-Infinity",
]
TIMES = [
    *(
        None,
        "",
        "2024",
        "2024-02-30",
        "2024-04-01T24:00:00",
        "2024-04-01T10:00",
        "2024-04-01Z",
    ),
    *("2024-04-01T10:00:00.1234567", "2024-04-01", "2024-04-01 05:30:00+05:30"),
    *("2024-03-10T02:30:00", "2024-04-01T00:00:00.5Z", "2024-04-01T00:00:00-00:30"),
]
TEXTS = [
    None,
    "",
    " ",
    "Ann Lee",
    "ann lee",
    " Bo ",
    'a "b", c\\',
    "one\ntwo",
    "x\r\ny\r",
    "#é\t",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"5",
    b'"x"',
    b"[]",
    b"[{}]",
    b"{}",
    b"\xff\xfe",
    b"{",
]
MESSAGE_CORRUPTIONS = [
    lambda text: text[:-1],
    lambda text: text + " x",
    lambda text: text + text,
    lambda text: f"{text},{text}",
    lambda text: f"[{text}]",
    lambda text: f" \n{text}\t",
    lambda text: text.replace('"', "'"),
    lambda text: text[:-1] + ",}",
    lambda text: text[:-1] + ', "extra": {"camera_id": "x", "note": "Infinity"}}',
]
JSON_VALUES = [None, "", "7", "NaN", 7, 2.0, 2**63, True, [1], {"a": 1}]

# Sighting dates as day offsets from 2024-04-01. HISTORICAL_DAYS covers 0001-01-02, the days on
# either side of the Unix epoch, and the base date.
RECENT_DAYS = [0, 1, 2, 4, 9]
HISTORICAL_DAYS = [-738_975, -19_815, -19_814, 0]


def write_edge_case_snapshot(
    output_dir: Path, seed: int = 0, days: list[int] = RECENT_DAYS
) -> str:
    rng = random.Random(seed)
    sightings = _generate_sightings(rng, days)
    ledger = _generate_ledger(rng)
    tables = {
        "cameras": [
            (camera_id, {"type": "Point", "coordinates": coordinates}, km, speed_limit)
            for camera_id, km, speed_limit, coordinates in CAMERAS
        ],
        "sightings": sightings,
        "feed_messages": _generate_messages(rng, sightings[:900]),
        "camera_event_rows": _generate_event_rows(rng, sightings[:900]),
        "camera_rows": _generate_camera_rows(rng),
        "vehicle_rows": _generate_vehicle_rows(rng),
        "vehicles": [
            (
                plate,
                rng.choice(TEXTS[1:]),
                "1 Elm Row",
                rng.choice(["SUV", "suv", ""]),
                time_at(0),
            )
            for plate in rng.sample(sorted(set(PLATES)), 12)
        ],
        "violation_ledger": ledger,
        "violation_batches": _generate_violation_batches(rng, ledger),
    }
    return _write(output_dir, tables)


def write_empty_snapshot(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(TABLE_SCHEMAS, []))


def repartition_snapshot(data_dir: str, output_dir: Path, num_files: int = 4) -> str:
    """Copy a snapshot, splitting each table round-robin across files so multiple tasks read it."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for index in range(num_files):
            pq.write_table(
                table[index::num_files],
                output_dir / f"{name}.parquet" / f"{index}.parquet",
            )
    return str(output_dir)


def _write(output_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _maybe_replace(
    rng: random.Random, value, replacements: list, probability: float = 0.05
):
    return rng.choice(replacements) if rng.random() < probability else value


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        name: _maybe_replace(rng, value, [None], 0.02) for name, value in row.items()
    }


def _generate_route(rng: random.Random, days: list[int]) -> list[tuple[int, float]]:
    """Return (camera ID, seconds) pairs for one trip.

    The trip may repeat or skip cameras, reverse direction and cross midnight.
    """
    camera_ids = [camera_id for camera_id, *_ in CAMERAS] + [99]
    camera_index = rng.choice([0, 0, 0, 1, rng.randrange(len(camera_ids))])
    seconds = rng.choice(days) * 86400 + rng.choice(
        [-40, -1, 0, 600, 3600, 7200, 43200]
    )
    route = []
    for _ in range(rng.randint(1, 7)):
        route.append((camera_ids[camera_index % len(camera_ids)], seconds))
        camera_index += rng.choice([1, 1, 1, 1, 1, 0, 2, -1])
        seconds += rng.choice(GAPS_S)
    return route


def _generate_sightings(rng: random.Random, days: list[int]) -> list[dict]:
    rows = []
    for _ in range(500):
        plate = rng.choice(PLATES)
        for camera_id, event_time_s in _generate_route(rng, days):
            processing_time_s = event_time_s + rng.choice(
                [-1, 0, 0, 0, 0, 5, 60, 660, 1860, 1860.000001, 30000]
            )
            row = {
                "event_id": f"e{rng.randrange(300)}",
                "batch_id": int(processing_time_s // 4),
                "car_plate": _maybe_replace(rng, plate, PLATES),
                "camera_id": camera_id,
                "event_time": time_at(event_time_s),
                "speed_reading": rng.choice(SPEEDS),
                "producer_id": _maybe_replace(rng, "ABC"[camera_id % 3], ["D/é", ""]),
                "processing_time": time_at(processing_time_s),
            }
            rows += [_inject_nulls(rng, row) for _ in range(rng.choice([1, 1, 1, 2]))]
    return rows


def _generate_timestamp_string(rng: random.Random, timestamp) -> str | None:
    return _maybe_replace(
        rng, timestamp and timestamp.replace(tzinfo=None).isoformat(), TIMES
    )


def _generate_messages(rng: random.Random, sightings: list[dict]) -> list[tuple]:
    rows, offset = [], 2**18 - 300
    for sighting in sightings:
        body = dict(sighting)
        body["timestamp"] = _generate_timestamp_string(rng, body.pop("event_time"))
        body["kafka_timestamp"] = _generate_timestamp_string(
            rng, body.pop("processing_time")
        )
        body = {
            name: _maybe_replace(rng, value, JSON_VALUES, 0.02)
            for name, value in body.items()
            if rng.random() > 0.01
        }
        text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
        text = _maybe_replace(rng, str, MESSAGE_CORRUPTIONS, 0.1)(text)
        offset += _maybe_replace(rng, 1, [2, 2**19], 0.01)
        topic = f"camera-events-{sighting['producer_id'] or 'A'}"
        value = _maybe_replace(rng, text.encode(), MALFORMED_MESSAGES)
        rows.append(
            (
                topic,
                _maybe_replace(rng, 0, [1]),
                offset,
                time_at(rng.randrange(200_000)),
                value,
            )
        )
    return rows


def _generate_line_numbers(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(-10, 5_000_000), count)


def _generate_event_rows(rng: random.Random, sightings: list[dict]) -> list[tuple]:
    return [
        (
            line_no,
            row["producer_id"] or "",
            _maybe_replace(rng, row["event_id"], TEXTS),
            _maybe_replace(rng, str(rng.randrange(40)), INTEGERS),
            row["car_plate"],
            _maybe_replace(rng, str(row["camera_id"]), INTEGERS),
            _generate_timestamp_string(rng, row["event_time"]),
            _maybe_replace(rng, str(row["speed_reading"]), NUMBERS),
        )
        for line_no, row in zip(_generate_line_numbers(rng, len(sightings)), sightings)
    ]


def _generate_camera_rows(rng: random.Random) -> list[tuple]:
    rows = [
        ("-4", "90", "-180", "0.1", "60"),
        (" 1", "1e1", "+2.5", ".4", " 80 "),
        ("3", "-90.0", "180", "2.", "2147483647"),
        ("3", "90.1", "0", "2", "50"),
        ("5", "0", "0", "3", "1"),
        ("08", "0", "0", "4", "50"),
        ("8", "0", "0", "4", "50"),
        ("9", "0", "180.5", "1e999", "2147483648"),
        ("10", "0", "0", "5", "0"),
        ("99", "0", "0", "6", "70"),
        (None, None, None, None, None),
    ]
    rows += [
        (text, "0", "0", "7", text) for text in INTEGERS if text not in ("003", "-4")
    ]
    rows += [
        (str(200 + index), text, text, text, "50") for index, text in enumerate(NUMBERS)
    ]
    return [
        (line_no, *row)
        for line_no, row in zip(_generate_line_numbers(rng, len(rows)), rows)
    ]


def _generate_vehicle_rows(rng: random.Random) -> list[tuple]:
    plates = [None, *PLATES, *(f"N {number}" for number in range(150))]
    owner_names = [*TEXTS, *(f"Owner {number}" for number in range(40))]
    rows = [
        (
            rng.choice(rng.choice([PLATES, plates, plates])),
            rng.choice(owner_names),
            rng.choice(TEXTS),
            rng.choice(TEXTS),
            _maybe_replace(
                rng,
                _generate_timestamp_string(rng, time_at(rng.randint(-9, 9) * 43200)),
                TIMES,
                0.2,
            ),
        )
        for _ in range(400)
    ]
    rows.append((None, None, None, None, None))
    return [
        (line_no, *row)
        for line_no, row in zip(_generate_line_numbers(rng, len(rows)), rows)
    ]


def _generate_violation_details(rng: random.Random) -> list[dict]:
    route = _generate_route(rng, [-59, -58, -29, -28, -2, -1, 0, 1])
    spans = [("AVERAGE", *pair) for pair in zip(route, route[1:])]
    spans += [("INSTANTANEOUS", point, point) for point in route if rng.random() < 0.4]
    details = [
        (
            _maybe_replace(rng, violation_type, ["OTHER", "average"]),
            start[0],
            end[0],
            time_at(start[1]),
            time_at(end[1]),
        )
        for violation_type, start, end in spans
    ]
    return [
        _inject_nulls(
            rng, dict(zip(VIOLATION_DETAIL_SCHEMA.names, (*detail, rng.choice(SPEEDS))))
        )
        for detail in details
    ]


def _generate_ledger(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(350):
        plate, details = rng.choice(PLATES), _generate_violation_details(rng)
        start_times = [
            detail["timestamp_start"] for detail in details if detail["timestamp_start"]
        ]
        day = min(start_times, default=time_at(0)).date() - timedelta(
            _maybe_replace(rng, 0, [1])
        )
        violations = [
            _maybe_replace(rng, detail, [None, {}], 0.03) for detail in details
        ]
        rows.append((plate, day, violations))
        if rng.random() < 0.2:
            rows.append((plate, day, violations[:2] * 2))
    return [
        (record_id, *row)
        for record_id, row in zip(_generate_line_numbers(rng, len(rows)), rows)
    ]


def _generate_violation_batches(rng: random.Random, ledger: list[tuple]) -> list[dict]:
    rows = []
    for _, plate, _, existing_details in ledger[:200]:
        batch = {
            "batch_id": rng.randrange(120),
            "car_plate": _maybe_replace(rng, plate, [None]),
        }
        details = rng.choice(
            [existing_details, _generate_violation_details(rng)]
        ) * rng.choice([1, 1, 2])
        rows += [{**batch, **(detail or {})} for detail in details]
    return rows
