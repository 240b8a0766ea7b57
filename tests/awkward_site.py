"""A small synthetic site dataset that covers the boundary conditions of the jobs.

Timestamps cluster around midnight and the gap thresholds. Points lie on a one-metre grid, so they
often fall on polygon edges. A third of the pings share one device address, and the data includes
ties, duplicates and many kinds of malformed records.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.build import T0, create_arrow_table, at, ring_to_json, position
from zoneflow.sources.schemas import TABLE_SCHEMAS

DAY = 86_400
GAPS = [30] * 14 + [
    0,
    1,
    29,
    31,
    59,
    60,
    61,
    90,
    299,
    300,
    301,
    3599,
    3600,
    3601,
    14_400,
    14_401,
]
DELAYS = [30] * 14 + [0, 0.5, -1, -0.5, 1800, 3599, 3600, 3600.5, 3601, 5 * DAY]
STARTS = [
    day * DAY + hour * 3600
    for day in (0, 3, 4, 6, 9, 10, 11, 13)
    for hour in (0, 2, 6, 18)
]
ROOM_IDS = [101, 102, 103, 104, 105, 107, 106, 108, 109, 202, 203, 205, 302, 303, 305]


def write_site_tables(output_dir: Path, *, empty: bool = False) -> Path:
    """Write all tables as Parquet. With ``empty``, only ``area`` and ``job_requests`` have rows."""
    rng = random.Random(11)
    pings = _pings(rng)
    tables = {
        "area": _areas(),
        "job_requests": _requests(),
        "pings": pings,
        "decoded_pings": _generate_decoded_pings(rng),
        "ping_feed": _generate_feed_rows(rng, len(pings)),
        "odcase": _generate_case_rows(rng),
        "wifi_main": _generate_result_rows(rng),
        "device_labels": [
            (f"w{n}", rng.choice(["passenger", "staff", None]), n % 3 == 0)
            for n in range(50)
        ],
    }
    for name, rows in tables.items():
        output_rows = rows if not empty or name in ("area", "job_requests") else []
        pq.write_table(
            create_arrow_table(output_rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _areas() -> list[tuple]:
    rings = {
        area_id: [(20 * n, 0), (20 * n + 20, 0), (20 * n + 17, 9), (20 * n, 9)]
        for n, area_id in enumerate(ROOM_IDS)
    }
    rings |= {
        110: [(82 + n / 5, 2 + 3 * (n % 2)) for n in range(61)] + [(94, 0), (82, 0)],
        902: rings[203][::-1],
        903: [(20, -6), (50, 6), (50, -6), (20, 6), (20, -6)],
        905: [(5000, 5000), (5040, 5000), (5000, 5030)],
        906: [(0, 11), (60, 11)],
        907: [(100, 12)],
    }
    return [(area_id, ring_to_json(ring)) for area_id, ring in rings.items()] + [
        (950, None),
        (951, "[]"),
    ]


def _random_walk(rng: random.Random, start: int) -> list[tuple]:
    """Return the ``(time, point)`` steps of a random walk through adjacent rooms."""
    steps = []
    time = start - rng.choice(GAPS)
    room = rng.choice([0, 0, 1, 1, 6, 9, 12])
    for _ in range(rng.randint(1, 30)):
        steps.append((time, (20 * room + rng.randint(0, 20), rng.randint(-1, 11))))
        time += rng.choice(GAPS)
        room += rng.choice([0, 0, 0, 0, 1, 1, 1, -1])
    return steps


def _pings(rng: random.Random) -> list[tuple]:
    walks = {f"w{n}": _random_walk(rng, rng.choice(STARTS)) for n in range(110)}
    walks |= {
        device: _random_walk(rng, 0)
        for device in ("", " w1", "W1", "ü", "～", "\U0001f600", None)
    }
    for n in range(12):
        walks[f"beside{n}"] = [(time, (x + 2, y)) for time, (x, y) in walks[f"w{n}"]]
        walks[f"further{n}"] = [(time, (x + 4, y)) for time, (x, y) in walks[f"w{n}"]]
    for n in range(24):
        start_time = DAY + n * 240 + rng.choice([0, 0, 0, 1])
        walks[f"rotated{n}"] = [(start_time + 30 * k, (3 * n, 4 * n)) for k in range(3)]
    walks["twin"] = walks["rotated5"]
    walks["machine"] = [
        (day * DAY + 60 * k, (85, 7)) for day in (4, 9) for k in range(-99, 110)
    ]
    walks["shared"] = [
        step for _ in range(85) for step in _random_walk(rng, rng.choice(STARTS))
    ]

    rows = []
    for device, walk in walks.items():
        for time, point in walk:
            position_text = rng.choice(
                [position(point)] * 90 + [None, "{'X': '1", position((-9999, 7e8))]
            )
            epoch = rng.choice([T0 + time] * 200 + [None, 0, (T0 + time) * 1000])
            row = (device, epoch, position_text, at(time + rng.choice(DELAYS)))
            rows += [row] * rng.choice([1] * 20 + [2])
    rng.shuffle(rows)
    return [(ping_id, *row) for ping_id, row in enumerate(rows)]


def _generate_decoded_pings(rng: random.Random) -> list[tuple]:
    invalid_positions = [
        None,
        {"x": None, "y": 1.0},
        {"x": float("nan"), "y": 1.0},
        {"x": -1e9, "y": 1.0},
    ]
    return [
        (
            device,
            rng.choice(
                [T0 + time + rng.choice([0, 0.25, 0.000001])] * 30 + [float("nan")]
            ),
            rng.choice([{"x": x, "y": y}] * 40 + invalid_positions),
        )
        for device in [*range(-1, 30), 2**62, None]
        for time, (x, y) in _random_walk(rng, rng.choice(STARTS))
    ]


def _generate_feed_rows(rng: random.Random, n_pings: int) -> list[tuple]:
    payloads = [
        None,
        "",
        "17",
        "[]",
        "{}",
        '{"CLIMAC": "cut off',
        '[{"CLIMAC": "listed"}]',
    ]
    for device in range(30):
        for time, point in _random_walk(rng, rng.choice([14 * DAY, 15 * DAY - 300])):
            fields = {
                "CLIMAC": rng.choice(
                    [device, str(device)] * 20 + [None, True, 1.5, "true"]
                ),
                "WINDOW_START": rng.choice(
                    [T0 + time, T0 + time - 0.5, f"{T0 + time}"] * 9 + ["soon"]
                ),
                "POSITION": rng.choice(
                    [position(point), dict(zip("XY", point))] * 9 + [[1, 2]]
                ),
            }
            payloads.append(json.dumps(fields, indent=rng.choice([None, None, 1])))
    rows = [
        (
            message_id,
            n_pings + rng.randint(-200, 900),
            at(14 * DAY + rng.randint(0, DAY)),
            payload,
        )
        for message_id, payload in enumerate(payloads)
    ]
    return rows + rng.sample(rows, 40)


def _generate_case_rows(rng: random.Random) -> list[tuple]:
    destinations = [
        "[103, 105]",
        "[103,105]",
        "[9999, 105]",
        "[]",
        "[103, 1",
        "[103, null]",
        None,
    ]
    return [
        (
            case_id,
            rng.choice(["Review", "", None]),
            rng.choice([102, 102, 9999, None]),
            rng.choice(destinations),
            rng.choice([at(-30 * DAY), None]),
            at(-20 * DAY),
        )
        for case_id in range(1, 120, 2)
    ]


def _generate_result_rows(rng: random.Random) -> list[tuple]:
    def generate_visit(slot: int) -> tuple:
        boundary = -rng.choice([49 * DAY - 6 * 3600, 2 * DAY + 6 * 3600])
        first_seen = boundary + 30 * rng.randint(-1, 3 * slot)
        total, category = rng.choice(
            [(0, "Just Seen"), (9, "1-9"), (50, "50+")] * 9 + [(-1, "1-9")]
        )
        visit = (
            at(first_seen),
            at(first_seen + rng.choice([0, 30, 30, 60, -30])),
            total,
            category,
        )
        return rng.choice([visit] * 5 + [(None,) * 4])

    devices = [None, *map(str, range(40))]
    case_ids = [None, 2, 500, *[7] * 20, *range(1, 80, 2)]
    rows = [
        (
            rng.choice(devices),
            *generate_visit(1),
            *generate_visit(2),
            *generate_visit(3),
            rng.choice(case_ids),
        )
        for _ in range(400)
    ]
    return rows + rng.sample(rows, 40)


def _requests() -> list[tuple]:
    start = "2024-03-04 00:00:00"
    end = "2024-03-10 02:00:00"
    rows = [
        (2, start, end, [102, 103, 105], None, "Twice", " y "),
        (2, start, end, [102, 103, 105], None, "Twice", "Y"),
        (2, start, None, [101, 9999, 102, 103, 104], None, None, "Y"),
        (2, None, None, [110], "ignored name", "One slot", "n"),
        (2, start, end, [103, 103], None, "Repeated", "N"),
        (2, start, end, [102, 950], None, "No polygon", "N"),
        (2, end, start, [102, 103], None, "Backwards", "N"),
        (1, start, end, [102], "Shared", None, "N"),
        (1, None, end, [102, 102, 905], "shared", None, "Y"),
        (1, start, end, [], "_totals", None, "N"),
        (1, start, end, [105], "odcase", None, "N"),
        (None, "soon", end, None, None, None, None),
        (2, "2024-3-04 00:00:00", end, [102], None, "", "N"),
        (2, start, "2024-02-30 00:00:00", [102], None, "", "N"),
        (2, start, end + "\n", [102], None, "", "N"),
        (2, start, end, [9999], None, "", "N"),
        (1, start, end, [102, None], "name", None, "N"),
        (1, start, end, [102], "name\n", None, "N"),
        (1, start, end, [102], "name", None, "\tN"),
    ]
    return [(request_id, *row) for request_id, row in enumerate(rows, start=1)]
