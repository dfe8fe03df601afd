"""Generate a small, fully synthetic test dataset made up mostly of edge cases.

Tracks cluster around midnight, New Year, a daylight-saving gap, the Unix epoch, the antimeridian
and a pole, with time gaps on both sides of every threshold and every kind of corrupt value.
"""

import math
import random
from datetime import datetime
from pathlib import Path

from tests.support import METRES_PER_DEGREE, MIDNIGHT, after, point, write_tables
from wayfold.sources.logger_csv import HEADER

ORIGIN_POSITIONS = [(30.0, 110.0), (0.0, 0.0), (-16.3, 179.9995), (89.9993, 20.0)]
START_TIMES = [
    datetime(2022, 12, 31, 15, 20),
    datetime(2023, 3, 12, 1, 50),
    datetime(2023, 10, 1, 15, 50),
    datetime(1969, 12, 31, 15, 40),
]
GAPS_S = [1, 1, 5, 10, 20, 30, 59, 60, 60, 61, 120, 300, 600, 1199, 1200, 1201]
USER_IDS = [None, -(2**63), 1, 2, 3, 4, 5, 6, 2**63 - 1]

# Synthetic values, deliberately corrupted for the tests.
CORRUPT_VALUES = {
    "user_id": [None],
    "latitude": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        90.000001,
        -90.0,
        250.5,
        -0.0,
        12.5,
    ],
    "longitude": [None, math.nan, math.inf, 180.0, -180.0, 470.25, 0.0],
    "all_zero": [None, 7],
    "altitude_ft": [None, math.nan, math.inf, -math.inf, -9999.0],
    "serial_day": [None, math.nan, math.inf, -20.5, 1.0, 45000.5, 1e12],
    "utc_date": [
        None,
        "",
        "2023-02-30",
        "2023-1-5",
        " 2023-01-05",
        "0000-00-00",
        "２０２３-01-05",
    ],
    "utc_time": [
        None,
        "",
        "14:05",
        "24:00:00",
        "10:00:60",
        "10:00:00 ",
        "10:00:00\n",
        'a,"b"\\',
    ],
}
MALFORMED_LINES = [
    "",
    "   ",
    "# remark",
    ",,,,,,,",
    "1,2",
    ",".join(HEADER).upper(),
    ",".join(HEADER) + ",",
    ' 1 , "30.5" ,+110.,0,.5e2,44000.25, "2020-06-18" ,06:00:00 ',
    '1,"30,5",110,0,1,44000.25,2020-06-18,06:00:00',
    '1,30"5,110,0,1,44000.25,2020-06-18,06:00:00',
    "1.0,NaN,1e999,3000000000,1d,0x10,2020-06-18,06:00:00",
    "99999999999999999999,30,110,0,1,44000.25,2020-06-18,06:00:00",
    "1,90.5,110,0,1,44000.25,2020-06-18,06:00:00",
    "1,30,110,0,1,,2020-06-18,06:00:00",
    "1,30,110,0,1,44000.25,2020-06-18,06:00:00" * 300,
    '1,30,110,0,1,44000.25,"2020-06-18","06:00:00",' * 300,
]


def _walk(
    rng: random.Random, user_id: int | None, origin: tuple, ts: datetime
) -> list[dict]:
    rows = []
    north_m = east_m = 0.0
    for i in range(rng.randint(15, 70)):
        if i % 12 == 0:
            step_stddev_m = rng.choice([0, 5, 30, 30, 150])
        north_m = north_m + rng.gauss(0, step_stddev_m)
        east_m = east_m + rng.gauss(0, step_stddev_m)
        latitude = 90 - abs(90 - origin[0] - north_m / METRES_PER_DEGREE)
        longitude = origin[1] + east_m / METRES_PER_DEGREE / math.cos(
            math.radians(origin[0])
        )
        position = round(latitude, 6), round((longitude + 180) % 360 - 180, 6)
        rows.append(
            point(user_id, ts, *position, altitude_ft=float(rng.randint(0, 900)))
        )
        ts = after(ts, rng.choice(GAPS_S))
    return rows


def _generate_commutes(rng: random.Random) -> list[dict]:
    """Generate overlapping trips along one road on many days, plus one three-day trip."""
    rows = []
    for user_id in (7, 8):
        for day in rng.sample(range(22), 14):
            start = after(datetime(2023, 9, 20, user_id), day * 86_400)
            first_cell = rng.randint(0, 10)
            for cell in range(
                first_cell, first_cell + rng.choice([4, 5, 9, 10, 12, 15, 16, 20, 90])
            ):
                latitude = 40.001 + 0.002 * cell + rng.uniform(-0.0005, 0.0005)
                rows.append(
                    point(user_id, after(start, 30 * cell), round(latitude, 6), 116.301)
                )
    for i in range(230):
        ts = after(datetime(2023, 5, 1, 3), 1200 * i)
        rows.append(
            point(9, ts, 30 + round(rng.gauss(0, 0.0004), 6), 110 + i % 7 / 9000)
        )
    return rows


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    result = []
    for row in rows:
        column = rng.choice(list(CORRUPT_VALUES))
        corrupted = row | {column: rng.choice(CORRUPT_VALUES[column])}
        padded = row | {"utc_date": row["utc_date"] + " 00:00:00"}
        shifted = row | {"longitude": row["longitude"] * 0.99999}
        variants = [
            [row],
            [padded],
            [row, row],
            [row, shifted],
            [row, corrupted],
            [corrupted],
        ]
        if row["user_id"] == 9:
            variants[-1] = [row]
        result += rng.choices(variants, [70, 5, 5, 5, 7, 8])[0]
    rng.shuffle(result)
    return result


def _generate_tracks(rng: random.Random) -> list[dict]:
    rows = _generate_commutes(rng)
    for user_id in USER_IDS:
        for start in START_TIMES:
            rows += _walk(rng, user_id, rng.choice(ORIGIN_POSITIONS), start)
    return rows


def _generate_uploads(rng: random.Random, archive: list[dict]) -> list[dict]:
    timestamped_rows = [
        row
        | {
            "received_at": datetime.fromisoformat(
                f"{row['utc_date']} {row['utc_time']}"
            )
        }
        for row in _generate_tracks(rng) + rng.sample(archive, 200)
    ]
    uploads = _corrupt_rows(rng, timestamped_rows)
    for upload_id, row in enumerate(uploads):
        delay = rng.choice([-1.5, 0, 12.25, 3600, 3600.000001, 90_000])
        metadata = {
            "upload_id": upload_id,
            "received_at": after(row["received_at"], delay),
        }
        uploads[upload_id] = row | metadata
    return uploads


def _generate_labels(rng: random.Random) -> list[dict]:
    labels = []
    for label_id in range(160):
        start = after(
            rng.choice(START_TIMES), rng.choice([-90_000, 0, 0.5, 600, 2400, 5000])
        )
        end = after(
            start, rng.choice([-60, 0, 900, 900, 3000, 3000, 9000.5, 300_000, 1e11])
        )
        label = {
            "label_id": label_id,
            "user_id": rng.choice([*USER_IDS, 7, 9]),
            "start_utc": start,
            "end_utc": end,
            "travel_mode": rng.choice(
                ["walk", " Walk ", "BUS", "car", "car\t", "", " ", None]
            ),
        }
        if rng.random() < 0.1:
            label[rng.choice(["start_utc", "end_utc"])] = None
        labels.append(label)
    return labels


def _places(rng: random.Random, rows: list[dict]) -> list[dict]:
    centres = [(row["latitude"], row["longitude"]) for row in rng.sample(rows, 50)]
    centres += [*centres[:5], (90.0, 0.0), (None, 0.0), (math.nan, 0.0), (30.0, 470.0)]
    radii = [20, 60, 60, 250, 500, 5000, 3e6, 1e300, 0, -5, None, math.nan, math.inf]
    return [
        {
            "place_id": 100 - i,
            "place_name": rng.choice(["Café", "広場", None]),
            "latitude": latitude,
            "longitude": longitude,
            "radius_m": radii[i % len(radii)],
        }
        for i, (latitude, longitude) in enumerate(centres)
    ]


def _generate_csv_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    header = ",".join(HEADER)
    first_lines = [
        header,
        header.lower(),
        " , ".join(f'"{name}"' for name in HEADER),
        header.replace("Latitude,Longitude", "Longitude,Latitude"),
        "",
        MALFORMED_LINES[7],
    ]
    lines = []
    for file_id, first_line in enumerate(first_lines):
        file_rows = rows[file_id :: len(first_lines)]
        body = [
            ",".join("" if v is None else str(v).strip() for v in row.values())
            for row in file_rows
        ]
        body += [header, *MALFORMED_LINES]
        rng.shuffle(body)
        numbered = enumerate([first_line, *body], start=1)
        lines += [
            {"file_id": file_id, "line_no": n, "raw_line": text} for n, text in numbered
        ]
    rng.shuffle(lines)
    return lines


def _generate_imports(archive: list[dict]) -> list[dict]:
    """Duplicate some users' rows under several ids and add two tracks with bad initial fixes."""
    source_rows = [row for row in archive if row["user_id"] in (1, 2, 10)]
    copies = [
        row | {"user_id": row["user_id"] + offset}
        for row in source_rows
        for offset in (0, -50, 50)
    ]
    cold_start_rows = [
        point(
            user_id,
            after(MIDNIGHT, second),
            0.0 if second < first_valid_s else 30.0,
            second / 1e5,
        )
        for user_id, first_valid_s in ((70, -20), (71, 10))
        for second in range(-40, 200, 10)
    ]
    return copies[:-1] + cold_start_rows


def write(output_dir: Path, seed: int = 0) -> str:
    """Generate all tables and write them to ``output_dir``."""
    rng = random.Random(seed)
    tracks = _generate_tracks(rng)
    archive = _corrupt_rows(rng, tracks)
    archive += [point(1, START_TIMES[0], 30.0, 110.0)] * 150 + [
        dict.fromkeys(CORRUPT_VALUES)
    ] * 120
    archive += [
        point(10, START_TIMES[0], 8.0, 0.0),
        point(10, after(START_TIMES[0], 60), -8.0, 180.0),
    ]
    return write_tables(
        output_dir,
        gps_points=archive,
        gps_uploads=_generate_uploads(rng, tracks),
        gps_csv_lines=_generate_csv_lines(rng, archive),
        mode_labels=_generate_labels(rng),
        places=_places(rng, tracks),
        gps_imports=_generate_imports(archive),
    )
