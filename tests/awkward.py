"""Synthetic datasets that are far dirtier and more skewed than production data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import HEADER, NOON, TABLES, make_csv_line, data_folder, trip
from tripmart.schema import DROPOFF, PICKUP, TRIP_COLUMNS

# Includes the hours that daylight saving skips and repeats in North America.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 1, 55),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 1),
    datetime(2024, 1, 31, 23, 59, 59),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 6),
    datetime(2024, 3, 25),
    datetime(2001, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    0.01,
    1.005,
    -1.005,
    2.675,
    0.125,
    19.999,
    20.0,
    50.0,
    -13.3,
    1000.0,
    1000.01,
]
EDGE_CASE_VALUES = {
    "vendorid": [2, 4, 0],
    DROPOFF: [*EDGE_CASE_TIMESTAMPS, NOON + timedelta(microseconds=1)],
    "passenger_count": [0, 2, 4, 5, -1, 2**31 - 1],
    "trip_distance": [0.0, -0.0, -2.0, 100.0, 100.01, 0.1234567, 21510.0],
    "pickup_longitude": [0.0, -0.0, 5.0, 40.75, -180.0, -739.8, -73.0, -73.976746121],
    "pickup_latitude": [0.0, 5.0, -73.98, 90.0, 407.5, 41.5, 40.0],
    "ratecodeid": [0, 2, 3, 4, 5, 6, 99],
    "store_and_fwd_flag": ["Y", "n", "", " N", "Ñ", "Ñ", "N" * 2000],
    "dropoff_longitude": [0.0, 180.0, -740.0],
    "dropoff_latitude": [0.0, -0.0, -90.0],
    "payment_type": [0, 2, 3, 4, 4, 5, 6, 9],
    "fare_amount": [*EDGE_CASE_AMOUNTS, 400.0],
    "tip_amount": EDGE_CASE_AMOUNTS,
    "total_amount": [*EDGE_CASE_AMOUNTS, 9000.0, -9000.0],
}
EDGE_CASE_CSV_FIELDS = [
    *(
        "NaN",
        "NULL",
        "Infinity",
        "1e3",
        "+1",
        "-",
        ".",
        "1.",
        ".5",
        "-.5",
        "1.2.3",
        "1d",
        "0x1F",
    ),
    *("2147483648", "-2147483648", "9223372036854775808", "007", "١٢", "1\t", " 1 "),
    *(
        '"1"',
        '" 1 "',
        '""',
        '"1,5"',
        '"say ""1"""',
        "  ",
        "2024-02-30 10:00:00",
        "2024-01-10",
    ),
    *(
        "2024-01-10 24:00:00",
        "2024-01-10T12:00:00",
        "2024-1-10 12:00:00",
        "2024-03-10 02:30:00",
    ),
]


def _generate_edge_case_trip(rng: random.Random) -> dict:
    typical_pickup = NOON + timedelta(
        days=rng.choice([0, 1, 2, 4, 7, 8, 9, 14]), hours=rng.randrange(9)
    )
    record = trip(
        rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.3 else typical_pickup,
        rng.choice([-5, 0, 0.5, 7, 10, 23, 40, 1400]),
        trip_distance=rng.randrange(1, 900) / 100,
        pickup_latitude=40.75 + rng.randrange(4) ** 2 / 1000,
        total_amount=rng.randrange(300, 7000) / 100,
    )
    for column in TRIP_COLUMNS:
        random_value = rng.random()
        if random_value < 0.08:
            record[column] = None
        elif random_value < 0.3 and column in EDGE_CASE_VALUES:
            record[column] = rng.choice(EDGE_CASE_VALUES[column])
    return record


def _generate_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    """Generate skewed trips: a third are identical, and some of the rest are also duplicated."""
    distinct_trips = [_generate_edge_case_trip(rng) for _ in range(count // 2)]
    trips = [
        *distinct_trips,
        *rng.choices(distinct_trips, k=count // 6),
        *[trip()] * (count // 3),
    ]
    trips.append(dict.fromkeys(TRIP_COLUMNS))
    rng.shuffle(trips)
    return trips


def _generate_edge_case_lines(rng: random.Random) -> list[str]:
    lines = [make_csv_line(record) for record in _generate_edge_case_trips(rng, 300)]
    for column in ("vendorid", PICKUP, "store_and_fwd_flag", "extra"):
        lines += [make_csv_line(**{column: text}) for text in EDGE_CASE_CSV_FIELDS]
    valid_line = make_csv_line()
    return [
        *lines,
        HEADER,
        "",
        "   ",
        "\t",
        valid_line + ",",
        valid_line[:40],
        valid_line * 150,
        "export failed",
    ]


def awkward_folder(folder: Path, seed: int = 7) -> str:
    """Write a dataset with nulls, boundary values, half cents, hot keys and late duplicates."""
    rng = random.Random(seed)
    delays = [
        timedelta(minutes=minutes) for minutes in (-90, 0, 20, 59, 89, 90, 120, 30_000)
    ]
    feed = [
        {
            "record_id": i,
            "arrived_at": (record[PICKUP] or NOON) + rng.choice(delays),
            **record,
        }
        for i, record in enumerate(_generate_edge_case_trips(rng, 400))
    ]
    corrections = [
        {
            "correction_id": i * 37 % 1009,
            "trip_id": rng.choice([3, rng.randrange(700)]),
            "corrected_at": NOON + timedelta(days=rng.randrange(4)),
            **record,
        }
        for i, record in enumerate(_generate_edge_case_trips(rng, 200))
    ]
    return data_folder(
        folder,
        trips=_generate_edge_case_trips(rng, 600),
        trip_feed=feed + rng.choices(feed, k=60),
        trip_corrections=corrections + rng.choices(corrections, k=20),
        trip_lines=[
            {"file_id": rng.randrange(1, 30), "line_text": text}
            for text in _generate_edge_case_lines(rng)
        ],
        trip_files=[
            {
                "file_name": f"Export {i} é.CSV",
                "landed_at": NOON - timedelta(days=i % 5),
            }
            for i in range(28)
        ],
    )


def single_trip_folder(folder: Path) -> str:
    """Write a dataset with one row per table."""
    return data_folder(
        folder,
        trips=[trip()],
        trip_feed=[trip(arrived_at=NOON + timedelta(minutes=15))],
        trip_corrections=[trip(trip_id=0, corrected_at=NOON, tip_amount=3.0)],
        trip_lines=[{"file_id": 0, "line_text": make_csv_line()}],
        trip_files=[{"file_name": "only.csv", "landed_at": NOON}],
    )


def all_null_folder(folder: Path) -> str:
    """Write a dataset whose trip records are all null except for ids and ingestion timestamps."""
    return data_folder(
        folder,
        trips=[{}] * 3,
        trip_feed=[{"arrived_at": NOON}] * 3,
        trip_corrections=[{"trip_id": 9, "corrected_at": NOON}],
        trip_lines=[{"file_id": 0, "line_text": "," * 18}] * 2,
        trip_files=[{"file_name": "blank.csv", "landed_at": NOON}],
    )


def extremes_folder(folder: Path) -> str:
    """Write timestamps, codes and ids at their type limits, and a date in the Julian-Gregorian gap."""
    timestamps = [
        datetime(1, 1, 2),
        datetime(1582, 10, 10, 5),
        NOON,
        datetime(9999, 12, 31, 23),
    ]
    ids = [-(2**63), -1, 0, 2**63 - 1]
    code_columns = ("vendorid", "passenger_count", "ratecodeid", "payment_type")
    records = [
        trip(pickup, **{DROPOFF: dropoff}, **dict.fromkeys(code_columns, row_id >> 32))
        for pickup, dropoff, row_id in zip(timestamps, reversed(timestamps), ids)
    ]
    id_columns = ("trip_id", "record_id", "correction_id", "line_id", "file_id")
    rows = [
        {
            **record,
            **dict.fromkeys(id_columns, row_id),
            **dict.fromkeys(
                ("arrived_at", "corrected_at", "landed_at"), record[PICKUP]
            ),
            "line_text": make_csv_line(record),
            "file_name": f"{row_id}.csv",
        }
        for record, row_id in zip(records, ids)
    ]
    return data_folder(folder, **dict.fromkeys(TABLES, rows))


SYNTHETIC_FOLDERS = {
    "awkward": awkward_folder,
    "extremes": extremes_folder,
    "single": single_trip_folder,
    "nulls": all_null_folder,
    "empty": data_folder,
}

# Every query is tested on typical sample data and on each synthetic dataset.
CHECKED_FOLDERS = ("sf0.01", *SYNTHETIC_FOLDERS)
