"""Tests for the extract job and for allocated and content-hash trip ids. Bad lines are synthetic."""

import csv
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    HEADER,
    NOON,
    assert_same_rows,
    make_csv_line,
    make_df,
    read_stored_rows,
    trip,
    values_of,
    write_csv,
)
from tripmart.etl import queries, trip_ids
from tripmart.etl.extract import ExtractSummary, extract, read_extracted
from tripmart.functions.keys import fingerprint
from tripmart.schema import PICKUP, TRIP_FEED, TRIP_RECORD
from tripmart.sources.tables import UnsafeOutput, create_small_dataframe


def reference_parse_line(line: str) -> tuple | None:
    """Parse a line with Python's CSV reader, returning None if it is not a valid trip record."""

    def parse_field(text: str, dtype: str):
        if not text or dtype == "string":
            return text or None
        is_timestamp = dtype == "timestamp_ntz" and len(text) == 19
        if is_timestamp and str(datetime.fromisoformat(text)) == text:
            return datetime.fromisoformat(text)
        if dtype == "double" and re.fullmatch("-?[0-9.]+", text):
            return float(text)
        if (
            dtype == "int"
            and re.fullmatch("-?[0-9]+", text)
            and -(2**31) <= int(text) < 2**31
        ):
            return int(text)
        raise ValueError(text)

    try:
        dtypes = [field.dataType.simpleString() for field in TRIP_RECORD]
        fields = zip(next(csv.reader([line])), dtypes, strict=True)
        return tuple(parse_field(text.strip(" "), dtype) for text, dtype in fields)
    except ValueError:
        return None


def test_extract_matches_reference_parser_and_has_unique_ids(spark, data_dir):
    lines = read_stored_rows(data_dir, "trip_lines")
    expected = {reference_parse_line(row["line_text"]) for row in lines} - {None}
    rows = queries.extract_trips(spark, data_dir).collect()
    assert {values_of(row) for row in rows} == expected
    assert len({row.trip_id for row in rows} - {None}) == len(rows) == len(expected)


def test_extract_counts_every_line_and_writes_rejects(spark, tmp_path, caplog):
    lines = [
        *(make_csv_line(extra=extra) for extra in (0.5, '"0.50"', 1, "N/A")),
        "cut",
        "",
    ]
    raw_path = write_csv(tmp_path / "raw" / "week.csv", lines)
    with caplog.at_level("INFO", "tripmart"):
        summary = extract(
            spark, raw_path, str(tmp_path / "out"), str(tmp_path / "rejects")
        )
    assert summary == ExtractSummary(
        skipped_lines=2, rejected_lines=2, valid_lines=3, new_trips=2
    )
    assert "1 repeats removed" in caplog.text and "vendorid:int" in caplog.text
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert {row.line_text for row in rejects} == set(lines[3:5])
    assert all(row.file_name.endswith("week.csv") for row in rejects)
    assert list((tmp_path / "out").glob("pickup_date=2024-01-10/*.snappy.parquet"))


def test_lenient_extract_maps_columns_by_header(spark, tmp_path):
    columns = ["trip.note", *reversed(TRIP_RECORD.names)]

    def make_line(**overrides) -> str:
        values = trip(**{"trip.note": '"a, b"'}, **overrides)
        return ",".join(str(values[name]) for name in columns)

    reformatted = make_line(
        passenger_count="1.0", fare_amount="1e1", **{PICKUP: "2024-01-10T12:00"}
    )
    bad_lines = [
        make_line(extra="NaN"),
        make_line(vendorid="1.5"),
        make_line() + ",",
        "cut",
    ]
    lines = [
        ",".join(columns).upper(),
        make_line(),
        reformatted,
        make_line(extra=" "),
        *bad_lines,
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    paths = [str(tmp_path / name) for name in ("raw.csv", "out", "rejects")]

    assert extract(spark, *paths, lenient=True) == ExtractSummary(1, 4, 3, new_trips=2)
    stored = read_extracted(spark, paths[1]).collect()
    assert set(map(values_of, stored)) == {
        values_of(trip()),
        values_of(trip(extra=None)),
    }
    reasons = [
        ("bad_value", "extra"),
        ("bad_value", "vendorid"),
        *[("field_count", None)] * 2,
    ]
    assert_same_rows(
        spark.read.parquet(paths[2]).drop("file_name"),
        [(*reason, text) for reason, text in zip(reasons, bad_lines)],
    )


def test_extract_warns_about_swapped_columns(spark, tmp_path, caplog):
    write_csv(tmp_path / "raw/usual.csv", [make_csv_line()])
    extract(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert "headers differ" not in caplog.text

    swapped = HEADER.replace("extra,mta_tax", "mta_tax,extra")
    (tmp_path / "raw/swapped.csv").write_text(f"{swapped}\n{make_csv_line()}\n")
    extract(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert "headers differ" in caplog.text


def test_by_header_parses_each_file_with_its_own_header(spark, tmp_path, caplog):
    write_csv(tmp_path / "raw/usual.csv", [make_csv_line(), make_csv_line(extra="1e1")])
    reordered = [
        ",".join(reversed(line.split(",")))
        for line in (HEADER.upper(), make_csv_line())
    ]
    files = {
        "backwards.csv": reordered * 2,
        "few.csv": [
            '\ufeffNote, "Extra" ,store_and_fwd_flag',
            '"a, b",7,"x,""y"""',
            "",
            "c,8",
        ],
        "bare.csv": [make_csv_line(extra=9)],
    }
    for name, lines in files.items():
        (tmp_path / "raw" / name).write_text("\n".join(lines), encoding="utf-8")
    summary = extract(
        spark, str(tmp_path / "raw"), str(tmp_path / "out"), by_header=True
    )
    assert summary == ExtractSummary(
        skipped_lines=5, rejected_lines=2, valid_lines=5, new_trips=3
    )
    sparse_row = dict.fromkeys(TRIP_RECORD.names) | {
        "extra": 7.0,
        "store_and_fwd_flag": 'x,"y"',
    }
    stored = read_extracted(spark, str(tmp_path / "out")).collect()
    assert set(map(values_of, stored)) == set(
        map(values_of, (trip(), trip(extra=9.0), sparse_row))
    )
    (warning,) = [line for line in caplog.messages if "unknown columns" in line]
    assert "few.csv" in warning and "['note']" in warning and "'vendorid'" in warning


def test_rerun_overwrites_table_even_with_no_valid_trips(spark, tmp_path):
    output_path = str(tmp_path / "out")
    extract(spark, write_csv(tmp_path / "first.csv", [make_csv_line()]), output_path)
    summary = extract(spark, write_csv(tmp_path / "second.csv", ["cut"]), output_path)
    assert summary == ExtractSummary(
        skipped_lines=1, rejected_lines=1, valid_lines=0, new_trips=0
    )
    assert read_extracted(spark, output_path).count() == 0


def test_extract_refuses_to_overwrite_input(spark, tmp_path):
    raw_path = write_csv(tmp_path / "raw" / "week.csv", [make_csv_line()])
    with pytest.raises(UnsafeOutput, match="would replace the input"):
        extract(spark, raw_path, str(tmp_path))
    assert (tmp_path / "raw" / "week.csv").exists()


def test_allocated_ids_are_order_independent_and_unique_in_shared_buckets(spark):
    trips = make_df(spark, [trip(extra=float(n)) for n in range(3000)], TRIP_RECORD)
    ids = dict(trip_ids.with_trip_ids(trips).select("extra", "trip_id").collect())
    shuffled_ids = dict(
        trip_ids.with_trip_ids(trips.repartition(7))
        .select("extra", "trip_id")
        .collect()
    )
    assert ids == shuffled_ids and len(set(ids.values())) == 3000
    assert len({trip_id >> trip_ids.SEQUENCE_BITS for trip_id in ids.values()}) < 3000


def test_allocated_ids_skip_existing_ids_and_encode_pickup_date(spark):
    pickups = [
        None,
        datetime(1, 1, 1),
        NOON,
        NOON + timedelta(days=1),
        datetime(9999, 12, 31),
    ]
    trips = make_df(spark, map(trip, pickups), TRIP_RECORD)
    existing = trip_ids.with_trip_ids(trips)
    combined = existing.union(trip_ids.with_trip_ids(trips, taken=existing))
    assert combined.select("trip_id").distinct().count() == 10
    for dates in ([None, NOON.date()], [date.min, date.max], []):
        actual = (
            combined.where(trip_ids.is_trip_id_in_dates(dates))
            .select("pickup_date")
            .collect()
        )
        assert {row[0] for row in actual} == set(dates)


def test_id_allocation_raises_on_bucket_overflow(spark):
    trips = make_df(spark, [trip()], TRIP_RECORD)
    max_id = (
        trip_ids.with_trip_ids(trips).first().trip_id + 2**trip_ids.SEQUENCE_BITS - 1
    )
    with pytest.raises(Exception, match="run out of trip ids"):
        trip_ids.with_trip_ids(
            trips, create_small_dataframe(spark, [(max_id,)], "trip_id long")
        ).collect()


def test_content_ids_map_one_to_one_to_distinct_trips(spark, data_dir):
    ids_by_trip = defaultdict(set)
    for row in read_stored_rows(data_dir, "trip_feed"):
        ids_by_trip[values_of(row)].add(row["record_id"])
    rows = queries.stable_trip_ids(spark, data_dir).collect()
    expected = [
        (record_id, min(ids)) for ids in ids_by_trip.values() for record_id in ids
    ]
    assert sorted((row.record_id, row.first_record_id) for row in rows) == sorted(
        expected
    )
    pairs = {(row.trip_id, row.first_record_id) for row in rows}
    assert len(pairs) == len({row.trip_id for row in rows} - {None}) == len(ids_by_trip)


def test_content_ids_distinguish_null_positions_and_ignore_other_rows(spark):
    records = [
        trip(extra=None, mta_tax=0.5),
        trip(extra=0.5, mta_tax=None),
        trip(extra=0.0, mta_tax=0.5),
        trip(store_and_fwd_flag=""),
        trip(store_and_fwd_flag=None),
    ]
    ids = sorted(
        trip_ids.assign_stable_trip_ids(make_df(spark, records, TRIP_FEED)).collect()
    )
    single_trip = make_df(
        spark, [trip(record_id=77, extra=-0.0, mta_tax=0.5)], TRIP_FEED
    )
    assert len({row.trip_id for row in ids}) == 5
    assert (
        trip_ids.assign_stable_trip_ids(single_trip).first().trip_id == ids[2].trip_id
    )


def test_content_id_collision_raises(spark, monkeypatch):
    def colliding_fingerprint(columns, seed=0):
        return fingerprint(columns, seed) if seed else lit(1)

    monkeypatch.setattr(trip_ids, "fingerprint", colliding_fingerprint)
    with pytest.raises(trip_ids.IdCollision):
        trip_ids.assign_stable_trip_ids(
            make_df(spark, [trip(), trip(extra=1.0)], TRIP_FEED)
        )


def test_sample_returns_up_to_ten_stored_trips(spark, data_dir):
    stored = {row["trip_id"]: row for row in read_stored_rows(data_dir, "trips")}
    sampled = {
        row.trip_id: row.asDict()
        for row in queries.sample_trips(spark, data_dir).collect()
    }
    assert len(sampled) == min(10, len(stored))
    assert all(stored[trip_id] == row for trip_id, row in sampled.items())
