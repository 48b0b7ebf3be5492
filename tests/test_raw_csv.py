"""Test parsing and validation of raw CSV lines. The malformed lines here are synthetic."""

import re
from itertools import product

import pytest

from tests.support import HEADER, make_csv_line, trip, values_of, write_csv
from tripmart.etl.extract import rejected_lines
from tripmart.schema import DROPOFF, PICKUP, TRIP_COLUMNS
from tripmart.sources.raw_csv import (
    parse_lines,
    raw_lines,
    read_raw_text,
    restore_files,
)
from tripmart.sources.tables import create_small_dataframe


def make_lines_df(spark, *lines):
    return create_small_dataframe(
        spark, [(line,) for line in lines], "line_text string"
    )


@pytest.mark.parametrize(
    ("column", "text", "value"),
    [
        ("extra", "12.50", 12.5),
        ("extra", ".5", 0.5),
        ("extra", "-12.", -12.0),
        ("extra", '" 12 "', 12.0),
        ("extra", "  ", None),
        ("extra", '""', None),
        ("vendorid", " -2147483648", -(2**31)),
        ("store_and_fwd_flag", '"N, said ""desk 4"""', 'N, said "desk 4"'),
        ("store_and_fwd_flag", " a $1 \\ b ", "a $1 \\ b"),
        ("store_and_fwd_flag", '"\U0001f695 "', "\U0001f695"),
        (
            "store_and_fwd_flag",
            '"\U0001f695\N{NO-BREAK SPACE}"',
            "\U0001f695\N{NO-BREAK SPACE}",
        ),
        ("store_and_fwd_flag", '"' + 'x""' * 9000 + '"', 'x"' * 9000),
    ],
    ids=lambda value: ascii(value)[:24],
)
def test_parses_valid_field_formats(spark, column, text, value):
    row = parse_lines(make_lines_df(spark, make_csv_line(**{column: text}))).first()
    assert row.verdict == "valid"
    assert values_of(row) == values_of(trip(**{column: value}))


@pytest.mark.parametrize(
    ("column", "texts"),
    [
        ("extra", ["NaN", "Infinity", "NULL", "1e3", "+1", "1d"]),
        ("extra", ["-", ".", "1.2.3", "1 2", "1-", "9" * 400]),
        ("vendorid", ["1.0", "2147483648", "+1", "1\t", "١", "--1", "1 1", "-"]),
        (PICKUP, ["2023-02-29 10:00:00", "2024-01-10 24:00:00", "0000-01-01 00:00:00"]),
        (PICKUP, ["2024-01-10", "2024-01-10 10:00"]),
        (
            DROPOFF,
            ["2024-01-10T10:00:00", "2024-01-10 10:00:00.5", "2024-01-10 10:00:60"],
        ),
    ],
)
def test_rejects_invalid_values(spark, column, texts):
    lines_df = make_lines_df(
        spark, *(make_csv_line(**{column: text}) for text in texts)
    )
    rejected_rows = rejected_lines(lines_df).select("reason", "bad_column").collect()
    assert [tuple(row) for row in rejected_rows] == [("bad_value", column)] * len(texts)


@pytest.mark.parametrize(
    ("column", "grammar"),
    [("vendorid", "-?[0-9]+"), ("extra", r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")],
)
def test_numeric_parsing_matches_type_grammar_for_short_strings(spark, column, grammar):
    texts = ["".join(chars) for chars in product(" 07-.+e", repeat=4)]
    rows = [(text, make_csv_line(**{column: text})) for text in texts]
    parsed_df = parse_lines(
        create_small_dataframe(spark, rows, "text string, line_text string")
    )
    valid_rows = parsed_df.where("verdict = 'valid'").select("text", column).collect()
    expected = {
        text: float(text) for text in texts if re.fullmatch(grammar, text.strip())
    }
    assert dict(valid_rows) == expected | {"    ": None}


def test_reports_first_invalid_column_unless_field_count_is_wrong(spark):
    bad_line = make_csv_line(total_amount="x", trip_distance="y")
    rejected_rows = rejected_lines(
        make_lines_df(spark, bad_line, bad_line + ",", bad_line[:30], "\t")
    ).collect()
    expected = [("bad_value", "trip_distance"), *[("field_count", None)] * 3]
    assert [row[:2] for row in rejected_rows] == expected


def test_skips_headers_and_blank_lines_but_accepts_all_null_row(spark):
    rows = parse_lines(
        make_lines_df(spark, HEADER, "VendorID,cut", "", "  ", "," * 18)
    ).collect()
    assert [row.verdict for row in rows] == ["skipped"] * 4 + ["valid"]
    assert values_of(rows[-1]) == (None,) * len(TRIP_COLUMNS)


def test_reads_files_recursively_regardless_of_line_endings(spark, tmp_path):
    write_csv(tmp_path / "a" / "réenvoi (1).CSV", [make_csv_line()])
    (tmp_path / "windows.csv").write_bytes(
        f"﻿{HEADER}\r\n{make_csv_line()}\r\n".encode()
    )
    (tmp_path / "headless.csv").write_text(make_csv_line())
    lines_df = raw_lines(read_raw_text(spark, str(tmp_path)))
    counts_df = parse_lines(lines_df).groupBy("verdict").count()
    assert dict(counts_df.collect()) == {"valid": 3, "skipped": 2}


def test_restored_files_match_archived_lines(spark, tmp_path):
    archived = [(1, HEADER), (1, ""), (2, ' "odd", '), (2, "x" * 20_000)]
    restore_files(
        create_small_dataframe(spark, archived, "file_id long, line_text string"),
        str(tmp_path),
    )
    restored = raw_lines(read_raw_text(spark, str(tmp_path))).collect()
    assert sorted(row.line_text for row in restored) == sorted(
        text for _, text in archived
    )
