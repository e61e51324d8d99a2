"""Tests for parsing and loading text exports. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip

import pytest

from tastefit.plans.ingest import (
    check_rating_files,
    ingest_files,
    read_loaded_ratings,
    read_quarantined_lines,
)
from tastefit.sources import text
from tastefit.sources.snapshots import find_latest_snapshot, get_latest_snapshot
from tests.support import assert_same_rows, write_lines

VALID_LINES = {
    "1::2::3.5::100": (1, 2, 3.5, 100),
    " 1 :: 2 :: -1 :: 100 ": (1, 2, -1.0, 100),
    "007::0::04.50::": (7, 0, 4.5, None),
    "1::2::3::  ": (1, 2, 3.0, None),
    f"{'9' * 18}::2::10::1": (10**18 - 1, 2, 10.0, 1),
}
INVALID_LINES = {
    "": "fields",
    "1::2::3": "fields",
    "1::2::3::4::web": "fields",
    "1,2,3,4": "fields",
    "user::movie::rating::time": "user_id",
    f"{'1' * 19}::2::3::4": "user_id",
    "-1::2::3::4": "user_id",
    "\t1::2::3::4": "user_id",
    "１::2::3::4": "user_id",
    "1:::2::3::4": "movie_id",
    "1::::3::4": "movie_id",
    "1::2::NaN::4": "rating",
    "1::2::3.::4": "rating",
    "1::2::.5::4": "rating",
    "1::2::1e0::4": "rating",
    "1::2::3::2020-01-01": "rated_at",
    "1::2::3::4 5": "rated_at",
    "1::2::3::4\u2028": "rated_at",
}
CATALOGUE_LINES = {
    "1::Alpha: Part II (1995)::Caper|Period": (
        1,
        "Alpha: Part II (1995)",
        "Caper|Period",
    ),
    '2::"Quoted" Tale, The\\::Caper': (2, '"Quoted" Tale, The\\', "Caper"),
    "3::Café ::Period::Extra": (3, "Café ", "Period::Extra"),
    " 04 ::No Genre": (4, "No Genre", ""),
    "5::a:::b": (5, "a", ":b"),
    "6": (6, "", ""),
    "x::Bad Id::Period": (None, "Bad Id", "Period"),
    "+7::Signed::Period": (None, "Signed", "Period"),
    "": (None, "", ""),
}


def test_rating_lines_are_parsed_or_flagged_with_first_error(spark, tmp_path):
    path = write_lines(tmp_path / "ratings.dat", [*VALID_LINES, *INVALID_LINES])
    valid_rows = [(line, *values, None) for line, values in VALID_LINES.items()]
    invalid_rows = [
        (line, None, None, None, None, error) for line, error in INVALID_LINES.items()
    ]
    assert_same_rows(
        check_rating_files(spark, path, f"{tmp_path}/bad"), valid_rows + invalid_rows
    )
    assert_same_rows(
        get_latest_snapshot(spark, f"{tmp_path}/bad")["bad_rating_lines"],
        INVALID_LINES.items(),
    )


def test_catalogue_lines_are_split_on_first_two_delimiters(spark, tmp_path):
    parsed_df = text.read_catalogue_files(
        spark, write_lines(tmp_path / "movies.dat", CATALOGUE_LINES)
    )
    assert_same_rows(
        parsed_df, [(line, *values) for line, values in CATALOGUE_LINES.items()]
    )


def test_strict_read_accepts_gzip_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "ratings.dat.gz").write_bytes(
        gzip.compress(b"1::2::3::4\r\n5::6::1::\r\n")
    )
    parsed_df = text.read_rating_files(spark, str(tmp_path), strict=True)
    assert_same_rows(
        text.select_valid_ratings(parsed_df), [(1, 2, 3.0, 4), (5, 6, 1.0, None)]
    )


@pytest.fixture
def exports(tmp_path):
    rating_lines = ["1::1::4::10", "1::1::4::10", "2::9::3::", "oops"]
    movie_lines = ["1::😀::A", "1::\uffee::Z", "1::\uffee::B", "none::Title::A"]
    return write_lines(tmp_path / "r.dat", rating_lines), write_lines(
        tmp_path / "m.dat", movie_lines
    )


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, exports, tmp_path):
    for _ in range(2):
        ingest_files(spark, *exports, f"{tmp_path}/out")
    snapshot = get_latest_snapshot(spark, f"{tmp_path}/out")
    matched_row = (1, 1, 4.0, 10, "\uffee", "B")
    assert_same_rows(
        read_loaded_ratings(snapshot),
        [matched_row, matched_row, (2, 9, 3.0, None, None, None)],
    )
    assert_same_rows(read_quarantined_lines(snapshot), [("oops", "fields")])
    assert_same_rows(snapshot["bad_catalogue_lines"], [("none::Title::A", "movie_id")])


def test_strict_ingest_fails_before_writing_output(spark, exports, tmp_path):
    with pytest.raises(text.MalformedLineError, match="oops"):
        ingest_files(spark, *exports, f"{tmp_path}/out", strict=True)
    assert find_latest_snapshot(spark, f"{tmp_path}/out") is None
