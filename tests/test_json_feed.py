"""Test the JSON Lines feed: lossless round trips, schema drift and corrupt records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import functions as F

from tastefit.cli import main
from tastefit.operators.cleaning import filter_valid_ratings
from tastefit.plans.ingest import (
    read_loaded_events,
    read_quarantined_events,
    count_undeclared_fields,
)
from tastefit.sources.json_feed import (
    FEED_FIELD_TYPES,
    serialize_events,
    parse_event_lines,
)
from tastefit.sources.snapshots import get_latest_snapshot
from tastefit.sources.tables import create_local_dataframe
from tests.samples import make_edge_case_feed
from tests.support import assert_same_rows, frame, settings

PAYLOAD = '{"user_id":1,"movie_id":2,"rating":3.5}'
VALID_EVENT_LINE = f'{{"event_id":7,"payload":{PAYLOAD}}}'
NOON = datetime(2025, 3, 9, 12, tzinfo=UTC).timestamp()
PACIFIC_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


def parse_lines(spark, lines):
    return parse_event_lines(
        create_local_dataframe(spark, [(line,) for line in lines], "raw_line string")
    )


def test_ingest_round_trips_valid_events_and_quarantines_invalid_events(
    spark, tmp_path
):
    boundary_events = [
        (-(2**63), 2**63 - 1, -1, 0.1 + 0.2, 0, datetime(1969, 1, 1, 0, 0, 0, 1, UTC))
    ]
    boundary_events += [
        (5, 1, 1, 5e-324, None, datetime(9999, 12, 31, 23, 59, 59, 999_999, UTC))
    ]
    feed_df = frame(spark, "rating_feed", make_edge_case_feed() + boundary_events)
    with settings(spark, PACIFIC_TIMEZONE_CONF):
        lines_df = serialize_events(
            feed_df, client=F.when(F.col("event_id") == 5, "web")
        )
        lines_df.select("raw_line").write.text(f"{tmp_path}/events")
        for _ in range(2):
            main(
                [
                    "ingest-events",
                    "--events",
                    f"{tmp_path}/events",
                    "--out",
                    f"{tmp_path}/out",
                ]
            )
    snapshot = get_latest_snapshot(spark, f"{tmp_path}/out")
    assert_same_rows(
        read_loaded_events(snapshot), filter_valid_ratings(feed_df), tolerance=0
    )
    problems_df = read_quarantined_events(snapshot).select("problem")
    assert_same_rows(
        problems_df, [("user_id",), ("movie_id",), ("rating",), ("rating",)]
    )
    assert (
        read_quarantined_events(snapshot)
        .join(lines_df, "raw_line", "left_anti")
        .isEmpty()
    )
    assert_same_rows(count_undeclared_fields(snapshot), [("payload.client", 1)])


def test_parser_requires_exactly_one_complete_json_object_per_line(spark):
    # These lines are deliberately corrupted for the test.
    corrupt_lines = [VALID_EVENT_LINE[:end] for end in range(len(VALID_EVENT_LINE))]
    corrupt_lines += [
        VALID_EVENT_LINE + suffix
        for suffix in (
            "}",
            ",",
            " x",
            VALID_EVENT_LINE,
            f",{VALID_EVENT_LINE}",
            "]}",
            f",{VALID_EVENT_LINE}]}}",
        )
    ]
    corrupt_lines += [
        " ",
        "null",
        "7",
        '""',
        '"text"',
        "[]",
        f"[{VALID_EVENT_LINE}]",
        VALID_EVENT_LINE.replace('"', "'"),
    ]
    corrupt_lines += [
        VALID_EVENT_LINE.replace("3.5", value)
        for value in ("NaN", "tru", "03", "3.5,", '"\\q"')
    ]
    corrupt_lines += [
        '{"other":{"a":nope},' + VALID_EVENT_LINE[1:],
        '{"other":[1,},' + VALID_EVENT_LINE[1:],
    ]
    parsed_df = parse_lines(spark, corrupt_lines).select(
        "raw_line", *FEED_FIELD_TYPES, "problem"
    )
    assert_same_rows(parsed_df, [(line, *[None] * 6, "json") for line in corrupt_lines])


def test_field_order_whitespace_and_extra_fields_do_not_affect_parsed_values(spark):
    valid_fields = (7, 1, 2, 3.5, None)
    missing_payload_row = (7, None, None, None, None, None, "user_id", [])
    cases = {
        f' {{ "payload" : {PAYLOAD} , "event_id" : "7" }}\t': (
            *valid_fields,
            None,
            None,
            [],
        ),
        '{"corrupt":{"list":["}"]},'
        + VALID_EVENT_LINE[1:]: (*valid_fields, None, None, ["corrupt"]),
        VALID_EVENT_LINE.replace("3.5", '35e-1,"Rating":1'): (
            *valid_fields,
            None,
            None,
            ["payload.Rating"],
        ),
        '{"logged_at":"2025-03-09T12:00:00",'
        + VALID_EVENT_LINE[1:]: (*valid_fields, NOON, None, []),
        '{"logged_at":"2025-03-09T14:00:00+02:00",'
        + VALID_EVENT_LINE[1:]: (*valid_fields, NOON, None, []),
        '{"logged_at":"12:00:00",'
        + VALID_EVENT_LINE[1:]: (*valid_fields, None, None, []),
        VALID_EVENT_LINE.replace(":2,", ":2.5,"): (
            7,
            1,
            None,
            3.5,
            None,
            None,
            "movie_id",
            [],
        ),
        VALID_EVENT_LINE.replace(":1,", f":{2**63},"): (
            7,
            None,
            2,
            3.5,
            None,
            None,
            "user_id",
            [],
        ),
        VALID_EVENT_LINE.replace("3.5", '"NaN"'): (
            7,
            1,
            2,
            None,
            None,
            None,
            "rating",
            [],
        ),
        VALID_EVENT_LINE.replace(PAYLOAD, "[1]"): missing_payload_row,
        VALID_EVENT_LINE.replace(PAYLOAD, "null"): missing_payload_row,
        "{}": (None, *missing_payload_row[1:]),
    }
    with settings(spark, PACIFIC_TIMEZONE_CONF):
        parsed_rows = (
            parse_lines(spark, cases)
            .withColumn("logged_at", F.unix_seconds("logged_at"))
            .collect()
        )
    assert {row.raw_line: row[1:] for row in parsed_rows} == cases
