"""The rating feed as JSON lines, one nested object for each delivery::

    {"event_id": 7, "logged_at": "2025-01-01T00:00:00.000000Z",
     "payload": {"user_id": 1, "movie_id": 2, "rating": 3.5, "rated_at": 1735689600}}

Lines are read as text and then parsed, because the JSON reader would skip a blank line, make
several rows of a line with an array, and ignore whatever follows the first object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.functions.numbers import is_finite
from tastefit.sources.tables import SCHEMAS

FEED_FIELD_TYPES = dict(field.split() for field in SCHEMAS["rating_feed"].split(","))
ENVELOPE_FIELDS = ("event_id", "logged_at", "payload")
PAYLOAD_FIELDS = tuple(name for name in FEED_FIELD_TYPES if name not in ENVELOPE_FIELDS)
REQUIRED_FIELDS = ("user_id", "movie_id", "rating")

JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

# An ISO 8601 date and time, without its zone.
LOCAL_TIMESTAMP_PATTERN = r"\A[+-]?\d{4,6}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def serialize_events(feed: DataFrame, **more_payload: Column) -> DataFrame:
    """Add each event as a ``raw_line`` of JSON, which omits nulls and non-finite ratings."""
    values = {name: F.col(name) for name in PAYLOAD_FIELDS} | more_payload
    values["rating"] = F.when(is_finite("rating"), F.col("rating"))
    payload = F.struct(*(value.alias(name) for name, value in values.items()))
    record = F.struct("event_id", "logged_at", payload.alias("payload"))
    return feed.withColumn("raw_line", F.to_json(record, JSON_WRITE_OPTIONS))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add the feed's six fields from ``raw_line``, its ``problem`` and its ``undeclared`` fields.

    ``problem`` is ``json`` unless the line is exactly one complete object, and such a line has no
    values. Otherwise it is the first required field that is missing, or null. A value that is not
    of its field's type is missing, but a number may be quoted, and a time without a zone is UTC.
    Field order and undeclared fields change no value. Works on batches and streams.
    """
    record = F.col("_record")
    payload = F.col("_payload")
    values = {
        name: _cast_field(
            (payload if name in PAYLOAD_FIELDS else record)[name], data_type
        )
        for name, data_type in FEED_FIELD_TYPES.items()
    }
    problem = F.when(record.isNull(), "json")
    for name in REQUIRED_FIELDS:
        problem = problem.when(F.isnull(name), name)
    outer = _find_undeclared_fields(F.col("raw_line"), ENVELOPE_FIELDS)
    inner = _find_undeclared_fields(record.payload, PAYLOAD_FIELDS)
    paths = F.concat(
        outer, F.transform(inner, lambda key: F.concat(F.lit("payload."), key))
    )
    return (
        _parse_envelope(lines)
        .withColumn(
            "_payload",
            F.from_json(
                record.payload, _build_string_schema(PAYLOAD_FIELDS), JSON_READ_OPTIONS
            ),
        )
        .withColumns(values)
        .withColumns(
            {"problem": problem, "undeclared": F.when(record.isNotNull(), paths)}
        )
        .drop("_record", "_payload")
    )


def _parse_envelope(lines: DataFrame) -> DataFrame:
    """Add the ``ENVELOPE`` of each line that is one object and nothing more.

    The line is parsed inside a list that ends with its own hash, which the parser reaches as the
    second element only if the line is exactly the first.
    """
    seal = F.xxhash64("raw_line").cast("string")
    sealed = F.concat(
        F.lit('{"list":['), "raw_line", F.lit(',{"payload":'), seal, F.lit("}]}")
    )
    schema = f"list array<{_build_string_schema(ENVELOPE_FIELDS)}>, corrupt string"
    found = F.col("_record.list")
    whole = F.isnull("_record.corrupt") & (F.get(found, 1).payload == seal)
    parsed = lines.withColumn("_record", F.from_json(sealed, schema, JSON_READ_OPTIONS))
    return parsed.withColumn("_record", F.when(whole, F.get(found, 0)))


def _build_string_schema(names: tuple[str, ...]) -> str:
    """Fields are first taken as text, so that one of the wrong type spoils no other."""
    return f"struct<{', '.join(f'{name}: string' for name in names)}>"


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        zoned = F.when(
            text.rlike(rf"{LOCAL_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        text = zoned.when(text.rlike(LOCAL_TIMESTAMP_PATTERN), text)
    value = text.try_cast(data_type)
    return F.when(is_finite(value), value) if data_type == "double" else value


def _find_undeclared_fields(json: Column, declared: tuple[str, ...]) -> Column:
    keys = F.coalesce(F.json_object_keys(json), F.array().cast("array<string>"))
    return F.array_except(keys, F.lit(list(declared)))
