"""Readers for the rating and catalogue exports: headerless, unquoted, ``::``-delimited text.

Lines are split with string functions because the CSV reader would treat quotes and backslashes
in titles as special characters and would skip blank lines instead of reporting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "raw_line string"
SEPARATOR = "::"

_ID_PATTERN = "[0-9]{1,18}"

# Rating line fields in order, as (name, type, regex). Values may be padded with spaces.
RATING_FIELDS = (
    ("user_id", "bigint", _ID_PATTERN),
    ("movie_id", "bigint", _ID_PATTERN),
    ("rating", "double", r"-?[0-9]{1,18}(?:\.[0-9]+)?"),
    ("rated_at", "bigint", "[0-9]{0,18}"),
)


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is not a valid rating."""


def _matches_field_patterns(text: Column, *patterns: str) -> Column:
    regex = SEPARATOR.join(f" *+{pattern} *+" for pattern in patterns)
    return text.rlike(rf"\A{regex}\z")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a file, directory or glob into ``raw_line``, including blank lines."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into four typed fields and ``problem``, its first validation error.

    ``problem`` is ``fields`` for a wrong field count, otherwise the name of the first invalid
    field, or null for a valid line. Invalid lines get null fields. Works on batches and streams.
    """
    line = F.col("raw_line")
    fields = F.split(line, SEPARATOR)
    # Fast path: one regex accepts valid lines; only the rare invalid ones are checked per field.
    is_valid = _matches_field_patterns(
        line, *(pattern for _, _, pattern in RATING_FIELDS)
    )
    parse_error = F.when(is_valid, None).when(
        F.size(fields) != len(RATING_FIELDS), "fields"
    )
    values = {}
    for position, (name, data_type, pattern) in enumerate(RATING_FIELDS):
        parse_error = parse_error.when(
            ~_matches_field_patterns(F.get(fields, position), pattern), name
        )
        values[name] = F.get("_fields", position).try_cast(data_type)
    return (
        lines.withColumn("_fields", F.when(is_valid, fields))
        .withColumns({**values, "problem": parse_error})
        .drop("_fields")
    )


def read_rating_files(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Parse rating files into one row per line; if ``strict``, fail on any invalid line."""
    parsed = parse_rating_lines(read_lines(spark, path))
    if strict and (invalid_row := bad_rating_lines(parsed).first()):
        raise MalformedLineError(
            f"bad {invalid_row.problem} in rating line {invalid_row.raw_line!r} under {path}"
        )
    return parsed


def with_load_status(parsed: DataFrame) -> DataFrame:
    """Mark parsed lines as ``loaded`` or ``quarantined``; only the latter keep ``raw_line``."""
    is_invalid = F.isnotnull("problem")
    status = F.when(is_invalid, "quarantined").otherwise("loaded")
    return parsed.withColumns(
        {"raw_line": F.when(is_invalid, F.col("raw_line")), "status": status}
    )


def select_valid_ratings(parsed: DataFrame) -> DataFrame:
    """Return the typed ratings from lines that passed validation."""
    return parsed.filter("problem IS NULL").drop("raw_line", "problem")


def bad_rating_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, each with its validation error in ``problem``."""
    return parsed.filter("problem IS NOT NULL").drop(
        *(name for name, _, _ in RATING_FIELDS)
    )


def read_catalogue_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse each catalogue line into ``raw_line``, ``movie_id``, ``title`` and ``genres``.

    Separators after the second stay in ``genres``, missing fields become empty strings, and
    non-numeric IDs become null.
    """
    fields = F.split("raw_line", SEPARATOR, 3)
    movie_id, title, genres = (
        F.coalesce(F.get(fields, i), F.lit("")) for i in range(3)
    )
    return read_lines(spark, path).withColumns(
        {
            "movie_id": F.when(
                _matches_field_patterns(movie_id, _ID_PATTERN),
                movie_id.try_cast("bigint"),
            ),
            "title": title,
            "genres": genres,
        }
    )


def deduplicate_catalogue(parsed: DataFrame) -> DataFrame:
    """Return one row per valid ``movie_id``, keeping the smallest ``(title, genres)``."""
    return (
        parsed.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.min(F.struct("title", "genres")).alias("entry"))
        .select("movie_id", "entry.*")
    )
