"""Load text exports and JSON events into typed tables, quarantining invalid lines with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.operators.cleaning import RATING_COLUMNS
from tastefit.operators.profiling import enrich_with_movies
from tastefit.sources import json_feed, text
from tastefit.sources.scratch import materialize
from tastefit.sources.snapshots import Snapshot, publish_snapshot


def check_rating_files(
    spark: SparkSession, rating_path: str, quarantine_folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid rating lines and return every line with its parsed values or error."""
    lines = text.read_rating_files(spark, rating_path, strict)
    publish_snapshot(
        quarantine_folder, {"bad_rating_lines": text.bad_rating_lines(lines)}
    )
    return lines


def ingest_tables(
    spark: SparkSession, rating_path: str, catalogue_path: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Build ``rating_lines`` (all lines, with ``status``), ``movies`` and ``bad_catalogue_lines``.

    When written partitioned by status, lines are parsed once for both ratings and quarantine.
    """
    rating_lines = text.read_rating_files(spark, rating_path, strict)
    catalogue_lines = text.read_catalogue_files(spark, catalogue_path)
    movies = materialize(text.deduplicate_catalogue(catalogue_lines))
    missing_id_lines = catalogue_lines.filter("movie_id IS NULL")
    return {
        "rating_lines": enrich_with_movies(text.with_load_status(rating_lines), movies),
        "movies": movies,
        "bad_catalogue_lines": missing_id_lines.selectExpr(
            "raw_line", "'movie_id' AS problem"
        ),
    }


def ingest_files(
    spark: SparkSession,
    rating_path: str,
    catalogue_path: str,
    folder: str,
    strict: bool = False,
) -> Snapshot:
    """Publish :func:`ingest_tables` as a snapshot. A rerun is a full refresh, never an append."""
    tables = ingest_tables(spark, rating_path, catalogue_path, strict)
    return publish_snapshot(folder, tables, partitioned_by="status")


def read_loaded_ratings(snapshot: Snapshot) -> DataFrame:
    """Return every valid rating with its movie's title and genres (six columns)."""
    loaded = snapshot["rating_lines"].filter("status = 'loaded'")
    return loaded.select(*RATING_COLUMNS, "title", "genres")


def read_quarantined_lines(snapshot: Snapshot) -> DataFrame:
    """Return the invalid rating lines with their rejection reasons."""
    return (
        snapshot["rating_lines"]
        .filter("status = 'quarantined'")
        .select("raw_line", "problem")
    )


def ingest_event_files(spark: SparkSession, path: str, folder: str) -> Snapshot:
    """Write every line of the feed's JSON files to ``event_lines``, as loaded or quarantined.

    A rerun is a full refresh, never an append.
    """
    lines = json_feed.parse_event_lines(text.read_lines(spark, path))
    return publish_snapshot(
        folder, {"event_lines": text.with_load_status(lines)}, partitioned_by="status"
    )


def read_loaded_events(snapshot: Snapshot) -> DataFrame:
    """Return the complete records in the rating feed schema."""
    return (
        snapshot["event_lines"]
        .filter("status = 'loaded'")
        .select(*json_feed.FEED_FIELD_TYPES)
    )


def read_quarantined_events(snapshot: Snapshot) -> DataFrame:
    """Return the corrupt and incomplete records with their raw text and rejection reasons."""
    return (
        snapshot["event_lines"]
        .filter("status = 'quarantined'")
        .select("raw_line", "problem")
    )


def count_undeclared_fields(snapshot: Snapshot) -> DataFrame:
    """Count the lines containing each ``field`` that is not in the declared schema."""
    fields = snapshot["event_lines"].select(F.explode("undeclared").alias("field"))
    return fields.groupBy("field").agg(F.count("*").alias("n_lines"))
