"""Column expressions for parsing movie titles and genre strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_genres(genres: Column | str) -> Column:
    """Split a ``|``-separated string into distinct, trimmed, non-empty genre names."""
    genre_names = F.transform(F.split(genres, r"\|"), lambda genre: F.trim(genre))
    return F.array_remove(F.array_distinct(genre_names), "")


def extract_release_year(title: Column | str) -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or null if absent."""
    return F.regexp_extract(title, r"\(([0-9]{4})\)\s*\z", 1).try_cast("int")
