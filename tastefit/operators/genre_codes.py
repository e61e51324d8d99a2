"""Dictionary encoding of full genres strings, so that rating rows hold integers instead of text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.operators.joins import SkewedLookupTable, lookup
from tastefit.sources.scratch import advance, materialize


class GenreCodes(NamedTuple):
    """A ``movies`` lookup table with encoded ``genres``, and the ``names`` table to decode them.

    Missing genres have a null code.
    """

    movies: SkewedLookupTable
    names: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, movies: DataFrame) -> GenreCodes:
        """Encode the genres of the movies in ``counts``, where ``n`` is the rating count."""
        popularity = counts.selectExpr("movie_id", "n AS popularity")
        genres = movies.select("movie_id", "genres")
        rated_movies = materialize(popularity.join(genres, "movie_id", "left"))
        distinct_genres = rated_movies.select("genres").dropna().distinct()
        names = materialize(
            distinct_genres.withColumn("code", F.monotonically_increasing_id())
        )
        encoded = lookup(rated_movies, names, "genres").selectExpr(
            *popularity.columns, "code AS genres"
        )
        return cls(
            SkewedLookupTable.of(advance(rated_movies, encoded), "movie_id"), names
        )

    def named(self, totals: DataFrame) -> DataFrame:
        """Decode ``genres`` back to strings. ``totals`` should have few rows per code."""
        encoded = totals.withColumnRenamed("genres", "code")
        return encoded.join(self.names, "code", "left").select(*totals.columns)
