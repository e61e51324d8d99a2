"""Schemas of the input tables, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tastefit.sources.files import SharedPath

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, "
        "logged_at timestamp"
    ),
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
}

# Ten thousand years.
UNLIMITED_FILE_AGE = "3652500d"

FILES_PER_BATCH = 10_000


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    path = table_path(data_dir, table)
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{table}}}")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that accepts new files of any age; ``maxFileAge`` defaults to one week."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), struct_type.names), struct_type
    )
