"""Continuously ingest rating files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastefit.operators.cleaning import RATING_COLUMNS
from tastefit.session import CONCURRENT_WRITERS_CONF, apply_default_settings
from tastefit.sources.tables import SCHEMAS, create_file_stream_reader
from tastefit.sources.text import LINE_SCHEMA, parse_rating_lines, with_load_status
from tastefit.streaming.delivery import start

STORED_SCHEMA = f"file_name string, {LINE_SCHEMA}, {SCHEMAS['ratings']}, problem string, status string"


def stream_landing_lines(
    spark: SparkSession,
    landing_dir: str,
    partitioned: bool = False,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream ``(file_name, raw_line)`` rows from the text files that arrive in ``landing_dir``.

    If ``partitioned`` is set, each export is a ``file_name=<name>`` directory of part files.
    """
    reader = create_file_stream_reader(spark, files_per_batch)
    if partitioned:
        return reader.schema(f"{LINE_SCHEMA}, file_name string").text(landing_dir)
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return (
        reader.schema(LINE_SCHEMA).text(landing_dir).withColumn("file_name", file_name)
    )


def load_rating_lines(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to the typed table and quarantine invalid ones.

    Both outputs are partitions of one file sink, so each line is parsed once and the two commit
    atomically.
    """
    apply_default_settings(lines.sparkSession, CONCURRENT_WRITERS_CONF)
    parsed = with_load_status(parse_rating_lines(lines))
    writer = parsed.writeStream.format("parquet").partitionBy("status")
    return start(
        lines.sparkSession,
        writer.option("path", f"{folder}/tables"),
        folder,
        trigger_interval,
    )


def _read_stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{folder}/tables")


def read_loaded_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed ratings loaded so far, with their source file names."""
    loaded = _read_stored_lines(spark, folder).filter("status = 'loaded'")
    return loaded.select("file_name", *RATING_COLUMNS)


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined lines, with their source file names and rejection reasons."""
    quarantined = _read_stored_lines(spark, folder).filter("status = 'quarantined'")
    return quarantined.select("file_name", "raw_line", "problem")


def build_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return loaded and quarantined line counts, mean rating and latest rating time per file."""
    return (
        _read_stored_lines(spark, folder)
        .groupBy("file_name")
        .agg(
            F.count("rating").alias("n_loaded"),
            F.count("problem").alias("n_quarantined"),
            F.avg("rating").alias("mean_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
