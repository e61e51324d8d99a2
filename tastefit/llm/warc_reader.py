"""Read web archives packaged in ZIP files, such as WACZ, without extracting them.

The ZIP central directory locates each archive and index within its package. The indexes provide
record offsets, so a large archive can be split into byte ranges and read in parallel.
A package that is corrupt, empty, or listed in the manifest but missing raises an error naming the
package, so records are never silently lost.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastefit.llm.warc_records import (
    MANIFEST_SCHEMA,
    MANIFEST_PATH,
    PAGE_ID_HEADER,
    resolve_file_system,
    parse_records,
    extract_payload,
)
from tastefit.llm.zip_directory import STORED, Member, open_range, read_members
from tastefit.operators.joins import lookup
from tastefit.session import get_shuffle_partitions
from tastefit.sources.files import SharedPath
from tastefit.sources.scratch import materialize
from tastefit.sources.tables import create_local_dataframe

MEMBERS_SCHEMA = "package string, name string, method int, start bigint, size bigint"
RECORDS_SCHEMA = (
    "package string, archive string, record_id string, record_type string, page_id bigint, "
    "url string, captured_at string, refers_to string, stated_digest string, payload binary"
)

ARCHIVE_NAME_PATTERN = r"\.warc(\.gz)?$"
INDEX_NAME_PATTERN = r"\.cdxj?(\.gz)?$"

BATCH_BYTES = 4 * 1024 * 1024

Reader = Callable[[pa.NativeFile, dict], Iterator[tuple]]


def read_packages(
    spark: SparkSession, path: str, range_bytes: int = 16 * 1024**2
) -> DataFrame:
    """Read all records from a package file, directory or glob as ``RECORDS_SCHEMA`` rows.

    Unindexed records are included. An archive that has no index or uses ZIP-level compression is
    streamed by a single task. Records are read in full regardless of size. A directory without
    packages, or a package without members, yields no rows. Missing headers become null.
    """
    members = list_members(spark, path)
    archive_starts = members.where(
        F.col("name").rlike(ARCHIVE_NAME_PATTERN)
    ).withColumn("offset", F.lit(0))
    record_starts = read_index_entries(members).select(*archive_starts.columns)
    next_offset = F.lead("offset").over(
        Window.partitionBy(*members.columns).orderBy("offset")
    )
    ranges = (
        archive_starts.union(record_starts)
        .groupBy(*members.columns, F.expr(f"offset div {range_bytes}"))
        .agg(F.min("offset").alias("offset"))
        .withColumn("length", F.coalesce(next_offset, "size") - F.col("offset"))
    )
    return read_ranges(ranges.repartition(get_shuffle_partitions(spark)))


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """Return the ZIP members of all packages as a materialized table with ``MEMBERS_SCHEMA``."""
    # Use Spark's file index because a scan skips zero-byte files.
    files = spark.read.format("binaryFile").load(path).inputFiles()
    listing = create_local_dataframe(
        spark, [(unquote(file),) for file in files], "package string"
    )
    _check_manifest(listing, f"{path}/{MANIFEST_PATH}")
    return materialize(
        _read_packages(listing, lambda file, _: read_members(file), MEMBERS_SCHEMA)
    )


def read_index_entries(members: DataFrame) -> DataFrame:
    """Read each CDX(J) entry's ``url``, ``offset`` and ``length``, joined to its seekable archive.

    Filter the result and pass it to :func:`read_ranges` to fetch a subset of records.
    """
    indexes = members.where(F.col("name").rlike(INDEX_NAME_PATTERN))
    repartitioned_df = indexes.repartition(get_shuffle_partitions(members.sparkSession))
    entries = _read_packages(
        repartitioned_df, _read_index_lines, "package string, line string"
    ).select("package", F.inline(F.array(_parse_index_entry(F.col("line")))))
    archives = members.where(F.col("name").rlike(ARCHIVE_NAME_PATTERN)).withColumn(
        "filename", F.substring_index("name", "/", -1)
    )
    # Indexes reference archives by base name, so duplicate file names are ambiguous.
    filename_count = F.count("*").over(Window.partitionBy("package", "filename"))
    seekable_df = archives.withColumn("n", filename_count).where(
        f"n = 1 AND method = {STORED}"
    )
    entries = entries.withColumn("filename", F.substring_index("filename", "/", -1))
    return (
        lookup(entries, seekable_df, ["package", "filename"], "inner")
        .withColumns(
            {name: F.col(name).try_cast("bigint") for name in ("offset", "length")}
        )
        .select(*members.columns, "url", "offset", "length")
        .where("offset IS NOT NULL")
    )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Read the records in the byte range (``offset``, ``length``) of each row's archive member."""
    requests = ranges.select("package", *Member._fields, "offset", "length")
    return _read_packages(requests, _read_warc_records, RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, **original_exprs: Column) -> DataFrame:
    """Add a column for each named expression, evaluated on the record that holds the payload.

    Revisits use the original they refer to, or get nulls if it is missing; other records use their
    own values. ``payload`` is dropped unless requested with ``payload=F.col("payload")``.
    """
    values = F.struct(*(expr.alias(name) for name, expr in original_exprs.items()))
    passthrough_cols = [
        name
        for name in records.columns
        if name != "payload" and name not in original_exprs
    ]
    staged_df = materialize(
        records.select(
            F.struct(*passthrough_cols).alias("_record"), values.alias("_values")
        )
    )
    is_revisit = F.col("_record.record_type").eqNullSafe("revisit")
    revisits = staged_df.where(is_revisit).selectExpr(
        "_record", "_record.refers_to AS _original"
    )
    non_revisits = staged_df.where(~is_revisit).selectExpr(
        "_record.record_id AS _original", "_values.*"
    )
    referenced_ids = materialize(revisits.select("_original").distinct())
    originals = lookup(
        non_revisits, referenced_ids, "_original", "left_semi"
    ).dropDuplicates(["_original"])
    resolved_df = lookup(revisits, materialize(originals), "_original")
    passthrough_df = staged_df.where(~is_revisit).select("_record.*", "_values.*")
    return passthrough_df.union(resolved_df.select("_record.*", *original_exprs))


def _check_manifest(listing: DataFrame, manifest_path: str) -> None:
    """Raise if a manifest exists and names a package that is missing from ``listing``."""
    spark = listing.sparkSession
    if not SharedPath(spark, manifest_path).exists():
        return
    expected_files = (
        spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).select("file_name")
    )
    actual_files = listing.select(F.substring_index("package", "/", -1))
    if missing := expected_files.subtract(actual_files).first():
        raise FileNotFoundError(
            f"{missing.file_name} is missing, though {manifest_path} lists it"
        )


def _parse_index_entry(line: Column) -> Column:
    """Parse a CDXJ line (ending in JSON) or a CDX line (ending in length, offset and file name)."""
    field_positions = {"url": 3, "length": -3, "offset": -2, "filename": -1}
    json = F.regexp_extract(line, r"^\S+ \S+ (\{.*)", 1)
    tokens = F.split(F.trim(line), " ")
    cdx_entry = F.struct(
        *(
            F.try_element_at(tokens, F.lit(pos)).alias(name)
            for name, pos in field_positions.items()
        )
    )
    json_schema = ", ".join(f"{name} string" for name in field_positions)
    return F.when(json != "", F.from_json(json, json_schema)).otherwise(cdx_entry)


def _read_packages(requests: DataFrame, reader: Reader, schema: str) -> DataFrame:
    """Run ``reader`` on each row's ``package`` in a task, prefixing results with the package."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _read_rows(
            (row for batch in batches for row in batch.to_pylist()), reader
        )
        while batch_rows := _next_batch(rows):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return requests.mapInArrow(read_partition, schema)


def _read_rows(requests: Iterator[dict], reader: Reader) -> Iterator[tuple]:
    for package, package_requests in groupby(requests, itemgetter("package")):
        fs, path = resolve_file_system(package)
        try:
            with fs.open_input_file(path) as file:
                yield from (
                    (package, *row)
                    for request in package_requests
                    for row in reader(file, request)
                )
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read {package}: {error}") from error


def _next_batch(rows: Iterator[tuple]) -> list[tuple]:
    batch, size = [], 0
    while size < BATCH_BYTES and (row := next(rows, None)):
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, str | bytes))
    return batch


def _member_from_request(request: dict) -> Member:
    return Member(*(request[name] for name in Member._fields))


def _read_index_lines(file: pa.NativeFile, index: dict) -> Iterator[tuple[str]]:
    for line in open_range(file, _member_from_request(index), 0, index["size"]):
        yield (line.rstrip().decode(errors="replace"),)


def _read_warc_records(file: pa.NativeFile, request: dict) -> Iterator[tuple]:
    stream = open_range(
        file, _member_from_request(request), request["offset"], request["length"]
    )
    for headers, block in parse_records(stream):
        page_id = headers.get(PAGE_ID_HEADER.lower(), "")
        yield (
            request["name"],
            headers.get("warc-record-id"),
            headers.get("warc-type"),
            int(page_id) if re.fullmatch(r"-?\d+", page_id) else None,
            headers.get("warc-target-uri"),
            headers.get("warc-date"),
            headers.get("warc-refers-to"),
            headers.get("warc-payload-digest"),
            extract_payload(headers, block),
        )
