"""Write web pages as indexed WARC archives in ZIP packages, deduplicating payloads."""

from __future__ import annotations

import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import BATCH_SETTINGS
from tastefit.llm.warc_records import (
    MANIFEST_SCHEMA,
    MANIFEST_PATH,
    PAGE_ID_HEADER,
    resolve_file_system,
    format_record,
)
from tastefit.operators.joins import lookup
from tastefit.session import apply_default_settings
from tastefit.sources.files import SharedPath
from tastefit.sources.scratch import release_materialized, materialize

ARCHIVE_FILE_NAME = "pages.warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
GZIP_WBITS = zlib.MAX_WBITS + 16


def sha1_base32(payload: Column | str) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, the encoding used for WARC digests."""

    def hex_to_base32hex(hex_digest: Column) -> Column:
        chunks = (hex_digest.substr(start, 10) for start in range(1, 40, 10))
        return F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in chunks))

    digits = F.transform(F.array(F.sha1(payload)), hex_to_base32hex)[0]
    alphabet = string.ascii_uppercase
    return F.translate(digits, string.digits + alphabet[:22], alphabet + "234567")


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder; return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits. Duplicates of that row are also responses, and
    null ids sort last. Null HTML becomes empty, a null URL becomes ``about:blank``, and other
    columns are ignored. Pages are never split. Empty input produces a folder with no packages.

    Each partition is written to one package, which gets its final name only when complete, so a
    retried task overwrites only its own package. A manifest lists all packages for the reader.
    """
    spark = pages.sparkSession
    target = SharedPath(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} already exists")
    target.make_folder()
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    originals = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.expr("min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL)"),
            F.count("*"),
        )
        .toDF("content", "first", "copies")
        .filter("copies > 1")
        .selectExpr(
            "content", "first.page_id AS original_id", "first.url AS original_url"
        )
    )
    apply_default_settings(spark, BATCH_SETTINGS)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_fn = partial(
        _write_partition, target.qualified(), capture_time, compression_level
    )
    enriched_df = lookup(pages, originals, "content").withColumn(
        "digest", sha1_base32("payload")
    )
    manifest_path = f"{folder}/{MANIFEST_PATH}"
    enriched_df.mapInArrow(write_fn, MANIFEST_SCHEMA).write.parquet(manifest_path)
    release_materialized(originals)
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(manifest_path)
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _write_partition(
    folder: str, moment: datetime, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, path = resolve_file_system(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        record_count = _write_package(stream, chain([first_page], pages), moment, level)
    file_name = f"pages-{TaskContext.get().partitionId():06d}.zip"
    fs.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"file_name": [file_name], "records": [record_count]})


def _write_package(
    stream: pa.NativeFile, pages: Iterable[dict], moment: datetime, level: int
) -> int:
    """Write a ZIP with one stored archive of individually gzipped records and its sorted index."""
    index_lines, offset = [], 0
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(
            f"archive/{ARCHIVE_FILE_NAME}", "w", force_zip64=True
        ) as archive:
            for page in pages:
                length = archive.write(
                    zlib.compress(_format_page_record(page, date), level, GZIP_WBITS)
                )
                url = _escape_url(page["url"])
                entry = {
                    "url": url,
                    "offset": offset,
                    "length": length,
                    "filename": ARCHIVE_FILE_NAME,
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
                )
                offset += length
        package.writestr(
            "indexes/index.cdxj", "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED
        )
    return len(index_lines)


def _format_page_record(page: dict, date: str) -> bytes:
    http_headers = HTTP_HEADER_TEMPLATE % len(page["payload"])
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _derive_record_id(page["page_id"], page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] in (None, page["page_id"]):
        return format_record(warc_headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _derive_record_id(page["original_id"], page["content"], date),
        "WARC-Refers-To-Target-URI": _escape_url(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(warc_headers | revisit_headers, http_headers)


def _derive_record_id(page_id: int | None, content_hash: str, date: str) -> str:
    """Return a deterministic record id, so a task can reference a response written by another."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {content_hash} {date}').urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode the URL so whitespace and control characters cannot break a header."""
    return quote(url, safe=string.punctuation)


def _surt_key(url: str) -> str:
    """Return the SURT index sort key: ``https://www.example.org/a`` becomes ``org,example)/a``."""
    host, _, path = url.lower().split("://", 1)[-1].removeprefix("www.").partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
