"""Tests for WARC packages: lossless round trips and reading packages built with ``zipfile``."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastefit.llm import queries, warc_reader
from tastefit.llm.warc_reader import read_packages, resolve_revisits
from tastefit.llm.warc_records import parse_records
from tastefit.llm.warc_writer import sha1_base32, write_packages
from tastefit.llm.zip_directory import open_range, read_members
from tastefit.sources.tables import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows

# Synthetic page content that mimics the end of its own record and the start of another.
FAKE_RECORD_BOUNDARY = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"


def make_pages_df(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.coalesce(3))


def read_resolved_records(spark, directory, **options):
    records = read_packages(spark, str(directory), **options)
    return resolve_revisits(
        records, payload=F.col("payload"), original=F.col("page_id")
    )


def make_resource_record(record_id):
    body = f"body {record_id}".encode()
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri:\r\n u{record_id}\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, either_scale):
    rows = [
        (k, f"http://a.example/{k} é\r\nX: y", html)
        for k, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (k, None, FAKE_RECORD_BOUNDARY) for k in (None, -3, -3, *range(100, 200))
    ] + [(None, "u", "alone")]
    assert write_packages(make_pages_df(spark, rows), f"{tmp_path}/a b%20") == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        ]
        original_id = min(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if original_id == page_id else "revisit"
        expected.append(
            (page_id, record_type, original_id, payload, digest, f"sha1:{digest}")
        )
    actual = read_resolved_records(spark, tmp_path / "a b%20", range_bytes=2000)
    digests = sha1_base32("payload"), "stated_digest"
    columns = "page_id", "record_type", "original", "payload", *digests
    assert_same_rows(actual.select(*columns), expected)


def test_small_payloads_are_not_deduplicated_and_packages_open_with_zipfile(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_packages(make_pages_df(spark, rows), f"{tmp_path}/out", min_revisit_bytes=3)
    record_types = {}
    for path in (tmp_path / "out").glob("*.zip"):
        with zipfile.ZipFile(path) as package:
            archive = package.read("archive/pages.warc.gz")
            for line in package.read("indexes/index.cdxj").splitlines():
                entry = json.loads(line.split(maxsplit=2)[2])
                record = gzip.decompress(archive[entry["offset"] :][: entry["length"]])
                [(headers, _)] = parse_records(io.BytesIO(record))
                record_types[headers["warc-page-id"]] = headers["warc-type"]
    assert record_types == {
        "1": "response",
        "2": "response",
        "3": "response",
        "4": "revisit",
    }
    with pytest.raises(FileExistsError):
        write_packages(make_pages_df(spark, rows), f"{tmp_path}/out")


def test_empty_or_missing_package_raises_error_with_file_name(spark, tmp_path):
    rows = [(k, "u", f"page {k}") for k in range(30)]
    write_packages(make_pages_df(spark, rows), f"{tmp_path}/out")
    package = max((tmp_path / "out").glob("*.zip"))
    # Simulate corruption by truncating the package.
    package.write_bytes(b"")
    with pytest.raises(
        Exception, match=f"cannot read .*{package.name}: .*no central directory"
    ):
        read_packages(spark, f"{tmp_path}/out")
    package.unlink()
    with pytest.raises(FileNotFoundError, match=f"{package.name} is missing"):
        read_packages(spark, f"{tmp_path}/out")


def test_round_trip_raises_on_record_count_mismatch(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        queries, "read_packages", lambda *args: read_packages(*args).limit(3)
    )
    with pytest.raises(ValueError, match="but 3 were read"):
        queries.packaged_archive_round_trip(spark, small_dir)


@pytest.fixture(params=["zip", "zip64"])
def foreign_package(request, tmp_path, monkeypatch):
    """Build a WACZ with gzipped, plain, unindexed and ZIP-deflated WARCs of ten records each."""
    if request.param == "zip64":
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    gzipped = [gzip.compress(make_resource_record(k)) for k in range(10)]
    plain, unindexed, deflated = (
        [make_resource_record(10 * n + k) for k in range(10)] for n in (1, 2, 3)
    )
    cdxj = ['!meta 0 {"format": "cdxj"}']
    cdx = [" CDX N b a m s k r M S V g"]
    for k in (7, 2, 5):
        byte_range = {
            "offset": str(len(b"".join(gzipped[:k]))),
            "length": len(gzipped[k]),
        }
        cdxj.append(
            f"key 2020 {json.dumps({'url': f'u{k}', **byte_range, 'filename': 'é.warc.gz'})}"
        )
        cdx.append(
            f"key 2020 u1{k} - - - - - {len(plain[k])} {len(b''.join(plain[:k]))} b.warc"
        )
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        package.comment = b"ends like a directory: PK\x05\x06" + bytes(30)
        package.writestr("datapackage.json", "{}")
        package.writestr("archive/é.warc.gz", b"".join(gzipped))
        package.writestr("archive/b.warc", b"".join(plain))
        package.writestr("archive/c.warc", b"".join(unindexed))
        package.writestr("archive/d.warc", b"".join(deflated), zipfile.ZIP_DEFLATED)
        package.writestr("archive/empty.warc.gz", b"")
        package.writestr("indexes/a.cdxj", "\n".join(cdxj), zipfile.ZIP_DEFLATED)
        package.writestr("indexes/b.cdx.gz", gzip.compress("\n".join(cdx).encode()))
    content = (tmp_path / "crawl.wacz").read_bytes()
    assert (b"PK\x06\x06" in content) == (request.param == "zip64")
    return tmp_path / "crawl.wacz"


def test_reads_indexed_and_unindexed_records_exactly_once(spark, foreign_package):
    actual = read_packages(spark, str(foreign_package), range_bytes=100).select(
        "url", "payload"
    )
    assert_same_rows(actual, [(f"u{k}", f"body {k}".encode()) for k in range(40)])


def test_range_reads_fetch_only_requested_records(spark, foreign_package):
    # Deliberately corrupt a record that is not requested.
    content = foreign_package.read_bytes()
    foreign_package.write_bytes(
        content.replace(make_resource_record(10), b"?" * len(make_resource_record(10)))
    )
    entries = warc_reader.read_index_entries(
        warc_reader.list_members(spark, str(foreign_package))
    )
    actual = warc_reader.read_ranges(entries.filter("url IN ('u5', 'u17')")).select(
        "payload"
    )
    assert_same_rows(actual, [(b"body 5",), (b"body 17",)])
    with pytest.raises(
        Exception, match="cannot read .*crawl.wacz: expected a WARC record"
    ):
        read_packages(spark, str(foreign_package)).collect()


def test_reads_zip_member_at_offset_beyond_4_gib(tmp_path):
    # Seeking past the end creates a sparse file, which uses almost no disk space.
    with open(tmp_path / "huge.zip", "wb") as sparse_file:
        sparse_file.seek(2**32 + 5)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far.warc", make_resource_record(1))
    with pa.OSFile(str(tmp_path / "huge.zip")) as file:
        [member] = read_members(file)
        assert member.start > 2**32
        assert open_range(file, member, 0, member.size).read() == make_resource_record(
            1
        )


def test_rejects_truncated_files_and_records(foreign_package):
    for content in (b"", b"PK\x05\x06", foreign_package.read_bytes()[:-200]):
        with pytest.raises(ValueError, match="no central directory"):
            list(read_members(pa.BufferReader(content)))
    with pytest.raises(ValueError, match="cut short"):
        list(parse_records(io.BytesIO(make_resource_record(1)[:-6])))
