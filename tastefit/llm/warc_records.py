"""Serialize and parse WARC 1.1 records, and access archive files from executors."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyarrow.fs import FileSystem

LINE_END = b"\r\n"
PAGE_ID_HEADER = "WARC-Page-ID"

# Parquet table listing a directory's packages. The underscore hides it from Spark's file listings.
MANIFEST_PATH = "_manifest/packages"
MANIFEST_SCHEMA = "file_name string, records bigint"


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow file system and a path within it."""
    scheme, host, path = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", uri).groups("")
    fs, root = FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return fs, root.rstrip("/") + path


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize headers and a content block as a WARC record, omitting headers set to None."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return b"".join([header_bytes, LINE_END * 2, block, LINE_END * 2])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (lowercase names) and block; raise ValueError if malformed."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        unfolded = re.sub(rb"\r?\n[ \t]+", b" ", b"".join(header_lines))
        fields = (
            line.decode(errors="replace").partition(":")
            for line in unfolded.splitlines()
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a WARC record is cut short or has no length")
        yield headers, block


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw body of an HTTP block, or the whole block for other content types."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    blank_line = re.search(rb"\n\r?\n", block)
    return block[blank_line.end() :] if blank_line else b""
