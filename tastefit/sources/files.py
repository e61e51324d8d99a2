"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from copy import copy

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PART_COLUMN = "part"


class SharedPath:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and host, so it is valid on any node."""
        return self._fs.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """List the names of this directory's immediate children."""
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(
                f"could not create {self}; is another job writing there?"
            )


class ManagedFolder(SharedPath):
    """A new, uniquely named directory. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def numbered_part(self, part_id: int) -> ManagedFolder:
        """Return the partition directory for the given ``PART_COLUMN`` value."""
        partition_dir = copy(self)
        suffix = f"/{PART_COLUMN}={part_id:d}"
        partition_dir.path, partition_dir._path = self.path + suffix, self._path.suffix(
            suffix
        )
        return partition_dir

    def keep_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes if a file under ``path`` is added, removed or rewritten."""
    files_df = spark.read.format("binaryFile").load(path)
    checksum_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    file_count, checksum = files_df.agg(F.count("*"), checksum_expr).first()
    return f"{file_count}:{checksum}"
