"""Seeded hashes for pseudo-random sampling that is deterministic across retries and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1


def seeded_md5(seed: int, salt: str, *columns: str) -> Column:
    """Return the hex MD5 of ``<seed>:<salt>:<column>:...``; each salt gives independent hashes."""
    return F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), *columns))


def hex_prefix_to_long(digest: Column, n_digits: int) -> Column:
    """Convert the first ``n_digits`` hex digits of a digest (at most 15) to a long."""
    return F.conv(F.substring(digest, 1, n_digits), 16, 10).cast("long")
