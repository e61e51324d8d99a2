"""Reports with a fixed set of rows, computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_summary_rows(
    table: DataFrame, rows: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Return one row per entry in ``rows``, whose values are literals or aggregates of ``table``.

    The table is scanned once. Every row is returned, in order, even if the table is empty.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return table.groupBy().agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
