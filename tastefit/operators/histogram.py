"""Equal-width histograms as DataFrames, ready for plotting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.functions.numbers import TIE_TOLERANCE
from tastefit.sources.scratch import materialize

# A value at most this far above an edge, in bin widths, is treated as being on the edge.
EDGE_TOLERANCE = 1e-8


def histogram(
    rows: DataFrame, column: str, n_bins: int, log_scale: bool = False
) -> DataFrame:
    """Count a column's values in ``n_bins`` bins, returning ``(bin, lower_edge, upper_edge, n)``.

    The first and last bins are centred on the minimum and maximum, bins are closed on the right,
    and empty bins are kept. With ``log_scale``, bins have equal width in log10, while edges stay in
    the column's units. Constant values give a single bin, and no values give an empty result.
    """
    if n_bins < 2:
        raise ValueError(f"a histogram needs at least two bins, not {n_bins}")
    x = F.log10(column) if log_scale else F.col(column).cast("double")
    counts = materialize(
        rows.groupBy(x.alias("x")).agg(F.count("*").alias("n")).dropna()
    )
    low, high = counts.agg(F.min("x"), F.max("x")).first()
    if low is None:
        n_bins, width, origin = 0, 0.0, 0.0
    elif high - low <= (0 if log_scale else TIE_TOLERANCE):
        n_bins, width, origin = 1, 0.0, low
    else:
        width = (high - low) / (n_bins - 1)
        origin = low - width / 2

    def get_edge(index: Column) -> Column:
        position = origin + index * width
        return F.pow(10.0, position) if log_scale else position

    bin_index = (
        F.ceil((F.col("x") - origin) / width - EDGE_TOLERANCE) if width else F.lit(1)
    )
    all_bins = rows.sparkSession.range(1, n_bins + 1, numPartitions=1).selectExpr(
        "id", "0L"
    )
    return (
        counts.select(bin_index.alias("bin"), "n")
        .union(all_bins)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
        .select(
            "bin",
            get_edge(F.col("bin") - 1).alias("lower_edge"),
            get_edge(F.col("bin")).alias("upper_edge"),
            "n",
        )
    )
