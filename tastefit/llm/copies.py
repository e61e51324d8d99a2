"""Exact text deduplication, so that operators process each distinct text only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import sanitize_text
from tastefit.operators.joins import fits_broadcast
from tastefit.sources.scratch import materialize

# The two halves of a text's 128-bit hash.
TEXT_KEY = ("key_high", "key_low")


def with_text_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the full sanitized ``text`` and ``extra_cols``, and add ``TEXT_KEY``."""
    df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text"), *extra_cols
    )
    return df.withColumns(
        {key_col: F.xxhash64(F.lit(key_col), "text") for key_col in TEXT_KEY}
    )


def deduplicate_texts(
    texts_df: DataFrame, keys_df: DataFrame, *flag_cols: str
) -> DataFrame:
    """Return one row per distinct ``text`` with its key, ``copies`` count and the OR of each flag.

    ``keys_df`` is a materialized table of the same rows without the text column. If the duplicate
    keys are few enough to broadcast, unique texts are not shuffled.
    """
    agg_exprs = [
        F.count("*").alias("copies"),
        *(F.max(flag).alias(flag) for flag in flag_cols),
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*TEXT_KEY, "text").agg(*agg_exprs)

    duplicate_keys_df = materialize(
        keys_df.groupBy(*TEXT_KEY).count().filter("count > 1").select(*TEXT_KEY)
    )
    if not fits_broadcast(
        keys_df.sparkSession, duplicate_keys_df.count(), len(TEXT_KEY)
    ):
        return deduplicate(texts_df)
    unique_df, duplicates_df = (
        texts_df.join(F.broadcast(duplicate_keys_df), list(TEXT_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.selectExpr(*TEXT_KEY, "text", "1L AS copies", *flag_cols).union(
        deduplicate(duplicates_df)
    )
