"""Read corpus tables, load tokenizers and assign documents to deterministic folds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.llm.bpe import BytePairCodec
from tastefit.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table such as ``documents`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, table))


def load_codec(file_name: str, tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load a tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
