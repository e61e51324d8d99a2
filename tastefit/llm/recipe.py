"""Settings and steps shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.llm.inputs import in_fold, load_codec
from tastefit.llm.packing import pack_documents
from tastefit.llm.quality_classifier import (
    QualityModel,
    document_statistics,
    fit_quality_model,
)
from tastefit.operators.joins import lookup
from tastefit.sources.scratch import release_materialized, materialize

# Holdout fold excluded from quality model training, as (fold, number of folds).
QUALITY_HOLDOUT_FOLD = (2, 4)
MIN_QUALITY_SCORE = 0.7

NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 3}

PACKING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1
RANKS = 8

# Maximum tokens left unused in a 2,048-token window (under 1%) to avoid splitting a document.
MAX_GAP = 16


def with_statistics(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("doc_id", document_statistics("text").alias("statistics"))


def train_quality_model(statistics_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Train on ``quality`` labels outside the holdout fold, using each document's minimum label."""
    train_labels_df = labels_df.filter(~in_fold(*QUALITY_HOLDOUT_FOLD)).filter(
        "quality IN (0, 1)"
    )
    train_labels_df = materialize(
        train_labels_df.groupBy("doc_id").min("quality").toDF("doc_id", "label")
    )
    model = fit_quality_model(lookup(statistics_df, train_labels_df, "doc_id", "inner"))
    release_materialized(train_labels_df)
    return model


def pack_with_checksums(docs_df: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and checksum each chunk's ``ids``."""
    codec = load_codec(PACKING_TOKENIZER)
    return pack_documents(docs_df, codec, SEPARATOR_ID, max_gap=MAX_GAP).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "step", "rank", "ids"),
    )
