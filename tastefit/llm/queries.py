"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.llm import bpe, recipe
from tastefit.llm.cross_entropy import cross_entropy_difference
from tastefit.llm.inputs import in_fold, load_codec, read_table
from tastefit.llm.jaccard_join import cluster_by_jaccard
from tastefit.llm.language_id import fit_language_model, predict_language
from tastefit.llm.language_references import fit_references
from tastefit.llm.lexical_search import index_documents, search
from tastefit.llm.nearest_neighbours import nearest_neighbours
from tastefit.llm.packing_steps import with_balanced_steps
from tastefit.llm.quality_classifier import quality_score
from tastefit.llm.quality_rules import evaluate_quality_rules
from tastefit.llm.sharding import document_size, shard_documents
from tastefit.llm.simhash import cluster_near_duplicates
from tastefit.llm.source_audit import audit_sources
from tastefit.llm.vector_index import build_index
from tastefit.llm.warc_reader import read_packages, resolve_revisits
from tastefit.llm.warc_writer import sha1_base32, write_packages
from tastefit.operators.joins import lookup
from tastefit.sources.scratch import materialize, new_scratch_path

# Holdout fold excluded from language identification training, as (fold, number of folds).
LANGUAGE_HOLD_OUT = (0, 5)

ROUND_TRIP_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8
QUERY_ID_STEP = 20
NEIGHBOURS = 20
SHINGLE_LINKS = {"shingle_words": 4, "min_percent": 85}


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, language distances, and verdict."""
    docs_df = read_table(spark, data_dir, "documents")
    verdict = evaluate_quality_rules("text", "lang", fit_references(docs_df))
    return docs_df.select("doc_id", verdict.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = load_codec(ROUND_TRIP_TOKENIZER)
    docs_df = read_table(spark, data_dir, "documents")
    round_trip_df = docs_df.select(
        "doc_id", bpe.encode_and_decode("text", codec).alias("both")
    )
    return round_trip_df.select("doc_id", "both.*").select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tiered_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position and training step in sequences of up to 2,048 tokens."""
    chunks_df = recipe.pack_with_checksums(read_table(spark, data_dir, "documents"))
    return with_balanced_steps(chunks_df.drop("ids"), recipe.RANKS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs_df, SHARDS).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    docs_df = read_table(spark, data_dir, "documents")
    clusters_df = cluster_near_duplicates(docs_df, **recipe.NEAR_DEDUP_PARAMS)
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def kernel_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    statistics_df = materialize(
        recipe.with_statistics(read_table(spark, data_dir, "documents"))
    )
    model = recipe.train_quality_model(
        statistics_df, read_table(spark, data_dir, "labels")
    )
    return statistics_df.select(
        "doc_id",
        in_fold(*recipe.QUALITY_HOLDOUT_FOLD).alias("held_out"),
        quality_score("statistics", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= recipe.MIN_QUALITY_SCORE).cast("int"))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score texts by cross-entropy difference between the high-quality subset and the corpus."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positives_df = read_table(spark, data_dir, "labels").filter("quality = 1")
    targets_df = materialize(
        positives_df.selectExpr("doc_id", "true AS good").distinct()
    )
    return cross_entropy_difference(
        lookup(docs_df, targets_df, "doc_id"), F.col("good")
    )


def packaged_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to ZIP-packaged WARC archives with deduplicated payloads and read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    n_written = write_packages(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = read_packages(spark, archive_dir)
    pages_df = resolve_revisits(
        records_df.select(
            "page_id", "record_id", "record_type", "refers_to", "payload"
        ),
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=sha1_base32("payload"),
        original_id=F.col("page_id"),
    )
    if (n_read := pages_df.count()) != n_written:
        raise ValueError(
            f"{n_written} records were written to {archive_dir}, but {n_read} were read"
        )
    return pages_df.selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        "IF(record_type = 'revisit', original_id, NULL) AS refers_to",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, training on 80% of the documents."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    prediction = predict_language(
        "text", fit_language_model(docs_df.filter(~is_held_out))
    )
    predictions_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every twentieth embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(build_index(vectors_df), queries_df, NEIGHBOURS)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences and each source's overrepresented terms, per language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = index_documents(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"))


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.85 over 4-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"), **SHINGLE_LINKS)
