"""From raw documents to packed training sequences: classify, apply rules, deduplicate, pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last only filter ``docs``, preserving its schema. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastefit.llm import recipe
from tastefit.llm.inputs import read_table
from tastefit.llm.language_references import fit_references
from tastefit.llm.packing_steps import assign_balanced_steps, with_balanced_steps
from tastefit.llm.quality_classifier import document_statistics, quality_score
from tastefit.llm.quality_rules import evaluate_quality_rules
from tastefit.llm.simhash import drop_near_duplicates
from tastefit.session import build_session
from tastefit.sources.scratch import advance


def keep_likely_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' labels and filter out low-scoring documents.

    Null text is scored as empty, long text is not truncated, and duplicate rows get the same
    score. If no document has a label, all rows are kept.
    """
    model = recipe.train_quality_model(
        recipe.with_statistics(docs), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(
        quality_score(document_statistics("text"), model) >= recipe.MIN_QUALITY_SCORE
    )


def keep_language_like(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are null, very short, repetitive, or unlike any language in ``docs``.

    Long text is not truncated. A text with a null ``lang`` is compared with the languages that use
    its script. Duplicate rows all count towards the language references and get the same result.
    """
    return docs.filter(
        evaluate_quality_rules("text", "lang", fit_references(docs))["kept"]
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of exact and near duplicates.

    Long texts are fingerprinted in full. Null texts and texts with no words form one group.
    Null ids sort last.
    """
    return drop_near_duplicates(docs, **recipe.NEAR_DEDUP_PARAMS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into one row per piece, with its token ids, sequence position and step.

    Null or empty text yields only the separator, and long text spans several sequences. Duplicate
    rows and rows with a null id are all packed. Steps are balanced over the whole corpus.
    """
    return with_balanced_steps(recipe.pack_with_checksums(docs), recipe.RANKS)


STAGES = [
    ("quality_classifier", keep_likely_good),
    ("quality_rules", keep_language_like),
    ("simhash_near_dedup", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = advance(docs, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out", help="new folder for the Parquet tables pieces and steps"
    )
    parser.add_argument(
        "--ranks", type=int, default=8, help="that train together (default 8)"
    )
    args = parser.parse_args(argv)
    if args.ranks < 1:
        parser.error("--ranks must be positive")
    spark = build_session()
    pieces_path = f"{args.out}/pieces"
    run(spark, args.data).drop("step", "rank").write.parquet(pieces_path)
    assign_balanced_steps(spark.read.parquet(pieces_path), args.ranks).write.parquet(
        f"{args.out}/steps"
    )


if __name__ == "__main__":
    main()
