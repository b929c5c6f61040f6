"""From raw documents to training tokens: quality, near duplicates, leaks, personal data, BPE.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
Each stage is materialized to shared storage before the next begins, so losing an executor only
requires recomputing part of one stage. All stages accept empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tramlake.llm.bpe import encode_documents
from tramlake.llm.decontamination import find_contamination
from tramlake.llm.documents import apply_preserving_columns, read_table
from tramlake.llm.near_dedup import drop_near_duplicates
from tramlake.llm.pii import sanitise
from tramlake.llm.quality_classifier import score_quality
from tramlake.llm.queries import (
    MIN_QUALITY_SCORE,
    train_quality_model,
    load_word_tokenizer,
)
from tramlake.session import build_session
from tramlake.storage.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on their labels. Keep all if there are no labels."""
    model = train_quality_model(spark, docs, sf_dir)
    meets_threshold = col("score") >= MIN_QUALITY_SCORE
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter(meets_threshold)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter(is_clean)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in ``text`` and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = apply_preserving_columns(docs, sanitise)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count and the decoded text to each document."""
    return encode_documents(docs, load_word_tokenizer(), decode=True)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table. Only the latest stage output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder to write the tokenized documents to")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
