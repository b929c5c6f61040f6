"""Document keys and helpers for joining results to documents without a full corpus shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import lookup, sift

MAX_DOC_ID = 2**63 - 1

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ["doc", "digest"]


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions, which are never null."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(col("text").cast("string")).alias("digest"),
    ]


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select each row's document key and sanitized text."""
    return docs_df.select(*document_key(), sanitize_text())


def with_texts(keyed_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keyed_df``, which must have at most one row per document key."""
    texts_df = sift(select_keyed_texts(docs_df), keyed_df, DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    # Force a sort-merge join: text can far exceed its on-disk size, so broadcasting it is unsafe.
    return texts_df.hint("merge").join(keyed_df, DOCUMENT_KEY)


def left_join_results(
    df: DataFrame, results_df: DataFrame, key_exprs: Sequence[Column] = ()
) -> DataFrame:
    """Left join ``df`` to ``results_df`` (at most one row per key), adding its non-key columns.

    ``key_exprs`` derives the join key from ``df`` and defaults to the document key. Results
    usually cover a small fraction of the corpus, so rows that a Bloom filter rules out
    bypass the join, at the cost of a second scan.
    """
    keyed_df = df.select(struct("*").alias("_row"), *(key_exprs or document_key()))
    join_keys = keyed_df.columns[1:]
    joined_df = lookup(sift(keyed_df, results_df, join_keys), results_df, join_keys)
    result_cols = [name for name in results_df.columns if name not in join_keys]
    passthrough_cols = [
        col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in result_cols
    ]
    return union_by_name(
        [joined_df, sift(keyed_df, results_df, join_keys, "anti")]
    ).select(*passthrough_cols, *result_cols)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_spare{i}") not in existing_names)


def apply_preserving_columns(
    docs_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters rows or edits text, preserving the input's columns.

    Columns other than ``doc_id`` and ``text`` are temporarily renamed so it cannot overwrite them.
    """
    masked_cols = [
        n if n in ("doc_id", "text") else f"_other{i}"
        for i, n in enumerate(docs_df.columns)
    ]
    return (
        transform(docs_df.toDF(*masked_cols))
        .select(*masked_cols)
        .toDF(*docs_df.columns)
    )
