"""Queries that run each operator on a corpus directory and return one row per document or page.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<table>.parquet``. Texts and token ids are reported as SHA-256 digests, which is enough to
compare two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tramlake.llm.bpe import Tokenizer, encode_documents
from tramlake.llm.decontamination import find_contamination
from tramlake.llm.documents import read_table
from tramlake.llm.expressions import WHITE_SPACE
from tramlake.llm.html_extraction import extract_main_text
from tramlake.llm.language_id import fit_language_models, identify_languages
from tramlake.llm.minhash import MinHash
from tramlake.llm.near_dedup import near_duplicate_groups
from tramlake.llm.personal_data import PATTERN_KINDS
from tramlake.llm.pii import sanitise
from tramlake.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tramlake.llm.quality_rules import apply_quality_rules
from tramlake.llm.substring_dedup import remove_repeated_passages
from tramlake.llm.warc import read_archives, write_archives
from tramlake.storage.workspace import create_work_folder

MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = _read_texts(spark, sf_dir)
    return score_quality(docs, train_quality_model(spark, docs, sf_dir)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages that also occur in an earlier document."""
    irregular_whitespace = f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE}&&[^ ]]"
    normalized_text = trim(regexp_replace("text", irregular_whitespace, " "))
    return remove_repeated_passages(_read_texts(spark, sf_dir), window_words=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after boilerplate removal.

    Boilerplate is detected per source.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs, host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "n_words_left",
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = _read_texts(spark, sf_dir)
    tokenizer = load_word_tokenizer(tokenizer_dir)
    return encode_documents(docs, tokenizer, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of PII and sensitive terms in each document, as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in fields))
        )
        return concat_ws(",", entries)

    return sanitise(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item and list the matched items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(_read_texts(spark, sf_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        "containment",
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    docs = docs.select(
        "doc_id", (_fold_index(4) == 2).alias("held_out"), "text", "lang"
    )
    models = fit_language_models(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), models).drop("text")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of four-word shingles."""
    return near_duplicate_groups(_read_texts(spark, sf_dir), MinHash(shingle_words=4))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the web pages to WARC archives in a work folder and read their records back."""
    folder = f"{create_work_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel:
    """Train a quality model on ``docs`` and the corpus labels, holding out 20% for testing."""
    labels = read_table(spark, sf_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 49k word BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_quality_holdout() -> Column:
    return _fold_index(5) == 0


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
