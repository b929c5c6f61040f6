"""Test word hashing, batch slicing, calibration, and joining results back to documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests.llm.support import documents, words_of
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    create_session_with_conf,
)
from tramlake.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    extend,
    limit_arrow_batch_size,
    slice_batches,
)
from tramlake.llm.calibration import fit_calibration, pool_adjacent_violators
from tramlake.llm.documents import (
    left_join_results,
    apply_preserving_columns,
    select_keyed_texts,
    sanitize_text,
)
from tramlake.llm.words import PhraseHasher, hash_words, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aab\0é\u00a0 \t\n\x0c", max_size=60), max_size=5))
def test_word_and_phrase_hashes_match_iff_inputs_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    word_hashes = hash_words(words)
    bigram_hashes = PhraseHasher(word_hashes)(
        np.arange(max(len(word_hashes) - 1, 0)), 2
    )
    for a, b in combinations(range(len(expected)), 2):
        assert (word_hashes[a] == word_hashes[b]) == (expected[a] == expected[b])
        if b < len(bigram_hashes):
            assert (bigram_hashes[a] == bigram_hashes[b]) == (
                expected[a : a + 2] == expected[b : b + 2]
            )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(hash_words(split_words(pa.array(variants))))) == 100


def test_slice_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["a" * 40, None, "b" * 500, *["c" * 30] * 9]})
    chunks = list(slice_batches([batch.slice(0, 0), batch], max_bytes=100))
    assert pa.concat_batches(chunks) == batch
    assert all(
        sum(len(text or "") for text in chunk[0].to_pylist()[1:]) < 100
        for chunk in chunks
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=8))
def test_pool_adjacent_violators_matches_isotonic_max_min_formula(points):
    values, weights = zip(*points, strict=True)

    def weighted_mean(first: int, last: int) -> float:
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    size = len(points)
    expected = [
        max(
            min(weighted_mean(first, last) for last in range(i, size))
            for first in range(i + 1)
        )
        for i in range(size)
    ]
    assert pool_adjacent_violators(values, weights) == pytest.approx(expected)


def test_calibration_recovers_true_probability(spark):
    scores_df = spark.range(40_000).selectExpr(
        "RAND(1) AS score", "RAND(200) AS chance"
    )
    calibration = fit_calibration(
        scores_df, col("score"), expr("chance < score * score")
    )
    scores = np.array([-3, 0.2, 0.5, 0.8, 7])
    assert calibration(scores) == pytest.approx(scores.clip(0, 1) ** 2, abs=0.05)


def test_results_are_joined_on_id_and_text(spark, no_broadcast):
    rows = [
        (1, "a", 1),
        (1, "a", 2),
        (1, "b", 3),
        (None, "a", 4),
        (2, None, 5),
        (3, "c", 6),
    ]
    docs_df = documents(spark, rows, "`_row.doc` int").withColumn("FOUND", lit("old"))
    results_df = select_keyed_texts(
        docs_df.filter("doc_id IS NULL OR text IS NULL OR text = 'a'")
    ).distinct()
    joined_df = left_join_results(
        docs_df, results_df.withColumnRenamed("text", "found")
    )
    assert joined_df.columns == ["doc_id", "text", "_row.doc", "found"]
    assert [
        value for _, value in collect_sorted_rows(joined_df, "`_row.doc`", "found")
    ] == [*("a", "a", None, "a", "", None)]


def test_transform_preserves_other_columns_and_filter_does_not_duplicate_udf(spark):
    def score_and_filter(df):
        scored_df = extend(
            df, [sanitize_text()], lambda batch: [[1] * len(batch)], "score int"
        )
        assert (
            get_physical_plan(scored_df.filter("score = 1")).count(") ArrowEvalPython")
            == 1
        )
        return scored_df.filter("score = 1")

    docs_df = documents(spark, [(1, "a", "mine")], "score string")
    assert collect_sorted_rows(apply_preserving_columns(docs_df, score_and_filter)) == [
        (1, "a", "mine")
    ]


def test_sets_arrow_batch_limit_unless_already_configured(spark):
    sessions = [
        spark.newSession(),
        create_session_with_conf(spark, {BATCH_BYTES_SETTING: "12345"}),
    ]
    for session in sessions:
        limit_arrow_batch_size(session)
    assert [int(s.conf.get(BATCH_BYTES_SETTING)) for s in sessions] == [
        BATCH_BYTES,
        12345,
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT STRING(X'61FF62') AS text")
    assert collect_sorted_rows(invalid_utf8_df.select(sanitize_text())) == [
        ("a\ufffdb",)
    ]
