"""Test the quality classifier against exact kernel ridge regression and on held-out documents."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tramlake.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    score_quality,
)
from tramlake.llm.queries import quality_scores
from tramlake.llm.text_statistics import STATISTICS, text_statistics
from tramlake.operators.frames import literal_frame


def text_and_label(number: int) -> tuple[str, int]:
    """Return clean text with label 1, or corrupted text with label 0 for multiples of three."""
    text = generate_text(number, 60 + number % 200)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:9]} " * 50,
    ]
    return (text, 1) if number % 3 else (corrupted_texts[number // 3 % 3], 0)


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, quality int")


def test_text_statistics_for_short_and_empty_text():
    stats = dict(
        zip(STATISTICS, text_statistics(pa.array(["", "Go on go on go on 42é!"]))[1])
    )
    assert np.expm1([stats["words"], stats["word_length"]]) == pytest.approx(
        [7, 16 / 7]
    )
    ratio_names = [
        "upper_case",
        "beyond_ascii",
        "digits",
        "repeated_words",
        "top_word",
        "top_phrase",
    ]
    expected = [1 / 16, 1 / 16, 2 / 16, 3 / 7, 2 / 7, 1 / 7]
    assert [stats[name] ** 2 for name in ratio_names] == pytest.approx(expected)
    assert not text_statistics(pa.array([""])).any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_fit_matches_closed_form_and_classifies_held_out_texts(spark):
    texts, true_labels = zip(*map(text_and_label, range(300)), strict=True)
    docs_df = documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
    ignored_labels = [(299, None), (None, 1), (10_000, 0), (5, true_labels[5])]
    model = fit_quality_model(
        docs_df,
        labels(spark, [*enumerate(true_labels[:200]), *ignored_labels]),
        ridge=0.1,
    )

    features = model.features(text_statistics(pa.array(texts[:200])))
    targets = true_labels[:200]
    targets = np.array(targets) - np.mean(targets)
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(384), features.T @ targets
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)

    scored_df = score_quality(docs_df, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = np.array(
        [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    )
    assert ((scores >= 0) & (scores <= 1)).all() and scores[300] == scores[301]
    assert (scores[200:300] >= 0.5).tolist() == list(true_labels[200:])


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs_df = documents(spark, [(0, generate_text(0, 30)), (1, None), (2, "!!!")])
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels(spark, known)))
    assert collect_sorted_rows(scored_df, "score") == [(score,)] * 3


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    true_labels = dict(
        read_sample_rows(data_dir / "sf0.01", "labels", "doc_id", "quality")
    )
    rows = collect_sorted_rows(quality_scores(spark, str(data_dir / "sf0.01")))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95
