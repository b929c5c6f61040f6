"""Test Kneser-Ney models against a recursive reference, and language ID on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tramlake.llm.kneser_ney import (
    extract_char_ngrams,
    compute_code_lengths,
    collect_models,
    smooth,
)
from tramlake.llm.language_id import fit_language_models, identify_languages
from tramlake.llm.queries import predicted_languages
from tramlake.operators.frames import literal_frame


def decode_ngrams(ngrams: np.ndarray) -> list[str]:
    return [ngram.tobytes().decode("utf-16-le") for ngram in ngrams]


def train_model(spark, text: str):
    counts = Counter(extract_char_ngrams([text])[0].view(np.int64).tolist())
    counts_df = literal_frame(spark, counts.items(), "gram bigint, count bigint")
    return collect_models(smooth(counts_df.selectExpr("0 AS model", "*")), 1)


def reference_kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    backoff_prob = reference_kneser_ney(Counter(key[1:] for key in counts), ngram[1:])
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_ngrams_are_normalized_and_do_not_span_texts():
    ngrams, offsets = extract_char_ngrams(["Ab, 12 é", "!?", "한"])
    assert decode_ngrams(ngrams) == [
        "   a",
        "  ab",
        " ab ",
        "ab é",
        "b é ",
        "   한",
        "  한 ",
    ]
    assert offsets.tolist() == [0, 5, 5, 7]


def test_code_lengths_match_reference_implementation(spark):
    text = generate_text(1, 150, "de") + " 한국어"
    counts = Counter(decode_ngrams(extract_char_ngrams([text])[0]))
    ngrams, _ = extract_char_ngrams([generate_text(2, 15, "de") + " unseen 한국"])
    expected = [
        -math.log2(reference_kneser_ney(counts, ngram))
        for ngram in decode_ngrams(ngrams)
    ]
    assert compute_code_lengths(train_model(spark, text), ngrams)[0] == pytest.approx(
        expected, abs=1e-4
    )


def test_model_contains_all_ngrams_and_probabilities_sum_to_one(spark):
    models = train_model(spark, generate_text(1, 500))
    train_ngrams = decode_ngrams(extract_char_ngrams([generate_text(1, 500)])[0])
    for order, level in enumerate(models[0], 1):
        assert len(level.grams._hashes) - 1 == len(
            {ngram[-order:] for ngram in train_ngrams}
        )
    for context in (" th", "ing", "zzz"):
        prefix = np.frombuffer(f"{context}\0".encode("utf-16-le"), "<u8")
        ngrams = prefix | (np.arange(2**16, dtype=np.uint64) << 48)
        assert (2 ** -compute_code_lengths(models, ngrams)).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_singleton_ngrams_are_not_pruned_from_large_corpus(spark):
    text = "la " * 700_000 + "quiz"
    model = fit_language_models(
        documents(spark, [(1, text, "en")], "lang string")
    ).models["en"]
    assert len(model[-1].grams._hashes) - 1 == len(
        np.unique(extract_char_ngrams([text])[0])
    )


def test_models_too_large_to_broadcast_give_same_predictions(spark, no_broadcast):
    train_data = [
        (n, generate_text(n, 20, lang), lang)
        for n, lang in enumerate(["de", "en", "ru"] * 20)
    ]
    train_data = documents(spark, train_data, "lang string")
    test_df = documents(
        spark,
        enumerate(
            [generate_text(-1, 30), generate_text(-2, 30, "ru"), *EDGE_CASE_TEXTS] * 2
        ),
    )
    broadcast_models, table_models = (
        fit_language_models(train_data, max_broadcast_grams=n) for n in (10**6, 10)
    )
    assert broadcast_models.table is None and table_models.table is not None
    expected, actual = (
        collect_sorted_rows(identify_languages(test_df, models))
        for models in (broadcast_models, table_models)
    )
    assert actual == [pytest.approx(row, abs=1e-4) for row in expected]


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    languages = ["de", "en", "fr"]
    train_rows = [
        (n, generate_text(n, 40, languages[n % 3]), languages[n % 3])
        for n in range(1200)
    ]
    train_rows += [
        (None, generate_text(0, 40, "ru"), None),
        (None, None, "xx"),
        (None, "123", "yy"),
    ]
    models = fit_language_models(documents(spark, train_rows, "lang string"))
    assert list(models.models) == languages

    held_out_texts = [generate_text(-n, 80, languages[n % 3]) for n in range(60)]
    test_rows = enumerate(
        [*held_out_texts, generate_text(1, 80, "ru"), *EDGE_CASE_TEXTS]
    )
    predictions_df = identify_languages(documents(spark, test_rows), models)
    assert "Exchange" not in get_physical_plan(predictions_df)
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "doc_id", "lang_pred", "score", "rejected"
        )
    ]
    assert actual[:60] == [(languages[n % 3], 1, False) for n in range(60)]
    assert actual[60][2]
    for text, (language, score, rejected) in zip(
        EDGE_CASE_TEXTS, actual[61:], strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            language in languages
            if has_letter
            else (language, score, rejected) == ("und", 0, 1)
        )


def test_fits_one_example_per_language_and_predicts_und_without_training_data(spark):
    labeled_df = documents(
        spark, [(1, "hello there", "en"), (2, "привет вам", "ru")], "lang string"
    )
    for train_df, expected in [
        (labeled_df, ["en", "ru"]),
        (labeled_df.limit(0), ["und", "und"]),
    ]:
        predictions_df = identify_languages(labeled_df, fit_language_models(train_df))
        assert [
            language
            for _, language in collect_sorted_rows(
                predictions_df, "doc_id", "lang_pred"
            )
        ] == expected


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    true_labels = dict(
        read_sample_rows(data_dir / "sf0.01", "documents", "doc_id", "lang")
    )
    predictions_df = predicted_languages(spark, str(data_dir / "sf0.01")).filter(
        "held_out"
    )
    is_correct = [
        true_labels[doc_id] == language
        for doc_id, language in collect_sorted_rows(
            predictions_df, "doc_id", "lang_pred"
        )
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.95
