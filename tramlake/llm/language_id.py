"""Language identification by selecting the character n-gram model with the lowest cross-entropy."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tramlake.llm.batches import MEGABYTE, extend, map_slices, slice_batches
from tramlake.llm.calibration import Calibration, fit_calibration
from tramlake.llm.documents import (
    left_join_results,
    get_unused_column_name,
    sanitize_text,
)
from tramlake.llm.kneser_ney import (
    Model,
    extract_char_ngrams,
    compute_code_lengths,
    collect_models,
    compute_code_lengths_by_join,
    smooth,
)
from tramlake.operators.joins import lookup
from tramlake.storage.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
CALIBRATION_FOLDS = 10
SLICE_BYTES = 5 * MEGABYTE // 2
PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and cross-entropy thresholds, with a shared score calibration.

    If the models are too large to broadcast, ``models`` holds their IDs in ``table`` instead.
    """

    models: dict[str, Model] | dict[str, int]
    calibration: Calibration = Calibration()
    max_cross_entropy: dict[str, float] = field(default_factory=dict)
    table: DataFrame | None = None

    def identify(
        self, texts: list[str], min_score: float, precomputed: list | None = None
    ) -> list:
        """Return the ``PREDICTION_SCHEMA`` columns, using any ``precomputed`` cross-entropies."""
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        cross_entropy = np.full(len(texts), np.nan)
        rejected = np.ones(len(texts), bool)
        rows = [row for row, text in enumerate(texts) if any(map(str.isalpha, text))]
        if rows and self.models:
            valid_texts = [texts[row] for row in rows]
            if precomputed is None:
                entropies, lengths = self.cross_entropies(valid_texts)
            else:
                entropies = np.array([precomputed[row] for row in rows]).T
                lengths = np.diff(extract_char_ngrams(valid_texts)[1])
            best, second = np.sort(
                np.vstack([entropies, np.full(len(rows), np.inf)]), axis=0
            )[:2]
            language[rows] = np.array(list(self.models), object)[
                entropies.argmin(axis=0)
            ]
            # Scale the margin by sqrt(length), since the standard error falls as 1 / sqrt(length).
            score[rows] = self.calibration(
                1 - 0.5 / (1 + (second - best) * np.sqrt(lengths))
            )
            limits = [
                self.max_cross_entropy.get(name, np.inf) for name in language[rows]
            ]
            cross_entropy[rows], rejected[rows] = best, (score[rows] < min_score) | (
                best > limits
            )
        return [language, score, pa.array(cross_entropy, from_pandas=True), rejected]

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by language and text, and the normalized text lengths.

        Each text must contain at least one letter.
        """
        ngrams, offsets = extract_char_ngrams(texts)
        encoded = pc.dictionary_encode(pa.array(ngrams))
        ids = encoded.indices.to_numpy()
        lengths = np.diff(offsets)
        bits = compute_code_lengths(
            list(self.models.values()), encoded.dictionary.to_numpy()
        )
        return (
            np.array([np.add.reduceat(row[ids], offsets[:-1]) for row in bits])
            / lengths,
            lengths,
        )


def fit_language_models(
    docs: DataFrame,
    *,
    max_broadcast_grams: int = 4_000_000,
    rejection_rate: float = 0.005,
) -> LanguageModels:
    """Fit one model per ``lang`` on the full text of all labeled documents that contain a letter.

    No n-grams are pruned. If the models exceed ``max_broadcast_grams`` in total, they remain in a
    DataFrame and are joined to the texts. For calibration, validation models are trained without a
    10% holdout set and evaluated on it. This estimates the accuracy at a given margin over the
    second-best language, and the cross-entropy that ``rejection_rate`` of a language's texts exceed.
    """
    is_holdout = pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0
    examples = docs.select(col("lang").cast("string"), sanitize_text()).where(
        "lang IS NOT NULL"
    )
    examples = examples.withColumn("held_back", is_holdout)
    schema = "lang string, held_back boolean, gram bigint, count bigint"
    counts = materialize(
        map_slices(examples, _count_ngrams, schema, 4 * SLICE_BYTES)
        .groupBy("lang", "gram")
        .agg(expr("ARRAY(SUM(count), SUM(IF(held_back, 0, count))) AS counts"))
    )
    languages = (
        counts.groupBy("lang").agg(expr("MAX(counts[1]) > 0")).limit(MAX_LANGUAGES + 1)
    )
    has_train_data = dict(sorted(languages.collect()))
    if len(has_train_data) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not has_train_data:
        return LanguageModels({})

    lang_index = array_position(lit(list(has_train_data)), col("lang")) - 1
    model_counts = (
        counts.select("lang", "gram", posexplode("counts").alias("is_trial", "count"))
        .where("count > 0")
        .withColumn("model", (2 * lang_index + col("is_trial")).cast("int"))
    )
    table, models = smooth(model_counts), range(2 * len(has_train_data))
    if table.count() <= max_broadcast_grams:
        table, models = None, collect_models(table, len(models))
    final_models, val_models = (
        dict(zip(has_train_data, models[i::2], strict=True)) for i in (0, 1)
    )
    val_models = {
        lang: model for lang, model in val_models.items() if has_train_data[lang]
    }

    holdout = examples.where(col("held_back") & col("lang").isin(list(val_models)))
    predictions = identify_languages(holdout, LanguageModels(val_models, table=table))
    predictions = materialize(
        predictions.where("cross_entropy IS NOT NULL").drop("text")
    )
    # Round up to 0.01 bits to keep the exact percentile's aggregation state small.
    threshold = percentile(ceil(col("cross_entropy") * 100), 1 - rejection_rate) / 100
    limits = predictions.groupBy("lang").agg(
        threshold.alias("usual"), count("*").alias("texts")
    )
    limits = limits.where(col("texts") * rejection_rate >= 0.1).drop("texts")
    calibration = fit_calibration(predictions, col("score"), expr("lang_pred = lang"))
    return LanguageModels(final_models, calibration, dict(limits.collect()), table)


def identify_languages(
    docs: DataFrame, models: LanguageModels, *, min_score: float = 0.8
) -> DataFrame:
    """Add each full text's predicted language as ``lang_pred``. In-memory models need no shuffle.

    The prediction is the language with the lowest ``cross_entropy``, with ties broken
    alphabetically. ``score`` is the probability that it is correct, assuming the text is in one of
    the trained languages. A prediction is ``rejected`` if its score is below ``min_score`` or its
    cross-entropy exceeds the language's threshold, as is typical of unseen languages. Null texts,
    texts without letters, and all texts if there are no models are rejected as ``und`` with score 0.
    """
    classifier = replace(models, table=None)
    entropy_col = get_unused_column_name(docs)
    inputs = [sanitize_text()]
    if models.table is not None and models.models:
        join_key = xxhash64(sanitize_text()).alias("digest")
        scored = _cross_entropies_by_join(
            docs.select(join_key, sanitize_text()), models
        )
        docs = left_join_results(
            docs, materialize(scored.toDF("digest", entropy_col)), [join_key]
        )
        inputs.append(entropy_col)

    def predict_batch(batch: pa.RecordBatch) -> list:
        columns = batch.to_pydict()
        return classifier.identify(columns["text"], min_score, columns.get(entropy_col))

    return extend(docs, inputs, predict_batch, PREDICTION_SCHEMA, SLICE_BYTES).drop(
        entropy_col
    )


def _cross_entropies_by_join(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Return an array of per-language cross-entropies (bits per character) for each ``digest``."""

    def count_ngrams_by_digest(batch: pa.RecordBatch) -> list[pa.Array]:
        ngrams, offsets = extract_char_ngrams(batch["text"].to_pylist())
        digests = np.repeat(batch["digest"].to_numpy(), np.diff(offsets))
        rows = pa.table({"digest": digests, "gram": ngrams.view(np.int64)})
        counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return [
            counts[name].combine_chunks() for name in ("digest", "gram", "count_all")
        ]

    ngrams = map_slices(
        texts, count_ngrams_by_digest, "digest bigint, gram bigint, count bigint"
    )
    bits = materialize(
        compute_code_lengths_by_join(models.table, list(models.models.values()), ngrams)
    )
    return (
        lookup(ngrams, bits, ["gram"], "inner")
        .groupBy("digest", "model")
        .agg(expr("SUM(count * bits) / SUM(count) AS entropy"))
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("model", "entropy")))["entropy"])
    )


def _count_ngrams(batch: pa.RecordBatch) -> list[pa.Array]:
    groups: dict[tuple[str, bool], list[int]] = {}
    for row, key in enumerate(
        zip(batch["lang"].to_pylist(), batch["held_back"].to_pylist())
    ):
        groups.setdefault(key, []).append(row)
    results = []
    for key, rows in groups.items():
        for batch_slice in slice_batches([batch.take(rows)], SLICE_BYTES):
            ngrams, _ = extract_char_ngrams(batch_slice["text"].to_pylist())
            counts = pc.value_counts(pa.array(ngrams.view(np.int64)))
            results.append(
                [*(pa.repeat(value, len(counts)) for value in key), *counts.flatten()]
            )
    return [pa.concat_arrays(column) for column in zip(*results, strict=True)]
