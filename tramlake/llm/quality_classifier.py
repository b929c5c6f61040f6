"""Document quality classifier using calibrated kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Its normal equations are sums over rows, so each partition contributes one small
matrix and training uses every labelled document regardless of dataset size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, stddev_pop

from tramlake.llm.batches import extend, map_slices
from tramlake.llm.calibration import Calibration, fit_calibration
from tramlake.llm.documents import sanitize_text
from tramlake.llm.text_statistics import STATISTICS, text_statistics
from tramlake.operators.joins import lookup, sift
from tramlake.storage.workspace import materialize

# Floor on the standard deviation, so that near-constant features do not amplify small differences.
MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for the kernel ``exp(-sum(((x - y) / length_scales) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model whose raw score is ``mean_label`` plus a weighted sum of the features."""

    features: FourierFeatures
    mean_label: float
    weights: np.ndarray
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        raw_scores = (
            self.mean_label + self.features(text_statistics(texts)) @ self.weights
        )
        return self.calibration(raw_scores)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 384,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null and unmatched labels are ignored, and multiple labels for one id are averaged. With no
    training examples the model scores every text 0.5, and with a single class it always predicts
    that class. ``bandwidth`` multiplies the base kernel width, which is the typical distance of an
    example from the mean.
    """
    examples = materialize(_build_training_examples(docs, labels))
    stddevs = [
        greatest(stddev_pop(name), lit(MIN_FEATURE_SCALE)) for name in STATISTICS
    ]
    mean_label, *stddevs = examples.agg(
        expr("IFNULL(AVG(label), 0.5D)"), *stddevs
    ).first()
    length_scales = np.array(stddevs) * bandwidth * np.sqrt(len(STATISTICS))
    feature_map = FourierFeatures.draw(length_scales, n_features, seed)

    equations = _normal_equations(examples, feature_map, mean_label)
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(n_features))
    weights = inverse @ equations[:, -1]

    def compute_loo_scores(batch: pa.RecordBatch) -> list[np.ndarray]:
        """Compute leave-one-out scores using the closed form for ridge, which avoids refitting."""
        features, label = _features_and_labels(batch, feature_map)
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        return [
            label - (label - mean_label - features @ weights) / (1 - leverage),
            label,
        ]

    loo_scores = map_slices(examples, compute_loo_scores, "score double, label double")
    calibration = fit_calibration(loo_scores, col("score"), col("label"))
    return QualityModel(feature_map, mean_label, weights, calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each document is high quality.

    The score depends only on the document's full text, so no shuffle is needed. Null and empty
    texts get the model's score for a text without words.
    """
    return extend(
        docs,
        [sanitize_text()],
        lambda batch: [model.score(batch["text"])],
        "score double",
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the statistics and ``label`` of each labelled document without shuffling texts."""
    labels = labels.selectExpr("doc_id", "DOUBLE(quality) AS label").filter(
        "label IN (0, 1)"
    )
    doc_statistics = extend(
        sift(docs.select(col("doc_id").cast("bigint"), "text"), labels, ["doc_id"]),
        [sanitize_text()],
        lambda batch: text_statistics(batch["text"]).T,
        ", ".join(f"{name} double" for name in STATISTICS),
    )
    doc_labels = labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return lookup(doc_statistics.drop("text"), doc_labels, ["doc_id"], "inner").drop(
        "doc_id"
    )


def _features_and_labels(
    batch: pa.RecordBatch, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
    return feature_map(statistics), batch["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, mean_label: float
) -> np.ndarray:
    """Return the augmented matrix ``[X.T @ X | X.T @ y]`` for features X and centred labels y."""
    shape = len(feature_map.phases), len(feature_map.phases) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features, label = _features_and_labels(batch, feature_map)
            total += features.T @ np.column_stack([features, label - mean_label])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = examples.mapInArrow(aggregate_partition, "cell bigint, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros(shape)
    equations.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return equations
