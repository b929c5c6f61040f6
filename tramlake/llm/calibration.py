"""Isotonic calibration: map raw scores to probabilities while preserving their order."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, least, lit

NUM_BINS = 1000


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing piecewise linear function. Defaults to the identity on [0, 1]."""

    scores: tuple[float, ...] = (0.0, 1.0)
    probabilities: tuple[float, ...] = (0.0, 1.0)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        # Round off floating-point differences caused by the order in which partitions are summed.
        return np.interp(scores, self.scores, self.probabilities).round(6)


def fit_calibration(df: DataFrame, score: Column, label: Column) -> Calibration:
    """Fit an isotonic regression of ``label`` on a ``score`` in [0, 1].

    Rows are aggregated into a histogram, and only its bins are collected to the driver. Scores out
    of range are clamped to the edge bins. Empty input returns the identity calibration.
    """
    score_bin = (
        greatest(least(F.round(score * NUM_BINS), lit(NUM_BINS)), lit(0)) / NUM_BINS
    )
    bins = sorted(
        df.groupBy(score_bin).agg(avg(label.cast("double")), count("*")).collect()
    )
    if not bins:
        return Calibration()
    scores, means, counts = zip(*bins, strict=True)
    return Calibration(scores, pool_adjacent_violators(means, counts))


def pool_adjacent_violators(
    values: tuple[float, ...], weights: tuple[float, ...]
) -> tuple[float, ...]:
    """Return the non-decreasing weighted least-squares fit to ``values``."""
    blocks: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights, strict=True):
        size = 1
        while blocks and blocks[-1][0] > mean:
            prev_mean, prev_weight, prev_size = blocks.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        blocks.append((mean, weight, size))
    return tuple(mean for mean, _, size in blocks for _ in range(size))
