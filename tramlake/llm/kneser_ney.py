"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Each character is a 16-bit symbol, and an n-gram of up to four symbols is packed into one integer
with the first symbol in the lowest bits. Lower-order n-grams and contexts can then be derived with
shifts and masks in both Spark and NumPy. Counting and smoothing run in Spark. A fitted model is
collected into sorted hash arrays, or remains a DataFrame if it is too large.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log2,
    shiftrightunsigned,
)

from tramlake.llm.words import sizes_to_offsets, mix64
from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import lookup
from tramlake.storage.workspace import materialize

NGRAM_ORDER = 4
SYMBOL_BITS = 16
SPACE = ord(" ")
MIN_BACKOFF_WEIGHT = float(np.finfo(float).eps)


class HashArray:
    """An integer-to-float map stored as sorted key hashes and a parallel array of values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        order = np.argsort(mix64(keys))
        self._hashes = np.append(mix64(keys)[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], default).astype(np.float32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up values by key hash, returning the default for missing keys."""
        indices = np.searchsorted(self._hashes, hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


class NgramLevel(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights for one order of a model."""

    grams: HashArray
    contexts: HashArray


Model = list[NgramLevel]


def extract_char_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and each text's offsets into that array.

    Letters are lowercased, and each run of non-letters is collapsed to one space.
    """
    padded = [f"{' ' * (NGRAM_ORDER - 1)}{text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    symbol_table = np.zeros(int(code_points.max()) + 1, "<u2")
    symbol_table[code_points] = 1
    for code_point in np.flatnonzero(symbol_table).tolist():
        symbol_table[code_point] = _encode_code_point(code_point)
    symbols = symbol_table[code_points]

    starts = sizes_to_offsets(np.array([len(text) for text in padded]))[:-1]
    is_letter = symbols != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts[:, None] + np.arange(NGRAM_ORDER - 1)] = True
    symbols = symbols[keep_mask]
    sizes = np.add.reduceat(keep_mask, starts, dtype=np.int32)

    within_text = np.ones(len(symbols), bool)
    within_text[np.cumsum(sizes)[:, None] - np.arange(1, NGRAM_ORDER)] = False
    ngrams = np.ndarray(
        len(symbols), "<u8", np.pad(symbols, (0, NGRAM_ORDER - 1)), strides=(2,)
    )
    return ngrams[within_text], sizes_to_offsets(sizes - (NGRAM_ORDER - 1))


def compute_code_lengths(models: Sequence[Model], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last character under each model."""
    probabilities = np.full((len(models), len(ngrams)), 2.0**-SYMBOL_BITS)
    for order in range(1, NGRAM_ORDER + 1):
        suffixes = ngrams >> (SYMBOL_BITS * (NGRAM_ORDER - order))
        hashes = mix64(suffixes)
        context_hashes = mix64(suffixes & _context_mask(order))
        for probability, model in zip(probabilities, models, strict=True):
            probability *= model[order - 1].contexts.get(context_hashes)
            probability += model[order - 1].grams.get(hashes)
    return -np.log2(probabilities)


def compute_code_lengths_by_join(
    smoothed: DataFrame, model_ids: Sequence[int], ngrams: DataFrame
) -> DataFrame:
    """Compute code lengths as ``bits`` per ``gram`` and ``model``.

    Equivalent to ``compute_code_lengths``, but uses joins to support models of any size.
    """
    model = explode(lit(list(model_ids))).alias("model")
    uniform = lit(2.0**-SYMBOL_BITS).alias("mixed")
    df = ngrams.select("gram").distinct().select("gram", model, uniform)
    backoff_weight = greatest(1 - F.sum("probability"), lit(MIN_BACKOFF_WEIGHT)).alias(
        "rest"
    )
    interpolated = expr("mixed * IFNULL(rest, 1) + IFNULL(probability, 0) AS mixed")
    for order in range(1, NGRAM_ORDER + 1):
        level = smoothed.filter(col("order") == order).withColumnRenamed(
            "gram", "ending"
        )
        context = col("ending").bitwiseAND(_context_mask(order)).alias("context")
        contexts = level.groupBy("model", context).agg(backoff_weight)
        suffix = shiftrightunsigned("gram", SYMBOL_BITS * (NGRAM_ORDER - order)).alias(
            "ending"
        )
        df = lookup(
            df.select("*", suffix).select("*", context), contexts, ["model", "context"]
        )
        df = lookup(df, level, ["model", "ending"]).select(
            "gram", "model", interpolated
        )
    return df.select("gram", "model", (-log2("mixed")).alias("bits"))


def smooth(counts: DataFrame) -> DataFrame:
    """Convert each ``count`` per ``model`` and ``gram`` to a discounted ``probability`` by order.

    Lower orders use continuation counts (distinct preceding characters). No n-grams are pruned.
    """
    levels = [counts.select("model", "gram", "count", lit(NGRAM_ORDER).alias("order"))]
    for order in range(NGRAM_ORDER - 1, 0, -1):
        suffix = shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
        levels.append(
            levels[-1].groupBy("model", suffix).count().withColumn("order", lit(order))
        )
    ngrams = materialize(union_by_name(levels))

    # Ney's discount estimate. Adding 1 to each count-of-counts keeps it strictly between 0 and 1.
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy("model", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # Window partitions are bounded: a context has at most one row per symbol.
    context = expr(f"gram & (SHIFTLEFT(1L, {SYMBOL_BITS} * (`order` - 1)) - 1)")
    context_total = F.sum("count").over(Window.partitionBy("model", "order", context))
    return materialize(
        lookup(ngrams, discounts, ["model", "order"], "inner")
        .withColumn("probability", (col("count") - col("discount")) / context_total)
        .select("model", "order", "gram", "probability")
    )


def collect_models(smoothed: DataFrame, n_models: int) -> list[Model]:
    """Collect the output of ``smooth`` into in-memory models. Model IDs start at 0."""
    table = smoothed.toArrow()
    return [
        [_build_level(table, m, order) for order in range(1, NGRAM_ORDER + 1)]
        for m in range(n_models)
    ]


def _build_level(table: pa.Table, model_id: int, order: int) -> NgramLevel:
    mask = (table["model"].to_numpy() == model_id) & (
        table["order"].to_numpy() == order
    )
    rows = table.filter(mask).sort_by("gram")
    ngrams = rows["gram"].to_numpy().view(np.uint64)
    probabilities = rows["probability"].to_numpy()
    contexts, context_indices = np.unique(
        ngrams & _context_mask(order), return_inverse=True
    )
    backoffs = np.maximum(
        1 - np.bincount(context_indices, probabilities), MIN_BACKOFF_WEIGHT
    )
    return NgramLevel(
        HashArray(ngrams, probabilities, 0), HashArray(contexts, backoffs, 1)
    )


def _context_mask(order: int) -> int:
    return (1 << (SYMBOL_BITS * (order - 1))) - 1


def _encode_code_point(code_point: int) -> int:
    if unicodedata.category(chr(code_point))[0] not in "LM":
        return SPACE
    # Letters beyond 16 bits share the 2,048 surrogate code points, which never occur in valid text.
    return code_point if code_point < 1 << SYMBOL_BITS else 0xD800 + code_point % 0x800
