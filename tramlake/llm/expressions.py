"""Word-level column expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

WHITE_SPACE = r"\x20\x09-\x0D"
LETTERS_AND_DIGITS = r"\p{L}\p{M}\p{N}"


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def split_terms(text: Column | str) -> Column:
    """Split text into alphanumeric terms, dropping punctuation."""
    return array_remove(split(text, f"[^{LETTERS_AND_DIGITS}]"), "")


def window_starts(values: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` array elements."""
    last_start = size(values) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def window_at(values: Column, start: Column, width: int) -> list[Column]:
    """Return ``width`` consecutive array elements beginning at index ``start``."""
    return [values[start + offset] for offset in range(width)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]
