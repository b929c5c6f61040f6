"""Language-agnostic text quality features: length, character classes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tramlake.llm.words import (
    PhraseHasher,
    Words,
    enumerate_runs,
    hash_words,
    split_words,
)

# Character classes to count, identified by the leading UTF-8 byte.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "digits": string.digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_ends": b"\n",
}
STATISTICS = (
    "words",
    "word_length",
    *CHARACTER_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "top_word",
    "repeated_phrases",
    "top_phrase",
)
SHORT_WORD_BYTES = 3
PHRASE_WORDS = 3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All values are 0 for an empty text.

    The two lengths are log-transformed and the ratios are square-root-transformed, so that
    differences carry similar weight among small and large values.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    class_counts = _character_counts(words)
    n_characters = class_counts.sum(axis=1)

    word_rows, word_pos = enumerate_runs(n_words)
    n_short_words = np.bincount(
        word_rows, words.ends - words.starts <= SHORT_WORD_BYTES, len(texts)
    )
    hashes = hash_words(words)
    phrase_rows, phrase_pos = enumerate_runs(np.maximum(n_words - PHRASE_WORDS + 1, 0))
    phrase_hashes = PhraseHasher(hashes)(
        words.bounds[phrase_rows] + phrase_pos, PHRASE_WORDS
    )
    word_level_counts = [
        n_short_words,
        np.bincount(
            word_rows, (word_pos > 0) & (hashes == np.roll(hashes, 1)), len(texts)
        ),
        *_count_repeats(hashes, word_rows, len(texts)),
        *_count_repeats(phrase_hashes, phrase_rows, len(texts)),
    ]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_characters / np.maximum(n_words, 1)),
            np.sqrt(class_counts / np.maximum(n_characters, 1)[:, None]),
            np.sqrt(
                np.column_stack(word_level_counts) / np.maximum(n_words, 1)[:, None]
            ),
        ]
    )


def _character_counts(words: Words) -> np.ndarray:
    n_classes = len(CHARACTER_CLASSES)
    byte_to_class = np.full(256, n_classes, np.int32)
    for class_idx, class_bytes in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_idx
    sizes = np.diff(words.offsets)
    bins = np.repeat(
        np.arange(len(sizes)) * (n_classes + 1), sizes
    ) + byte_to_class.take(words.data)
    return np.bincount(bins, minlength=len(sizes) * (n_classes + 1)).reshape(
        -1, n_classes + 1
    )[:, :n_classes]


def _count_repeats(
    hashes: np.ndarray, rows: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats per text, in total and for the most frequent value.

    The first occurrence of a value is not counted.
    """
    row_bits = n_texts.bit_length()
    keys = (rows.astype(np.uint64) << (64 - row_bits)) | (hashes >> row_bits)
    unique_keys, counts = np.unique(keys, return_counts=True)
    key_rows = (unique_keys >> (64 - row_bits)).astype(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, key_rows, counts - 1)
    return np.bincount(key_rows, counts - 1, n_texts), max_repeats
