"""Test the FM-index and substring deduplication against brute-force references."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tramlake.llm.fm_index import FMIndex, WaveletTree
from tramlake.llm.substring_dedup import (
    _rebatch_by_anchor,
    _find_shared_segments,
    remove_repeated_passages,
)
from tramlake.llm.words import sizes_to_offsets

TEXTS_WITH_OWNERS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=25), st.integers(0, 4)),
    min_size=1,
    max_size=6,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, word count and retained words by indexing every sliding window."""
    ranked_rows = [
        (2**63 if doc_id is None else doc_id, doc_id, words_of(text))
        for doc_id, text in rows
    ]
    min_rank_by_window: dict[tuple, int] = {}
    result = []
    for rank, doc_id, words in sorted(ranked_rows, key=lambda row: row[0]):
        duplicate_positions = set()
        for i in range(len(words) - window + 1):
            if min_rank_by_window.setdefault(tuple(words[i : i + window]), rank) < rank:
                duplicate_positions.update(range(i, i + window))
        result.append(
            (
                doc_id,
                len(words),
                [w for i, w in enumerate(words) if i not in duplicate_positions],
            )
        )
    return result


def flat(texts_with_ids: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    texts, doc_ids = zip(*texts_with_ids, strict=True)
    offsets = sizes_to_offsets(list(map(len, texts)))
    return np.concatenate(texts).astype(np.uint64), offsets, np.array(doc_ids)


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    skewed_values = rng.zipf(1.5, 20_000)
    _, symbols, counts = np.unique(
        skewed_values, return_inverse=True, return_counts=True
    )
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 300)
    spans = rng.integers(0, len(symbols) + 1, (2, 300))
    expected = [
        [(symbols[:end] == s).sum() for s, end in zip(query_symbols, ends)]
        for ends in spans
    ]
    assert tree.rank(query_symbols, spans).tolist() == expected
    size_bits = sum(32 * len(level.bits._blocks) for level in tree._levels)
    assert size_bits < -(counts * np.log2(counts / len(symbols))).sum() + len(symbols)


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS_WITH_OWNERS, TEXTS_WITH_OWNERS)
def test_matching_statistics_equal_brute_force_search_of_earlier_texts(corpus, queries):
    def longest_match_length(suffix: list[int], query_id: int) -> int:
        earlier_texts = [bytes(text) for text, doc_id in corpus if doc_id < query_id]
        return sum(
            any(bytes(suffix[: n + 1]) in text for text in earlier_texts)
            for n in range(len(suffix))
        )

    expected = [
        longest_match_length(query[i:], query_id)
        for query, query_id in queries
        for i in range(len(query))
    ]
    assert (
        FMIndex(*flat(corpus)).matching_statistics(*flat(queries)).tolist() == expected
    )


def test_no_anchor_is_split_between_shards():
    anchors = [[1, 1, 2], [2, 2], [2, 3], [4], []]
    shards = _rebatch_by_anchor(
        pa.record_batch({"anchor": pa.array(batch_anchors, pa.int64())})
        for batch_anchors in anchors
    )
    assert [shard["anchor"].to_pylist() for shard in shards] == [
        [1, 1, 2, 2, 2, 2],
        [3],
        [4],
    ]


def test_keeps_first_occurrence_and_preserves_whitespace(spark):
    rows = [(5, "x  a b\nc y\n\nb c d z"), (3, "a b c"), (4, "b c d a b"), (6, "a b")]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window_words=3)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed", "removed"
    ) == [
        (3, "a b c", 3, 0, []),
        (4, "b c d a b", 5, 0, []),
        (5, "x  y\n\nz", 9, 6, [(1, 4), (5, 8)]),
        (6, "a b", 2, 0, []),
    ]


@pytest.mark.parametrize(
    ("window", "pieces_per_anchor"), [(50, 1000), (50, 3), (7, 20)]
)
def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, no_broadcast, window, pieces_per_anchor
):
    rng = Random(1)
    original = generate_text("original", 400)
    passage = generate_text("passage", 60)
    texts = [
        *(
            original,
            original,
            replace_random_words(original, 1, 3),
            original.upper(),
            generate_text("long", 30_000),
        ),
        *(
            f"{generate_text(n, n)} {passage}\n{generate_text(-n, 40 - n)}"
            for n in range(40)
        ),
        *(
            f"own{n} {' '.join(words_of(original)[100 : 100 + n])} end"
            for n in (49, 50, 51)
        ),
        *(" ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(20)),
        *(
            "la " * 60,
            generate_text("twice", 55) * 2,
            generate_text("long", 30_000)[-900:],
        ),
    ]
    rows = with_edge_case_rows(rng.sample(texts, len(texts)))
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window_words=window, pieces_per_anchor=pieces_per_anchor
    )
    actual = collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    )
    expected = [
        (doc_id, n, n - len(retained_words), retained_words)
        for doc_id, n, retained_words in reference_substring_dedup(rows, window)
    ]
    assert_same_rows([(*fields, words_of(text)) for *fields, text in actual], expected)


def test_redistributes_anchors_skewed_by_boilerplate_but_not_by_exact_duplicates(spark):
    duplicate_text = generate_text("copied", 300)
    boilerplate = generate_text("stock", 70)
    texts = [*[duplicate_text] * 400, replace_random_words(duplicate_text, 1, 9)]
    texts += [
        f"{generate_text(n, 60)} {boilerplate} {generate_text(-n, 60)}"
        for n in range(1, 400)
    ]
    segments_df = _find_shared_segments(
        documents(spark, enumerate(texts)), 50, pieces_per_anchor=100
    )
    anchor_counts_df = (
        segments_df.select("anchor", "content").distinct().groupBy("anchor").count()
    )
    assert max(collect_sorted_rows(anchor_counts_df, "count")) <= (100,)
    assert segments_df.filter("doc = 0").count() < 25
