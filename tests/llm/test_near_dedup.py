"""Test MinHash signatures, and near-duplicate grouping against an all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tramlake.llm import near_dedup
from tramlake.llm.minhash import MinHash
from tramlake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        make_numbered_words(start, start + 94)
        for n in range(200)
        for start in (n * 1000, n * 1000 + 10)
    ]
    minhash = MinHash()
    shingle_counts, _, signatures = minhash.sign(pa.array(texts))
    agreement = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert (
        set(shingle_counts) == {90}
        and agreement.min() >= minhash.least_agreement > 0.6 * minhash.size
    )
    assert agreement.mean() == pytest.approx(0.8 * minhash.size, rel=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 * minhash.size), rel=0.2)


def test_similarity_threshold_is_inclusive_and_only_ascii_case_is_ignored():
    expected_by_pair = {
        (make_numbered_words(0, 104), make_numbered_words(0, 84)): True,
        (make_numbered_words(0, 104), make_numbered_words(0, 83)): False,
        ("Two\n WORDS", "two words"): True,
        ("É", "é"): False,
        ("two words", "two words more"): False,
        ("", " "): False,
    }
    actual = MinHash().are_similar(*map(pa.array, zip(*expected_by_pair, strict=True)))
    assert actual.tolist() == list(expected_by_pair.values())


def test_transitive_chains_large_clusters_and_edge_cases_match_brute_force(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(near_dedup, "FIRST_PIVOTS", 4)
    base = generate_text("base", 200)
    omitted_base = generate_text("lost", 150)
    passage = generate_text("passage", 60)
    texts = [
        *(base, base, base.upper(), "short", "SHORT", generate_text("long", 20_000)),
        *(replace_random_words(base, n, n % 9) for n in range(60)),
        *(replace_random_words(omitted_base, n, 1 + n % 4) for n in range(60)),
        *(make_numbered_words(7 * n, 7 * n + 100) for n in range(40)),
        *(f"{passage} {generate_text(n, 5 + n)}" for n in range(30)),
        replace_random_words(generate_text("long", 20_000), 1, 300),
    ]
    rows = with_edge_case_rows(Random(4).sample(texts, len(texts)))
    groups_df = near_duplicate_groups(documents(spark, rows), MinHash(shingle_words=4))
    assert_same_rows(collect_sorted_rows(groups_df), groups(rows, 4))


def test_large_buckets_need_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_links = near_dedup._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    base = generate_text("base", 300)
    passage = generate_text("passage", 100)
    texts = [replace_random_words(base, n, 5 if n < 700 else 10) for n in range(1000)]
    texts += [base, *(f"{passage} {generate_text(n, 30)}" for n in range(1000))]
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    kept_by_id = dict(collect_sorted_rows(groups_df, "doc_id", "kept"))
    assert kept_by_id[0] and not any(kept_by_id[n] for n in [*range(1, 700), 1000])
    assert all(kept_by_id[n] for n in range(1001, 2001)) and sum(
        pair_counts
    ) < 10 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text, 1),
        (3, replace_random_words(text, 1, 1), 2),
        (None, text, 3),
        (9, None, 4),
        (8, None, 5),
    ]
    rows += [(5, "repeated", 6)] * 2 + [rows[1], rows[3]]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "node int"))
    assert collect_sorted_rows(deduplicated_df) == [
        rows[1],
        (5, "repeated", 6),
        (8, None, 5),
        (9, None, 4),
    ]
