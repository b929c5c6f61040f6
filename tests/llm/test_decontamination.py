"""Test the containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import pytest
import regex

from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tramlake.llm import decontamination
from tramlake.llm.decontamination import find_contamination
from tramlake.operators.frames import literal_frame


def leaks(text: str | None, items: list[tuple], min_percent: int) -> list[tuple]:
    def split_terms(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_shingles(terms: list[str], width: int) -> set[tuple]:
        return {
            tuple(terms[start : start + width])
            for start in range(len(terms) - width + 1)
        }

    doc_shingles = set().union(
        *(build_shingles(split_terms(text), width) for width in range(1, 6))
    )
    item_shingles = [
        (id_, build_shingles(split_terms(item), len(split_terms(item)[:5])))
        for id_, item in set(items)
    ]
    overlaps = [
        (id_, len(doc_shingles & shingles), len(shingles))
        for id_, shingles in item_shingles
    ]
    return sorted(
        (id_, n_shared / size)
        for id_, n_shared, size in overlaps
        if n_shared and 100 * n_shared >= min_percent * size
    )


def benchmark(spark, items):
    return literal_frame(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_matches_brute_force_for_full_truncated_and_edited_items(
    spark, no_broadcast, min_percent
):
    items = [
        (size, generate_text(f"item{size}", size))
        for size in (4, 5, 6, 9, 14, 20, 21, 54, 104, 700)
    ]
    texts = [
        generate_text("long", 20_000) + f' "{items[4][1].upper()}"',
        " ".join(t for _, t in items),
    ]
    for size, item in items:
        prefix_lengths = {
            (size - 4) * percent // 100 + 4 + offset
            for percent in (50, 80)
            for offset in (-1, 0, 1)
        }
        variants = [
            item,
            replace_random_words(item, 1, 1),
            *(" ".join(item.split()[:length]) for length in prefix_lengths),
        ]
        texts += [
            f"{generate_text(variant, 40)} | {variant}\nthe end" for variant in variants
        ]
    items += [items[3], (1, None), (2, ""), (3, "la " * 30)]
    rows = with_edge_case_rows(texts)
    docs = documents(spark, rows)
    result_df = find_contamination(
        docs, benchmark(spark, items), min_percent=min_percent
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    expected = [(id_, leaks(text, items, min_percent)) for id_, text in rows]
    assert_same_rows(
        collect_sorted_rows(
            result_df, "doc_id", "leaks", "contaminated", "containment"
        ),
        [
            (id_, doc_leaks, bool(doc_leaks), max([0.0, *(c for _, c in doc_leaks)]))
            for id_, doc_leaks in expected
        ],
    )


def test_sketches_exclude_common_phrases_where_possible(spark, monkeypatch):
    indexes = []
    original_candidates = decontamination._candidates

    def candidates_spy(texts, index, width):
        indexes.append(index)
        return original_candidates(texts, index, width)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    prefix = generate_text("opening", 12)
    template = generate_text("template", 300)
    items = [(n, f"{prefix} {generate_text(n, 20)}") for n in range(100)]
    items += [(n, f"{template} {generate_text(n, 40)}") for n in range(100, 120)]
    rows = list(enumerate([prefix, items[7][1], template]))
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), min_percent=80
    )
    expected = [(id_, leaks(text, items, 80)) for id_, text in rows]
    assert collect_sorted_rows(result_df, "doc_id", "leaks") == expected
    assert [len(doc_leaks) for _, doc_leaks in expected] == [0, 1, 20]
    assert max(collect_sorted_rows(indexes[0].groupBy("minimum").count(), "count")) == (
        20,
    )


def test_detects_partial_edited_and_short_items_by_default(spark):
    long_item_words = [f"q{n}" for n in range(59)]
    short_item = " ".join(f"b{n}" for n in range(28))
    items = [(1, " ".join(long_item_words)), (2, short_item), (3, "Who wrote Zyx?")]
    texts = [
        " ".join(long_item_words[:45]),
        short_item.replace("b14", "x"),
        "so, who wrote zyx",
        "who wrote zyxes",
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    expected = [[(1, 41 / 55)], [(2, 19 / 24)], [(3, 1.0)], []]
    assert collect_sorted_rows(result_df, "doc_id", "leaks") == list(
        enumerate(expected)
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, [(1, generate_text(1, 30))]), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df, "contaminated") == [(False,)]
