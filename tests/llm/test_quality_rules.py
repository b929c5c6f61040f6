"""Test text metrics against brute force, and rule-based filtering of lines and documents."""

from __future__ import annotations

from collections import Counter
from random import Random

from tests.llm.support import documents, generate_text, with_edge_case_rows, words_of
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tramlake.llm.quality_rules import apply_quality_rules

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_distinct_words(prefix: str, count: int) -> str:
    return " ".join(prefix + "w" * length for length in range(count))


def test_metrics_match_brute_force_without_python_udfs(spark):
    rng = Random(3)
    fragments = ["a ", "b ", "A ", "#c& ", "\n", "\r\n", "é😀\t", "<|> "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(1, 120, 2)]
    repeated_passage = make_distinct_words("r", 25)
    texts += [
        make_distinct_words("n", 49),
        make_distinct_words("n", 50),
        generate_text(1, 100_000),
    ]
    texts += [
        f"{repeated_passage} {make_distinct_words('u', unique_count)} {repeated_passage}"
        for unique_count in (49, 50)
    ]
    rows = with_edge_case_rows(texts)
    result_df = apply_quality_rules(
        documents(spark, [(*row, None) for row in rows], "source string")
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    expected = [(doc_id, *measures(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS), expected
    )


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, no_broadcast
):
    notice = make_distinct_words("notice", 30)
    body = generate_text("copied", 60)
    footers = ["Page 1 of 9", " page 20  OF 31\r", "PAGE 3 of 4", "page 4 of 5"]
    rows = [
        *(
            (n, f"{generate_text(n, 60)}\n\n{footer}", "a")
            for n, footer in enumerate(footers)
        ),
        *(
            (10 + n, f"{footers[0]}\n{generate_text(-n, 60)}\n{footers[0]}", "b")
            for n in (1, 2, 3)
        ),
        *((20 + n, body, "a") for n in range(6)),
        *(
            (n, f"{notice}\n{make_distinct_words('x' * n, n)}", None)
            for n in (29, 30, 31, 32)
        ),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows, "source string"), max_documents=3
    )
    results_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            result_df, "doc_id", "removed_lines", "kept", "text"
        )
    }
    assert all(
        results_by_id[n] == ([2], True, f"{generate_text(n, 60)}\n") for n in range(4)
    )
    assert all(
        results_by_id[doc_id] == ([], True, text) for doc_id, text, _ in rows[4:13]
    )
    assert [results_by_id[n][:2] for n in (29, 30)] == [([0], False), ([0], True)]


def test_boilerplate_threshold_scales_with_host_size(spark):
    rows = [
        (n, f"{'rare' if n < 10 else 'common'}\n{generate_text(n, 9)}", "host")
        for n in range(100)
    ]
    docs_df = documents(spark, rows, "site string")
    result_df = apply_quality_rules(docs_df, host="site", max_host_share=0.1)
    assert collect_sorted_rows(
        result_df.filter("SIZE(removed_lines) = 0"), "doc_id"
    ) == [(n,) for n in range(10)]


def test_boilerplate_threshold_is_capped_at_100_documents(spark):
    docs_df = spark.range(51_000).selectExpr(
        "id AS doc_id",
        "'host' AS source",
        """CONCAT_WS(CHR(10), TRANSLATE(STRING(id), '0123456789', 'abcdefghij'),
                     CASE WHEN id < 100 THEN 'footer' WHEN id < 199 THEN 'saying' END) AS text""",
    )
    modified_df = apply_quality_rules(docs_df).filter("SIZE(removed_lines) > 0")
    assert collect_sorted_rows(modified_df, "doc_id", "removed_lines") == [
        (n, [1]) for n in range(100)
    ]
