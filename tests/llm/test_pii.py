"""Test detection and masking of PII and disclosive terms. All personal data is synthetic."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tramlake.llm.personal_data import MentionFinder
from tramlake.llm.pii import find_disclosive_terms, sanitise
from tramlake.llm.queries import personal_data_spans

CARD_NUMBER = "4111 1111-1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.._-+ (é😀٣0",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "007",
    "+48 ",
    "1234567",
    CARD_NUMBER,
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(pii_type: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(digits[-1::-2]) + sum(
            2 * d - 9 * (d > 4) for d in digits[-2::-2]
        )
        return {
            "email": True,
            "ip": pii_type == "ip" and max(map(int, match.split("."))) <= 255,
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[pii_type]

    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(pii_type, match[0])
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_mentions_match_reference_patterns(text):
    assert [mention[:3] for mention in MentionFinder()(text)] == find_reference_spans(
        text
    )


def test_scans_long_non_matching_runs_in_linear_time():
    text = " , ".join(
        ["a" * 500_000, "1" * 500_000, "9" * 9000 + ".1.1.1", "x@y.example"]
    )
    assert [mention.entity for mention in MentionFinder()(text)] == ["x@y.example"]


def test_masks_mentions_and_leaves_other_texts_unchanged(spark):
    text = f"😀 Ann@x.example, 10.0.0.1 or 10.0.0.256; {CARD_NUMBER}; +1 (555) 010-0199; a@1.2.3.4 Ann Lee"
    rows = list(enumerate([text, *EDGE_CASE_TEXTS]))
    masked_row, *other_rows = collect_sorted_rows(
        sanitise(documents(spark, rows), protected=["ann lee"])
    )
    assert (
        masked_row[1]
        == "😀 [EMAIL], [IP] or 10.0.0.256; [CARD]; [PHONE]; [EMAIL] [NAME]"
    )
    assert masked_row[2] == [
        *find_reference_spans(text),
        ("name", len(text) - 7, len(text)),
    ]
    assert other_rows == [(*row, []) for row in rows[1:]]


@pytest.fixture
def letters(spark):
    """Build a corpus where two terms identify one email and the surname's prefix is common."""
    texts = [
        *(
            f"{generate_text(n, 30)} write to Kowalska, Zyxville: ak@mail.example"
            for n in range(20)
        ),
        *(
            f"{generate_text(n, 30)} write to kowtow mail example ak"
            for n in range(100, 400)
        ),
        *["a copied note from Quuxley at 10.1.2.3"] * 9,
        "Ask KOWALSKA of Zyxville, or Quuxley.",
    ]
    return documents(spark, enumerate(texts))


def test_disclosure_is_pmi_divided_by_entity_information_content(letters):
    terms_df = find_disclosive_terms(letters, MentionFinder(), 0.95, min_contexts=3)
    disclosure = math.log((20 / 21) / (20 / 331)) / -math.log(20 / 331)
    expected = [("kowalska", disclosure, "kow*"), ("zyxville", disclosure, "[REMOVED]")]
    assert_same_rows(collect_sorted_rows(terms_df), expected)


def test_masks_disclosive_terms_in_documents_without_the_entity(letters, no_broadcast):
    rows = collect_sorted_rows(sanitise(letters))
    assert rows[0][1] == f"{generate_text(0, 30)} write to kow*, [REMOVED]: [EMAIL]"
    assert rows[-1][1] == "Ask kow* of [REMOVED], or Quuxley."
    assert rows[-1][2] == [("term", 4, 12), ("term", 16, 24)]
    assert not any(spans for *_, spans in rows[20:320])


def test_term_is_disclosive_regardless_of_distance_from_entity(spark):
    texts = [f"Zyxner {generate_text(n, 60)} zz@mail.example" for n in range(10)]
    texts += [f"{generate_text(n, 60)} Zyxner zz@mail.example" for n in range(10, 20)]
    texts += [f"{generate_text(n, 60)} zz mail example" for n in range(300)]
    terms_df = find_disclosive_terms(
        documents(spark, enumerate(texts)), MentionFinder(), 0.95, 3
    )
    assert collect_sorted_rows(terms_df) == [("zyxner", 1.0, "[REMOVED]")]


@pytest.mark.parametrize("limit", [0.6, 0.95])
def test_disclosure_scores_match_brute_force(spark, no_broadcast, limit):
    rng, texts = Random(5), []
    for n in range(200):
        person_ids = rng.sample(range(40), rng.randrange(4))
        names = [f"name{person_id}" for person_id in person_ids if rng.random() < 0.8]
        addresses = [
            f"u{person_id}@x.example" + f" 10.0.0.{person_id}" * (person_id % 2)
            for person_id in person_ids[:2]
        ]
        texts.append(" , ".join([*names, generate_text(n, 40), *addresses]))
    texts += texts[:30] * 2
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    expected = {}
    for n, text in enumerate(texts):
        for term in re.findall("[a-z0-9]+", text):
            docs_by_term[term].add(n)
        for _, start, end in find_reference_spans(text):
            docs_by_entity[text[start:end]].add(n)
    for term, term_docs in docs_by_term.items():
        for entity_docs in docs_by_entity.values():
            if len({texts[n] for n in term_docs & entity_docs}) >= 3:
                disclosure = 1 - math.log(
                    len(term_docs) / len(term_docs & entity_docs),
                    (len(texts) + 1) / len(entity_docs),
                )
                if disclosure > expected.get(term, limit):
                    expected[term] = disclosure
    terms_df = find_disclosive_terms(
        documents(spark, enumerate(texts)), MentionFinder(), limit, 3
    )
    assert len(expected) > 40
    assert_same_rows(
        collect_sorted_rows(terms_df, "term", "disclosure"), list(expected.items())
    )


def test_email_signature_counts_once_per_distinct_text(spark):
    padding = generate_text("margin", 12)
    signature = f"{padding} Zyxner zz@mail.example {padding}"
    texts = [
        f"{generate_text(n, 30)} {signature if n < 20 else padding}" for n in range(300)
    ]
    texts += [
        f"{greeting} from Quuxley at 10.1.2.3" for greeting in ("hello", "goodbye")
    ] * 9
    masked_texts = [
        text
        for _, text, _ in collect_sorted_rows(
            sanitise(documents(spark, enumerate(texts)))
        )
    ]
    assert masked_texts[:20] == [
        f"{generate_text(n, 30)} {padding} [REMOVED] [EMAIL] {padding}"
        for n in range(20)
    ]
    assert all(text.endswith("from Quuxley at [IP]") for text in masked_texts[300:])


def test_spans_match_reference_on_sample_corpus(spark, data_dir):
    texts = dict(read_sample_rows(data_dir / "sf0.01", "documents", "doc_id", "text"))
    rows = collect_sorted_rows(personal_data_spans(spark, str(data_dir / "sf0.01")))
    assert len(rows) == len(texts)
    for doc_id, *counts, base_digest, serialized_spans in rows:
        spans = find_reference_spans(texts[doc_id])
        expected_prefix = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert base_digest == digest(expected_prefix) and serialized_spans.startswith(
            expected_prefix
        )
