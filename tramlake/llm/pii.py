"""Redaction of PII and of correlated terms that would allow re-identification.

Masking an address is not enough if the surname next to it occurs with no other address. Following
Sánchez and Batet's C-sanitisation (2016), an entity ``c`` has an information content of
``-log p(c)`` bits, of which a term ``t`` discloses ``log(p(c | t) / p(c))``. Both probabilities are
estimated from document frequencies over the whole corpus. A term above the disclosure threshold is
sanitised everywhere, including in documents that never mention the entity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnull,
    lit,
    log2,
    lower,
    substring,
    transform,
    when,
    xxhash64,
)

from tramlake.llm.batches import extend, map_slices
from tramlake.llm.documents import (
    DOCUMENT_KEY,
    left_join_results,
    select_keyed_texts,
    get_unused_column_name,
    sanitize_text,
)
from tramlake.llm.expressions import LETTERS_AND_DIGITS, let, split_terms
from tramlake.llm.personal_data import Mention, MentionFinder
from tramlake.operators.joins import lookup, sift, sparse_lookup
from tramlake.storage.workspace import materialize

TERM = regex.compile(f"[{LETTERS_AND_DIGITS}]+")
GENERALISED_PREFIX_LENGTH = 3
REMOVED = "[REMOVED]"


def sanitise(
    docs: DataFrame,
    *,
    protected: Sequence[str] = (),
    max_disclosure: float = 0.95,
    min_contexts: int = 3,
) -> DataFrame:
    """Replace PII in ``text`` with its kind and sanitise the terms from ``find_disclosive_terms``.

    The entities are email addresses, IP addresses, card and phone numbers, and the ``protected``
    phrases. Adds a ``spans`` column with the ``kind``, ``start`` and ``end`` of each redaction, in
    code points of the input. Spans are sorted by kind (in the order above, with ``term`` last) and
    then by start. Overlapping spans share one placeholder. Texts without spans, including nulls,
    are left unchanged.
    """
    find_mentions = MentionFinder(protected)
    disclosive_terms = materialize(
        find_disclosive_terms(docs, find_mentions, max_disclosure, min_contexts)
    )
    raw_terms = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, explode(split_terms("text")).alias("spelling")
    )
    replacements_col = get_unused_column_name(docs)
    doc_replacements = (
        sparse_lookup(
            raw_terms.withColumn("term", lower("spelling")), disclosive_terms, ["term"]
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(array("spelling", "replacement")).alias(replacements_col))
    )

    def redact_batch(batch: pa.RecordBatch) -> list[list]:
        texts, spans = [], []
        for text, is_null, replacements in zip(
            *batch.to_pydict().values(), strict=True
        ):
            text, text_spans = _redact_text(
                text, find_mentions(text), dict(replacements or ())
            )
            texts.append(None if is_null else text)
            spans.append(text_spans)
        return [texts, spans]

    return extend(
        left_join_results(docs, materialize(doc_replacements)),
        [sanitize_text(), isnull("text").alias("is_null"), replacements_col],
        redact_batch,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    ).drop(replacements_col)


def find_disclosive_terms(
    docs: DataFrame,
    find_mentions: MentionFinder,
    max_disclosure: float,
    min_contexts: int,
) -> DataFrame:
    """Return each lowercase ``term`` above the ``disclosure`` threshold, with its ``replacement``.

    Disclosure is the largest fraction of any entity's information content that the term reveals. A
    term and an entity co-occur in any document containing both, regardless of distance. To avoid
    false positives from rare words, they must co-occur in at least ``min_contexts`` distinct texts;
    exact duplicates do not count towards this. A term is generalised to its prefix, e.g. ``kow*``,
    unless the terms with that prefix are collectively disclosive, in which case it is removed.
    """
    texts = select_keyed_texts(docs).drop("doc")
    # Add 1 to the count so that an entity found in every document has non-zero information content.
    entity_bits = log2((docs.count() + 1) / col("with_entity"))
    # A pair occurs in no more documents than its entity, so a term with a document frequency above
    # this bound cannot exceed the disclosure threshold and is never paired with that entity.
    max_doc_freq = ceil(
        col("with_entity") * F.pow(2, (1 - max_disclosure) * entity_bits)
    )
    mentions = _find_recurring_entities(texts, find_mentions, min_contexts)
    mentions = materialize(mentions.withColumn("most_with_term", max_doc_freq))
    (global_max_doc_freq,) = mentions.agg(F.max("most_with_term")).first()

    term = explode(_terms_and_generalisations(col("text"))).alias("term")
    term_counts = materialize(
        texts.select(term)
        .groupBy("term")
        .agg(count("*").alias("with_term"))
        .filter(col("with_term").between(min_contexts, global_max_doc_freq))
    )
    is_candidate = col("with_term") <= col("most_with_term")
    doc_freq_limits = mentions.groupBy("digest").agg(
        F.max("most_with_term").alias("most_with_term")
    )
    # Texts can be many times larger in memory than on disk, so the planner must not broadcast them.
    distinct_texts = (
        sift(texts, mentions, ["digest"]).dropDuplicates(["digest"]).hint("merge")
    )
    text_terms = distinct_texts.join(doc_freq_limits, "digest").select(
        "digest", "most_with_term", term
    )
    text_terms = (
        sparse_lookup(text_terms, term_counts, ["term"])
        .filter(is_candidate)
        .drop("most_with_term")
    )
    cooccurrences = (
        lookup(text_terms, mentions, ["digest"], "inner", condition=is_candidate)
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("contexts"))
        .filter(col("contexts") >= min_contexts)
    )

    undisclosed_bits = log2(col("with_term") / col("with_both"))
    disclosive_terms = materialize(
        cooccurrences.groupBy("term")
        .agg(F.max(1 - undisclosed_bits / entity_bits).alias("disclosure"))
        .filter(col("disclosure") > max_disclosure)
    )
    is_prefix = col("term").endswith("*")
    unsafe_prefixes = disclosive_terms.filter(is_prefix).selectExpr(
        "term AS general", f"'{REMOVED}' AS removed"
    )
    full_terms = disclosive_terms.filter(~is_prefix).withColumn(
        "general", _generalise_term(col("term"))
    )
    replacement = coalesce("removed", "general", lit(REMOVED)).alias("replacement")
    return lookup(full_terms, unsafe_prefixes, ["general"]).select(
        "term", "disclosure", replacement
    )


def _find_recurring_entities(
    texts: DataFrame, find_mentions: MentionFinder, min_contexts: int
) -> DataFrame:
    """Find the entities that occur in at least ``min_contexts`` distinct texts.

    Returns one row per ``entity`` and text ``digest``, with the text's number of ``copies`` and the
    entity's document frequency as ``with_entity``. Entities that occur in exactly the same texts,
    e.g. in an address list, have identical disclosure scores, so only one representative is kept.
    """

    def extract_entities(batch: pa.RecordBatch) -> list[tuple]:
        rows = [
            (digest, entity)
            for digest, text in zip(*batch.to_pydict().values(), strict=True)
            for entity in {
                f"{mention.kind}:{mention.entity}" for mention in find_mentions(text)
            }
        ]
        return list(zip(*rows, strict=True))

    mentions = materialize(
        map_slices(texts, extract_entities, "digest bigint, entity string")
        .groupBy(xxhash64("entity").alias("entity"), "digest")
        .agg(count("*").alias("copies"))
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count("*").alias("contexts"),
            bit_xor("digest").alias("digests"),
        )
        .filter(col("contexts") >= min_contexts)
        .groupBy("digests", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup(mentions, entities.drop("digests"), ["entity"], "inner")


def _generalise_term(term: Column) -> Column:
    """Return the term's prefix followed by ``*``, or null if the prefix is the whole term."""
    prefix = substring(term, 1, GENERALISED_PREFIX_LENGTH)
    return when(prefix != term, concat(prefix, lit("*")))


def _terms_and_generalisations(text: Column) -> Column:
    """Return the distinct lowercase terms of a text and their generalisations."""

    def add_generalisations(terms: Column) -> Column:
        return array_union(terms, array_compact(transform(terms, _generalise_term)))

    raw_terms = array_distinct(split_terms(text))
    return let(transform(raw_terms, lambda term: lower(term)), add_generalisations)


def _redact_text(
    text: str, mentions: list[Mention], replacements: Mapping[str, str]
) -> tuple[str, list[tuple[str, int, int]]]:
    spans = [mention[:3] for mention in mentions]
    edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
    if replacements:
        masked = bytearray(len(text))
        for start, end, _ in edits:
            masked[start:end] = b"\1" * (end - start)
        for match in TERM.finditer(text):
            if match[0] in replacements and 0 in masked[match.start() : match.end()]:
                spans.append(("term", *match.span()))
                edits.append((*match.span(), replacements[match[0]]))
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]), spans
