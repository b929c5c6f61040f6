"""Exact substring deduplication across documents, using one FM-index per shard.

Searching every document in every shard would be quadratic, so the data is sharded by content:

1. The *anchor* (minimizer) of a word window is the smallest hash of its phrases (word n-grams).
   Identical windows share an anchor, and adjacent windows usually do, so a document splits into
   overlapping *segments* with one anchor each. Segments whose anchor occurs in no other document
   are skipped.
2. A shard is a range of anchors. It indexes each distinct segment once, under its first document.
3. Segments from later documents are streamed through that index. Wherever their matching
   statistics reach the window length, the interval is reported and removed from the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, sort_array, struct, xxhash64

from tramlake.llm.batches import (
    MEGABYTE,
    arrow_schema,
    to_record_batch,
    extend,
    map_slices,
    slice_batches,
)
from tramlake.llm.documents import (
    DOCUMENT_KEY,
    left_join_results,
    select_keyed_texts,
    sanitize_text,
    with_texts,
)
from tramlake.llm.expressions import WHITE_SPACE
from tramlake.llm.fm_index import FMIndex
from tramlake.llm.words import PhraseHasher, enumerate_runs, hash_words, split_words
from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import lookup, sparse_lookup
from tramlake.storage.workspace import materialize

SEGMENT_SCHEMA = (
    "doc bigint, digest bigint, anchor bigint, content bigint, start int, length int"
)
SEGMENT_TEXT_SCHEMA = (
    "anchor bigint, content bigint, first_doc bigint, last_doc bigint, text string"
)
MATCH_SCHEMA = "anchor bigint, content bigint, first_doc bigint, in_first boolean, skip int, words int"

SHARD_BYTES = 6 * MEGABYTE
WORD_AND_SPACE = re.compile(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*")


def remove_repeated_passages(
    docs: DataFrame, *, window_words: int = 50, pieces_per_anchor: int = 1000
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, so the first occurrence of a passage is retained, as are repeats within a
    document or under the same id. Retained words keep their trailing whitespace. Null text becomes
    an empty string.

    Adds ``n_words`` (before removal), ``n_removed``, and the ``removed`` ranges of word positions.
    ``pieces_per_anchor`` bounds memory usage per shard and does not affect the result.
    """
    repeats = find_repeated_intervals(docs, window_words, pieces_per_anchor)
    ranges = sort_array(collect_set(struct("start", "end"))).alias("removed")
    return extend(
        left_join_results(
            docs, materialize(repeats.groupBy(*DOCUMENT_KEY).agg(ranges))
        ),
        [sanitize_text(), "removed"],
        _remove_ranges,
        "text string, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>",
    )


def find_repeated_intervals(
    docs: DataFrame, window_words: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the word ranges ``start:end`` that occur in an earlier document, by document key.

    Ranges may overlap.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    segments = _find_shared_segments(docs, window_words, pieces_per_anchor)
    first = F.min(struct(*DOCUMENT_KEY, "start", "length")).alias("first")
    distinct = segments.groupBy("anchor", "content").agg(
        first, F.max("doc").alias("last_doc")
    )
    segments_by_doc = _group_segments_by_document(
        distinct.select("*", "first.*"), docs, "anchor", "content", "last_doc"
    )
    match_schema = arrow_schema(MATCH_SCHEMA)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_anchor(batches):
            yield to_record_batch(
                _find_longest_matches(shard, window_words), match_schema
            )

    by_anchor = map_slices(
        segments_by_doc, _extract_segment_texts, SEGMENT_TEXT_SCHEMA
    ).repartition("anchor")
    matches = materialize(
        by_anchor.sortWithinPartitions("anchor").mapInArrow(search, MATCH_SCHEMA)
    )
    return (
        lookup(segments, matches, ["anchor", "content"], "inner")
        .filter("IF(in_first, doc = first_doc, doc > first_doc)")
        .selectExpr(
            *DOCUMENT_KEY, "start + skip AS start", "start + skip + words AS end"
        )
    )


def _find_shared_segments(
    docs: DataFrame, window: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the segments whose anchor occurs in multiple documents.

    Short phrases produce fewer segments but can cause skew: exact duplicates take no extra space
    in a shard, whereas a common phrase in many different contexts would overflow it. Segments with
    a skewed anchor are split again using longer phrases. The final pass hashes the whole window as
    its own anchor, which cannot be skewed.
    """
    finalized, texts = [], select_keyed_texts(docs)
    for phrase in sorted({max(window // 3, 1), window - window // 6, window}):
        candidates = map_slices(
            texts,
            partial(_build_segments, window=window, phrase=phrase),
            SEGMENT_SCHEMA,
        )
        segments = _filter_shared_anchors(candidates, pieces_per_anchor)
        if phrase == window or segments.filter("crowded").isEmpty():
            break
        first_occurrences, duplicates = _split_first_occurrences_and_duplicates(
            segments.filter("crowded")
        )
        finalized += [segments.filter("NOT crowded"), duplicates]
        texts = _group_segments_by_document(first_occurrences, docs, "anchor")
    return union_by_name([*finalized, segments])


def _split_first_occurrences_and_duplicates(
    segments: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return each segment's rows in its first document, and all rows of multi-document segments.

    Each multi-document segment gets a dedicated anchor. A later duplicate only needs that segment
    in its shard, so only the first occurrence has to be split again.
    """
    doc_range = struct(F.min("doc").alias("first"), F.max("doc").alias("last")).alias(
        "holders"
    )
    keys = ["anchor", "content"]
    segments = materialize(
        lookup(segments, segments.groupBy(*keys).agg(doc_range), keys, "inner")
    )
    duplicates = segments.filter("holders.first < holders.last").withColumn(
        "anchor", xxhash64(*keys)
    )
    return segments.filter("doc = holders.first"), duplicates.drop("holders")


def _filter_shared_anchors(segments: DataFrame, pieces_per_anchor: int) -> DataFrame:
    """Keep segments whose anchor spans multiple documents; flag skewed anchors as ``crowded``."""
    segments = materialize(segments)
    is_shared = expr("MIN(doc) < MAX(doc) AS shared")
    # Each distinct segment sets one bit in a 64-bit bitmap. This distinguishes a few distinct
    # values from hundreds without an extra shuffle.
    n_bits_set = expr("BIT_COUNT(BIT_OR(SHIFTLEFT(1L, INT(content & 63))))")
    is_high_cardinality = n_bits_set > min(pieces_per_anchor // 16, 63)
    is_skewed = ((count("*") > pieces_per_anchor) & is_high_cardinality).alias(
        "crowded"
    )
    anchors = segments.groupBy("anchor").agg(is_shared, is_skewed).filter("shared")
    anchors = materialize(anchors.drop("shared"))
    return materialize(sparse_lookup(segments, anchors, ["anchor"]), replacing=segments)


def _group_segments_by_document(
    segments: DataFrame, docs: DataFrame, *columns: str
) -> DataFrame:
    """Collect the segments into one array per document and join the document's text."""
    segment_array = collect_set(struct("start", "length", *columns)).alias("pieces")
    return with_texts(
        materialize(segments.groupBy(*DOCUMENT_KEY).agg(segment_array)), docs
    )


def _flatten_segments(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten a ``_group_segments_by_document`` batch into each segment's row index and fields."""
    row, _ = enumerate_runs(pc.list_value_length(batch["pieces"]).to_numpy())
    return [row, *(field.to_numpy() for field in batch["pieces"].flatten().flatten())]


def _enumerate_windows(
    batch: pa.RecordBatch, n_words: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return each window's row index, start, offset within its segment and previous anchor.

    If the batch has a ``pieces`` column, only windows within those segments are included.
    """
    if "pieces" not in batch.schema.names:
        row, start = enumerate_runs(np.maximum(n_words - window + 1, 0))
        return [row, start, start, np.zeros_like(start)]
    row, start, length, anchor = _flatten_segments(batch)
    segment, offset = enumerate_runs(length - window + 1)
    return [row[segment], start[segment] + offset, offset, anchor[segment]]


def _build_segments(batch: pa.RecordBatch, window: int, phrase: int) -> list:
    words = split_words(batch["text"])
    row, start, offset, prev_anchors = _enumerate_windows(
        batch, np.diff(words.bounds), window
    )
    if not len(row):
        return []
    word_idx = words.bounds[row] + start
    phrases_per_window = window - phrase + 1
    hash_phrases = PhraseHasher(hash_words(words))
    phrase_hashes = hash_phrases(np.arange(len(words.starts) - phrase + 1), phrase)
    anchors = (
        _sliding_minimum(phrase_hashes, phrases_per_window)[word_idx].view(np.int64)
        ^ prev_anchors
    )

    # Cap segments at phrases_per_window windows; only periodic text keeps an anchor for longer.
    run_starts = np.flatnonzero((offset == 0) | (anchors != np.roll(anchors, 1)))
    run, chunk_idx = enumerate_runs(
        -(-np.diff(run_starts, append=len(word_idx)) // phrases_per_window)
    )
    first = run_starts[run] + chunk_idx * phrases_per_window
    length = np.diff(first, append=len(word_idx)) + window - 1
    hashes = anchors[first], hash_phrases(word_idx[first], length).view(np.int64)
    return [
        *(batch[name].take(row[first]) for name in DOCUMENT_KEY),
        *hashes,
        start[first],
        length,
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_segment_texts(batch: pa.RecordBatch) -> list:
    words = split_words(batch["text"])
    row, start, length, anchor, content_hash, last_doc = _flatten_segments(batch)
    word_idx = words.bounds[row] + start
    data = words.data.tobytes()
    ranges = zip(
        words.starts[word_idx].tolist(),
        words.ends[word_idx + length - 1].tolist(),
        strict=True,
    )
    return [
        anchor,
        content_hash,
        batch["doc"].take(row),
        last_doc,
        [data[a:b] for a, b in ranges],
    ]


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor so that no anchor spans two batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, SHARD_BYTES):
        if buffer:
            n_same_anchor = pc.equal(
                batch["anchor"], buffer[-1]["anchor"][-1]
            ).true_count
            if n_same_anchor < len(batch):
                yield pa.concat_batches([*buffer, batch.slice(0, n_same_anchor)])
                buffer, batch = [], batch.slice(n_same_anchor)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_longest_matches(shard: pa.RecordBatch, window: int) -> list:
    """Find the longest matches between a shard's segments and those of earlier documents.

    A segment is queried once for its first document, unless that is also its anchor's first
    document, and once for all later documents. It is indexed only if a later document shares its
    anchor.
    """
    first_doc = shard["first_doc"].to_numpy()
    last_doc = shard["last_doc"].to_numpy()
    _, group_starts, group_idx = np.unique(
        shard["anchor"].to_numpy(), return_index=True, return_inverse=True
    )
    indexed_rows = np.flatnonzero(
        first_doc < np.maximum.reduceat(last_doc, group_starts)[group_idx]
    )
    first_doc_rows = np.flatnonzero(
        first_doc > np.minimum.reduceat(first_doc, group_starts)[group_idx]
    )
    later_doc_rows = np.flatnonzero(last_doc > first_doc)

    words = split_words(shard["text"].take(indexed_rows))
    index = FMIndex(hash_words(words), words.bounds, first_doc[indexed_rows])
    query_rows = np.concatenate([first_doc_rows, later_doc_rows])
    words = split_words(shard["text"].take(query_rows))
    query_doc_ids = np.concatenate(
        [first_doc[first_doc_rows], last_doc[later_doc_rows]]
    )
    lengths = index.matching_statistics(hash_words(words), words.bounds, query_doc_ids)

    query_idx, offset = enumerate_runs(np.diff(words.bounds))
    in_previous_match = (offset > 0) & (np.roll(lengths, 1) > lengths)
    hits = np.flatnonzero((lengths >= window) & ~in_previous_match)
    segments = shard.select(["anchor", "content", "first_doc"]).take(
        query_rows[query_idx[hits]]
    )
    return [
        *segments.columns,
        query_idx[hits] < len(first_doc_rows),
        offset[hits],
        lengths[hits],
    ]


def _remove_ranges(batch: pa.RecordBatch) -> list:
    texts, removed = batch["text"].to_pylist(), []
    for row, spans in enumerate(batch["removed"].to_pylist()):
        merged: list[dict[str, int]] = []
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        if merged:
            words = WORD_AND_SPACE.findall(texts[row])
            for span in merged:
                words[span["start"] : span["end"]] = [""] * (
                    span["end"] - span["start"]
                )
            texts[row] = "".join(words)
        removed.append(merged)
    n_removed = [
        sum(span["end"] - span["start"] for span in merged) for merged in removed
    ]
    return [texts, np.diff(split_words(batch["text"]).bounds), n_removed, removed]
