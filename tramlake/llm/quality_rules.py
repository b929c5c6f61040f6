"""Rule-based filtering: remove per-host boilerplate and reject documents with little other content.

Uses only built-in Spark functions. Counting shuffles line hashes rather than the lines themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tramlake.llm.documents import (
    DOCUMENT_KEY,
    left_join_results,
    document_key,
    get_unused_column_name,
    sanitize_text,
)
from tramlake.llm.expressions import (
    WHITE_SPACE,
    let,
    window_at,
    window_starts,
    split_words,
)
from tramlake.operators.joins import lookup, sparse_lookup
from tramlake.storage.workspace import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3
POSITION_BITS = 31


def apply_quality_rules(
    docs: DataFrame,
    *,
    host: Column | str = "source",
    max_documents: int = 3,
    max_host_share: float = 0.002,
    always_frequent_threshold: int = 100,
    min_remaining_percent: int = 50,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Remove boilerplate (see ``find_frequent_lines``) from ``text`` and add a ``kept`` flag.

    A document is rejected as ``base_failed`` if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated n-grams. It is rejected as ``depleted`` if less
    than ``min_remaining_percent`` of its words remain. Null and empty texts fail the word count
    check. Documents with a null ``host`` are grouped as a single host.

    Also adds the ``compute_text_metrics`` fields for the input text, the zero-based line numbers in
    ``removed_lines``, and ``n_words_left``.
    """
    join_keys = [*document_key(), xxhash64(host).alias("host")]
    lines = materialize(_hash_lines(docs.select(*join_keys, sanitize_text())))
    frequent_lines = materialize(
        find_frequent_lines(
            lines, max_documents, max_host_share, always_frequent_threshold
        )
    )
    removals = (
        sparse_lookup(lines, frequent_lines, ["host", "line"], "semi")
        .groupBy(*DOCUMENT_KEY, "host")
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )
    removed_indices = coalesce("removed_lines", array())
    metrics_col = get_unused_column_name(docs)
    # Use a generator so the metrics are computed once, however many filters reference them.
    with_metrics = left_join_results(docs, materialize(removals), join_keys).withColumn(
        metrics_col, explode(array(compute_text_metrics(sanitize_text())))
    )
    metric_names = with_metrics.schema[metrics_col].dataType.names
    all_lines = split(sanitize_text(), "\n")
    remaining_indices = array_except(window_starts(all_lines, 1), removed_indices)
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    is_repetitive = 100 * n_repeat_words > max_repeat_percent * n_words
    return (
        with_metrics.withColumns(
            {name: col(metrics_col)[name] for name in metric_names}
        )
        .drop(metrics_col)
        .withColumn("base_failed", (n_words < min_words) | is_repetitive)
        .withColumn(
            "n_words_left",
            n_words
            - size(split_words(_concat_selected_lines(all_lines, removed_indices))),
        )
        .withColumn(
            "depleted", 100 * col("n_words_left") < min_remaining_percent * n_words
        )
        .withColumn("kept", expr("NOT (base_failed OR depleted)"))
        .withColumns(
            {
                "text": _concat_selected_lines(all_lines, remaining_indices),
                "removed_lines": removed_indices,
            }
        )
    )


def find_frequent_lines(
    lines: DataFrame,
    max_documents: int,
    max_host_share: float,
    always_frequent_threshold: int,
) -> DataFrame:
    """Return each ``host`` and ``line`` whose ``documents`` count exceeds both maximums.

    ``max_host_share`` is ignored for lines in at least ``always_frequent_threshold`` documents,
    regardless of host size. Exact duplicates of a document count once, so that duplication alone
    does not cause all of its lines to be removed.
    """
    doc_count = count_distinct("digest")
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    candidates = lookup(
        line_counts.filter(col("documents") > max_documents),
        host_counts,
        ["host"],
        "inner",
    )
    exceeds_host_share = col("documents") > max_host_share * col("host_documents")
    return candidates.filter(
        exceeds_host_share | (col("documents") >= always_frequent_threshold)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for a text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (total word length), ``n_symbols`` (``SYMBOLS``
    matches), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    lines = F.filter(split(text, "\n"), _has_word)

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_metrics)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each non-blank line after normalising case, whitespace and numbers."""
    normalised = regexp_replace(lower("line"), "[0-9]+", "0")
    key_cols = texts.drop("text").columns
    return (
        texts.select(*key_cols, posexplode(split("text", "\n")).alias("number", "line"))
        .filter(_has_word(col("line")))
        .withColumn("line", xxhash64(split_words(normalised)))
    )


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]")


def _concat_selected_lines(lines: Column, indices: Column) -> Column:
    return let(lines, lambda arr: concat_ws("\n", transform(indices, lambda i: arr[i])))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Each n-gram's hash and position are packed into one integer, which is cheap to sort and leaves
    few candidates. Only those are then sorted and compared by text, which makes the count exact.
    """

    def pack_hash_and_position(start: Column) -> Column:
        ngram_hash = xxhash64(*window_at(words, start, REPEAT_WINDOW))
        return shiftleft(ngram_hash, POSITION_BITS).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        ngram = concat_ws(" ", *window_at(words, start, REPEAT_WINDOW))
        return struct(ngram.alias("window"), start.alias("start"))

    packed_ngrams = transform(
        window_starts(words, REPEAT_WINDOW), pack_hash_and_position
    )
    candidates = _filter_duplicate_elements(
        packed_ngrams, lambda value: shiftright(value, POSITION_BITS)
    )
    duplicates = _filter_duplicate_elements(
        transform(candidates, resolve_ngram), lambda value: value["window"]
    )
    covered_positions = transform(
        duplicates["start"], lambda i: sequence(i, i + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_elements(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements with a duplicate ``key``. Elements must sort by that key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def matches_neighbour(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbour)

    return let(sort_array(values), filter_adjacent_duplicates)
