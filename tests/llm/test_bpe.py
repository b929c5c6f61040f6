"""Test BPE merges against brute force, and encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    digest,
    documents,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tramlake.llm.bpe import Tokenizer, decode_documents, encode_documents
from tramlake.llm.merge_tree import Merges
from tramlake.llm.queries import TOKENIZER_FILE, token_digests, load_word_tokenizer
from tramlake.llm.words import sizes_to_offsets
from tramlake.operators.frames import literal_frame

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "'",
        "!",
        "The",
        "42",
    ),
    *" \n\u00a0\u2028\x1f\x85\u200b\u0301\u0323\u0338Σİǅſ½한😀>",
]
# Unicode versions differ on recently added letters and combining marks.
STABLE_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs", "Mc", "Mn"])


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load_word_tokenizer()


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def round_trip(
    library: tokenizers.Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("n_pieces", [12, 600], ids=["one by one", "in step"])
def test_merges_leftmost_lowest_rank_pair_first(n_pieces):
    rng = Random(n_pieces)
    pairs = dict.fromkeys(
        (rng.randrange(2 + n // 3), rng.randrange(3)) for n in range(40)
    )
    merges = rng.sample([(*pair, 3 + n) for n, pair in enumerate(pairs)], len(pairs))
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    pieces = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 70)) for _ in range(n_pieces)]
    tokens, offsets = Merges(merges).apply(
        np.concatenate(pieces), sizes_to_offsets(list(map(len, pieces)))
    )
    for piece, (start, end) in zip(pieces, pairwise(offsets), strict=True):
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(pairwise(piece))
            if pair in ranks
        ]:
            rank, index = min(candidates)
            piece[index : index + 2] = [merges[rank][2]]
        assert tokens[start:end].tolist() == piece


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | STABLE_CHARACTERS).map("".join),
        max_size=3,
    )
)
def test_encode_and_decode_match_tokenizers_library(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist(), strict=True)
    assert list(actual) == [round_trip(library, text) for text in texts]


def test_encodes_edge_case_rows_without_truncation_or_shuffle(
    spark, tokenizer, library
):
    rows = with_edge_case_rows(
        [
            generate_text(1, 20_000, "fr"),
            generate_text(2, 3000).replace(" ", "").replace(",", ""),
        ]
    )
    encoded_df = encode_documents(documents(spark, rows), tokenizer)
    decoded_df = decode_documents(encoded_df, tokenizer)
    assert "Exchange" not in get_physical_plan(decoded_df)
    expected = [(id_, *round_trip(library, text)) for id_, text in rows]
    assert_same_rows(
        collect_sorted_rows(decoded_df, "doc_id", "token_ids", "decoded"), expected
    )


def test_readable_decoding_returns_normalised_text_and_skips_unknown_ids(
    spark, tokenizer
):
    (ids,) = tokenizer.encode(
        pa.array(["Żółć  isn't\n😀!<|endoftext|>Next"])
    ).to_pylist()
    tokens_df = literal_frame(
        spark, [[[-1, *ids, None, 10**6]], [None]], "token_ids array<int>"
    )
    decoded = collect_sorted_rows(
        decode_documents(tokens_df, tokenizer, readable=True), "decoded"
    )
    assert decoded == [("",), ("żółć isn 't 😀! <|endoftext|> next",)]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="with word ends"):
        Tokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_sample_corpus_digests_match_tokenizers_library(spark, data_dir, library):
    expected = []
    for id_, text in read_sample_rows(
        data_dir / "sf0.001", "documents", "doc_id", "text"
    ):
        ids, decoded = round_trip(library, text)
        expected.append(
            (id_, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded))
        )
    assert_same_rows(
        collect_sorted_rows(token_digests(spark, str(data_dir / "sf0.001"))), expected
    )
