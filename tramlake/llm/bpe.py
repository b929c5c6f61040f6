"""Turning texts into the token ids of a byte-pair vocabulary with word ends, and back.

Most words of a corpus are repeats, so a task numbers the distinct words of a few megabytes of text,
cuts only those into pieces, merges only the distinct pieces, and looks the rest up. Nothing is
shuffled.
"""

from __future__ import annotations

import json
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tramlake.llm.batches import MEGABYTE, extend
from tramlake.llm.documents import sanitize_text
from tramlake.llm.merge_tree import Merges
from tramlake.llm.words import sizes_to_offsets, string_buffers

SLICE_BYTES = 6 * MEGABYTE
TEXT_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]

# Bytes that map to their own code point in the vocabulary. The rest are mapped from U+0100 upward.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Pieces never contain whitespace, so it is a safe sentinel for word ends and special tokens.
WORD_END, SPECIAL = "\n", " "


class Tokenizer:
    """Byte-level BPE that lowercases, drops whitespace and suffixes each piece's last token.

    Reads the ``tokenizers`` library's JSON format and produces the same ids, without inserting
    special tokens, truncating or padding. Special tokens that appear in the text map to their ids.
    The library uses its own Unicode tables, so results can differ for letters newer than those
    tables, and where a combining mark added after Unicode 9 is adjacent to another.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        steps = [
            *(config["normalizer"] or {}).get("normalizers", []),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        suffix = config["model"].get("end_of_word_suffix")
        vocab = config["model"]["vocab"]
        if not suffix or [step["type"] for step in steps] != TEXT_STEPS:
            raise ValueError(
                f"{path} is not a lower-case, byte-level BPE with word ends"
            )

        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_chars = [
            chr(b if b in PRINTABLE_BYTES else 256 + non_printable.index(b))
            for b in range(256)
        ]
        self._byte_ids = np.array(
            [[vocab[c + end] for c in byte_chars] for end in ("", suffix)]
        )
        merge_pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._merges = Merges(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        self._piece = regex.compile(f"{steps[3]['pattern']['Regex']}|{WORD_END}")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._markers = {
            WORD_END: [],
            **{SPECIAL + text: [id_] for text, id_ in special_tokens.items()},
        }

        id_to_token = {id_: token for token, id_ in (vocab | special_tokens).items()}
        tokens = [id_to_token[id_] for id_ in range(len(id_to_token))]
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        token_texts = (
            f"{token} " if token in special_tokens else token.replace(suffix, " ")
            for token in tokens
        )
        self._tokens = pa.array(tokens)
        self._token_bytes = pa.array(
            [text.translate(byte_decoder).encode("latin-1") for text in token_texts]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. The input must not contain nulls."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words.flatten())
        token_ids = self._encode_words(dict_encoded.dictionary.to_pylist()).take(
            dict_encoded.indices
        )
        return _concat_lists(token_ids, words.offsets.to_numpy())

    def decode(self, token_ids: pa.ListArray, readable: bool = False) -> pa.Array:
        """Decode ids to space-separated vocabulary tokens, skipping unknown ids.

        If ``readable`` is set, return the normalized text instead, with one space between pieces.
        """
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        if not in_vocab.all():
            flat_ids = flat_ids[in_vocab]
            offsets = sizes_to_offsets(in_vocab)[offsets]
        if not readable:
            return pc.binary_join(
                _to_list_array(self._tokens.take(flat_ids), offsets), " "
            )
        byte_strings = pc.binary_join(
            _to_list_array(self._token_bytes.take(flat_ids), offsets), b""
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace").rstrip(" ") for text in byte_strings],
            pa.string(),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pieces = []
        for i, segment in enumerate(self._special.split(WORD_END.join([*words, ""]))):
            if i % 2:
                pieces.append(SPECIAL + segment)
            else:
                # Lowercasing is per character, so sigma must never take its word-final form.
                normalized = (
                    unicodedata.normalize("NFC", segment).replace("Σ", "σ").lower()
                )
                pieces += self._piece.findall(normalized)
        dict_encoded = pc.dictionary_encode(
            pa.array([*self._markers, *pieces], pa.string())
        )
        marker_token_ids = pa.array(self._markers.values(), pa.list_(pa.int32()))
        piece_token_ids = self._encode_pieces(
            dict_encoded.dictionary[len(self._markers) :]
        )
        piece_indices = dict_encoded.indices.to_numpy()[len(self._markers) :]
        token_ids = pa.concat_arrays([marker_token_ids, piece_token_ids]).take(
            piece_indices
        )
        return _concat_lists(
            token_ids, np.insert(np.flatnonzero(piece_indices == 0), 0, 0)
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        buffer_offsets, data = string_buffers(pieces)
        data = data[buffer_offsets[0] :]
        offsets = buffer_offsets - buffer_offsets[0]
        symbols = self._byte_ids[0, data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._byte_ids[1, data[last_indices]]
        token_ids, offsets = self._merges.apply(symbols, offsets)
        return _to_list_array(token_ids.astype(np.int32), offsets)


def encode_documents(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` without truncation. Null or blank text has no tokens.

    The ids are an array or, if ``packed`` is set, binary little-endian uint32 values, as stored in
    training shards. If ``decode`` is set, a ``decoded`` column is added in the same pass.
    """

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        token_ids = tokenizer.encode(batch["text"])
        columns = [
            _pack_token_ids(token_ids) if packed else token_ids,
            pc.list_value_length(token_ids),
        ]
        return [*columns, tokenizer.decode(token_ids)] if decode else columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return extend(
        docs_df,
        [sanitize_text()],
        encode_batch,
        schema + ", decoded string" * decode,
        SLICE_BYTES,
    )


def decode_documents(
    df: DataFrame, tokenizer: Tokenizer, *, readable: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column; see ``Tokenizer.decode``.

    A null array decodes to an empty string.
    """
    token_ids = col("token_ids").cast("array<bigint>")
    return extend(
        df,
        [token_ids],
        lambda batch: [tokenizer.decode(batch[0], readable)],
        "decoded string",
    )


def _to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return _to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def _pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    buffers = token_ids.offsets.to_numpy().astype(
        np.int64
    ) * 4, token_ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.large_binary(), len(token_ids), [None, *map(pa.py_buffer, buffers)]
    )
