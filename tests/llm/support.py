"""Helpers for small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tramlake.operators.frames import literal_frame

SYLLABLES = {
    "en": "th he in er an re on at nd st es en ing ly wh".split(),
    "de": "sch ein ung ch ie ge keit zu ver ü ä ß tz pf".split(),
    "fr": "eau ou é è que ment eux oi ai elle ç tre le".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ться щи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two\n\nwords ",
    "1234 !!! ...",
    "no\u00a0break\u2003em\x85next\x1cfile\x00nul\u200bzero",
    "ΟΔΟΣ İstanbul Straße e\u0301 漢字かな 😀👩\u200d🔧 𐐀𐐁",
    "la " * 400,
    "x" * 20_000,
]


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 4])))
        + rng.choice([""] * 8 + [",", "."])
        for _ in range(n_words)
    ]
    return " ".join(words)


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for index in Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def digest(data: str | bytes) -> str:
    """Return the SHA-256 hex digest of bytes or UTF-8 encoded text."""
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0 and append edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[1],
        (2, generate_text("same id", 70)),
        (None, texts[0]),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and any extra columns in up to three partitions."""
    schema = "doc_id bigint, text string" + (extra_schema and f", {extra_schema}")
    return literal_frame(spark, rows, schema).coalesce(3)


def write_corpus(corpus_dir: Path, **tables: pa.Table) -> str:
    """Write each table as Parquet in ``corpus_dir`` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_sample_rows(corpus_dir: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample corpus table as row tuples."""
    rows = pq.read_table(corpus_dir / f"{table}.parquet").select(columns).to_pylist()
    return [tuple(row.values()) for row in rows]
