"""Test every query and the pipeline on an edge-case corpus and an empty corpus."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows, side_by_side
from tramlake.llm import queries
from tramlake.llm.documents import read_table
from tramlake.storage.workspace import materialize

COLUMNS = {
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "repeated_passages": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "rule_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "token_digests": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "personal_data_spans": "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    "benchmark_leaks": "doc_id:bigint,contaminated:boolean",
    "predicted_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "near_duplicates": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    "page_texts": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "archived_pages": "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
}
CONFLICTING_COLUMNS = (
    """score doc digest node leaks contaminated spans token_ids kept size payload count
    original quality held_out _row _salt _word _spare0 _other1""".split()
)

BENCHMARK_ITEM = generate_text("item", 30)
# Synthetic data: clean text, corrupted text, duplicates, a benchmark leak and an email address.
TEXTS = [generate_text(n, 150) for n in range(40)]
TEXTS += [generate_text(n, 150).upper().replace(" ", "!! ") for n in range(40, 60)]
TEXTS += [
    TEXTS[5],
    replace_random_words(TEXTS[6], 1, 1),
    f"{generate_text(62, 120)} {BENCHMARK_ITEM}",
]
TEXTS += [f"{generate_text(63, 150)} ann@mail.example"]
ROWS = with_edge_case_rows(TEXTS)


def tables() -> dict[str, pa.Table]:
    ids, texts = zip(*ROWS, strict=True)
    nullable_strings = [None if n % 7 == 0 else "en" for n in range(len(ids))]
    text_lengths = [text and len(text) or None for text in texts]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(ids))
    metadata = {
        "lang": nullable_strings,
        "source": nullable_strings,
        "n_chars": text_lengths,
    }
    quality_labels = [1] * 40 + [0] * 21 + [None]
    return {
        "documents": pa.table(
            {"doc_id": ids, "text": texts, **metadata, **extra_columns}
        ),
        "pages": pa.table(
            {
                "page_id": ids,
                "url": nullable_strings,
                "html": texts,
                "text": nullable_strings,
                **extra_columns,
            }
        ),
        "labels": pa.table(
            {"doc_id": [*range(60), None, 0], "quality": quality_labels}
        ),
        "benchmark": pa.table({"item_id": [None, 2], "text": [BENCHMARK_ITEM, None]}),
    }


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    empty_tables = {name: table.slice(0, 0) for name, table in tables().items()}
    return {
        "odd": write_corpus(tmp_path_factory.mktemp("odd"), **tables()),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), **empty_tables),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    def check_query(query_name: str, corpus_name: str) -> None:
        result_df = getattr(queries, query_name)(spark, folders[corpus_name])
        assert result_df.schema.simpleString().startswith(
            f"struct<{COLUMNS[query_name]}"
        )
        assert "Cartesian" not in get_physical_plan(
            result_df
        ) and "NestedLoop" not in get_physical_plan(result_df)
        expected = Counter(id_ for id_, _ in ROWS if corpus_name == "odd")
        assert Counter(row[0] for row in result_df.collect()) == expected

    with side_by_side(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize(
    "case", [(n, f) for f in ("odd", "empty") for n in COLUMNS], ids="-".join
)
def test_query_returns_expected_schema_and_preserves_rows(outcomes, case):
    outcomes[case].result()


def test_each_stage_handles_target_rows_and_preserves_clean_documents(spark, folders):
    docs = read_table(spark, folders["odd"], "documents")
    input_dtypes = docs.dtypes
    snapshots = [dict(enumerate(TEXTS))]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert collect_sorted_rows(docs.select(*CONFLICTING_COLUMNS).distinct()) == [
            ("mine",) * len(CONFLICTING_COLUMNS)
        ]
        docs = materialize(stage(spark, docs, folders["odd"]))
        snapshots.append(
            dict(
                collect_sorted_rows(
                    docs.filter(f"doc_id < {len(TEXTS)}"), "doc_id", "text"
                )
            )
        )
    dropped_ids = [
        sorted(before.keys() - after.keys())
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [list(range(40, 60)), [60, 61], [62], [], []]
    assert all(snapshots[-1][n] == TEXTS[n] for n in range(3, 40))
    (masked,) = docs.filter("doc_id = 63").collect()
    assert masked.text == f"{generate_text(63, 150)} [EMAIL]" and masked.n_chars == len(
        masked.text
    )
    assert masked.decoded.endswith("email</w> ]</w>") and masked.n_tokens == len(
        masked.token_ids
    )
    assert docs.filter("doc_id = 1").count() == 1


def test_pipeline_handles_empty_corpus(spark, folders):
    result_df = corpus_pipeline.run(spark, folders["empty"])
    assert result_df.isEmpty() and "token_ids" in result_df.columns
