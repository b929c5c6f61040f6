"""Test WARC round trips and the on-disk format using synthetic pages."""

from __future__ import annotations

import struct
from datetime import datetime, timezone
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows
from tramlake.llm.warc import read_archives, restore_pages, write_archives
from tramlake.llm.warc_format import pack_archives, unpack_archive
from tramlake.operators.frames import literal_frame

SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "e" * 999
HTML = [
    f"<html><nav>{generate_text('menu', 80)}</nav><p>{generate_text(n, 50)}</p></html>"
    for n in range(300)
]
PAGES = [
    *(
        (n, f"https://site.example/{n}", html)
        for n, html in enumerate([*HTML, *EDGE_CASE_TEXTS])
    ),
    *(
        (page_id, f"https://copy.example/{page_id}", LARGE)
        for page_id in (1001, 1003, 1003, 1002, None)
    ),
    *((page_id, "https://small.example/ż", SMALL) for page_id in (2001, 2002)),
    (3001, "https://tricky.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (3002, "https://long.example/", generate_text("long", 200_000)),
]
REVISIT_PAGE_IDS = {1001, 1002, None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = literal_frame(spark, PAGES, SCHEMA).coalesce(2)
    captured_at = datetime(2024, 3, 4, 5, 6, 7, tzinfo=timezone.utc)
    write_archives(
        pages_df, str(archive_dir), captured_at=captured_at, archive_bytes=30_000
    )
    return archive_dir


def test_writes_one_record_per_page_and_large_duplicates_refer_to_max_id(spark, folder):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 1003, None)
            if page_id in REVISIT_PAGE_IDS
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *record_fields)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(
        collect_sorted_rows(read_archives(spark, str(folder)), *columns), expected
    )


def test_round_trip_restores_all_pages(spark, folder):
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_same_rows(collect_sorted_rows(restore_pages(spark, str(folder))), expected)


def test_standard_zstd_decompressor_reads_whole_files_and_single_records(spark, folder):
    index_rows = read_archives(spark, str(folder), payloads=False).collect()
    files = sorted(folder.glob("*.warc.zst"))
    assert len(files) > 2 and not any(
        file.read_bytes() for file in folder.glob("*.txt")
    )
    bytes_with_dict = bytes_without_dict = 0
    for file in files:
        data = file.read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + dict_size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        file_rows = [row for row in index_rows if row.file.endswith(file.name)]
        records = [
            decompressor.decompress(data[row.offset :][: row.stored_bytes])
            for row in file_rows
        ]
        assert decompressor.stream_reader(
            data, read_across_frames=True
        ).read() == b"".join(records)
        for row, record in zip(file_rows, records, strict=True):
            header, block = record.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2024-03-04T05:06:07Z" in header
            )
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
            if row.page_id in range(len(HTML)):
                bytes_with_dict += row.stored_bytes
                bytes_without_dict += len(zstandard.compress(record))
    assert bytes_with_dict < 0.6 * bytes_without_dict


def test_write_sanitizes_urls_and_refuses_to_overwrite_directory(spark, tmp_path):
    pages_df = literal_frame(
        spark, [(1, None, "a"), (2, "x\r\nPage-ID: 9", "b")], SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "few"))
    restored = collect_sorted_rows(restore_pages(spark, str(tmp_path / "few")))
    assert restored == [(1, "about:blank", "a"), (2, "x%20%20Page-ID:%209", "b")]
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, str(tmp_path / "few"))


def test_unpack_raises_on_corrupted_archive():
    (archive,) = pack_archives(
        [generate_text(1, 100).encode()], b"", level=3, archive_bytes=1
    )
    bit_flipped = archive[:-9] + bytes([archive[-9] ^ 1]) + archive[-8:]
    for corrupted in (archive[:-20], archive[:9], bit_flipped):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(unpack_archive(memoryview(corrupted)))
