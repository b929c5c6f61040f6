"""Read and write web pages as dictionary-compressed WARC 1.1 archives.

Deduplication and record serialization run in Spark; Python workers only compress the records.
File I/O uses Spark's own writer and reader, so any file system is supported and failed or
duplicate task attempts leave no orphaned archives.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    md5,
    pmod,
    regexp_replace,
    struct,
    substring,
    when,
    xxhash64,
)

from tramlake.llm.batches import (
    MEGABYTE,
    arrow_schema,
    to_record_batch,
    limit_arrow_batch_size,
)
from tramlake.llm.documents import left_join_results
from tramlake.llm.warc_format import (
    END_OF_HEADERS,
    SKIPPABLE_FRAME_MAGIC,
    build_dictionary,
    pack_archives,
    skippable_header,
    split_headers,
    unpack_archive,
)
from tramlake.operators.joins import lookup, sift
from tramlake.storage.files import Folder
from tramlake.storage.workspace import materialize

SUFFIX = ".warc.zst"
DEFAULT_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
SAMPLE_BYTES = 16 * 1024
RECORD_SCHEMA = (
    "file string, offset bigint, stored_bytes bigint, record_type string, record_id string,"
    " page_id bigint, url string, refers_to bigint, refers_to_record string,"
    " payload_bytes bigint, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_records: int = 1000,
    dictionary_bytes: int = 110 * 1024,
    level: int = 3,
    archive_bytes: int = 32 * MEGABYTE,
) -> None:
    """Write one record per page to a new ``folder``, with the UTF-8 ``html`` as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a ``response``, and the others as ``revisit`` records that refer to it. Rows
    tied for that id are all responses, and null ids sort lowest. Null HTML becomes an empty
    payload. A null URL is written as ``about:blank``, and whitespace in a URL as ``%20``.

    The dictionary is trained on the first 16 kB of at most ``dictionary_records`` uniformly sampled
    records. ``captured_at`` sets the record timestamp and defaults to the current time.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = _prepare_captures(pages)
    metadata = materialize(captures.drop("payload"))
    originals = (
        metadata.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    joined = left_join_results(
        captures, materialize(originals), [col("digest"), col("size")]
    )
    dictionary = build_dictionary(
        _sample_records(pages, metadata.count(), dictionary_records, date),
        dictionary_bytes,
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        for archive in pack_archives(records, dictionary, level, archive_bytes):
            # The text writer appends a newline to each row; wrap it in a one-byte skippable frame.
            yield pa.record_batch(
                {"archive": [archive + skippable_header(SKIPPABLE_FRAME_MAGIC, 1)]}
            )

    archives = joined.select(_serialize_record(date)).mapInArrow(
        compress, "archive binary"
    )
    archives.selectExpr("STRING(archive)").write.option("maxRecordsPerFile", 1).text(
        folder, "none"
    )
    output_folder = Folder(spark, folder)
    # Skip empty files: Spark's first task writes a file even if it has no rows.
    for name in filter(output_folder.size, output_folder.matches("part-*.txt")):
        output_folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records in a folder's archives as ``RECORD_SCHEMA`` rows.

    Each task reads a few files. The size and SHA-1 digest of a response are computed from its
    payload. A revisit has no payload and reports the size and digest of the record it refers to.
    With ``payloads=False`` the result is an index of the archives. A corrupt archive fails the job.
    """
    limit_arrow_batch_size(spark)
    schema = arrow_schema(RECORD_SCHEMA)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for offset, size, record in unpack_archive(memoryview(content.as_buffer())):
                if parsed := _parse_record(record, payloads):
                    rows.append((path.as_py(), offset, size, *parsed))
                if (batch_bytes := batch_bytes + len(record)) > 8 * MEGABYTE:
                    yield to_record_batch(list(zip(*rows)), schema)
                    rows, batch_bytes = [], 0
        yield to_record_batch(list(zip(*rows)), schema)

    files = spark.read.load(folder, format="binaryFile", pathGlobFilter=f"*{SUFFIX}")
    return files.select("path", "content").mapInArrow(unpack, RECORD_SCHEMA)


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and ``html``, resolving revisits to responses."""
    revisits = read_archives(spark, folder, payloads=False).filter(
        "record_type = 'revisit'"
    )
    revisits = materialize(
        revisits.selectExpr("page_id", "url", "refers_to_record AS record_id")
    )
    responses = read_archives(spark, folder).filter("record_type = 'response'")
    originals = sift(responses.select("record_id", "payload"), revisits, ["record_id"])
    originals = originals.dropDuplicates(["record_id"])
    resolved_revisits = lookup(revisits, originals, ["record_id"])
    columns = ["page_id", "url", "STRING(payload) AS html"]
    return responses.selectExpr(*columns).union(resolved_revisits.selectExpr(*columns))


def _prepare_captures(pages: DataFrame) -> DataFrame:
    url = regexp_replace(col("url").cast("string"), r"[\x00-\x20]", "%20")
    return pages.select(
        col("page_id").cast("bigint"),
        coalesce(url, lit(DEFAULT_URL)).alias("url"),
        expr("BINARY(IFNULL(STRING(html), '')) AS payload"),
    ).withColumns({"digest": F.sha1("payload"), "size": length("payload")})


def _sample_records(
    pages: DataFrame, n_pages: int, limit: int, date: str
) -> list[bytes]:
    is_sampled = pmod(xxhash64("page_id", "url"), n_pages // limit + 1) == 0
    null_original = lit(None).cast("struct<page_id: bigint, url: string>")
    sample = _prepare_captures(pages.filter(is_sampled)).withColumn(
        "original", null_original
    )
    prefixes = sample.select(
        substring(_serialize_record(date), 1, SAMPLE_BYTES).alias("record")
    )
    hash_ordered = prefixes.orderBy(xxhash64("record")).limit(limit)
    return [bytes(record) for (record,) in hash_ordered.collect()]


def _serialize_record(date: str) -> Column:
    """Serialize a capture as a binary WARC record, omitting null header fields."""
    is_revisit = expr(
        "original.page_id IS NOT NULL AND NOT original.page_id <=> page_id"
    )
    original = when(is_revisit, col("original"))
    http_headers = concat(
        lit(HTTP_HEADERS), col("size").cast("string"), lit("\r\n\r\n")
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original.page_id, original.url, date)
        ),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": original.page_id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    headers = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_headers)
    return concat(headers.cast("binary"), body, lit(END_OF_HEADERS)).alias("record")


def _record_id(page_id: Column, url: Column, date: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name = concat_ws(" ", page_id.cast("string"), url, "digest", lit(date))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _parse_record(record: bytes, with_payload: bool) -> tuple | None:
    """Parse a record into the ``RECORD_SCHEMA`` columns from ``record_type`` onward.

    Returns None for record types other than response and revisit.
    """
    headers, body = split_headers(record)
    if (record_type := headers["warc-type"]) not in ("response", "revisit"):
        return None
    http_headers, payload = split_headers(body[: int(headers["content-length"])])
    if record_type == "response":
        payload_fields = (
            len(payload),
            sha1(payload).hexdigest(),
            payload if with_payload else None,
        )
    else:
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload_fields = _number(http_headers.get("content-length")), digest, None
    id_fields = (
        headers["warc-record-id"],
        _number(headers.get("page-id")),
        headers.get("warc-target-uri"),
    )
    reference_fields = _number(headers.get("refers-to-page-id")), headers.get(
        "warc-refers-to"
    )
    return record_type, *id_fields, *reference_fields, *payload_fields


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)
