"""The ``.warc.zst`` container: a dictionary in a skippable frame, then one frame per record.

Compressing records individually allows random access by offset. The shared dictionary recovers
most of the compression ratio that this would otherwise lose.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import zstandard

# Skippable frame magic numbers: the dictionary frame's, and the first of the 16 valid values.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
END_OF_HEADERS = b"\r\n\r\n"


def skippable_header(magic: int, size: int) -> bytes:
    """Return the 8-byte header of a skippable frame with ``size`` bytes of content."""
    return struct.pack("<II", magic, size)


def build_dictionary(samples: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary on sample records, or return empty bytes if there are too few."""
    size = min(max_bytes, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, list(samples), k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def pack_archives(
    records: Iterable[bytes], dictionary: bytes, level: int, archive_bytes: int
) -> Iterator[bytes]:
    """Compress records into archives, rolling over once an archive reaches ``archive_bytes``."""
    compressor = zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    dict_frame = (
        skippable_header(DICTIONARY_FRAME_MAGIC, len(compressed_dict)) + compressed_dict
        if dictionary
        else b""
    )
    frames, size = [], 0
    for record in records:
        # Copy the result to free the compressor's buffer, which is sized for the raw record.
        frames.append(bytearray(compressor.compress(record)))
        size += len(frames[-1])
        if size >= archive_bytes:
            yield b"".join([dict_frame, *frames])
            frames, size = [], 0
    if frames:
        yield b"".join([dict_frame, *frames])


def unpack_archive(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's frame offset, frame size and content. Raises on a corrupt archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from("<II", archive, offset)
        if magic & ~0xF == SKIPPABLE_FRAME_MAGIC:
            start = offset + 8
            if magic == DICTIONARY_FRAME_MAGIC:
                dictionary = bytes(archive[start : start + size])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
            offset = start + size
        else:
            size = _frame_size(archive[offset:])
            yield offset, size, decompressor.decompress(archive[offset : offset + size])
            offset += size


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into headers, keyed by lowercase name, and a body."""
    headers, _, body = message.partition(END_OF_HEADERS)
    fields = (
        line.partition(":")
        for line in headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _frame_size(frame: memoryview) -> int:
    """Compute the compressed size of a Zstandard frame (RFC 8878) from its block headers."""
    size = zstandard.frame_header_size(frame)
    is_last = False
    while not is_last:
        if size + 3 > len(frame):
            raise ValueError("the archive ends inside a record")
        header = int.from_bytes(frame[size : size + 3], "little")
        is_last = header & 1
        is_rle_block = (header >> 1) & 3 == 1
        size += 3 + (1 if is_rle_block else header >> 3)
    return size + 4 * zstandard.get_frame_parameters(frame).has_checksum
