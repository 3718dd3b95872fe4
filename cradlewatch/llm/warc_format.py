"""The Zstandard web archive binary format: one WARC 1.1 record (ISO 28500) per frame.

An archive may start with a skippable frame containing the dictionary for all other frames.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# The maximum size of a single value in a Spark row.
MAX_RECORD_BYTES = 2**31 - 1

_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_RUN_LENGTH_BLOCK = 1
_CHUNK_BYTES = 2**16

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD_NAME = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class Record(NamedTuple):
    """The parsed contents of the frame at ``offset``, or an ``error`` if the frame is invalid."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding ``Content-Length``."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.compress(dictionary.as_bytes())
    return struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(content)) + content


def padding_header(size: int) -> bytes:
    """Return a skippable frame header that tells readers to skip the next ``size`` bytes."""
    return struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGIC, size)


def read_records(
    archive: bytes, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield the records in an archive. After a corrupt frame, resume at the next frame."""
    view = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        try:
            magic = int.from_bytes(view[offset : offset + 4], "little")
            if magic & ~0xF == _SKIPPABLE_MAGIC:
                end = _check_bounds(
                    view,
                    offset
                    + 8
                    + int.from_bytes(view[offset + 4 : offset + 8], "little"),
                )
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _make_decompressor(
                        archive[offset + 8 : end], max_record_bytes
                    )
                offset = end
                continue
            end = _find_frame_end(view, offset)
            content = _decompress_frame(
                decompressor, view[offset:end], max_record_bytes
            )
        except (ValueError, zstandard.ZstdError) as exc:
            yield Record(offset, error=str(exc))
            next_offset = archive.find(_FRAME_MAGIC, offset + 1)
            offset = next_offset if next_offset >= 0 else len(archive)
            continue
        try:
            yield Record(offset, *_parse_record(content))
        except ValueError as exc:
            yield Record(offset, error=str(exc))
        offset = end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: memoryview, max_bytes: int
) -> bytes:
    """Decompress a frame in chunks, enforcing ``max_bytes`` to stop decompression bombs."""
    stream = decompressor.stream_reader(frame)
    chunks = []
    total_bytes = 0
    while chunk := stream.read(_CHUNK_BYTES):
        if (total_bytes := total_bytes + len(chunk)) > max_bytes:
            raise ValueError(f"the frame holds more than {max_bytes} bytes")
        chunks.append(chunk)
    return b"".join(chunks)


def _make_decompressor(dictionary: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), memoryview(dictionary), max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _check_bounds(view: memoryview, end: int) -> int:
    if end > len(view):
        raise ValueError("the archive ends inside a frame")
    return end


def _find_frame_end(view: memoryview, start: int) -> int:
    """Find a frame's end offset by scanning its block headers (RFC 8878)."""
    if view[start : start + 4] != _FRAME_MAGIC:
        raise ValueError("no Zstandard frame starts here")
    header = view[start : start + 18]
    offset = start + zstandard.frame_header_size(header)
    is_last = False
    while not is_last:
        block_header = int.from_bytes(
            view[offset : _check_bounds(view, offset + 3)], "little"
        )
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        offset += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else size)
    return _check_bounds(
        view, offset + 4 * zstandard.get_frame_parameters(header).has_checksum
    )


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record, returning its headers (keyed by lowercase name) and payload."""
    raw_headers, separator, rest = content.partition(_BLANK_LINE)
    if not separator:
        raise ValueError("the headers do not end")
    headers = _parse_headers(raw_headers.decode())
    length = int(headers["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise ValueError(
            f"the record does not end after its Content-Length of {length}"
        )
    payload = block = rest[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    _check_digest(headers, "warc-block-digest", block)
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *fields = _HEADER_FOLD.sub(" ", header_text).split("\r\n")
    if version not in _VERSIONS:
        raise ValueError(f"unknown version {version[:20]!r}")
    headers: dict[str, str] = {}
    for field in fields:
        name, colon, value = field.partition(":")
        if not colon or not _FIELD_NAME.fullmatch(name):
            raise ValueError(f"malformed header {field[:40]!r}")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _REQUIRED_FIELDS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise ValueError(f"{name} is missing or malformed")
    for name in _FIELDS_BY_TYPE.get(headers["warc-type"], ()):
        if name not in headers:
            raise ValueError(f"{name} is missing")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise ValueError(f"{name} does not match")
