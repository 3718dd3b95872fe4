"""Read and write Zstandard-compressed web archives (``.warc.zst``).

Reads and writes use Spark's built-in file sources, so they work on any file system that Spark
supports, and task retries do not produce duplicate records.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cradlewatch.concurrency import map_concurrently
from cradlewatch.llm import warc_format
from cradlewatch.llm.batches import MEGABYTE, slice_batches
from cradlewatch.llm.columns import text_or_empty
from cradlewatch.llm.joins import BitmapFilter, with_group_summary
from cradlewatch.sources.filesystem import Folder
from cradlewatch.workspace import materialise

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_DICTIONARY_BYTES = 32 * 1024
_MAX_CONCURRENT_RENAMES = 32
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 * MEGABYTE,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to archives of about ``archive_bytes`` in the new folder ``path``.

    The payload is UTF-8 encoded ``html``, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` (nulls last,
    ties broken arbitrarily) becomes a response record, and the rest become revisit records that
    refer to it. A null ``url`` is written as ``about:blank``; spaces and control characters in URLs
    are percent-encoded. A page is never split across archives. Empty input produces a folder with
    no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for archive in _build_archives(
            (_build_record(row, date) for row in rows), archive_bytes
        ):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    archives = _with_originals(pages, min_revisit_bytes).mapInArrow(
        compress, "archive binary"
    )
    # The text sink writes each value's bytes unchanged, followed by a line feed.
    text_df = archives.select(F.col("archive").cast("string"))
    text_df.write.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
        path
    )
    _rename_archives(Folder(pages.sparkSession, path))


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = warc_format.MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path``, returning one row per record.

    The columns are the frame's ``path`` and ``offset``, ``headers`` keyed by lowercase name,
    ``payload``, ``error``, and one column for each common header. Headers, lengths and digests are
    validated. An invalid frame produces a row with only its location and ``error``, and does not
    affect other frames. Each task holds one compressed archive of up to 2 GB in memory.

    A frame is also rejected if it decompresses to more than ``max_record_bytes``. The default is
    the maximum size of a Spark value; lower it for untrusted archives.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in warc_format.read_records(
                    content.as_py(), max_record_bytes
                ):
                    rows.append({"path": file_path, **record._asdict()})
                    buffered_bytes += 1024 + len(record.payload or b"")
                    if buffered_bytes >= 4 * MEGABYTE:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    records = files.select("path", "content").mapInArrow(
        decode, from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = F.col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("bigint"),
            "payload_digest": headers["warc-payload-digest"],
            "refers_to_record": headers["warc-refers-to"],
        }
    )


def _rename_archives(folder: Folder) -> None:
    """Rename ``.txt`` output to ``.warc.zst`` concurrently, as object store renames are slow."""

    def rename(names: list[str]) -> None:
        for name in filter(folder.size_of, names):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.zst")

    part_files = [name for name in folder.names() if name.endswith(".txt")]
    chunks = filter(
        None,
        (
            part_files[n::_MAX_CONCURRENT_RENAMES]
            for n in range(_MAX_CONCURRENT_RENAMES)
        ),
    )
    map_concurrently(folder.spark, rename, chunks, _MAX_CONCURRENT_RENAMES)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``payload``, ``page`` and, for revisits, the ``original`` page.

    Unique payloads bypass the shuffle.
    """
    df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("code", F.xxhash64("payload"))
    is_eligible = F.length("payload") >= min_revisit_bytes
    duplicate_hashes = df.where(is_eligible).groupBy("code").count().where("count > 1")
    hash_filter = BitmapFilter(
        materialise(duplicate_hashes, "repeated-payloads"), ["code"]
    )

    # The serial number distinguishes duplicate rows; materialising it keeps it stable.
    page = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url", "serial")
    numbered = hash_filter.passing(df).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    digest = F.sha2("payload", 256).alias("digest")
    candidates = materialise(
        numbered.select("payload", page.alias("page"), digest), "repeated-pages"
    )
    first_page = F.min("page").alias("first")
    joined = with_group_summary(candidates, "digest", first_page, salt="page.serial")
    original = F.when(
        is_eligible & (F.col("page.serial") != F.col("first.serial")), F.col("first")
    )
    resolved = joined.select("payload", "page", original.alias("original"))
    unique = hash_filter.stopped(df).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    return resolved.unionByName(
        unique.select("payload", page.alias("page")), allowMissingColumns=True
    )


def _build_record(row: dict, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = warc_format.sha1_base32(payload)

    def make_record_id(page_info: dict) -> str:
        name = f"{page_info['page_id']} {page_info['serial']} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def encode_uri(page_info: dict) -> str:
        return _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), page_info["url"] or "about:blank"
        )

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = encode_uri(original)
        headers["WARC-Refers-To-Date"] = date
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    return warc_format.serialize_record(headers, block)


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield archives without their final padding byte, which the text sink's line feed supplies.

    The compression dictionary is trained on the first records.
    """
    samples, buffered_bytes = [], 0
    while buffered_bytes < MEGABYTE and (record := next(records, None)):
        samples.append(record)
        buffered_bytes += len(record)
    if not samples:
        return
    dictionary = _train_dictionary(samples)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    header = warc_format.dictionary_frame(dictionary)
    trailer = warc_format.padding_header(1)
    frames, buffered_bytes = [], 0
    for record in chain(samples, records):
        if buffered_bytes >= archive_bytes:
            yield b"".join([header, *frames, trailer])
            frames, buffered_bytes = [], 0
        frames.append(compressor.compress(record))
        buffered_bytes += len(frames[-1])
    yield b"".join([header, *frames, trailer])


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    # Truncate records because a dictionary helps most at the start of each one, and repeat them
    # because the trainer requires several samples.
    samples = [record[:8192] for record in records] * -(-16 // len(records))
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8, f=16)
