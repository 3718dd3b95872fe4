import base64
import hashlib
import io
import random
import struct
import tracemalloc

import zstandard
from pyspark.sql import functions as F

from cradlewatch.llm.queries import archived_pages
from cradlewatch.llm.warc import read_archives, write_archives
from cradlewatch.llm.warc_format import read_records
from tests.llm.corpus import (
    collect_multiset,
    make_pages,
    generate_prose,
    with_conflicting_columns,
)

# These pages and records are synthetic, and some are intentionally malformed.
ROWS = [
    (5, "http://example.org/later", "<p>same é</p>"),
    (2, "http://example.org/first", "<p>same é</p>"),
    (None, "http://example.org/unnamed", "<p>same é</p>"),
    (3, None, None),
    (4, "http://example.org/a b\r\nWARC-Type: forged", ""),
    (6, "http://example.org/twice", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "http://example.org/twice", "\r\n\r\nWARC/1.1\r\n\r\n"),
]
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Target-URI:\r\n  http://example.org/\r\n"
    b"WARC-Block-Digest: sha256:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % hashlib.sha256(b"hello").hexdigest().encode()


def test_payloads_round_trip_across_multiple_archives(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (i, f"http://example.org/{i}", f"{i} {generate_prose(rng, 5 * i)}")
        for i in range(200)
    ]
    rows.append(
        (999, "http://example.org/long", generate_prose(rng, 100_000) + "x" * 5_000_000)
    )
    write_archives(make_pages(spark, rows), str(tmp_path / "out"), archive_bytes=20_000)
    records_df = read_archives(spark, str(tmp_path / "out"))
    actual = records_df.selectExpr(
        "page_id", "url", "CAST(payload AS STRING)", "error"
    ).collect()
    assert collect_multiset(actual) == collect_multiset((*row, None) for row in rows)
    offset_ranges = (
        records_df.groupBy("path").agg(F.max("offset") - F.min("offset")).collect()
    )
    assert 15_000 < max(offset_range for _, offset_range in offset_ranges) < 20_000
    assert len(offset_ranges) == len(list(tmp_path.glob("out/*.warc.zst")))


def test_standard_zstd_decoder_reads_archive_with_embedded_dictionary(spark, tmp_path):
    write_archives(make_pages(spark, ROWS[:1]), str(tmp_path / "out"))
    [archive] = (path.read_bytes() for path in tmp_path.glob("out/*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    assert magic == 0x184D2A5D
    assert (
        zstandard.get_frame_parameters(archive[8 + size :]).dict_id
        == dictionary.dict_id()
        != 0
    )
    decoder = zstandard.ZstdDecompressor(dictionary)
    content = decoder.stream_reader(io.BytesIO(archive), read_across_frames=True).read()
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith("\r\n\r\n<p>same é</p>\r\n\r\n".encode())


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    with_conflicting_columns(make_pages(spark, ROWS), "payload page").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    outcomes = [("revisit", 2), ("response", None), ("revisit", 2), ("response", None)]
    outcomes += [("revisit", 3), ("response", None), ("revisit", 6)]
    payloads = [(html or "").encode() for *_, html in ROWS]
    assert collect_multiset(
        archived_pages(spark, str(tmp_path)).collect()
    ) == collect_multiset(
        (
            row[0],
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *outcome,
        )
        for row, payload, outcome in zip(ROWS, payloads, outcomes, strict=True)
    )


def test_small_payloads_can_skip_deduplication_and_empty_input_yields_no_records(
    spark, tmp_path
):
    write_archives(
        make_pages(spark, ROWS), str(tmp_path / "some"), min_revisit_bytes=15
    )
    records = read_archives(spark, str(tmp_path / "some")).collect()
    assert [row.page_id for row in records if row.record_type != "response"] == [6]
    assert len({row.record_id for row in records}) == len(ROWS)
    write_archives(make_pages(spark, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_reports_corrupt_records_and_continues_reading():
    compress = zstandard.ZstdCompressor(
        write_checksum=True, write_content_size=False
    ).compress
    valid_frame = compress(RECORD)
    corrupt_frames = {
        "unknown version": compress(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")),
        "Content-Length of 4": compress(RECORD.replace(b"Length: 5", b"Length: 4")),
        "Content-Length of 5": compress(RECORD + RECORD),
        "warc-date is missing": compress(RECORD.replace(b"WARC-Date", b"Date")),
        "malformed header": compress(RECORD.replace(b"warc-type:", b"warc type")),
        "digest does not match": compress(RECORD.replace(b"hello", b"jello")),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "no Zstandard frame": b"stray bytes",
    }
    for expected_error, corrupt_frame in corrupt_frames.items():
        invalid_record, valid_record = read_records(corrupt_frame + valid_frame)
        assert expected_error in invalid_record.error
        assert (valid_record.offset, valid_record.payload, valid_record.error) == (
            len(corrupt_frame),
            b"hello",
            None,
        )
        assert valid_record.headers["warc-target-uri"] == "http://example.org/"
    for size in range(1, len(valid_frame)):
        assert [
            bool(record.error)
            for record in read_records(valid_frame + valid_frame[:size])
        ] == [False, True]


def test_rejects_decompression_bomb_with_bounded_memory():
    oversized_frame = zstandard.compress(bytes(100_000_000))
    valid_frame = zstandard.compress(RECORD)
    tracemalloc.start()
    invalid_record, valid_record = read_records(
        oversized_frame + valid_frame, max_record_bytes=1_000_000
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        "more than 1000000 bytes" in invalid_record.error
        and valid_record.payload == b"hello"
    )
    assert peak < 2_000_000
