"""Tests for WARC round trips and standard Zstandard compatibility, using synthetic pages and simulated corruption."""

import base64
import hashlib
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from quayside.llm import queries
from quayside.llm.seekable import SeekableReader
from quayside.llm.warc import read_archive, record_id, write_archive
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support.compare import values

WARC_LIKE_TEXT = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n倉"


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    long_text = random_text(0, 300_000)
    rows = [
        (5, None, None),
        (-3, "", ""),
        (9, "http://a.test/x y\r\nZ: 1", long_text),
        (8, "http://b.test/é", long_text),
    ]
    rows += [
        (None, "http://c.test", long_text),
        *[(1, "http://d.test", WARC_LIKE_TEXT)] * 2,
    ]
    write_archive(pages(spark, rows), str(tmp_path))
    records_df = read_archive(spark, str(tmp_path))
    assert values(
        records_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, "http://c.test", "response", None, long_text.encode()),
        (-3, "about:blank", "response", None, b""),
        *[(1, "http://d.test", "response", None, WARC_LIKE_TEXT.encode())] * 2,
        (5, "about:blank", "revisit", -3, None),
        (8, "http://b.test/é", "response", None, long_text.encode()),
        (9, "http://a.test/x%20y%0D%0AZ:%201", "revisit", 8, None),
    ]
    expected = {
        (page_id, len((html or "").encode()), digest(html)) for page_id, _, html in rows
    }
    assert (
        set(values(records_df, "page_id", "payload_bytes", "payload_digest"))
        == expected
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archive(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    records_df = read_archive(spark, str(tmp_path))
    assert values(records_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_bundles_are_valid_zstandard_and_lookup_reads_single_frame(spark, tmp_path):
    rows = [
        (page_id, f"http://a.test/{page_id}", random_text(page_id, 100))
        for page_id in range(60)
    ]
    write_archive(
        pages(spark, rows).coalesce(1),
        str(tmp_path),
        frame_bytes=4_000,
        bundle_bytes=10_000,
    )
    index = spark.read.parquet(str(tmp_path / "index")).collect()
    bundles = list(tmp_path.glob("*.warc.zst"))
    assert (
        1
        < len(bundles)
        < len({(entry.bundle, entry.frame) for entry in index})
        < len(rows)
    )

    for bundle in bundles:
        compressed = bundle.read_bytes()
        reader = SeekableReader(pa.BufferReader(compressed))
        frames = [reader.read_frame(frame_index) for frame_index in range(len(reader))]
        assert zstandard.ZstdDecompressor().stream_reader(
            compressed, read_across_frames=True
        ).read() == b"".join(frames)
        seek_table = compressed[-9 - 8 * len(frames) : -9]
        assert [size for _, size in struct.iter_unpack("<II", seek_table)] == [
            len(frame) for frame in frames
        ]
        for entry in (entry for entry in index if entry.bundle == bundle.name):
            record = frames[entry.frame][entry.offset : entry.offset + entry.length]
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and entry.record_id.encode() in record
            )
        bundle.write_bytes(compressed[:40] + bytes(20) + compressed[60:])

    lookup_df = spark.createDataFrame([(record_id(7),)], "record_id string")
    assert values(read_archive(spark, str(tmp_path), lookup_df), "payload") == [
        (random_text(7, 100).encode(),)
    ]
    with pytest.raises(PythonException):
        read_archive(spark, str(tmp_path)).collect()


def test_missing_seek_table_raises():
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(zstandard.compress(b"a frame alone")))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_query_returns_every_page_in_sample_data(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in values(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        record_fields = (
            ("response", None)
            if first_id_by_html.setdefault(html, page_id) == page_id
            else ("revisit", first_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), digest(html), *record_fields))
    assert values(queries.archived_pages(spark, sample_dir)) == expected
