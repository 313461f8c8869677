"""Read and write web archives as WARC 1.1 records in seekable Zstandard bundles.

Records are grouped into independent frames, which compress far better than single records and still let a reader fetch
a record by decompressing only one frame. The `index` Parquet table in the same folder maps each `record_id` to its
`bundle`, its `frame`, and its `offset` and `length` in the decompressed frame. Retries are safe: every task attempt
writes to unique file names, and a bundle is committed only once it is listed in the index.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.functions.frames import aggregate, join_skewed
from quayside.llm.batches import split_batches
from quayside.llm.plans import materialize, task_count
from quayside.llm.seekable import SeekableReader, SeekableWriter
from quayside.sources import files

_ID_PREFIX = "urn:quayside:page:"
_NO_URL = "about:blank"
# The standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def record_id(page_id: int | None) -> str:
    return f"<{_ID_PREFIX}{'' if page_id is None else page_id}>"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is stored as a response and
    the rest as revisits of it. A frame is closed once it holds `frame_bytes`, and a bundle once it reaches
    `bundle_bytes` on disk; records are never split. Records are timestamped with `captured_at`, which defaults to now.

    A null `html` becomes an empty payload, a null or empty `url` becomes about:blank, and spaces and control characters
    in a URL are percent-encoded. A page with a null id is always a response and is never referenced by a revisit.
    Duplicate rows each produce a record, with the same record id and type.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")

    # Records carry a SHA-1 digest, but SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    dedup_candidates = captures.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    originals = aggregate(
        dedup_candidates,
        ["content"],
        original="min(struct(page_id, url))",
        copies="count(*)",
    )
    duplicate_groups = materialize(originals.where("copies > 1").drop("copies"))

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles,
        files.qualify_path(spark, folder),
        date,
        frame_bytes,
        bundle_bytes,
    )
    with_originals = join_skewed(captures, duplicate_groups, ["content"], "left").drop(
        "content"
    )
    with_originals.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    frames = _group_into_frames(
        ((record_id(page["page_id"]), _format_record(date, **page)) for page in pages),
        frame_bytes,
    )
    for first_frame in frames:
        bundle = f"pages-{uuid.uuid4().hex}.warc.zst"
        filesystem, path = files.resolve_arrow_path(f"{folder}/{bundle}")
        with filesystem.open_output_stream(path, compression=None) as sink:
            writer = SeekableWriter(sink)
            for content, entries in chain([first_frame], frames):
                location = {"bundle": bundle, "frame": writer.write_frame(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()


def _group_into_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    content, entries = bytearray(), []
    for identifier, record in records:
        entries.append(
            {"record_id": identifier, "offset": len(content), "length": len(record)}
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and page_id not in (None, original["page_id"])
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block += b"" if is_revisit else payload
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _format_headers(start_line: str, headers: dict) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def _escape_uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _NO_URL)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those whose `record_id` is in `record_ids`. Only the frames containing them are read.

    Columns: `record_id`, `page_id`, `url`, `record_type`, `refers_to` (the original page's id, for a revisit),
    `payload_bytes` and `payload_digest` (base32 SHA-1) of the full payload, and `payload`, which is null for a revisit.
    A corrupt frame or a payload digest mismatch fails the job.
    """
    index = spark.read.parquet(f"{folder}/index")
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    n_partitions = task_count(
        index, index.selectExpr("coalesce(sum(length), 0)").first()[0]
    )
    by_frame = index.drop("record_id").repartition(n_partitions, "bundle", "frame")
    read_partition = partial(_read_records, files.qualify_path(spark, folder))
    return by_frame.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_records(
    folder: str, index: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in index)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        filesystem, path = files.resolve_arrow_path(f"{folder}/{bundle}")
        with filesystem.open_input_file(path) as source:
            reader = SeekableReader(source)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.read_frame(frame)
                records = [
                    _parse_record(
                        content[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    if not is_revisit and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": warc_headers["WARC-Record-ID"],
        "page_id": _parse_page_id(warc_headers["WARC-Record-ID"]),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": (
            _parse_page_id(warc_headers["WARC-Refers-To"]) if is_revisit else None
        ),
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _parse_page_id(identifier: str) -> int | None:
    raw_id = identifier.strip("<>").removeprefix(_ID_PREFIX)
    return int(raw_id) if raw_id else None
