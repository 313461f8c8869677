"""Reading one byte range of a CSV file inside a task.

In RFC 4180 every quote opens or closes a field; a doubled one does both. So a line break ends a record exactly if an
even number of quotes precede it, and a range can be read alone once the quotes before it have been counted.
"""

import codecs
import csv
import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.csv

from quayside.sources import files

# The endings by which Arrow knows a compressed file. Such a file can only be read from its start.
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")

_BLOCK_BYTES = 4 << 20
_QUOTE = ord('"')
_LINE_ENDS = list(b"\r\n")
_FIELD_BORDERS = list(b'",\r\n')


def read_header(location: str) -> list[str] | None:
    """The cells of the first line, even if it is cut off; no expected header holds a line break. None if unreadable."""
    filesystem, path = files.resolve_arrow_path(location)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", "replace", newline=""
    ) as text:
        try:
            return next(csv.reader([text.readline(csv.field_size_limit())]))
        except OSError:
            if location.endswith(COMPRESSED_EXTENSIONS):
                return None
            raise


def inspect_part(location: str, start: int, end: int | None) -> dict:
    """Count the `quotes` of a range, and find what would make it unreadable. The last range has no `end`.

    `is_misquoted` tells, for an even and for an odd number of earlier quotes, whether one stands within a field.
    """
    found = {
        "quotes": 0,
        "is_misquoted": [False, False],
        "is_utf8": True,
        "is_readable": True,
    }
    decoder = codecs.getincrementaldecoder("utf-8")()
    previous = b""
    try:
        # A range looks one byte back, to judge a quote on either side of its border.
        for block in _read_blocks(location, max(start - 1, 0), end):
            if not previous:
                previous, block = (
                    (block[:1], block[1:])
                    if start
                    else (b"\n", block.removeprefix(codecs.BOM_UTF8))
                )
                decoder.decode(
                    block[:3].lstrip(bytes(range(0x80, 0xC0)) if start else b"")
                    + block[3:]
                )
            else:
                decoder.decode(block)
            data = np.frombuffer(b"," + previous + block + b",", np.uint8)
            quotes, counted = np.flatnonzero(data == _QUOTE), found["quotes"] - (
                previous == b'"'
            )
            for earlier in (0, 1):
                opening, closing = (
                    quotes[(counted + earlier + turn) % 2 :: 2] for turn in (0, 1)
                )
                neighbours = np.append(data[opening - 1], data[closing + 1])
                found["is_misquoted"][earlier] |= not np.isin(
                    neighbours, _FIELD_BORDERS
                ).all()
            found["quotes"], previous = counted + len(quotes), (previous + block)[-1:]
        decoder.decode(b"", final=end is None)
    except UnicodeDecodeError:
        found["is_utf8"] = False
    except OSError:
        if not location.endswith(COMPRESSED_EXTENSIONS):
            raise
        found["is_readable"] = False
    return found


def read_records(
    location: str,
    start: int,
    end: int | None,
    earlier_quotes: int,
    columns: Sequence[str],
) -> Iterator[tuple[pa.Table, list[str]]]:
    """The records whose preceding line break lies in the range, and the text of those with a wrong number of cells."""
    converting = pyarrow.csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    ragged = []
    parsing = pyarrow.csv.ParseOptions(
        newlines_in_values=True,
        invalid_row_handler=lambda row: ragged.append(row.text) or "skip",
    )
    for records in _iter_record_chunks(location, start, end, earlier_quotes):
        # Without a line end, Arrow takes a last, empty field for a quoted one if the field before it is.
        records += b"\n"
        reading = pyarrow.csv.ReadOptions(
            column_names=columns, use_threads=False, block_size=len(records) + 1
        )
        yield pyarrow.csv.read_csv(
            pa.BufferReader(records), reading, parsing, converting
        ), ragged.copy()
        ragged.clear()


def _iter_record_chunks(
    location: str, position: int, end: int | None, quotes_before: int
) -> Iterator[bytes]:
    """Runs of whole records, from the first line break between records in the range to the first after it."""
    held = None
    for block in _read_blocks(location, position, None):
        data = np.frombuffer(block, np.uint8)
        quotes = np.flatnonzero(data == _QUOTE)
        breaks = np.flatnonzero(np.isin(data, _LINE_ENDS))
        breaks = breaks[(np.searchsorted(quotes, breaks) + quotes_before) % 2 == 0]
        beyond = breaks[:0] if end is None else breaks[breaks + position >= end]
        if len(breaks):
            last = beyond[0] if len(beyond) else breaks[-1]
            if records := (
                block[breaks[0] : last] if held is None else held + block[:last]
            ):
                yield records
            if len(beyond):
                return
            held = block[last:]
        elif held is not None:
            held += block
        position = position + len(block)
        quotes_before = quotes_before + len(quotes)
    if held:
        yield held


def _read_blocks(location: str, start: int, end: int | None) -> Iterator[bytes]:
    filesystem, path = files.resolve_arrow_path(location)
    with (
        filesystem.open_input_file(path)
        if start
        else filesystem.open_input_stream(path)
    ) as source:
        if start:
            source.seek(start)
        while block := source.read(
            _BLOCK_BYTES if end is None else min(_BLOCK_BYTES, end - start)
        ):
            start += len(block)
            yield block
