"""Parser for the cell text of an xlsx workbook (ECMA-376). Styles and formulas are ignored."""

import datetime
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from xml.etree.ElementTree import Element, ParseError, iterparse

Cells = list[str | None]

_SERIAL_EPOCH = datetime.date(1899, 12, 30)
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_COLUMN_LETTERS = re.compile(r"[A-Z]{0,3}")
# Exceptions that the zip and XML readers raise for truncated, encrypted or non-xlsx files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)


class UnreadableWorkbookError(Exception):
    """Raised when a file is corrupt or not a workbook. Any rows already read from it must be discarded."""


def iter_workbook_rows(
    content: bytes, date_headers: Collection[str] = ()
) -> Iterator[tuple[str, int, Cells]]:
    """Yield (sheet name, row number, cells) for each row. May raise `UnreadableWorkbookError` mid-iteration.

    Row 1 is always yielded; other rows only if non-empty. Duplicate row numbers among non-empty rows count as corruption.
    Numeric cells in the `date_headers` columns are treated as Excel serial dates and formatted as yyyy-MM-dd.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook_part = _read_relationships(archive, "")["officeDocument"]
            parts = _read_relationships(archive, workbook_part)
            strings_part = parts.get("sharedStrings")
            shared_strings = (
                [
                    _rich_text(item)
                    for item in _iter_elements(archive, strings_part, "si")
                ]
                if strings_part
                else []
            )
            sheets = {
                sheet.attrib["name"]: parts[_get_relationship_id(sheet)]
                for sheet in _iter_elements(archive, workbook_part, "sheet")
            }
            if not sheets:
                raise ValueError("there is no sheet")
            for sheet_name, part in sheets.items():
                for row_number, cells in _iter_sheet_rows(
                    archive, part, shared_strings, date_headers
                ):
                    yield sheet_name, row_number, cells
    except _CORRUPT_FILE_ERRORS as exc:
        raise UnreadableWorkbookError(str(exc)) from exc


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield a part's XML elements with the given tag, clearing each after use."""
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            element.tag = element.tag.rpartition("}")[2]
            if element.tag == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _get_relationship_id(sheet: Element) -> str | None:
    return next((value for name, value in sheet.items() if name.endswith("}id")), None)


def _iter_sheet_rows(
    archive: zipfile.ZipFile,
    part: str,
    shared_strings: list[str],
    date_headers: Collection[str],
) -> Iterator[tuple[int, Cells]]:
    seen, date_columns, row_number = set(), set(), 0
    for row in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        values, column = {}, 0
        for cell in row.iterfind("c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if value := _cell_text(cell, shared_strings, column in date_columns):
                values[column] = value
        if values:
            if row_number in seen or not 0 < row_number < 2**31:
                raise ValueError(
                    f"the row number {row_number} is repeated or impossible"
                )
            seen.add(row_number)
            yield row_number, [
                values.get(position) for position in range(1, max(values) + 1)
            ]
        if row_number == 1:
            date_columns = {
                position
                for position, header in values.items()
                if header in date_headers
            }
    if 1 not in seen:
        yield 1, []


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in _COLUMN_LETTERS.match(cell_ref)[0]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_text(cell: Element, shared_strings: list[str], is_date: bool) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("v")
    if (inline_string := cell.find("is")) is not None:
        return _rich_text(inline_string)
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "str":
        return _unescape(raw_value)
    return _parse_serial_date(raw_value) if cell_type == "n" and is_date else raw_value


def _rich_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, ignoring phonetic hints."""
    runs = (
        child.text if child.tag == "t" else child.findtext("t")
        for child in item
        if child.tag in ("t", "r")
    )
    return "".join(_unescape(run) for run in runs if run)


def _unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes, one per UTF-16 code unit, used for characters that XML cannot represent."""
    return _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )


def _parse_serial_date(serial: str) -> str:
    try:
        return (_SERIAL_EPOCH + datetime.timedelta(days=int(float(serial)))).isoformat()
    except (ValueError, OverflowError):
        return serial
