"""Synthetic xlsx workbooks for tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import SHEETS
from quayside.sources.inputs import DELIVERY_SCHEMA
from tests.support.tables import FIVE_ORDERS, Rows, at

Grid = Sequence[Sequence[str | None]]

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_sheet_grids(rows: Rows = FIVE_ORDERS) -> dict[str, list]:
    """Convert bronze rows to cell grids for the seven source sheets, including headers."""
    return {
        sheet.name: [
            sheet.headers,
            *(
                [row[name] for name in sheet.bronze_columns]
                for row in rows.get(sheet.table, [])
            ),
        ]
        for sheet in SHEETS
    }


def make_workbook(sheets: Mapping[str, Grid | str], shared_strings: str = "") -> bytes:
    """Build an xlsx workbook. Each sheet is a text grid or, to test format edge cases, raw row XML."""
    numbered_sheets = list(enumerate(sheets, start=1))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in numbered_sheets
    )
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [
                *(("worksheet", f"worksheets/tab{n}.xml") for n, _ in numbered_sheets),
                ("sharedStrings", "/xl/text.xml"),
            ]
        ),
        "xl/text.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings}</sst>',
    }
    for n, name in numbered_sheets:
        rows_xml = (
            sheets[name] if isinstance(sheets[name], str) else _rows_xml(sheets[name])
        )
        parts[f"xl/worksheets/tab{n}.xml"] = (
            f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_deliveries_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Build a deliveries DataFrame with one row per file and timestamps one day apart."""
    return spark.createDataFrame(
        [(name, at(day), files[name]) for day, name in enumerate(files)],
        DELIVERY_SCHEMA,
    )


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets, start=1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'


def _rows_xml(grid: Grid) -> str:
    def render_cells(row_number: int, row: Sequence[str | None]) -> str:
        return "".join(
            f'<c r="{column_letter}{row_number}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'
            for column_letter, text in zip(ascii_uppercase, row)
            if text is not None
        )

    return "".join(
        f'<row r="{row_number}">{render_cells(row_number, row)}</row>'
        for row_number, row in enumerate(grid, start=1)
    )
