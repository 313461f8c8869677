"""Tests for reading, auditing, landing and loading workbooks. The corrupt files are synthetic."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.errors import ColumnMismatchError, DataQualityError
from quayside.plans import catalog, ingestion
from quayside.queries import ingestion as queries
from quayside.schemas import SHEETS, WH_CAPACITIES
from quayside.sources import landing, workbooks
from quayside.sources.inputs import ANNOUNCEMENT_SCHEMA
from quayside.sources.xlsx import UnreadableWorkbookError, iter_workbook_rows
from tests.support.compare import values
from tests.support.tables import make_dirty_rows
from tests.support.workbooks import make_deliveries_df, make_sheet_grids, make_workbook

VALID_WORKBOOK = make_workbook(make_sheet_grids())


def read_workbook(content, date_headers=()):
    """Return each sheet's cells keyed by row number, or None if the file is unreadable."""
    sheets = {}
    try:
        for sheet, row_number, cells in iter_workbook_rows(content, date_headers):
            sheets.setdefault(sheet, {})[row_number] = cells
    except UnreadableWorkbookError:
        return None
    return sheets


def test_all_cell_types_are_read_as_strings():
    rich_text_runs = "<r><t>a &amp; </t></r><r><rPr/><t>b</t></r><rPh><t>hint</t></rPh>"
    shared_strings = f"<si><t>When</t></si><si>{rich_text_runs}</si><si><t/></si>"
    rows_xml = """
        <row r="1"><c r="B1" t="s"><v>0</v></c></row>
        <row r="2"><c r="A2"><v>45292.9</v></c><c r="B2"><v>45292.9</v></c><c r="D2" t="s"><v>1</v></c><c r="E2"/></row>
        <row r="3"><c r="A3" t="s"><v>2</v></c></row>
        <row r="7"><c t="b"><v>1</v></c><c t="str"><f>X()</f><v>45292</v></c><c t="e"><v>#N/A</v></c></row>
        <row><c t="inlineStr"><is><t> a_x000D_b_x005F_x000D__xD83C__xDFED_</t></is></c><c><v>1E+99</v></c></row>
        <row r="9"><c r="AA9"><v>1.50E+3</v></c></row>
    """
    assert read_workbook(
        make_workbook({"Tab <1>": rows_xml, "Blank": ""}, shared_strings), ["When"]
    ) == {
        "Tab <1>": {
            1: [None, "When"],
            2: ["45292.9", "2024-01-01", None, "a & b"],
            7: ["1", "45292", "#N/A"],
            8: [" a\rb_x000D_\U0001f3ed", "1E+99"],
            9: [None] * 26 + ["1.50E+3"],
        },
        "Blank": {1: []},
    }


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"Order ID,Weight\n",
        VALID_WORKBOOK[:-40],
        VALID_WORKBOOK[:200] + VALID_WORKBOOK[300:],
        make_workbook({"S": "<row>"}),
        make_workbook({}),
    ],
    ids=["empty", "text", "cut off", "gap", "broken XML", "no sheets"],
)
def test_corrupt_files_are_unreadable(content):
    assert read_workbook(content) is None


def test_single_byte_corruption_raises_no_unexpected_error():
    for position in range(len(VALID_WORKBOOK)):
        read_workbook(
            VALID_WORKBOOK[:position]
            + bytes([VALID_WORKBOOK[position] ^ 0x06])
            + VALID_WORKBOOK[position + 1 :]
        )


def test_corruption_after_several_row_batches_invalidates_entire_file(spark):
    rows_xml = "".join(
        f"<row><c><v>{number}</v></c></row>" for number in range(1, 25_001)
    )
    xml_suffixes = {
        "whole": "",
        "unclosed": "<row>",
        "repeated": '<row r="7"><c><v>0</v></c></row>',
        "impossible": '<row r="9999999999"><c><v>0</v></c></row>',
    }
    deliveries_df = make_deliveries_df(
        spark,
        {
            name: make_workbook({"S": rows_xml + suffix})
            for name, suffix in xml_suffixes.items()
        },
    )
    assert values(
        workbooks.decode_workbooks(deliveries_df),
        "file_name",
        "sheet_name",
        "row_number",
        "cells",
    ) == [
        *((name, None, 1, None) for name in ("impossible", "repeated", "unclosed")),
        *(("whole", "S", number, [str(number)]) for number in range(1, 25_001)),
    ]


def test_header_audit_reports_each_error(spark):
    invalid_grids = make_sheet_grids() | {
        "WhCapacities": [["Plant ID", "Daily Capacity"]],
        "WhCosts": [["Cost/unit", "WH"]],
        "PlantPorts": [["Plant Code", "Port", None, "Note"]],
        "ProductsPerPlant": [["Plant Code"]],
        "FreightRates": [[], ["K"]],
    }
    invalid_grids["vmicustomers"] = invalid_grids.pop("VmiCustomers")
    deliveries_df = make_deliveries_df(
        spark, {"faulty": make_workbook(invalid_grids), "empty": b""}
    )
    audit_df = workbooks.audit_headers(workbooks.decode_workbooks(deliveries_df))

    assert (
        values(audit_df.filter("file_name = 'empty'"), "status", "actual_headers")
        == [("UNREADABLE", None)] * 7
    )
    assert values(
        audit_df.filter("file_name = 'faulty'"),
        "sheet_name",
        "status",
        "first_mismatch_position",
    ) == [
        ("FreightRates", "HEADER_MISMATCH", 1),
        ("OrderList", "OK", None),
        ("PlantPorts", "HEADER_MISMATCH", 3),
        ("ProductsPerPlant", "HEADER_MISMATCH", 2),
        ("VmiCustomers", "MISSING_SHEET", None),
        ("WhCapacities", "HEADER_MISMATCH", 2),
        ("WhCosts", "HEADER_MISMATCH", 1),
    ]


def test_landing_is_idempotent_and_preserves_bytes_for_any_file_name(spark, tmp_path):
    safe_names = [
        "a [1] (2).xlsx",
        "A [1] (2).xlsx",
        "50% + more.gz",
        "a%20b",
        "{x}*?#.xlsx",
        "倉庫.xlsx",
        " padded ",
    ]
    names_to_escape = [
        "_hidden",
        ".dot",
        "..",
        "12:30.xlsx",
        "a/b",
        "a%2Fb",
        "a%252Fb",
        "line\nbreak",
        "x._COPYING_",
    ]
    files = {name: name.encode() for name in safe_names + names_to_escape} | {
        "empty.xlsx": b"",
        "_empty": b"",
    }
    folder = tmp_path / "landing 100%"
    for _ in range(2):
        assert landing.land_files(make_deliveries_df(spark, files), str(folder)) == len(
            files
        )

    landed = {path.name: path.read_bytes() for path in folder.glob("*/*")}
    assert len(landed) == len(files) and len(list(folder.iterdir())) > len(files) / 2
    assert all(landed[name] == files[name] for name in safe_names)
    assert (
        landing.list_files(spark, str(folder))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert values(
        landing.read_files(spark, str(folder)), "file_name", "file_bytes"
    ) == sorted(files.items())


def test_manifest_reports_missing_files_and_strict_mode_raises(spark, tmp_path):
    early_date = datetime.date(2024, 1, 1)
    late_date = datetime.date(2024, 1, 5)
    announcements_df = spark.createDataFrame(
        [("a", late_date), ("a", None), ("a", early_date), ("B", None)],
        ANNOUNCEMENT_SCHEMA,
    )
    deliveries_df = make_deliveries_df(spark, {"a": b"123", "b": b""})

    assert values(
        ingestion.land_source_files(deliveries_df, announcements_df, str(tmp_path))
    ) == [
        ("B", "LANDING_FILE_NOT_FOUND", None, None),
        ("a", "LANDED", 3, early_date),
        ("b", "UNEXPECTED", 0, None),
    ]
    with pytest.raises(DataQualityError, match="LANDING_FILE_NOT_FOUND"):
        ingestion.land_source_files(
            deliveries_df, announcements_df, str(tmp_path), strict=True
        )


def test_bronze_rows_round_trip_through_workbook(spark, warehouse, tmp_path):
    grids = make_sheet_grids(make_dirty_rows())
    folder = str(tmp_path / "landing")
    incomplete_grids = {name: grid for name, grid in grids.items() if name != "WhCosts"}
    files = {
        "good.xlsx": make_workbook(grids | {"Notes": [["x"]]}),
        "short.xlsx": make_workbook(incomplete_grids),
        "empty.xlsx": b"",
    }
    landing.land_files(make_deliveries_df(spark, files), folder)

    with pytest.raises(DataQualityError, match="rejected_workbooks"):
        ingestion.load_workbooks(folder, warehouse, strict=True)
    assert not any(map(warehouse.is_stored, catalog.BRONZE_TABLES))

    ingestion.load_workbooks(folder, warehouse)
    profile, lineage = {
        row[0]: row[1:] for row in values(ingestion.bronze_profile(warehouse))
    }, set()
    for sheet in SHEETS:
        expected = [
            tuple(cell or None for cell in row)
            for row in grids[sheet.name][1:]
            if any(row)
        ]
        cells = [cell for row in expected for cell in row]
        bronze_df = warehouse.read(f"bronze.{sheet.table}")
        assert bronze_df.schema == sheet.bronze_schema
        assert sorted(values(bronze_df, *sheet.bronze_columns), key=repr) == sorted(
            expected, key=repr
        )
        assert profile[sheet.table] == (
            len(expected),
            1,
            cells.count(None),
            sum(len(cell or "") for cell in cells),
        )
        lineage |= set(values(bronze_df, "source_file_path", "ingestion_timestamp"))
    assert [Path(path).name for path, _ in lineage] == ["good.xlsx"]
    rejected = values(
        warehouse.read("quality.rejected_workbooks"), "file_name", "status"
    )
    assert set(rejected) == {
        ("empty.xlsx", "UNREADABLE"),
        ("short.xlsx", "MISSING_SHEET"),
    }


def test_sample_deliveries_reconcile_from_landing_to_bronze(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    files = dict(
        values(
            pq.read_table(f"{folder}/landing_files.parquet"), "file_name", "file_bytes"
        )
    )
    landed_df = queries.land_source_files(spark, folder).filter(
        "size_bytes IS NOT NULL"
    )
    assert dict(values(landed_df, "file_name", "size_bytes")) == {
        name: len(content) for name, content in files.items()
    }

    audit = values(queries.workbook_header_audit(spark, folder), "file_name", "status")
    assert len(audit) == 7 * len(files)
    accepted = files.keys() - {name for name, status in audit if status != "OK"}
    data_rows_df = queries.read_workbook_sheets(spark, folder).filter("row_number > 1")
    sheet_names = [
        sheet
        for name, sheet in values(data_rows_df, "file_name", "sheet_name")
        if name in accepted
    ]
    loaded_counts = dict(
        values(queries.landing_to_bronze(spark, folder), "table_name", "row_count")
    )
    assert sheet_names and loaded_counts == {
        sheet.table: sheet_names.count(sheet.name) for sheet in SHEETS
    }


def test_extracts_in_other_formats_use_same_header_validation(
    spark, warehouse, tmp_path
):
    extracts_dir = str(tmp_path / "extracts")
    spark.createDataFrame([("A", 3)], WH_CAPACITIES.headers).write.parquet(extracts_dir)
    ingestion.load_extracts(extracts_dir, warehouse, WH_CAPACITIES)
    bronze_df = warehouse.read("bronze.wh_capacities")
    assert bronze_df.schema == WH_CAPACITIES.bronze_schema
    assert bronze_df.first().source_file_path.endswith(".parquet")

    spark.createDataFrame([("B", 4)], ["Plant ID", "Daily Capacity"]).write.parquet(
        extracts_dir, mode="append"
    )
    with pytest.raises(ColumnMismatchError):
        ingestion.load_extracts(extracts_dir, warehouse, WH_CAPACITIES)
