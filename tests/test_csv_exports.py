"""Tests for loading CSV exports. The edge-case values and invalid headers are synthetic."""

import gzip
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.errors import DataQualityError
from quayside.plans.ingestion import load_csv_exports
from quayside.schemas import VMI_CUSTOMERS
from quayside.sources import csv_parts
from tests.support.compare import values

HEADER = "Plant Code,Customers"
CELLS = [
    None,
    "",
    " ",
    " padded\t",
    '"',
    '""',
    'a "b", c',
    "\\",
    'back\\"slash',
    "one\ntwo",
    "one\r\ntwo",
    "\r",
    "\n",
]
CELLS += ["#comment", "NULL", "\\N", "倉庫 \U0001f3ed", "﻿mark", "x" * 200_000]


def field(cell):
    return "" if cell is None else '"' + cell.replace('"', '""') + '"'


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"], ids=["LF", "CRLF", "CR"])
def test_cell_values_round_trip(warehouse, tmp_path, line_end):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    lines = [
        HEADER,
        *(f"{field(cell)},{field(cell)}" for cell in CELLS),
        "#bare, bare\\ ",
        "",
    ]
    (exports_dir / "all.csv").write_bytes(line_end.join(lines).encode())

    load_csv_exports(
        str(exports_dir), warehouse, VMI_CUSTOMERS, strict=True, part_bytes=30_000
    )
    loaded_rows = values(
        warehouse.read("bronze.vmi_customers"), "plant_code", "customer"
    )
    assert sorted(loaded_rows, key=repr) == sorted(
        [*zip(CELLS, CELLS), ("#bare", " bare\\ ")], key=repr
    )


def test_header_mismatch_rejects_entire_file(warehouse, tmp_path):
    day_dir = tmp_path / "exports" / "day [1] 100%"
    day_dir.mkdir(parents=True)
    (day_dir / "plain.csv").write_text(f"{HEADER}\nA,1\n")
    (day_dir / "marked.csv").write_text(f"{HEADER}\nB,2", encoding="utf-8-sig")
    (day_dir / "packed.csv.gz").write_bytes(
        gzip.compress(b'"Plant Code","Customers"\nC,3\n')
    )
    (day_dir / "swapped (1).csv").write_text("Customers,Plant Code\n4,D\n")
    (day_dir / "longer.csv").write_text(f"{HEADER},Note\nE,5,x\n")

    with pytest.raises(DataQualityError):
        load_csv_exports(str(day_dir.parent), warehouse, VMI_CUSTOMERS, strict=True)
    assert not warehouse.is_stored("bronze.vmi_customers")

    assert load_csv_exports(str(day_dir.parent), warehouse, VMI_CUSTOMERS) == 3
    assert warehouse.read("bronze.vmi_customers").schema == VMI_CUSTOMERS.bronze_schema
    assert values(warehouse.read("bronze.vmi_customers"), "plant_code") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert values(
        warehouse.read("quality.rejected_vmi_customers_exports"),
        "first_mismatch_position",
    ) == [(1,), (3,)]


def test_rejected_rows_and_files_are_recorded_with_reason(warehouse, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "ragged.csv").write_text(
        f'{HEADER}\nA,1\nB\n\nC,"2\n",surplus\nD,3\n'
    )
    with pytest.raises(DataQualityError, match="export_rows"):
        load_csv_exports(str(exports_dir), warehouse, VMI_CUSTOMERS, strict=True)

    corrupt_files = {
        "empty.csv": (b"", "EMPTY_FILE"),
        "unclosed.csv": (f'{HEADER}\nE,"4\nF,5\n'.encode(), "BROKEN_QUOTES"),
        "closed-by-another.csv": (f'{HEADER}\nE,"4\nF,"5\n'.encode(), "BROKEN_QUOTES"),
        "latin.csv": (f"{HEADER}\nG,é\n".encode("latin-1"), "NOT_UTF8"),
        "cut.csv.gz": (gzip.compress(f"{HEADER}\nH,6\n".encode())[:-12], "UNREADABLE"),
    }
    for name, (content, _) in corrupt_files.items():
        (exports_dir / name).write_bytes(content)
    load_csv_exports(str(exports_dir), warehouse, VMI_CUSTOMERS, part_bytes=7)
    assert values(warehouse.read("bronze.vmi_customers"), "plant_code", "customer") == [
        ("A", "1"),
        ("D", "3"),
    ]
    malformed_df = warehouse.read("quality.rejected_vmi_customers_export_rows")
    assert values(malformed_df, "record") == [("B",), ('C,"2\n",surplus',)]
    rejected_files = values(
        warehouse.read("quality.rejected_vmi_customers_exports"),
        "source_file_path",
        "status",
    )
    assert {path.rpartition("/")[2]: status for path, status in rejected_files} == {
        name: status for name, (_, status) in corrupt_files.items()
    }


CELL_STRATEGY = st.none() | st.text('a",\r\n倉\ufeff', max_size=4)


@settings(deadline=None, max_examples=200, database=None)
@given(
    rows=st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), max_size=5),
    line_end=st.sampled_from(["\n", "\r\n", "\r"]),
    part_bytes=st.integers(4, 30),
    block_bytes=st.integers(4, 30),
)
def test_records_round_trip_for_any_split_boundary(
    tmp_path_factory, rows, line_end, part_bytes, block_bytes
):
    path = tmp_path_factory.getbasetemp() / "cut.csv"
    file_size = path.write_bytes(
        line_end.join([HEADER, *(",".join(map(field, row)) for row in rows)]).encode(
            "utf-8-sig"
        )
    )
    parsed_rows, quote_count = [], 0
    with patch.object(csv_parts, "_BLOCK_BYTES", block_bytes):
        for start in range(0, file_size, part_bytes):
            split = (
                f"file:{path}",
                start,
                start + part_bytes if start + part_bytes < file_size else None,
            )
            split_stats = csv_parts.inspect_part(*split)
            assert (
                split_stats["is_utf8"]
                and not split_stats["is_misquoted"][quote_count % 2]
            )
            for batch, malformed_records in csv_parts.read_records(
                *split, quote_count, ["a", "b"]
            ):
                parsed_rows += [
                    tuple(row.values()) for row in batch.to_pylist()
                ] + malformed_records
            quote_count += split_stats["quotes"]
    assert parsed_rows == rows
