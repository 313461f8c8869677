"""Tests for parsing spreadsheet cell text. The malformed values are synthetic."""

import datetime
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quayside.functions import cells, measures
from tests.support.compare import physical_plan

VALID_NUMBERS = {
    "1": 1.0,
    " -2.50 ": -2.5,
    ".5": 0.5,
    "5.": 5.0,
    "+1e3": 1000.0,
    "1E-2": 0.01,
    "007": 7.0,
    "1e-999": 0.0,
}
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "-",
    "e3",
    "1e",
    "+-1",
    "1 2",
    "1,5",
    "3 kg",
    "NaN",
    "Infinity",
    "inf",
    "1e999",
    "-1e999",
]
INVALID_NUMBERS += ["3d", "3f", "0x1p3", "\t1", "1\t", "1\n", "1_000", "٣", "１"]

CASES = {
    cells.code: {
        " ab ": "AB",
        "\tab\t": "\tAB\t",
        "": "",
        "  ": "",
        "straße": "STRASSE",
        "iı": "II",
        "7.0": "7.0",
    },
    cells.number: VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS),
    cells.whole_number: {
        "3.6": 3,
        "-3.6": -3,
        "-0.5": 0,
        "1e3": 1000,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648.9": -(2**31),
        "-2147483649": None,
    },
    cells.integer_text: {
        "41.4": "41",
        "41.5": "42",
        "042": "42",
        "4.2E1": "42",
        "-2.5": "-3",
        "-0.4": "0",
        "0.49999999999999994": "0",
        "9007199254740993": str(2**53),
        "9223372036854774784": str(2**63 - 1024),
        "9223372036854775807": None,
        "-9223372036854775808": str(-(2**63)),
        "1e19": None,
        "TMP-81": None,
    },
    cells.date: {
        "2024-02-29": datetime.date(2024, 2, 29),
        " 2024-02-29T23:30:00-11:00": datetime.date(2024, 2, 29),
        "2024-02-29 any\ntext": datetime.date(2024, 2, 29),
        "1582-10-10": datetime.date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-291",
                "2024-02-29\t",
                "2024-02-29\n",
                "2024",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(["27.11.2023", "12024-02-29", "+2024-02-29", ""]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parses_valid_cells_and_returns_null_otherwise(spark, reader, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = CASES[reader] | {None: None}
    parsed_df = session.createDataFrame(
        [(cell,) for cell in expected], "cell string"
    ).selectExpr("cell", reader("cell"))
    assert dict(parsed_df.collect()) == expected


def test_ids_are_parsed_once_and_rounded_half_up_at_boundaries(spark):
    boundaries = [
        sign * (2.0**power + offset)
        for sign in (1, -1)
        for power in range(63)
        for offset in (-0.5, 0, 0.5, 1)
    ]
    numbers = [
        math.nextafter(boundary, direction)
        for boundary in boundaries
        for direction in (-math.inf, boundary, math.inf)
    ]
    expected = {
        f" {number!r}": str(int(Decimal(number).to_integral_value(ROUND_HALF_UP)))
        for number in numbers
    }
    ids_df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    parsed_df = ids_df.selectExpr("cell", f"{cells.integer_text('cell')} AS id")
    assert dict(parsed_df.collect()) == expected
    assert physical_plan(parsed_df).count("RLIKE") == 1


def test_single_character_parses_as_integer_only_if_digit(spark):
    parsed_df = (
        spark.range(256)
        .selectExpr("char(id) AS cell")
        .selectExpr("cell", f"{cells.whole_number('cell')} AS count")
    )
    assert dict(parsed_df.dropna().collect()) == {
        str(digit): digit for digit in range(10)
    }


def test_ratios_round_exact_halves_away_from_zero(spark):
    pairs_df = spark.createDataFrame(
        [(57, 800), (-57, 800), (1, 3), (1, 0), (1, None)], "part int, whole int"
    )
    ratios = [
        row[0]
        for row in pairs_df.selectExpr(
            measures.rounded_ratio("part", "whole")
        ).collect()
    ]
    assert ratios == [0.0713, -0.0713, 0.3333, None, None]


@pytest.mark.parametrize(
    ("days", "mean"),
    [([2, 3], 2), ([-2, -3], -2), ([2**31 - 1] * 2, 2**31 - 1), ([], None)],
)
def test_truncated_mean_rounds_toward_zero(spark, days, mean):
    days_df = spark.createDataFrame([(count,) for count in days], "days int")
    assert days_df.selectExpr(measures.truncated_mean("days")).first()[0] == mean
