"""Parse spreadsheet text into typed values. Invalid cells become null instead of raising an error.

Each parser maps a column name to a Spark SQL expression, so a whole table can be cast in a single projection.
"""

import math

from pyspark.sql import DataFrame

from quayside.schemas import LINEAGE_COLUMNS, CellType, Field, Sheet


def text(column: str) -> str:
    """Trim leading and trailing spaces, preserving tabs and other whitespace."""
    return f"trim({column})"


def code(column: str) -> str:
    """Trim and uppercase a code so that its variants compare equal."""
    return f"upper(trim({column}))"


def _parse_double(column: str) -> str:
    """Parse a decimal with optional sign, point and exponent to the nearest double; infinite on overflow."""
    # A plain cast would also accept NaN, hexadecimal, type suffixes such as '3d' and surrounding tabs.
    return rf"if({column} RLIKE r'^[0-9. eE+-]+\z', try_cast({column} AS DOUBLE), NULL)"


def number(column: str) -> str:
    """Parse a decimal to the nearest double; null if the result is not finite."""
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing the cell twice.
    return f"nanvl({_parse_double(column)} % double('infinity'), NULL)"


def whole_number(column: str) -> str:
    """Parse a number and truncate it toward zero; null on 32-bit overflow."""
    # Fast path: day counts are mostly single digits, which need neither the regex nor a cast to double.
    is_digit = f"octet_length({column}) = 1 AND {column} >= '0' AND {column} <= '9'"
    return f"if({is_digit}, try_cast({column} AS INT), try_cast({_parse_double(column)} AS INT))"


def integer_text(column: str) -> str:
    """Round a number half away from zero and format it as an integer string; null on 64-bit overflow."""
    # `round` converts via a decimal string. Adding the largest double below 0.5 and truncating is a faster equivalent.
    rounding_offset = (
        f"if(startswith(ltrim({column}), '-'), -1, 1) * {math.nextafter(0.5, 0)!r}D"
    )
    # The cast clamps exactly 2^63 to the maximum long instead of rejecting it. Adding 1 overflows only for that value.
    return f"string(try_add(try_cast({_parse_double(column)} + {rounding_offset} AS BIGINT), 1) - 1)"


def date(column: str) -> str:
    """Parse a valid yyyy-MM-dd date, ignoring any suffix that starts with a space or 'T'."""
    pattern = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
    return f"if({column} RLIKE r'{pattern}', try_cast(left(ltrim({column}), 10) AS DATE), NULL)"


_CELL_PARSERS = {
    CellType.TEXT: text,
    CellType.CODE: code,
    CellType.DATE: date,
    CellType.NUMBER: number,
    CellType.WHOLE_NUMBER: whole_number,
}


def cast_field_expr(field: Field) -> str:
    """Return the SQL expression that parses a field from its bronze column."""
    return _CELL_PARSERS[field.cell](field.name)


def cast_bronze_columns(bronze: DataFrame, sheet: Sheet) -> DataFrame:
    """Cast and rename bronze columns to the silver schema, preserving all rows and the lineage columns."""
    cast_exprs = [
        f"{cast_field_expr(field)} AS {field.silver_name}" for field in sheet.fields
    ]
    return bronze.selectExpr(*cast_exprs, *LINEAGE_COLUMNS)
