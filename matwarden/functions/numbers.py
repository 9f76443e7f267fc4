"""Parsing and validation of numeric spreadsheet cells and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnan, lit, nullif, regexp_extract, when

# Spreadsheets have 15 digits of precision. The capture group is the integer part.
_NUMBER_PATTERN = r"\A *(-?[0-9]{1,15})(?:\.[0-9]+)? *\z"
_WHOLE_NUMBER_PATTERN = r"\A *(-?[0-9]{1,15})(?:\.0+)? *\z"


def is_invalid_number(cell: Column) -> Column:
    """Check whether a cell is non-null and not a plain decimal number. Never returns null."""
    return cell.isNotNull() & ~cell.rlike(_NUMBER_PATTERN)


def parse_code(cell: Column) -> Column:
    """Parse a cell as an integer, truncating toward zero. Return null if it is not numeric."""
    return _extract_integer_part(cell, _NUMBER_PATTERN)


def parse_whole_number(cell: Column) -> Column:
    """Parse a cell as an integer. Return null if it is not a whole number."""
    return _extract_integer_part(cell, _WHOLE_NUMBER_PATTERN)


def parse_amount(cell: Column) -> Column:
    """Parse a cell as a double. Return null if it is not numeric."""
    return when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Exports use NaN for missing values, but Spark sorts it highest."""
    return when(~isnan(value), value)


def is_valid_price(amount_col: str) -> Column:
    """Check whether ``amount_col`` is positive and finite. Never returns null."""
    return expr(
        f"coalesce({amount_col} > 0 AND {amount_col} < double('Infinity'), false)"
    )


def _extract_integer_part(cell: Column, pattern: str) -> Column:
    return nullif(regexp_extract(cell, pattern, 1), lit("")).try_cast("bigint")
