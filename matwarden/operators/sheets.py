"""Parse cell grids into tables. A grid has ``path``, ``sheet``, ``row_no`` and ``cells``.

Headers vary by file. Once each row carries its sheet's normalised ``headers``, the remaining steps
are row-level expressions, so files with different layouts are read in one query plan. Decoded
workbooks already have that column; other grids get it from `with_headers`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, expr, lit, transform, when

from matwarden.functions.conditions import all_of, any_of, first_match
from matwarden.functions.numbers import (
    is_invalid_number,
    parse_amount,
    parse_code,
    parse_whole_number,
)
from matwarden.functions.text import normalize_header, text_literal
from matwarden.layout import SheetLayout
from matwarden.operators.columns import fill_missing_codes

SHEET_KEYS = ["path", "sheet"]


def extract_header_cells(
    grid_df: DataFrame, header_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each sheet's raw header row: row 0, unless overridden in ``header_rows``."""
    return grid_df.filter(col("row_no") == _header_row_number(header_rows))


def drop_title_rows(
    grid_df: DataFrame, header_rows: Mapping[str, int] | None
) -> DataFrame:
    """Drop the rows above each sheet's header and renumber ``row_no`` so the header is row 0."""
    renumbered_df = grid_df.withColumn(
        "row_no", col("row_no") - _header_row_number(header_rows)
    )
    return renumbered_df.filter("row_no >= 0")


def with_headers(
    grid_df: DataFrame,
    header_rows: Mapping[str, int] | None = None,
    **derived_cols: Column,
) -> DataFrame:
    """Return each sheet's data rows with its ``headers``, or null if the header row is missing.

    ``row_no`` becomes relative to the header row. ``derived_cols`` are additional columns, computed
    from the headers once per sheet.
    """
    headers_df = extract_header_cells(grid_df, header_rows).select(
        *SHEET_KEYS, transform("cells", normalize_header).alias("headers")
    )
    data_df = drop_title_rows(grid_df, header_rows).filter("row_no > 0")
    return data_df.join(headers_df.withColumns(derived_cols), SHEET_KEYS, "left")


def header_count_sql(header_sql: str) -> str:
    """Build SQL that counts the occurrences of the expression ``header_sql`` in ``headers``."""
    return f"(size(headers) - size(array_remove(headers, {header_sql})))"


def cell_by_header(header: str) -> Column:
    """Return the row's cell in the first column with the given header."""
    return expr(f"get(cells, int(array_position(headers, {text_literal(header)})) - 1)")


def unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null cell with a non-null header, numbering data rows from 0."""
    return (
        df.filter("row_no > 0")
        .selectExpr("*", "posexplode(cells) AS (column_no, cell_value)")
        .withColumn("column_name", expr("get(headers, column_no)"))
        .filter("cell_value IS NOT NULL AND column_name IS NOT NULL")
        .selectExpr(
            *SHEET_KEYS,
            "row_no - 1 AS row_position",
            "column_no",
            "column_name",
            "cell_value",
        )
    )


def select_required_cells(df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the data rows of the layout's sheet, adding each required column as a string."""
    required_cols = {
        column: cell_by_header(header) for column, header in layout.headers.items()
    }
    return _filter_data_rows(df, layout.name).withColumns(required_cols)


def cast_numeric_cells(df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Cast the numeric columns from `select_required_cells`; blank codes default to 0."""
    code_cols = {column: parse_code(col(column)) for column in layout.codes}
    amount_cols = {column: parse_amount(col(column)) for column in layout.amounts}
    return fill_missing_codes(df.withColumns(code_cols | amount_cols), layout.codes)


def validate_rows(grid_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Apply `select_required_cells` to a grid and set ``reject_reason`` on unparseable rows."""
    has_valid_headers = all_of(
        f"{header_count_sql(text_literal(h))} = 1" for h in layout.headers.values()
    )
    data_df = with_headers(
        grid_df.filter(col("sheet") == layout.name), has_headers=has_valid_headers
    )
    reject_reason = first_match(
        {
            "bad_header": "has_headers IS NOT TRUE",
            "bad_code": any_of(
                is_invalid_number(col(column)) for column in layout.codes
            ),
            "bad_amount": any_of(
                is_invalid_number(col(column)) for column in layout.amounts
            ),
        }
    )
    return select_required_cells(data_df, layout).withColumn(
        "reject_reason", reject_reason
    )


def parse_sheet(grid_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Parse the layout's sheet from a grid into typed data rows.

    A row that can't be parsed has a ``reject_reason`` and its raw ``cells`` in place of values.
    """
    return cast_numeric_cells(validate_rows(grid_df, layout), layout).selectExpr(
        "path",
        "row_no",
        *(
            f"if(reject_reason IS NULL, {column}, NULL) AS {column}"
            for column in layout.headers
        ),
        "reject_reason",
        "if(reject_reason IS NULL, NULL, cells) AS cells",
    )


def extract_marked_headers(df: DataFrame) -> DataFrame:
    """Extract ``rule_key`` (the first cell) and the ``marked`` array from each matrix data row.

    ``marked`` contains the headers of the row's other non-null cells, in column order.
    """
    marked_sql = "transform(cells, (cell, i) -> if(i > 0 AND cell IS NOT NULL, get(headers, i), NULL))"
    return df.selectExpr(
        *SHEET_KEYS,
        "row_no",
        "get(cells, 0) AS rule_key",
        f"array_compact({marked_sql}) AS marked",
    )


def parse_plant_rules(df: DataFrame, sheet: str) -> DataFrame:
    """Parse each file's plant rules into ``path``, ``product_line`` and ``allowed_plants``."""
    marked_df = extract_marked_headers(_filter_data_rows(df, sheet)).filter(
        "size(marked) > 0"
    )
    return marked_df.selectExpr(
        "path", "rule_key AS product_line", "marked AS allowed_plants"
    )


def parse_status_rules(df: DataFrame, sheet: str) -> DataFrame:
    """Parse each file's status rules. Non-integer keys and headers are ignored as notes."""
    rules_df = extract_marked_headers(_filter_data_rows(df, sheet)).select(
        "path",
        parse_whole_number(col("rule_key")).alias("cross_status"),
        array_compact(transform("marked", parse_whole_number)).alias(
            "allowed_statuses"
        ),
    )
    return rules_df.filter("cross_status IS NOT NULL")


def _filter_data_rows(df: DataFrame, sheet: str) -> DataFrame:
    return df.filter(f"sheet = {text_literal(sheet)} AND row_no > 0")


def _header_row_number(header_rows: Mapping[str, int] | None) -> Column:
    header_row_no = lit(0)
    for sheet, row_no in (header_rows or {}).items():
        header_row_no = when(col("sheet") == sheet, row_no).otherwise(header_row_no)
    return header_row_no
