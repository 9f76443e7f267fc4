"""Inspect workbook contents without auditing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matwarden.operators.keyed import aggregate
from matwarden.operators.sheets import unpivot_cells
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source
from matwarden.sources.workbooks import decode_workbooks, read_workbooks
from matwarden.sources.xlsx import ALL_SHEETS, LAST_SHEET


def workbook_scan(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    sheets: Sequence[str] = (),
) -> DataFrame:
    """List every non-empty cell in the given sheets, or in all sheets by default.

    The decoded rows are written to the ``Decoded`` table. Corrupt files are listed in
    ``Unreadable`` with their error messages.
    """
    workbooks = read_workbooks(spark, source)
    decoded = decode_workbooks(workbooks, list(sheets) or ALL_SHEETS, header_rows=None)
    store = Store(spark, output)
    with store.commit():
        grid = store.replace("Decoded", decoded.drop("headers"))
        store.replace(
            "Unreadable", grid.filter("error IS NOT NULL").select("path", "error")
        )
    cells = store.read("Decoded").selectExpr(
        "path",
        "sheet_index",
        "sheet",
        "row_no",
        "posexplode(cells) AS (column_no, cell_value)",
    )
    return cells.filter("cell_value IS NOT NULL")


def workbook_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """List each workbook's sheets with their tab index and populated row and column counts."""
    grid = decode_workbooks(read_workbooks(spark, source), header_rows=None)
    return aggregate(
        grid.filter("sheet IS NOT NULL"),
        ["path", "sheet_index", "sheet"],
        row_count="count(row_no)",
        column_count="max(size(cells))",
    )


def workbook_last_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each workbook's last sheet to one row per cell, using row 0 as the header."""
    return unpivot_cells(decode_workbooks(read_workbooks(spark, source), LAST_SHEET))
