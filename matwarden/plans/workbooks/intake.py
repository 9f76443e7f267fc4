"""Decode and validate workbooks so that only valid ones are audited."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from matwarden.functions.conditions import first_match
from matwarden.functions.numbers import is_invalid_number
from matwarden.functions.text import string_array_sql, text_literal
from matwarden.layout import DEFAULT_LAYOUT, SheetLayout, WorkbookLayout
from matwarden.operators import sheets
from matwarden.plans.audit.status import Catalogue
from matwarden.sources.scratch import materialize
from matwarden.sources.store import Output, publish
from matwarden.sources.tables import Source
from matwarden.sources.workbooks import decode_workbooks, read_workbooks

REJECTED_TABLE = "Rejected"


class WorkbookIntake:
    """Decode a set of workbooks once and validate them.

    ``record`` is a callback that persists the validation errors and returns them. The ``optional``
    sheets are also decoded, but a workbook is valid without them.

    Attributes:
        problems: the output of `find_validation_errors`. Workbooks listed here count as invalid.
    """

    def __init__(
        self,
        workbooks: DataFrame,
        layout: WorkbookLayout = DEFAULT_LAYOUT,
        record: Callable[[DataFrame], DataFrame] = materialize,
        optional: Sequence[str] = (),
    ):
        self._layout = layout
        decoded = decode_workbooks(
            workbooks, [*layout.sheet_names, *optional], layout.header_rows
        )
        self._grid = materialize(decoded, partition_by="sheet")
        is_required = col("sheet").isNull() | col("sheet").isin(layout.sheet_names)
        self.problems = record(
            find_validation_errors(self._grid.filter(is_required), layout)
        )

    def sound(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``path`` has no validation errors."""
        return df.join(self.problems, "path", "left_anti")

    def with_outcome(self, df: DataFrame) -> DataFrame:
        """Add an ``outcome`` column that marks each row's ``path`` as 'rejected' or 'audited'."""
        rejected = self.problems.selectExpr("path", "'rejected' AS outcome").distinct()
        return df.join(rejected, "path", "left").fillna({"outcome": "audited"})

    def cells(self, sheet: SheetLayout) -> DataFrame:
        """Return ``path``, ``row_no`` and the sheet's columns as strings for all valid workbooks."""
        rows = sheets.select_required_cells(self._grid, sheet)
        return self.sound(rows.selectExpr("path", "row_no", *sheet.headers))

    def table(self, sheet: SheetLayout) -> DataFrame:
        """Return the output of `cells` with codes and amounts cast to numeric types."""
        return sheets.cast_numeric_cells(self.cells(sheet), sheet)

    def catalogue(self, paths: DataFrame | None = None) -> Catalogue:
        """Build a catalogue of the valid workbooks, scoped by ``path`` and limited to ``paths`` if given."""
        listings, prices = self.table(self._layout.listings), self.table(
            self._layout.prices
        )
        if paths is not None:
            listings, prices = (
                df.join(paths, "path", "left_semi") for df in (listings, prices)
            )
        return Catalogue(
            listings=listings.drop("row_no"),
            prices=prices,
            plant_rules=sheets.parse_plant_rules(self._grid, self._layout.plant_matrix),
            status_rules=sheets.parse_status_rules(
                self._grid, self._layout.status_matrix
            ),
            price_order=("row_no",),
            scope=("path",),
        )

    def replacement_rules(self) -> DataFrame:
        """Return the replacement rules of the valid workbooks."""
        return self.table(self._layout.replacements).drop("row_no")


def find_validation_errors(grid: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Return all validation errors of the decoded workbooks, in a single pass over their rows.

    ``detail`` holds the error message for an unreadable file, or the available tabs for a missing sheet.
    """
    error_type = first_match(
        {
            "unreadable": "error IS NOT NULL",
            "missing_sheet": "sheet IS NULL",
            "empty_sheet": "row_no IS NULL",
            "missing_column": "occurrences = 0",
            "duplicate_column": "occurrences > 1",
        },
        otherwise="not_numeric",
    )
    errors = (
        grid.withColumn("name", explode(_missing_or_invalid_names(layout)))
        .withColumn("occurrences", expr(sheets.header_count_sql("name")))
        .withColumn("problem", error_type)
        .selectExpr(
            "path",
            "coalesce(sheet, name) AS sheet",
            "if(sheet IS NULL, '', name) AS column_name",
            "problem",
            "coalesce(error, to_json(tabs)) AS detail",
        )
    )
    error_counts = errors.groupBy(errors.columns).count()
    return error_counts.selectExpr(
        "* EXCEPT (count, detail)",
        "if(problem = 'not_numeric', count, 0) AS bad_cells",
        "detail",
    )


def workbook_validation(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """List each workbook's validation errors and publish them, with details, to ``Rejected``."""
    grid = decode_workbooks(
        read_workbooks(spark, source), layout.sheet_names, layout.header_rows
    )
    return publish(find_validation_errors(grid, layout), REJECTED_TABLE, output).drop(
        "detail"
    )


def _missing_or_invalid_names(layout: WorkbookLayout) -> Column:
    """Build an array column of the sheet or header names that fail validation in each row.

    A workbook-level row lists the missing sheets, a header row the missing or duplicate headers,
    and a data row the headers of its invalid numeric cells. An empty name means that the error
    applies to the whole file or sheet.
    """
    names = when(
        expr("error IS NOT NULL OR (sheet IS NOT NULL AND row_no IS NULL)"),
        expr("array('')"),
    ).when(
        expr("sheet IS NULL"),
        expr(f"array_except({string_array_sql(layout.sheet_names)}, tabs)"),
    )
    for sheet in layout.tables:
        required = string_array_sql(sheet.headers.values())
        invalid_headers = expr(
            f"filter({required}, header -> {sheets.header_count_sql('header')} <> 1)"
        )
        names = names.when(
            expr(f"sheet = {text_literal(sheet.name)} AND row_no = 0"), invalid_headers
        )
        if headers := [sheet.headers[column] for column in sheet.numbers]:
            non_numeric = [
                when(is_invalid_number(sheets.cell_by_header(header)), header)
                for header in headers
            ]
            names = names.when(
                col("sheet") == sheet.name, array_compact(array(non_numeric))
            )
    return names
