"""End-to-end audit of five sheets exported as CSV."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matwarden.functions.numbers import nan_to_null
from matwarden.functions.text import string_array_sql, text_literal
from matwarden.layout import DEFAULT_LAYOUT, SheetLayout, WorkbookLayout
from matwarden.operators import sheets
from matwarden.operators.columns import InputError, cast_codes, lists_as_text
from matwarden.plans.audit.replacement import audit_replacements
from matwarden.plans.audit.status import Catalogue, audit_statuses
from matwarden.policy import FULL_PROFILE, REPLACEMENT_REPORT
from matwarden.sources.csv_sheets import read_csv_sheets
from matwarden.sources.scratch import materialize, scratch_scope
from matwarden.sources.store import Output, Store

_MAX_REPORTED_PROBLEMS = 10


def audit_csv_sheets(
    spark: SparkSession,
    source: str | os.PathLike,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Audit a folder of sheets exported as CSV; publish ``Statuses`` and ``Autoreplacement``.

    Row numbers are not required, and a matrix is keyed by its first column regardless of header. A
    sheet may span multiple files, which are ordered by name. A material's price comes from its
    first record, and ``price_position`` is that record's zero-based index among all price records.
    Nothing is written if a sheet or column is missing.
    """
    store = Store(spark, output)
    with store.commit(), scratch_scope(spark):
        sheet_rows = read_csv_sheets(
            spark, os.fspath(source), layout.sheet_names, layout.header_rows
        )
        _require_headers(sheet_rows, layout)
        plant_rules = sheets.parse_plant_rules(sheet_rows, layout.plant_matrix).drop(
            "path"
        )
        status_rules = sheets.parse_status_rules(sheet_rows, layout.status_matrix).drop(
            "path"
        )
        # Prices are read only once, so they stay lazy. Rules are materialized so Spark knows their size.
        catalogue = Catalogue(
            listings=materialize(_parse_sheet(sheet_rows, layout.listings)),
            prices=_add_row_ids(_parse_sheet(sheet_rows, layout.prices, "position")),
            plant_rules=materialize(plant_rules),
            status_rules=materialize(status_rules),
        )
        replacement_rules = materialize(_parse_sheet(sheet_rows, layout.replacements))
        audit = store.replace(FULL_PROFILE.report, audit_statuses(catalogue))
        store.replace(REPLACEMENT_REPORT, audit_replacements(replacement_rules, audit))
    return lists_as_text(store.read(FULL_PROFILE.report))


def _require_headers(sheet_rows: DataFrame, layout: WorkbookLayout) -> None:
    header_map_sql = ", ".join(
        f"{text_literal(sheet.name)}, {string_array_sql(sheet.headers.values())}"
        for sheet in layout.tables
    )
    required_headers = sheet_rows.filter("row_no = 0").selectExpr(
        "*", f"explode(map({header_map_sql})[sheet]) AS header"
    )
    header_counts = required_headers.selectExpr(
        "path", "header", f"{sheets.header_count_sql('header')} AS found"
    )
    errors = [
        f"{path} {'repeats' if count else 'lacks'} the column {header}"
        for path, header, count in header_counts.filter("found <> 1").head(
            _MAX_REPORTED_PROBLEMS
        )
    ]
    if errors:
        raise InputError("; ".join(errors))


def _parse_sheet(
    sheet_rows: DataFrame, sheet: SheetLayout, *passthrough_columns: str
) -> DataFrame:
    """Parse a sheet into typed rows. Non-numeric text in a numeric column fails the job."""
    rows = sheets.select_required_cells(sheet_rows, sheet).select(
        *passthrough_columns, *sheet.headers
    )
    amounts = {
        column: nan_to_null(col(column).cast("double")) for column in sheet.amounts
    }
    return cast_codes(rows, sheet.codes).withColumns(amounts)


def _add_row_ids(prices: DataFrame) -> DataFrame:
    """Use ``position`` as both the sort key ``row_id`` and the report column ``price_position``."""
    return prices.selectExpr(
        "* EXCEPT (position)", "position row_id", "position price_position"
    )
