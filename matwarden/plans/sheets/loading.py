"""Jobs that load sheets from multiple files into typed tables and audit them as one catalogue."""

from pyspark.sql import DataFrame, SparkSession

from matwarden.layout import DEFAULT_LAYOUT, SheetLayout, WorkbookLayout
from matwarden.operators.columns import lists_as_text
from matwarden.operators.keyed import union_rows
from matwarden.operators.sheets import parse_sheet, drop_title_rows
from matwarden.plans.audit.status import Catalogue, audit_statuses
from matwarden.plans.inputs import read_plant_rules, read_status_rules
from matwarden.policy import FULL_PROFILE
from matwarden.sources.scratch import materialize, scratch_scope
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source, read_table


def load_status_sheets(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load all listing sheets into ``LoadedListings``, and invalid rows into ``QuarantinedListings``."""
    return _load_sheets(
        _read_grid(spark, source, layout), layout.listings, "Listings", output
    )


def load_price_sheets(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load all price sheets into ``LoadedPrices``, and invalid rows into ``QuarantinedPrices``."""
    return _load_sheets(
        _read_grid(spark, source, layout), layout.prices, "Prices", output
    )


def pooled_sheet_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Audit all files as one catalogue against the central rules, preserving row-level lineage.

    A material's first price is its first record when ordered by file path, then row number.
    """
    sheet_rows = _read_grid(spark, source, layout)
    plant_rules = read_plant_rules(spark, source)
    status_rules = read_status_rules(spark, source)
    store = Store(spark, output)
    with store.commit(), scratch_scope(spark):
        catalogue = Catalogue(
            listings=_quarantine_invalid_rows(
                sheet_rows, layout.listings, "Listings", store
            ),
            prices=_quarantine_invalid_rows(sheet_rows, layout.prices, "Prices", store),
            plant_rules=plant_rules,
            status_rules=status_rules,
            price_order=("path", "row_no"),
        )
        store.replace(FULL_PROFILE.report, audit_statuses(catalogue))
    return lists_as_text(store.read(FULL_PROFILE.report))


def _read_grid(
    spark: SparkSession, source: Source, layout: WorkbookLayout
) -> DataFrame:
    header_rows = {
        sheet: row
        for sheet, row in layout.header_rows.items()
        if sheet in layout.sheet_names
    }
    return drop_title_rows(read_table(spark, source, "sheet_rows"), header_rows)


def _quarantine_invalid_rows(
    sheet_rows: DataFrame, sheet: SheetLayout, table_suffix: str, store: Store
) -> DataFrame:
    """Write the sheet's invalid rows to the quarantine table and return the valid rows."""
    parsed = materialize(parse_sheet(sheet_rows, sheet))
    rejected = parsed.filter("reject_reason IS NOT NULL").drop(*sheet.headers)
    store.replace(f"Quarantined{table_suffix}", rejected)
    return parsed.filter("reject_reason IS NULL").drop("reject_reason", "cells")


def _load_sheets(
    sheet_rows: DataFrame, sheet: SheetLayout, table_suffix: str, output: Output
) -> DataFrame:
    store = Store(sheet_rows.sparkSession, output)
    with store.commit(), scratch_scope(store.spark):
        store.replace(
            f"Loaded{table_suffix}",
            _quarantine_invalid_rows(sheet_rows, sheet, table_suffix, store),
        )
    return union_rows(
        store.read(f"Loaded{table_suffix}"),
        store.read(f"Quarantined{table_suffix}").drop("cells"),
    )
