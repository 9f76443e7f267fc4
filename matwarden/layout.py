"""Workbook schema definitions: required sheets and column-to-header mappings."""

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass, field

from matwarden.policy import AuditProfile


@dataclass(frozen=True)
class SheetLayout:
    """Layout of a sheet with a fixed schema.

    Attributes:
        name: Sheet name.
        headers: Mapping from column name to normalized header.
        codes: Columns that contain status codes.
        amounts: Columns that contain monetary amounts.
    """

    name: str
    headers: Mapping[str, str]
    codes: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()

    @property
    def numbers(self) -> tuple[str, ...]:
        """Columns whose values must be numeric."""
        return self.codes + self.amounts

    def renamed(self, mapping: Mapping[str, str]) -> "SheetLayout":
        """Return a copy with the sheet name and headers renamed according to ``mapping``."""
        headers = {
            column: mapping.get(header, header)
            for column, header in self.headers.items()
        }
        return dataclasses.replace(
            self, name=mapping.get(self.name, self.name), headers=headers
        )


@dataclass(frozen=True)
class WorkbookLayout:
    """Layout of a workbook. Matrix sheets are specified by name only, as their headers are data.

    ``header_rows`` maps each sheet with title rows above its header to the 0-based header row.
    """

    listings: SheetLayout
    prices: SheetLayout
    replacements: SheetLayout | None
    plant_matrix: str
    status_matrix: str
    header_rows: Mapping[str, int] = field(default_factory=dict)

    @property
    def tables(self) -> list[SheetLayout]:
        """Required sheets that have a fixed schema."""
        return [
            sheet for sheet in (self.listings, self.prices, self.replacements) if sheet
        ]

    @property
    def sheet_names(self) -> list[str]:
        """Names of all required sheets."""
        return [
            *(sheet.name for sheet in self.tables),
            self.plant_matrix,
            self.status_matrix,
        ]

    def renamed(self, mapping: Mapping[str, str]) -> "WorkbookLayout":
        """Return a copy with sheet names and headers renamed according to ``mapping``."""
        return WorkbookLayout(
            listings=self.listings.renamed(mapping),
            prices=self.prices.renamed(mapping),
            replacements=self.replacements and self.replacements.renamed(mapping),
            plant_matrix=mapping.get(self.plant_matrix, self.plant_matrix),
            status_matrix=mapping.get(self.status_matrix, self.status_matrix),
            header_rows={
                mapping.get(sheet, sheet): row
                for sheet, row in self.header_rows.items()
            },
        )

    def with_header_rows(self, overrides: Mapping[str, int]) -> "WorkbookLayout":
        """Return a copy with the header row index overridden for the given sheets."""
        if any(row < 0 for row in overrides.values()):
            raise ValueError("header rows count from 0")
        return dataclasses.replace(self, header_rows={**self.header_rows, **overrides})

    def for_status_audit(self, profile: AuditProfile) -> "WorkbookLayout":
        """Return a copy with only the sheets and columns the status audit needs for ``profile``."""
        headers = {
            column: self.listings.headers[column] for column in profile.listing_columns
        }
        listings = SheetLayout(self.listings.name, headers, codes=tuple(profile.codes))
        return dataclasses.replace(self, listings=listings, replacements=None)


# Optional lookup sheet with status code definitions.
DEFINITIONS = SheetLayout(
    "Stat_definitions",
    {"code": "Status", "short_text": "Short_text", "owner_team": "Owner_team"},
)
# 0-based header row index for sheets that have title rows above the header.
HEADER_ROWS = {DEFINITIONS.name: 2}

# Sheet names and headers of the standard export.
DEFAULT_LAYOUT = WorkbookLayout(
    listings=SheetLayout(
        "Report",
        {
            "material": "Material",
            "plant": "Plant",
            "product_line": "Product_line",
            "cross_status": "X-distr.chain_status",
            "plant_status": "Plant-Sp.Matl_Status",
            "chain_status": "Chain_Status",
        },
        codes=("cross_status", "plant_status", "chain_status"),
    ),
    prices=SheetLayout(
        "ZP02",
        {
            "material": "Material_Number",
            "description": "Text_Material",
            "amount": "Amount_(Currency)",
        },
        amounts=("amount",),
    ),
    replacements=SheetLayout(
        "Autoreplacement",
        {"old_material": "Material_Entered", "new_material": "New_Material_number"},
    ),
    plant_matrix="PL_Plant",
    status_matrix="Stat_cross_ref",
    header_rows=HEADER_ROWS,
)
