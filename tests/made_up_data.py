"""Synthetic input tables for the tests, including malformed keys and corrupt files.

Values are drawn from small domains so that nulls, duplicates, ties and boundary values are common.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.workbook_files import build_workbook

PLANTS = ["p2", "p1", "p.3", "p 4"]
PRODUCT_LINES = ["L1", "L1", "L2", "L3", "L4", " L1", "", None]
STATUS_CODES = [51, 51, 51, 57, 75, 78, 10, 0, None]
EDGE_CASE_MATERIALS = [
    "007",
    "7",
    " 07\N{NO-BREAK SPACE}",
    "m1",
    "M1 ",
    "",
    "000",
    "M𝟘",
    "Mÿ",
    "M111",
]
MATERIALS = [*(f"M{number}" for number in range(70)), *EDGE_CASE_MATERIALS, None, None]
AMOUNTS = [
    0.0,
    0.0,
    -0.0,
    None,
    float("nan"),
    float("inf"),
    -3.5,
    0.1,
    1.0,
    10.0,
    10.0,
    100.0,
    1e9,
]
WORDS = [
    "Valve",
    "valve",
    "pump",
    "seal",
    "DN10",
    "brass",
    "Ölpumpe",
    "ölpumpe",
    '1/2"',
    "a,b",
]

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us")
_LISTING_COLUMNS = {
    "material": _TEXT,
    "plant": _TEXT,
    "product_line": _TEXT,
    "cross_status": _NUMBER,
    "plant_status": _NUMBER,
    "chain_status": _NUMBER,
}
TABLE_SCHEMAS = {
    "statuses": _LISTING_COLUMNS,
    "prices": {
        "row_id": _NUMBER,
        "material": _TEXT,
        "description": _TEXT,
        "amount": pa.float64(),
        "currency": _TEXT,
        "valid_from": pa.date32(),
        "valid_to": pa.date32(),
    },
    "plant_matrix": dict.fromkeys(["product_line", *PLANTS], _TEXT),
    "status_matrix": {
        "cross_status": _NUMBER,
        **dict.fromkeys(["s57", "s51", "s75", "s78", "s10", "notes"], _TEXT),
    },
    "revised_plant_matrix": dict.fromkeys(
        ["product_line", "p9", "p1", "p2", "p 4"], _TEXT
    ),
    "revised_status_matrix": {
        "cross_status": _NUMBER,
        **dict.fromkeys(["s51", "s0", "notes", "s57", "s75", "s78"], _TEXT),
    },
    "replacements": {"old_material": _TEXT, "new_material": _TEXT},
    "status_changes": {
        "change_id": _NUMBER,
        "changed_at": _TIME,
        "received_at": _TIME,
        "op": _TEXT,
        **_LISTING_COLUMNS,
        "changed_by": _TEXT,
    },
    "workbooks": {
        "path": _TEXT,
        "sender": _TEXT,
        "received_at": _TIME,
        "content": pa.binary(),
    },
    "sheet_rows": {
        "path": _TEXT,
        "sheet": _TEXT,
        "row_no": _NUMBER,
        "cells": pa.list_(_TEXT),
    },
}


def build_arrow_table(name, rows):
    """Build an Arrow table with the schema of input table ``name``, padding short rows with nulls."""
    schema = pa.schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(directory, tables):
    directory.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return directory


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    rows_by_table = {
        "statuses": _add_duplicates(rng, _generate_listings(rng)),
        "prices": _generate_prices(rng),
        "plant_matrix": [
            ("L1", "x", "0", None, None),
            ("L1", None, " ", "no", None),
            ("L2", None, None, None, ""),
            ("L2", None, None, None, ""),
            ("L3", None, None, None, None),
            (None, "x", None, None, None),
        ],
        "status_matrix": [
            (51, "x", "x", None, None, None, None),
            (57, "x", None, "0", " ", None, "first"),
            (57, None, None, "x", None, None, "second"),
            (75, None, None, "x", "x", None, None),
            (78, None, None, None, None, None, "unmarked"),
            (0, None, None, None, None, "x", None),
            (99, None, "x", None, None, None, None),
            (None, "x", "x", None, None, None, None),
        ],
        "replacements": _add_duplicates(rng, _rules(rng)),
        "status_changes": _add_duplicates(rng, _generate_changes(rng)),
        "workbooks": [_generate_workbook(rng, index) for index in range(40)],
        "sheet_rows": [
            row for index in range(25) for row in _generate_sheet_rows(rng, f"f{index}")
        ],
    }
    rows_by_table["revised_plant_matrix"] = [
        ("L1", None, "yes"),
        ("L3", "x", None, None, "0"),
        (None,),
    ]
    rows_by_table["revised_status_matrix"] = [
        (51, "1"),
        (78, None, "x"),
        (57, None, None, "note", "x"),
    ] * 2
    return {
        name: build_arrow_table(name, rng.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }


def build_valid_sheets():
    """Return the five sheets of a small, valid workbook."""
    status_headers = ["X-distr.chain status", "Plant-Sp.Matl Status", "Chain\nStatus"]
    return {
        "Report": [
            ["Material", "Plant", "Product line", *status_headers],
            ["007", "p_1", "L1", 51, 51, 51],
            ["8", "p2", "L1", 57, None, 75],
        ],
        "ZP02": [
            ["Material Number", "Text Material", "Amount (Currency)"],
            ["007", ' =1/2" <valve>\r\n& seal ', 0.1],
            ["8", "N/A", 0],
            ["007", "later", 3],
        ],
        "Autoreplacement": [
            ["Material Entered", "New Material number"],
            ["8", "007"],
            ["007", "8"],
        ],
        "PL_Plant": [["Division", "p 1", "p2"], ["L1", "x", None]],
        "Stat_cross_ref": [["Division", 51, "Notes"], [51, "x", "usual"]],
    }


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 6)


def _generate_status_codes(rng):
    base_code = rng.choice(STATUS_CODES)
    return [
        base_code if rng.random() < 0.75 else rng.choice(STATUS_CODES) for _ in range(3)
    ]


def _generate_listings(rng):
    return [
        (
            rng.choice(MATERIALS),
            rng.choice([*PLANTS, "p9", None]),
            rng.choice(PRODUCT_LINES),
            *_generate_status_codes(rng),
        )
        for _ in range(190)
    ]


def _generate_prices(rng):
    def random_date():
        return (
            None
            if rng.random() < 0.15
            else date(2024, 12, 2) + timedelta(rng.choice(day_offsets))
        )

    def random_description():
        text = rng.choice([" ", "\t", "\r\n", "  "]).join(
            rng.sample(WORDS, rng.randint(1, 7))
        )
        return rng.choice([text] * 8 + [None, "", " "])

    day_offsets = [0, 29, 30, 31, *range(105, 135)]
    materials = rng.choices(MATERIALS, k=170) + ["M1"] * 80
    currencies = ["EUR", "EUR", "EUR", "USD", None]
    return [
        (
            row_id,
            material,
            random_description(),
            rng.choice(AMOUNTS),
            rng.choice(currencies),
            random_date(),
            random_date(),
        )
        for row_id, material in zip(
            rng.sample(range(-50, 900), len(materials)), materials
        )
    ]


def _rules(rng):
    materials = [*MATERIALS, "M", "M1x", "M1111", "N𝟘", "ÿ", "far away"]
    chain = [f"C{number}" for number in rng.sample(range(30), 11)]
    return [
        *((rng.choice(materials), rng.choice(materials)) for _ in range(85)),
        *zip(chain, [*chain[1:], "M2"]),
        *[
            ("R1", "R2"),
            ("R2", "R3"),
            ("R3", "R1"),
            ("R0", "R2"),
            ("M3", "M4"),
            ("M4", "M3"),
        ],
        *[("M5", "M5"), ("S", "S"), (None, None), (None, "M6"), ("M6", None)],
    ]


def _generate_changes(rng):
    # The date range includes the start of daylight saving time in Central Europe.
    base_times = [
        datetime(2025, 3, 16, 1) + timedelta(days) for days in (0, 1, 7, 14, 15, 21, 28)
    ]
    delays = [
        timedelta(0),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
        timedelta(days=2),
    ]
    rows = []
    for change_id in rng.sample(range(1000), 260):
        changed_at = rng.choice(base_times) + timedelta(
            minutes=30 * rng.randrange(6), microseconds=rng.choice([0, 0, 0, 1])
        )
        listing_key = rng.choice(
            [
                ("M1", "p1"),
                (rng.choice(MATERIALS[:12]), rng.choice(PLANTS)),
                ("new", "p2"),
            ]
        )
        op = rng.choice("IUUUD")
        is_key_only_delete = op == "D" and rng.random() < 0.7
        values = (
            [None] * 4
            if is_key_only_delete
            else [rng.choice(PRODUCT_LINES), *_generate_status_codes(rng)]
        )
        changed_by = rng.choice(["batch", "batch", "u1", "U1", None])
        rows.append(
            (
                change_id,
                changed_at,
                changed_at + rng.choice(delays),
                op,
                *listing_key,
                *values,
                changed_by,
            )
        )
    return rows


def _generate_sheets(rng):
    """Generate the sheets of one workbook, injecting each kind of error with low probability."""

    def random_numeric_cell(choices):
        invalid_numbers = ["Z1", "1e3", "5\n", "1" * 16, "+5", "٥"]
        return rng.choice(invalid_numbers if rng.random() < 0.007 else choices)

    def random_markers(count):
        return rng.choices(["x", 0, " ", None, None, "N/A"], k=count)

    materials = ["007", 7, "M1", "M2", "M3", "M4", None]
    product_lines = ["L1", "L2", 3, None]
    codes = [51, 51, 51.9, " 57 ", "75.0", 78, -0.5, None]
    sheets = {
        "Report": [
            [
                "Material",
                " Plant",
                "Product\nline",
                "X-distr.chain\N{NO-BREAK SPACE}status",
            ]
            + ["Plant-Sp.Matl  Status", "Chain Status\N{EM SPACE}", None, "Remark"],
            *(
                [
                    rng.choice(materials),
                    rng.choice([*PLANTS, None]),
                    rng.choice(product_lines),
                ]
                + [
                    random_numeric_cell(codes),
                    random_numeric_cell(codes),
                    random_numeric_cell(codes),
                    *random_markers(2),
                ]
                for _ in range(rng.randint(0, 12))
            ),
        ],
        "ZP02": [
            ["Material Number", "Text Material", "Amount (Currency)", "Released"],
            *(
                [
                    rng.choice(materials),
                    rng.choice(WORDS),
                    random_numeric_cell([0, 2.5, " -1.25", None]),
                    True,
                ]
                for _ in range(rng.randint(0, 8))
            ),
        ],
        "Autoreplacement": [
            ["Material Entered", "New Material number"],
            *(rng.choices(materials, k=2) for _ in range(rng.randint(0, 5))),
        ],
    }
    for rows in sheets.values():
        column_order = rng.sample(range(len(rows[0])), len(rows[0]))
        column_order = rng.choices(
            [column_order, column_order[1:], [*column_order, column_order[0]]],
            [30, 1, 1],
        )[0]
        rows[:] = [[row[column] for column in column_order] for row in rows]
    sheets["PL_Plant"] = [
        [rng.choice(["Line", None]), *PLANTS, None, "p1", " "],
        *([rng.choice(product_lines), *random_markers(8)] for _ in range(4)),
    ]
    sheets["Stat_cross_ref"] = [
        ["Status", 57, " 51", "75.0", 78.5, None, "Notes", "-1"],
        *([rng.choice([*codes, "draft", 0]), *random_markers(7)] for _ in range(6)),
    ]
    definitions = [["Status", " Short  text"], [51, "on sale"], [], [57]]
    sheets["Stat_definitions"] = [["Title"], [], *definitions]
    for name, rows in list(sheets.items()):
        if rng.random() < 0.3:
            rows.insert(rng.choices([0, 1, len(rows)], [1, 20, 5])[0], [])
        if rng.random() < 0.02:
            rows.clear()
        elif rng.random() < 0.03:
            sheets[name.lower()] = sheets.pop(name)
    return dict(rng.sample(list(sheets.items()), len(sheets)))


def _generate_workbook(rng, index):
    content = build_workbook(_generate_sheets(rng), shared=index % 2)
    corrupt_contents = {0: b"", 1: content[: len(content) // 2], 2: b"Material;Plant\n"}
    sender = (
        rng.choice(["north", "North", "south", "west", "east"])
        if index > 1
        else "unlucky"
    )
    received_at = datetime(2025, 3, rng.randint(1, 6))
    return (
        f"{sender}/book {index}.xlsx",
        sender,
        received_at,
        corrupt_contents.get(index, content),
    )


def _generate_sheet_rows(rng, path):
    for sheet, rows in _generate_sheets(rng).items():
        for row_no, row in enumerate(rows):
            if rng.random() < 0.95:
                yield path, sheet, row_no, [
                    None if cell is None else str(cell) for cell in row
                ]
