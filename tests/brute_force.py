"""Pure Python reference implementations of the workbook jobs, sharing no code with the library."""

import html
import io
import re
import zipfile
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

NULL_STRINGS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
}
NULL_STRINGS |= {"#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
STATUS_HEADERS = ["X-distr.chain_status", "Plant-Sp.Matl_Status", "Chain_Status"]
REQUIRED_HEADERS = {
    "Report": ["Material", "Plant", "Product_line", *STATUS_HEADERS],
    "ZP02": ["Material_Number", "Text_Material", "Amount_(Currency)"],
    "Autoreplacement": ["Material_Entered", "New_Material_number"],
    "PL_Plant": [],
    "Stat_cross_ref": [],
}
REPORT_COLUMNS = {
    "Statuses": """material plant product_line cross_status plant_status chain_status description
        amount allowed_statuses allowed_plants is_local_status_equal is_cross_status_equal
        is_status_accepted is_plant_correct""".split(),
    "Autoreplacement": """old_material new_material
        old_product_line old_cross_status old_chain_status old_description
        new_product_line new_cross_status new_chain_status new_description action""".split(),
}
NUMBER_PATTERN = re.compile(r" *-?[0-9]{1,15}(\.[0-9]+)? *")


class Workbook:
    """A parsed row of the ``workbooks`` table.

    ``tabs`` maps sheet names to {(row, column): text}, or is None if the file is unreadable.
    """

    def __init__(self, path, sender, received_at, content):
        self.path = path
        self.sender = sender
        self.received_at = received_at
        self.tabs = (
            _parse_sheets(content) if zipfile.is_zipfile(io.BytesIO(content)) else None
        )

    def headers(self, sheet):
        cells = sorted(self.tabs[sheet].items())
        return {
            column: "_".join(text.split()) for (row, column), text in cells if row == 0
        }

    def column(self, sheet, column):
        if isinstance(column, str):
            column = {name: index for index, name in self.headers(sheet).items()}.get(
                column
            )
        cells = self.tabs[sheet]
        return [cells.get((row, column)) for row in range(1, max(cells)[0] + 1)]

    def table(self, sheet):
        return list(
            zip(*(self.column(sheet, header) for header in REQUIRED_HEADERS[sheet]))
        )

    def matrix(self, sheet):
        headers = [
            (column, name) for column, name in self.headers(sheet).items() if column
        ]
        return [
            (
                key,
                [name for column, name in headers if (row, column) in self.tabs[sheet]],
            )
            for row, key in enumerate(self.column(sheet, 0), 1)
        ]

    def problems(self):
        if self.tabs is None:
            return [("", "", "unreadable", 0)]
        errors = []
        for sheet, required_headers in REQUIRED_HEADERS.items():
            if not self.tabs.get(sheet):
                problem = "empty_sheet" if sheet in self.tabs else "missing_sheet"
                errors.append((sheet, "", problem, 0))
                continue
            for header in required_headers:
                count = list(self.headers(sheet).values()).count(header)
                if count != 1:
                    problem = "duplicate_column" if count else "missing_column"
                    errors.append((sheet, header, problem, 0))
                elif header in [*STATUS_HEADERS, "Amount_(Currency)"]:
                    texts = filter(None, self.column(sheet, header))
                    if invalid_count := sum(
                        not NUMBER_PATTERN.fullmatch(text) for text in texts
                    ):
                        errors.append((sheet, header, "not_numeric", invalid_count))
        return errors

    def listings(self, basic=False):
        rows = [
            (*row[:4], None if basic else row[4], row[5])
            for row in self.table("Report")
        ]
        return [
            (*row[:3], *(int(Decimal(code or 0)) for code in row[3:])) for row in rows
        ]

    def audit(self, basic=False):
        first_prices = {}
        for material, description, amount in self.table("ZP02"):
            first_prices.setdefault(material, (description, amount and float(amount)))
        listings = self.listings(basic)
        listed_materials = {row[0] for row in listings}
        listings += [
            (material, None, None, 0, 0, 0)
            for material in first_prices.keys() - listed_materials
        ]
        plant_rules = defaultdict(list)
        status_rules = defaultdict(list)
        for line, plants in self.matrix("PL_Plant"):
            plant_rules[line] += [plants] if plants else []
        for key, headers in self.matrix("Stat_cross_ref"):
            status_rules[_parse_integer(key)].append(
                [c for c in map(_parse_integer, headers) if c is not None]
            )
        joined = [
            (listing, *first_prices.get(listing[0], (None, None)), codes, plants)
            for listing in listings
            for codes in status_rules[listing[3]] or [[]]
            for plants in plant_rules[listing[2]] or [[]]
        ]
        covered_materials = {
            listing[0] for listing, *_, plants in joined if listing[1] in plants
        }
        report = []
        for (
            (material, plant, line, cross, local, chain),
            text,
            amount,
            codes,
            plants,
        ) in joined:
            if plant not in plants and (
                material in covered_materials or amount is None
            ):
                continue
            zero_price_codes = [57, 78] if basic else [75, 78]
            details = (text, amount, ",".join(map(str, codes)), ",".join(plants))
            flags = (
                cross == chain,
                chain in (zero_price_codes if amount == 0 else codes),
                plant in plants,
            )
            if basic:
                report.append((material, plant, line, cross, chain, *details, *flags))
            elif amount != 0 or codes or plants:
                flags = (local == chain, *flags)
                report.append(
                    (material, plant, line, cross, local, chain, *details, *flags)
                )
        return report

    def replacement_audit(self):
        details_by_material = defaultdict(list)
        for material, _, line, cross, _, chain, text, *_ in self.audit():
            details_by_material[material].append((line, cross, chain, text))
        return [
            (
                old,
                new,
                *old_details,
                *new_details,
                _classify_action(old_details[2], new_details[2]),
            )
            for old, new in self.table("Autoreplacement")
            for old_details in details_by_material[old] or [(None,) * 4]
            for new_details in details_by_material[new] or [(None,) * 4]
        ]


def load_workbooks(folder):
    return [
        Workbook(**row)
        for row in pq.read_table(folder / "workbooks.parquet").to_pylist()
    ]


def workbook_scan(books):
    return [
        (book.path, index, sheet, row, column, text)
        for book in books
        for index, (sheet, cells) in enumerate((book.tabs or {}).items())
        for (row, column), text in cells.items()
    ]


def export_report_workbooks(books):
    cell_counts = Counter(
        (book.path, sheet, column, REPORT_COLUMNS[sheet][column], _format_cell(value))
        for book in books
        if not book.problems()
        for sheet, rows in zip(REPORT_COLUMNS, (book.audit(), book.replacement_audit()))
        for row in rows
        for column, value in enumerate(row)
    )
    return [
        (*cell, count)
        for cell, count in cell_counts.items()
        if cell[-1] not in NULL_STRINGS
    ]


def workbook_code_definitions(books):
    rows = []
    for book in (book for book in books if not book.problems()):
        cells, definitions = book.tabs.get("Stat_definitions", {}), {}
        reversed_cells = sorted(
            cells.items(), reverse=True
        )  # The leftmost duplicate header wins.
        columns = {
            "_".join(text.split()): column
            for (row, column), text in reversed_cells
            if row == 2
        }
        for row in sorted({row for row, _ in cells if row > 2}):
            headers = ("Status", "Short_text", "Owner_team")
            code, *texts = (cells.get((row, columns.get(header))) for header in headers)
            if NUMBER_PATTERN.fullmatch(code or ""):
                definitions.setdefault(int(Decimal(code)), texts)
        listing_codes = [
            {int(Decimal(c)) for c in row[3:] if c} for row in book.table("Report")
        ]
        for code in set(definitions).union(*listing_codes):
            usage_count = sum(code in codes for codes in listing_codes)
            rows.append(
                (
                    book.path,
                    code,
                    code in definitions,
                    *definitions.get(code, [None] * 2),
                    usage_count,
                )
            )
    return rows


def workbook_sheets(books):
    return [
        (book.path, index, sheet, *(max(axis) + 1 for axis in zip((-1, -1), *cells)))
        for book in books
        for index, (sheet, cells) in enumerate((book.tabs or {}).items())
    ]


def workbook_last_sheet(books):
    return [
        (book.path, sheet, row, column, name, text)
        for book in books
        for sheet in list(book.tabs or {})[-1:]
        for column, name in book.headers(sheet).items()
        for row, text in enumerate(book.column(sheet, column))
        if text is not None
    ]


def workbook_validation(books):
    return [(book.path, *problem) for book in books for problem in book.problems()]


def workbook_status_audit(books):
    return [
        (book.path, *row)
        for book in _get_valid_workbooks(books)
        for row in book.audit()
    ]


def workbook_replacement_audit(books):
    return [
        (book.path, *row)
        for book in _get_valid_workbooks(books)
        for row in book.replacement_audit()
    ]


def workbook_basic_audit(books):
    return [
        (book.path, *row)
        for book in books
        if all(
            {"Autoreplacement", "Plant-Sp.Matl_Status"} & set(p)
            for p in book.problems()
        )
        for row in book.audit(basic=True)
    ]


def latest_workbook_upsert(books):
    latest_books = [versions[-1] for versions in _group_by_sender(books)]
    return [
        (book.sender, book.path, *row) for book in latest_books for row in book.audit()
    ]


def workbook_version_diff(books):
    rows = []
    for versions in _group_by_sender(books):
        for previous, book in zip(versions, versions[1:]):
            before = _get_chain_statuses(previous)
            after = _get_chain_statuses(book)
            for key in before.keys() | after.keys():
                old, new = before.get(key), after.get(key)
                change_type = (
                    "changed" if old and new else "added" if new else "removed"
                )
                if old != new:
                    rows.append(
                        (
                            book.sender,
                            book.path,
                            previous.path,
                            *key,
                            old,
                            new,
                            change_type,
                        )
                    )
    return rows


def stream_workbook_audit(books):
    rows = []
    for book in books:
        audit, rules = (
            ([], []) if book.problems() else (book.audit(), book.replacement_audit())
        )
        failing_count = sum(not all(row[-4:]) for row in audit)
        cancel_count = sum(row[-1] == "cancel replacement" for row in rules)
        outcome = "rejected" if book.problems() else "audited"
        rows.append(
            (
                book.path,
                book.sender,
                outcome,
                len(audit),
                failing_count,
                len(rules),
                cancel_count,
            )
        )
    return rows


def sender_scorecard(books):
    rows = []
    for sender in {book.sender for book in books}:
        submitted = [book for book in books if book.sender == sender]
        pass_flags = [all(row[-4:]) for row in workbook_status_audit(submitted)]
        pass_rate = sum(pass_flags) / len(pass_flags) if pass_flags else None
        rows.append(
            (
                sender,
                len(submitted),
                len(submitted) - len(_get_valid_workbooks(submitted)),
                len(pass_flags),
                pass_rate,
            )
        )
    return rows


def _get_valid_workbooks(books):
    return [book for book in books if not book.problems()]


def _group_by_sender(books):
    versions = defaultdict(list)
    for book in sorted(
        _get_valid_workbooks(books), key=lambda book: (book.received_at, book.path)
    ):
        versions[book.sender].append(book)
    return versions.values()


def _get_chain_statuses(book):
    codes_by_listing = defaultdict(set)
    for material, plant, *_, chain in book.listings():
        if material is not None and plant is not None:
            codes_by_listing[material, plant].add(chain)
    return {
        key: ",".join(map(str, sorted(codes)))
        for key, codes in codes_by_listing.items()
    }


def _classify_action(old_status, new_status):
    if old_status is None or new_status is None:
        return "cancel replacement"
    if old_status in (57, 78):
        return "review old product status"
    return (
        "review replacement"
        if new_status in (57, 75, 78)
        else "OK" if new_status == 51 else None
    )


def _parse_integer(text):
    if text and NUMBER_PATTERN.fullmatch(text) and Decimal(text) % 1 == 0:
        return int(Decimal(text))
    return None


def _parse_sheets(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }
    files_by_rel_id = dict(
        re.findall(r'Id="(\w+)"[^>]*?([\w.]+)"/>', parts["workbook.xml.rels"])
    )
    items = re.findall(r"<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL)
    shared_strings = [_extract_text(item) for item in items]
    return {
        html.unescape(name): _parse_cells(
            parts[files_by_rel_id[rel_id]], shared_strings
        )
        for name, rel_id in re.findall(
            r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["workbook.xml"]
        )
    }


def _parse_cells(xml, shared_strings):
    cells = {}
    pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    for letters, row, cell_type, body in re.findall(pattern, xml, re.DOTALL):
        value = "".join(re.findall(r"<v>(.*?)</v>", body, re.DOTALL))
        match cell_type:
            case "":
                text = np.format_float_positional(float(value) + 0.0, trim="-")
            case "s":
                text = shared_strings[int(value)]
            case "b":
                text = str(value == "1")
            case "str":
                text = html.unescape(value)
            case _:
                text = _extract_text(body)
        column = sum(
            26**power * (ord(letter) - 64) for power, letter in enumerate(letters[::-1])
        )
        if text not in NULL_STRINGS:
            cells[int(row) - 1, column - 1] = text
    return cells


def _format_cell(value):
    is_float = isinstance(value, float)
    return np.format_float_positional(value + 0.0, trim="-") if is_float else str(value)


def _extract_text(xml):
    return html.unescape(
        "".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.DOTALL))
    )
