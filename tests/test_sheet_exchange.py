"""Tests for reading CSV exports and sheets with title rows, and for exporting XLSX reports."""

import csv
import io
import zipfile

import pytest

from matwarden.layout import DEFAULT_LAYOUT
from matwarden.operators.columns import InputError
from matwarden.plans.sheets.exports import audit_csv_sheets
from matwarden.plans.workbooks.auditing import workbook_status_audit
from matwarden.plans.workbooks.intake import workbook_validation
from matwarden.plans.workbooks.reports import (
    export_report_workbooks,
    workbook_code_definitions,
)
from matwarden.sources import xlsx
from matwarden.sources.store import Store
from matwarden.sources.xlsx_writer import build_report_filename, write_workbooks
from tests.made_up_data import build_valid_sheets
from tests.support import assert_same_rows, collect_rows, create_in_memory_source
from tests.workbook_files import build_workbook

pytestmark = pytest.mark.side_by_side

DESCRIPTION = build_valid_sheets()["ZP02"][1][1]
AUDIT_ROWS = [
    (
        "007",
        "p_1",
        "L1",
        51,
        51,
        51,
        DESCRIPTION,
        0.1,
        "51",
        "p_1",
        True,
        True,
        True,
        True,
    ),
    ("8", "p2", "L1", 57, 0, 75, None, 0.0, "", "p_1", False, False, True, False),
]


def export_sheets_to_csv(folder, sheets):
    """Write sheets as spreadsheet-style CSV, with a byte order mark and CRLF line endings."""
    for name, rows in sheets.items():
        path = folder / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file).writerows(rows)
    return folder


def workbooks(spark, **files):
    rows = [
        (path, "office", None, build_workbook(sheets)) for path, sheets in files.items()
    ]
    return create_in_memory_source(spark, workbooks=rows)


def read_sheets(file):
    sheets = {}
    for _, _, sheet, _, cells, *_ in list(xlsx.decode_file("", file.read_bytes()))[1:]:
        sheets.setdefault(sheet, []).append(cells)
    return sheets


def test_csv_audit_matches_workbook_audit(spark, tmp_path):
    result = audit_csv_sheets(
        spark,
        export_sheets_to_csv(tmp_path / "in", build_valid_sheets()),
        tmp_path / "out",
    )
    assert_same_rows(
        collect_rows(result),
        [(*row, position) for position, row in enumerate(AUDIT_ROWS)],
    )
    report = Store(spark, tmp_path / "out").read("Autoreplacement")
    actions = collect_rows(report, "old_material", "action")
    assert sorted(actions) == [("007", "review replacement"), ("8", "OK")]


def test_sheet_can_span_files_with_different_column_order(spark, tmp_path):
    sheets = build_valid_sheets()
    header, first, second, third = sheets.pop("ZP02")
    sheets["ZP02/b"] = [header, first]
    sheets["ZP02/_a"] = [row[::-1] for row in (header, [None] * 3, second, third)]
    result = audit_csv_sheets(spark, export_sheets_to_csv(tmp_path, sheets))
    prices = collect_rows(result, "material", "description", "price_position")
    assert sorted(prices) == [("007", "later", 2), ("8", None, 1)]


def test_blank_and_duplicate_records_keep_their_positions(spark, tmp_path):
    sheets = build_valid_sheets()
    header, *_ = sheets.pop("ZP02")
    del sheets["Report"][1:]
    sheets["ZP02-1"] = [
        header,
        ["A", "first", 1],
        ["A", "first", 1],
        [None, "nameless", 2],
        [],
    ]
    sheets["ZP02-2"] = [header]
    sheets["ZP02-3"] = [header, ["N/A", "later", 3], ["B", None, 4]]
    result = audit_csv_sheets(spark, export_sheets_to_csv(tmp_path, sheets))
    prices = collect_rows(result, "material", "description", "price_position")
    assert_same_rows(prices, [("A", "first", 0), (None, "nameless", 2), ("B", None, 5)])


def test_missing_sheet_or_column_raises_before_writing_output(spark, tmp_path):
    sheets = build_valid_sheets()
    sheets["ZP02"][0][2] = "Price"
    with pytest.raises(
        InputError, match=r"ZP02.csv lacks the column Amount_\(Currency\)"
    ):
        audit_csv_sheets(
            spark, export_sheets_to_csv(tmp_path / "renamed", sheets), tmp_path / "out"
        )
    del sheets["PL_Plant"]
    with pytest.raises(InputError, match="lacks the sheets: PL_Plant"):
        audit_csv_sheets(
            spark,
            export_sheets_to_csv(tmp_path / "incomplete", sheets),
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_any_sheet_can_have_title_rows(spark, tmp_path):
    sheets = build_valid_sheets()
    sheets["Report"][:0] = [["Listings of May"], []]
    sheets["PL_Plant"][:0] = [["Allowed plants"]]
    layout = DEFAULT_LAYOUT.with_header_rows({"Report": 2, "PL_Plant": 1})
    source = workbooks(spark, titled=sheets)
    assert not workbook_validation(spark, source).isEmpty()
    assert workbook_validation(spark, source, layout=layout).isEmpty()
    workbook_df = workbook_status_audit(spark, source, layout=layout)
    assert_same_rows(collect_rows(workbook_df.drop("path")), AUDIT_ROWS)
    csv_df = audit_csv_sheets(
        spark, export_sheets_to_csv(tmp_path, sheets), layout=layout
    )
    assert_same_rows(collect_rows(csv_df.drop("price_position")), AUDIT_ROWS)


def test_code_definitions(spark):
    definitions = [
        ["Status codes"],
        [10],
        ["Short text", " Status", "Status"],
        [" on sale ", 51.9, 20],
        ["repeated", "51"],
        [None, 90],
        ["no code", "Z1"],
    ]
    source = workbooks(
        spark,
        defining=build_valid_sheets() | {"Stat_definitions": definitions},
        blank=build_valid_sheets() | {"Stat_definitions": []},
        unsound={"Stat_definitions": definitions},
    )
    expected = [
        ("defining", 51, True, " on sale ", None, 1),
        ("defining", 90, True, None, None, 0),
        *(("defining", code, False, None, None, 1) for code in (57, 75)),
        *(("blank", code, False, None, None, 1) for code in (51, 57, 75)),
    ]
    assert_same_rows(collect_rows(workbook_code_definitions(spark, source)), expected)


def test_report_workbooks_are_sorted_and_overwrite_previous_run(spark, tmp_path):
    export_report_workbooks(
        spark, workbooks(spark, earlier=build_valid_sheets()), tmp_path
    )
    headers_only = {name: rows[:1] for name, rows in build_valid_sheets().items()}
    source = workbooks(
        spark, full=build_valid_sheets(), bare=headers_only, unsound={"Report": []}
    )
    export_report_workbooks(spark, source, tmp_path)
    empty_report, full_report = sorted((tmp_path / "Reports").iterdir())
    assert (empty_report.name, full_report.name) == (
        "bare.report.xlsx",
        "full.report.xlsx",
    )
    first_columns = [
        (name, [row[0] for row in rows])
        for name, rows in read_sheets(full_report).items()
    ]
    assert first_columns == [
        ("Statuses", ["material", "8", "007"]),
        ("Autoreplacement", ["old_material", "8", "007"]),
    ]
    assert read_sheets(full_report)["Statuses"][2][6] == DESCRIPTION
    assert read_sheets(empty_report) == {
        name: rows[:1] for name, rows in read_sheets(full_report).items()
    }
    sheet_xml = (
        zipfile.ZipFile(io.BytesIO(full_report.read_bytes()))
        .read("xl/worksheets/sheet1.xml")
        .decode()
    )
    assert (
        '<c r="H3"><v>0.1</v>' in sheet_xml
        and '<c r="N3" t="b">' in sheet_xml
        and "<f>" not in sheet_xml
    )


def test_sheet_exceeding_max_rows_is_split_across_tabs(spark, tmp_path):
    df = spark.range(5).selectExpr("'a/b' AS path", "-id AS place", "id")
    write_workbooks(
        df.select("path").distinct(), {"Rows": df}, f"file:{tmp_path}", max_rows=3
    )
    assert read_sheets(tmp_path / "a" / "b.report.xlsx") == {
        "Rows": [["id"], ["4"], ["3"]],
        "Rows (2)": [["id"], ["2"], ["1"]],
        "Rows (3)": [["id"], ["0"]],
    }


def test_report_filenames_are_unique_and_prevent_path_traversal(tmp_path):
    paths = ["a", "/a", "./a", "../a", "%../a", "b//a", "b/a", "b/../a"]
    files = {(tmp_path / build_report_filename(path)).resolve() for path in paths}
    assert len(files) == len(paths) and all(
        file.is_relative_to(tmp_path) for file in files
    )
