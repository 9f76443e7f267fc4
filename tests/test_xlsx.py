"""Tests for XLSX cell decoding. All files, including the corrupted ones, are synthetic."""

import io
import zipfile
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matwarden.sources import xlsx
from tests.workbook_files import RawXml, build_workbook, build_zip

VALID_WORKBOOK = build_workbook({"first": [["a", 1], ["b", 2.5]], "second": [["c"]]})


def cells(content, sheets=xlsx.ALL_SHEETS):
    return [row[2:5] for row in xlsx.decode_file("file", content, sheets)][1:]


def error(content, sheets=xlsx.ALL_SHEETS):
    (metadata_row,) = xlsx.decode_file("file", content, sheets)
    return metadata_row[-1]


def replace_zip_part(content, name, text):
    archive = zipfile.ZipFile(io.BytesIO(content))
    return build_zip(
        {part: archive.read(part) for part in archive.namelist()} | {name: text}
    )


@pytest.mark.parametrize(
    ("value", "text"),
    [
        (51.0, "51"),
        (-0.0, "0"),
        (1e-7, "0.0000001"),
        (1e21, "1000000000000000000000"),
        (RawXml("><v>14.619999999999999</v>"), "14.62"),
        ("007", "007"),
        (" NA\r\n", " NA\r\n"),
        (True, "True"),
        (False, "False"),
        (RawXml("><f>1+2</f><v>3</v>"), "3"),
        (RawXml(' t="str"><f>A1</f><v>x &amp; y</v>'), "x & y"),
        (
            RawXml(
                ' t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>hint</t></rPh></is>'
            ),
            "ab",
        ),
        (RawXml(' t="inlineStr"><is><r><t>a</t></r></is>'), "a"),
        (RawXml(' t="inlineStr"><is><rPh><t>hint</t></rPh></is>'), None),
        (RawXml(' t="inlineStr"><is><t/></is>'), None),
        (RawXml(' t="inlineStr">'), None),
        ("NA", None),
        ("#N/A N/A", None),
        ("", None),
        (RawXml(' t="e"><v>#DIV/0!</v>'), None),
        (RawXml("><f>NOW()</f>"), None),
    ],
)
@pytest.mark.parametrize("shared", [True, False])
def test_cell_values(value, text, shared):
    assert cells(build_workbook({"s": [[value, "end"]]}, shared)) == [
        ("s", 0, [text, "end"])
    ]


@given(st.floats(allow_nan=False, allow_infinity=False))
@settings(database=None, deadline=None)
def test_numbers_round_trip_without_scientific_notation(number):
    ((_, _, (text,)),) = cells(build_workbook({"s": [[number]]}))
    assert float(text) == number and "e" not in text.lower()


def test_only_trailing_blank_rows_are_dropped():
    rows = [[], [None, "b", "NA"], [], ["d"], ["N/A"], []]
    expected = [("s", 0, []), ("s", 1, [None, "b"]), ("s", 2, []), ("s", 3, ["d"])]
    assert cells(build_workbook({"s": rows})) == expected


def test_cell_references_can_be_sparse_or_omitted():
    rows = RawXml(
        '<row><c><v>1</v></c><c r="AB1"><v>2</v></c><c><v>3</v></c></row><row><c><v>4</v></c></row>'
    )
    strict_namespace = "http://purl.oclc.org/ooxml/spreadsheetml/main"
    expected = [("s", 0, ["1", *[None] * 26, "2", "3"]), ("s", 1, ["4"])]
    assert cells(build_workbook({"s": rows}, namespace=strict_namespace)) == expected


def test_cells_can_be_out_of_order_or_duplicated():
    cell_values = [("C1", 1), ("A1", 2), ("C1", 3), ("A1", "")]
    row = "".join(
        f'<c r="{address}"><v>{value}</v></c>' for address, value in cell_values
    )
    assert cells(build_workbook({"s": RawXml(f"<row>{row}</row>")})) == [
        ("s", 0, ["2", None, "3"])
    ]


def test_number_conversion_is_cached():
    with mock.patch.object(xlsx, "Decimal", wraps=xlsx.Decimal) as decimal_spy:
        rows = cells(build_workbook({"s": [[12.625]] * 50}))
    assert [row for *_, row in rows] == [["12.625"]] * 50
    assert decimal_spy.call_count <= 1


def test_sheets_are_selected_by_name_or_position():
    assert cells(VALID_WORKBOOK, ["second", "absent"]) == [("second", 0, ["c"])]
    assert cells(VALID_WORKBOOK, xlsx.LAST_SHEET) == [("second", 0, ["c"])]


def test_file_larger_than_buffer_is_fully_streamed(monkeypatch):
    monkeypatch.setattr(xlsx, "BUFFERED_ROWS", 10)
    rows = [[f"{number:0100}", str(number)] for number in range(20_000)]
    assert [row for *_, row in cells(build_workbook({"s": rows}))] == rows


@pytest.mark.parametrize("sheets", [xlsx.ALL_SHEETS, ["first"]])
def test_corrupt_last_sheet_invalidates_whole_file(monkeypatch, sheets):
    monkeypatch.setattr(xlsx, "BUFFERED_ROWS", 2)
    assert "ParseError" in error(
        replace_zip_part(VALID_WORKBOOK, "xl/worksheets/sheet1.xml", "<a><b>"), sheets
    )


@pytest.mark.parametrize(
    "content",
    [
        b"",
        VALID_WORKBOOK[:-30],
        build_zip({"notes.txt": "not a workbook"}),
        build_workbook({"s": [[RawXml(' t="s"><v>99</v>')]]}),
        build_workbook({"s": RawXml('<row r="2000000000"><c><v>1</v></c></row>')}),
    ],
    ids=["empty", "cut short", "other archive", "unknown string", "impossible row"],
)
def test_unreadable_files_yield_only_an_error_row(content):
    assert error(content)


@given(st.integers(0, len(VALID_WORKBOOK) - 1), st.binary(min_size=1, max_size=4))
@settings(database=None, deadline=None, max_examples=500)
def test_corrupted_bytes_never_raise_or_alter_cells(offset, noise):
    assert cells(
        VALID_WORKBOOK[:offset] + noise + VALID_WORKBOOK[offset + len(noise) :]
    ) in ([], cells(VALID_WORKBOOK))
