"""Tests for cell encoding in report workbooks."""

import zipfile
from unittest import mock

import pyarrow as pa

from matwarden.sources import xlsx, xlsx_writer


def write(folder, **columns):
    table = pa.table(columns)
    batch_columns = {
        "path": ["a"] * len(table),
        "tab": [0] * len(table),
        "S": table.to_struct_array(),
    }
    batches = pa.table(batch_columns).to_batches(max_chunksize=50)
    list(
        xlsx_writer._write_files(
            batches, {"S": list(columns)}, f"file:{folder}", xlsx.MAX_ROWS
        )
    )
    return folder / xlsx_writer.build_report_filename("a")


def read_data_rows(file):
    return [row[4] for row in xlsx.decode_file("", file.read_bytes())][2:]


def test_repeated_string_is_escaped_once_per_batch(tmp_path):
    with mock.patch.object(
        xlsx_writer, "escape", wraps=xlsx_writer.escape
    ) as escape_spy:
        file = write(tmp_path, text=["a & b"] * 100)
    assert read_data_rows(file) == [["a & b"]] * 100
    assert [call.args[0] for call in escape_spy.call_args_list].count("a & b") == 2


def test_nulls_and_similar_values_are_encoded_distinctly(tmp_path):
    file = write(
        tmp_path,
        text=["1", None, " é\r\n", ""],
        code=[1, None, 0, 2**53 + 1],
        amount=[0.0, None, -0.0, float("inf")],
        flag=[True, None, False, None],
    )
    expected = [["1", "1", "0", "True"], [], [" é\r\n", "0", "0", "False"]]
    assert read_data_rows(file)[:3] == expected
    sheet_xml = zipfile.ZipFile(file).read("xl/worksheets/sheet1.xml").decode()
    for fragment in (
        '<c r="A2" t="inlineStr">',
        '<c r="B2"><v>1</v></c><c r="C2"><v>0.0</v></c><c r="D2" t="b"><v>1</v></c>',
        '<row r="3"></row>',
        '<c r="C4"><v>-0.0</v>',
        f'<c r="B5"><v>{2**53 + 1}</v></c><c r="C5" t="inlineStr">',
    ):
        assert fragment in sheet_xml
