"""Test that reading a CSV file in multiple splits matches parsing it sequentially."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from matwarden.sources.csv_sheets import read_csv_sheets
from matwarden.sources.xlsx import MISSING_TEXTS
from tests.support import collect_rows, create_isolated_session

pytestmark = pytest.mark.side_by_side


def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "S.csv").write_text("a,b\n" + f'1,"{"x" * 9000}\ny"\n' * 3000)
    sheets_df = read_csv_sheets(spark, str(tmp_path), ["S"], {})
    row_numbers, partition_ids = zip(
        *sheets_df.select("row_no", spark_partition_id()).collect()
    )
    assert sorted(row_numbers) == list(range(3001))
    assert len(set(partition_ids)) > 1


@pytest.mark.parametrize(("split_bytes", "header_row"), [(1, 0), (7, 2), (50, 0)])
def test_matches_sequential_parsing_for_any_split_size(
    spark, tmp_path, split_bytes, header_row
):
    rng = random.Random(split_bytes)
    # Synthetic, deliberately malformed CSV.
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        "\n",
        "\r",
        "\r\n",
        "a",
        "語",
        " ",
        "\ufeff",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(40)]
    expected = {}
    for index, text in enumerate(["", "\ufeff", '\ufeff"a\nb",c\n1,2', *texts]):
        (tmp_path / f"S-{index}.csv").write_bytes(text.encode())
        records = list(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))
        for row_no, record in enumerate(records[header_row:] or [[]]):
            cells = [None if field in MISSING_TEXTS else field for field in record]
            expected[f"S-{index}.csv", row_no] = cells
    rows = read_csv_sheets(
        spark, str(tmp_path), ["S"], {"S": header_row}, split_bytes
    ).collect()
    assert len(rows) == len(expected)
    assert {(row.path, row.row_no): row.cells for row in rows} == expected
    records = sorted((row.path, row.row_no, row.position) for row in rows if row.row_no)
    assert [position for *_, position in records] == list(range(len(records)))


def test_sheet_and_header_filters_skip_unneeded_parsing(spark, tmp_path):
    for sheet in "ST":
        (tmp_path / f"{sheet}.csv").write_text(f"a {sheet}\n1\n")
    sheets_df = read_csv_sheets(spark, str(tmp_path), ["S", "T"], {})
    # Deliberately corrupt the file with invalid UTF-8 so that any attempt to parse it fails.
    (tmp_path / "T.csv").write_bytes(b"\xff\n\xff\n")
    assert collect_rows(sheets_df.filter("sheet = 'S' AND row_no > 0"), "cells") == [
        (["1"],)
    ]
    assert sorted(collect_rows(sheets_df.filter("row_no = 0"), "headers")) == [
        (["a_S"],),
        (["a_T"],),
    ]


def test_partition_count_scales_with_sheet_size(spark, tmp_path):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "S.csv").write_text("1,2\n" * 20)
    sheets_df = read_csv_sheets(session, str(tmp_path), ["S"], {}, split_bytes=4)
    partition_counts = Counter(
        collect_rows(sheets_df.filter("row_no > 0"), spark_partition_id())
    )
    assert partition_counts.total() == 19 and max(partition_counts.values()) <= 4
