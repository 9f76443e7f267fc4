"""Test that CSV exports yield the same rows whether or not they are split across partitions."""

import csv

import pytest

from matwarden.sources.csv_files import read_csv_export
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side

TEXTS = ["plain", 'a 3/4" pipe', "one, two", " padded ", None, '""', "größe 語"]


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    return session


def write_csv(directory, rows, line_terminator="\r\n", encoding="utf-8"):
    path = directory / "table.csv"
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(
            [("key", "text"), *rows]
        )
    return str(path)


def build_numbered_texts():
    return [(str(index), text) for index, text in enumerate(TEXTS * 300)]


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_file_with_single_line_records_is_split(
    small_tasks, tmp_path, line_end, encoding
):
    rows = [*build_numbered_texts(), ("long", 'x",' * 20_000), ("key", "text")]
    df = read_csv_export(small_tasks, write_csv(tmp_path, rows, line_end, encoding))
    assert df.columns == ["key", "text"]
    assert df.rdd.getNumPartitions() > 3
    assert_same_rows(collect_rows(df), rows)


def test_multiline_record_at_end_of_file_prevents_splitting(small_tasks, tmp_path):
    rows = [*build_numbered_texts(), ("last", "two\nlines")]
    assert_same_rows(
        collect_rows(read_csv_export(small_tasks, write_csv(tmp_path, rows, "\n"))),
        rows,
    )


def test_multiline_record_is_detected_despite_unescaped_quotes(spark, tmp_path):
    (tmp_path / "table.csv").write_text('a,b,c\n3" pipe,"one\ntwo",5" pipe\n')
    assert collect_rows(read_csv_export(spark, str(tmp_path))) == [
        ('3" pipe', "one\ntwo", '5" pipe')
    ]


def test_whitespace_only_key_is_read_as_record(spark, tmp_path):
    (tmp_path / "table.csv").write_text("key\n \n\nL1\n")
    assert collect_rows(read_csv_export(spark, str(tmp_path))) == [(" ",), ("L1",)]
