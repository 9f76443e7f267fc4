"""Test reading input tables with varying column types, headers and file formats."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from matwarden.functions.text import normalize_header
from matwarden.operators.columns import InputError, cast_codes, fill_missing_codes
from matwarden.operators.matrices import plant_rules, status_rules
from matwarden.sources import xlsx
from matwarden.sources.tables import read_matrix, read_table, stream_table
from tests.made_up_data import build_arrow_table, write_tables
from tests.support import collect_rows
from tests.workbook_files import build_workbook


def test_codes_are_truncated_and_missing_values_filled(spark):
    rows = [(51.9, " 51.9 "), (-0.5, "-0.5"), (float("nan"), None), (None, "007")]
    codes_df = spark.createDataFrame(rows, "number double, text string")
    filled_df = fill_missing_codes(
        cast_codes(codes_df, codes_df.columns), codes_df.columns
    )
    assert collect_rows(filled_df) == [(51, 51), (0, 0), (0, 0), (0, 7)]


def test_non_numeric_code_raises(spark):
    with pytest.raises(SparkRuntimeException, match="code is not a number: Z1"):
        cast_codes(spark.sql("SELECT 'Z1' AS code"), ["code"]).collect()


def test_header_normalization_matches_between_grids_and_workbooks(spark):
    expected_headers = {
        " Product  line ": "Product_line",
        "Amount\r\n(Currency)\n": "Amount_(Currency)",
        "\N{IDEOGRAPHIC SPACE}a\N{NO-BREAK SPACE}\x85b": "a_b",
        "_a\N{ZERO WIDTH SPACE}b_": "_a\N{ZERO WIDTH SPACE}b_",
        " ": "",
    }
    normalized_df = spark.range(1).select(
        [normalize_header(lit(header)) for header in expected_headers]
    )
    assert list(normalized_df.first()) == list(expected_headers.values())
    _, header_row = xlsx.decode_file(
        "file", build_workbook({"s": [list(expected_headers)]})
    )
    assert dict(zip(xlsx.GRID_SCHEMA.names, header_row))["headers"] == list(
        expected_headers.values()
    )


def test_matrices_accept_any_header_and_cell_type(spark):
    plants = ["it's", "a`b.c", "${x}\\"]
    rows = [(1, 0.0, False, None), (2, float("nan"), None, ""), (3, None, None, None)]
    matrix_df = spark.createDataFrame(rows, "key int, a double, b boolean, c string")
    expected = [("1", plants[:2]), ("2", plants[2:])]
    assert (
        collect_rows(plant_rules(matrix_df.toDF("product_line", *plants))) == expected
    )
    status_rules_df = status_rules(
        matrix_df.toDF("cross_status", "78", "s51", "s51 old")
    )
    assert collect_rows(status_rules_df) == [(1, [78, 51]), (2, []), (3, [])]


def test_matrix_with_only_key_column(spark):
    assert collect_rows(plant_rules(spark.sql("SELECT 'L1' AS product_line"))) == []
    assert collect_rows(status_rules(spark.sql("SELECT 51 AS cross_status"))) == [
        (51, [])
    ]


def test_csv_export_headers_map_to_table_schema(spark, tmp_path):
    (tmp_path / "statuses.csv").write_bytes(
        b'Plant,Material,"Product\nline",X-distr.chain status,Plant-Sp.Matl Status,Chain Status,X\n'
        b'p1,007,"L ""1""",51.0,,57,ignored\n'
    )
    listings_df = read_table(spark, tmp_path, "statuses")
    assert collect_rows(listings_df) == [("007", "p1", 'L "1"', 51, None, 57)]


def test_csv_matrix_uses_first_column_as_key_regardless_of_header(spark, tmp_path):
    (tmp_path / "plant_matrix.csv").write_text("Division, p 1,p2\nL1,x,\n")
    assert collect_rows(plant_rules(read_matrix(spark, tmp_path, "plant_matrix"))) == [
        ("L1", ["p_1"])
    ]


def test_stream_table_reports_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="prices.parquet is missing"):
        stream_table(spark, tmp_path, "prices")
    write_tables(
        tmp_path, {"prices": build_arrow_table("prices", []).drop_columns("amount")}
    )
    with pytest.raises(InputError, match="lacks the columns: amount"):
        stream_table(spark, tmp_path, "prices")
