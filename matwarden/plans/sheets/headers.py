"""Jobs that promote header rows to column names and report their spelling variants."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matwarden.functions.text import normalize_header
from matwarden.layout import HEADER_ROWS
from matwarden.operators.keyed import aggregate
from matwarden.operators.sheets import extract_header_cells, unpivot_cells, with_headers
from matwarden.sources.tables import Source, read_table


def promote_header(
    spark: SparkSession, source: Source, header_rows: Mapping[str, int] = HEADER_ROWS
) -> DataFrame:
    """Label every cell with its column header, and drop the title rows above the header."""
    return unpivot_cells(
        with_headers(read_table(spark, source, "sheet_rows"), header_rows)
    )


def normalize_headers(
    spark: SparkSession, source: Source, header_rows: Mapping[str, int] = HEADER_ROWS
) -> DataFrame:
    """List each sheet's raw header spellings and the column names they normalize to."""
    # A file has one header row per sheet, so the row count equals the file count.
    headers = extract_header_cells(
        read_table(spark, source, "sheet_rows"), header_rows
    ).selectExpr("sheet", "explode(array_distinct(array_compact(cells))) AS raw_header")
    spellings = aggregate(headers, ["sheet", "raw_header"], files="count(*)")
    return spellings.withColumn(
        "column_name", normalize_header(col("raw_header"))
    ).selectExpr(
        "sheet",
        "raw_header",
        "column_name",
        "files",
        "count(*) OVER (PARTITION BY sheet, column_name) AS spellings",
    )
