"""Read workbook files into a DataFrame and decode them into sheet rows."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from matwarden.operators.columns import InputError
from matwarden.sources import xlsx
from matwarden.sources.files import Folder
from matwarden.sources.listing import file_content, list_files
from matwarden.sources.shipping import map_batches
from matwarden.sources.tables import Source, read_table


def read_workbooks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``path``, ``sender``, ``received_at`` and ``content`` of each workbook.

    Reads the source's ``workbooks`` table. A folder without that table is scanned recursively for
    XLSX files, including empty and hidden ones; the source may also be a single XLSX file. For
    files, ``path`` is relative to the folder, ``sender`` is the parent subfolder's name, and
    ``received_at`` is the modification time in UTC.
    """
    if has_workbook_table(spark, source):
        return read_table(spark, source, "workbooks")
    files = list_files(spark, os.fspath(source)).where(
        col("path").rlike(r"(?i)\.xls[xm]\z")
    )
    return files.select(
        "path",
        regexp_extract("path", "([^/]*)/[^/]*$", 1).alias("sender"),
        col("modified").alias("received_at"),
        file_content(spark, "uri").alias("content"),
    )


def decode_workbooks(
    workbooks: DataFrame,
    sheets: xlsx.SheetSelector = xlsx.ALL_SHEETS,
    header_rows: Mapping[str, int] | None = xlsx.DEFAULT_HEADER_ROWS,
) -> DataFrame:
    """Decode workbooks on the executors into one row per sheet row, as in table ``sheet_rows``.

    Each row includes its sheet's normalized ``headers``, read from row 0 or from the row given for
    that sheet in ``header_rows``. Rows above the header are skipped and ``row_no`` is relative to
    it. If ``header_rows`` is None, no headers are attached.

    An empty sheet yields one row with a null ``row_no``. Each file also yields a metadata row with
    a null ``sheet`` and all sheet names in ``tabs``. A corrupt file yields only the metadata row,
    with ``error`` set instead of ``tabs``.
    """
    # Decoding costs far more than shuffling the bytes, so repartition first to balance the load.
    files = workbooks.select("path", "content").repartition("path")
    return map_batches(
        files,
        xlsx.decode_batches,
        from_arrow_schema(xlsx.GRID_SCHEMA),
        sheets=sheets,
        header_rows=header_rows,
    )


def has_workbook_table(spark: SparkSession, source: Source) -> bool:
    """Return whether the source provides workbooks as a table rather than as individual files."""
    if isinstance(source, Mapping):
        return True
    folder = Folder(spark, os.fspath(source))
    if not folder.exists():
        raise InputError(f"{source} does not exist")
    return folder.is_directory() and folder.exists("workbooks.parquet")
