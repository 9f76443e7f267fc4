"""Lossless reading and writing of spreadsheet-compatible CSV (RFC 4180)."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import ArrayType

_DIALECT = {"header": "true", "encoding": "UTF-8", "escape": '"'}
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
# Spark skips whitespace-only lines only when multiLine is off, so they don't count as complete records.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a spreadsheet or database CSV export with any line ending, treating empty fields as null.

    A file with line breaks inside quotes is not splittable and must be parsed by a single task.
    A parallel scan checks for such fields first, and ``multiLine`` stays off if there are none.
    """
    is_splittable = (
        spark.read.text(path)
        .filter(~col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )
    return spark.read.csv(path, multiLine=not is_splittable, **_DIALECT)


def get_read_options() -> dict[str, str]:
    """Return options that read an empty field as null and a quoted empty field as an empty string."""
    return {
        **WRITE_OPTIONS,
        "multiLine": "true",
        # Spark reads any field equal to this value as null, so it must never occur in the data.
        "nullValue": uuid.uuid4().hex,
        # With the default value, NUL characters would be dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
    }


def encode_arrays_as_json(df: DataFrame) -> DataFrame:
    """Serialize every array column to a JSON string, since CSV does not support arrays."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: to_json(name) for name in array_columns})
