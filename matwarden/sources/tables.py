"""Schemas and batch and streaming readers for the input tables."""

import os
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from matwarden.functions.numbers import nan_to_null
from matwarden.layout import DEFAULT_LAYOUT
from matwarden.operators.columns import (
    InputError,
    cast_codes,
    normalize_column_names,
    require_columns,
    select_columns,
)
from matwarden.sources import csv_files
from matwarden.sources.files import Folder, escape_glob

# A folder with one ``<table>.parquet`` or ``<table>.csv`` per table, or DataFrames by table name.
Source = str | os.PathLike | Mapping[str, DataFrame]

CODE_COLUMNS = ("cross_status", "plant_status", "chain_status")
_LISTING_SCHEMA = {
    "material": "string",
    "plant": "string",
    "product_line": "string",
    **dict.fromkeys(CODE_COLUMNS, "bigint"),
}
SCHEMAS = {
    "statuses": _LISTING_SCHEMA,
    "prices": {
        "row_id": "bigint",
        "material": "string",
        "description": "string",
        "amount": "double",
        "currency": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    "replacements": {"old_material": "string", "new_material": "string"},
    "status_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "op": "string",
        **_LISTING_SCHEMA,
        "changed_by": "string",
    },
    "workbooks": {
        "path": "string",
        "sender": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
    "sheet_rows": {
        "path": "string",
        "sheet": "string",
        "row_no": "bigint",
        "cells": "array<string>",
    },
}
MATRIX_KEYS = {
    "plant_matrix": "product_line",
    "status_matrix": "cross_status",
    "revised_plant_matrix": "product_line",
    "revised_status_matrix": "cross_status",
}
_SHEETS = {
    "statuses": DEFAULT_LAYOUT.listings,
    "prices": DEFAULT_LAYOUT.prices,
    "replacements": DEFAULT_LAYOUT.replacements,
}

BATCH_BYTES_SETTING = "spark.matwarden.bytesPerBatch"
DEFAULT_BATCH_BYTES = 16 * 1024**3


def read_table(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table's ``columns`` (default: all in its schema) and cast them to the schema types.

    Headers from the standard export are accepted as column aliases. Extra columns are ignored, and
    NaN is converted to null.

    Raises:
        InputError: the table or one of the columns is missing.
    """
    return _conform_to_schema(_load_table(spark, source, name), name, columns)


def read_matrix(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read all columns of a rule matrix, since its headers are data.

    A CSV file without the key column from `MATRIX_KEYS` is treated as an exported sheet: its first
    column is used as the key regardless of its name, and the other headers are normalized.
    """
    matrix = _load_table(spark, source, name)
    key = MATRIX_KEYS[name]
    if key not in matrix.columns and _is_export(spark, source, name):
        matrix = normalize_column_names(matrix.toDF(key, *matrix.columns[1:]))
    require_columns(matrix, [key], name)
    return matrix


def stream_table(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a table's folder, with the same schema as `read_table`.

    If ``source`` is a mapping, its ``name`` entry must be a streaming DataFrame, from any source.
    """
    if isinstance(source, Mapping):
        return read_table(spark, source, name, columns)
    _validate_stream_schema(spark, source, name, columns)
    column_types = SCHEMAS[name]
    schema = ", ".join(
        f"{column} {column_types[column]}" for column in columns or column_types
    )
    # The file stream source rejects a literal path to a single file but accepts a matching glob.
    pattern = f"{escape_glob(os.fspath(source))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).options(**_get_stream_options(spark))
    return _conform_to_schema(reader.parquet(pattern), name, columns)


def _get_stream_options(spark: SparkSession) -> dict[str, str]:
    return {
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
        # By default, Spark skips files last modified more than a week before the newest file.
        "maxFileAge": "36500d",
    }


def _validate_stream_schema(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None
) -> None:
    """Validate existing files, since an explicit schema would read missing columns as null."""
    if not Folder(spark, os.fspath(source)).exists(f"{name}.parquet"):
        raise InputError(f"{name}.parquet is missing from {source}")
    try:
        read_table(spark, source, name, columns)
    except AnalysisException as error:
        is_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_empty:
            raise


def _is_export(spark: SparkSession, source: Source, name: str) -> bool:
    if isinstance(source, Mapping):
        return False
    return not Folder(spark, os.fspath(source)).exists(f"{name}.parquet")


def _load_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if isinstance(source, Mapping):
        if name not in source:
            raise InputError(f"table {name} is missing")
        return source[name]
    folder = Folder(spark, os.fspath(source))
    stem = f"{escape_glob(folder.path)}/{name}"
    if folder.exists(f"{name}.parquet"):
        return spark.read.parquet(f"{stem}.parquet")
    if folder.exists(f"{name}.csv"):
        return csv_files.read_csv_export(spark, f"{stem}.csv")
    raise InputError(f"table {name} is missing from {source}")


def _conform_to_schema(
    df: DataFrame, name: str, columns: Sequence[str] | None
) -> DataFrame:
    column_types = SCHEMAS[name]
    column_mapping = {column: column for column in columns or column_types}
    if name in _SHEETS and not set(column_mapping) <= set(df.columns):
        df = normalize_column_names(df)
        headers = {
            c: header
            for c, header in _SHEETS[name].headers.items()
            if header in df.columns
        }
        column_mapping = {
            headers.get(column, column): column for column in column_mapping
        }
    df = select_columns(df, column_mapping, name)
    df = cast_codes(df, [column for column in df.columns if column in CODE_COLUMNS])
    casts = {
        column: _cast_column(column, column_types[column])
        for column, actual_type in df.dtypes
        if actual_type != column_types[column] or actual_type == "double"
    }
    return df.withColumns(casts) if casts else df


def _cast_column(column: str, data_type: str) -> Column:
    value = col(column).cast(data_type)
    return nan_to_null(value) if data_type == "double" else value
