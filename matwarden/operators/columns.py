"""Select, rename, fill and cast columns. None of these transformations triggers a shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import ArrayType

from matwarden.functions.numbers import is_invalid_number, nan_to_null, parse_code
from matwarden.functions.text import quoted
from matwarden.policy import MISSING_STATUS

_FLOAT_TYPES = ("float", "double")


class InputError(ValueError):
    """Raised when a required input table or column is missing."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "input"
) -> None:
    """Raise an `InputError` listing any of ``columns`` that are missing or duplicated."""
    actual = df.columns
    columns = list(columns)
    if missing := [column for column in columns if column not in actual]:
        raise InputError(f"table {table} lacks the columns: {', '.join(missing)}")
    if duplicates := [column for column in columns if actual.count(column) > 1]:
        raise InputError(f"table {table} repeats the columns: {', '.join(duplicates)}")


def select_columns(
    df: DataFrame, aliases: Mapping[str, str], table: str = "input"
) -> DataFrame:
    """Select and rename columns in the order of ``aliases``, which maps old names to new."""
    require_columns(df, aliases, table)
    return df.selectExpr(
        [f"{quoted(old)} AS {quoted(new)}" for old, new in aliases.items()]
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim column names and replace each run of internal whitespace with ``_``."""
    return df.toDF(*("_".join(name.split()) for name in df.columns))


def fill_missing_codes(
    df: DataFrame, columns: Iterable[str], value: int = MISSING_STATUS
) -> DataFrame:
    """Replace null and NaN with ``value`` in the given numeric status columns."""
    return df.fillna(dict.fromkeys(columns, value))


def cast_codes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast status columns to bigint, truncating fractions. Non-numeric text fails the job."""
    types = dict(df.dtypes)
    casts = {
        name: _cast_code(name, types[name])
        for name in columns
        if types[name] != "bigint"
    }
    return df.withColumns(casts) if casts else df


def default_empty_list(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null with an empty array in the given array columns."""
    return df.withColumns(
        {name: expr(f"coalesce({quoted(name)}, array())") for name in columns}
    )


def lists_as_text(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string."""
    arrays = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns(
        {
            name: expr(f"array_join(CAST({quoted(name)} AS array<string>), ',')")
            for name in arrays
        }
    )


def with_prefix(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Prepend ``prefix`` to every column name that is not in ``keep``."""
    keep = set(keep)
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def _cast_code(name: str, dtype: str) -> Column:
    value = col(quoted(name))
    if dtype == "string":
        error = raise_error(concat(lit(f"{name} is not a number: "), value))
        return when(is_invalid_number(value), error).otherwise(parse_code(value))
    return (nan_to_null(value) if dtype in _FLOAT_TYPES else value).cast("bigint")
