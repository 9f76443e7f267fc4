"""Row filters for audit reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from matwarden.operators.keyed import aggregate, distinct_keys, null_safe_join


def split_by_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``flag_col`` is true and rows where it is false or null."""
    return df.filter(f"{flag_col} IS TRUE"), df.filter(f"{flag_col} IS NOT TRUE")


def keep_priced(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Keep rows with a non-null amount, including zero."""
    return df.filter(col(amount_col).isNotNull())


def keep_any_populated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where any of ``columns`` is a non-zero number or a non-empty array."""
    conditions = [
        (
            f"size({name}) > 0"
            if isinstance(df.schema[name].dataType, ArrayType)
            else f"{name} <> 0"
        )
        for name in columns
    ]
    return df.filter(" OR ".join(conditions))


def exclude_covered(
    failing_df: DataFrame, passing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the failing rows whose key has no passing row."""
    return null_safe_join(
        failing_df, distinct_keys(passing_df, keys), keys, "left_anti"
    )


def prefer_passing_rows(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Keep each key's rows where ``flag_col`` is true or, if there are none, its priced rows.

    One flag per key is aggregated and joined back, so ``df`` should be cheap to scan twice.
    """
    key_flags_df = aggregate(df, keys, _any_passes=f"bool_or({flag_col} IS TRUE)")
    keep_condition = f"if(_any_passes, {flag_col}, amount IS NOT NULL)"
    return (
        null_safe_join(df, key_flags_df, keys)
        .filter(keep_condition)
        .drop("_any_passes")
    )
