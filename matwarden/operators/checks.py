"""Rule lookups and validation checks for the audit. Each check adds one non-null flag column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from matwarden.functions.conditions import first_match
from matwarden.operators.keyed import null_safe_join


def join_status_rules(
    df: DataFrame, rules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``allowed_statuses`` on cross status: one row per matching rule, null if none."""
    return null_safe_join(df, rules, [*scope, "cross_status"], "left")


def join_plant_rules(
    df: DataFrame, rules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``allowed_plants`` on product line: one row per matching rule, null if none."""
    return null_safe_join(df, rules, [*scope, "product_line"], "left")


def check_local_status(df: DataFrame) -> DataFrame:
    """Add ``is_local_status_equal``: whether the plant status equals the chain status."""
    return df.withColumn("is_local_status_equal", expr("plant_status <=> chain_status"))


def check_cross_status(df: DataFrame) -> DataFrame:
    """Add ``is_cross_status_equal``: whether the cross-chain status equals the chain status."""
    return df.withColumn("is_cross_status_equal", expr("cross_status <=> chain_status"))


def check_status_allowed(df: DataFrame) -> DataFrame:
    """Add ``is_status_accepted``: whether the chain status is in ``allowed_statuses``."""
    return df.withColumn(
        "is_status_accepted", _is_allowed("chain_status", "allowed_statuses")
    )


def override_zero_price(df: DataFrame, accepted: Sequence[int]) -> DataFrame:
    """Accept only the statuses in ``accepted`` for rows whose amount is exactly zero.

    This overrides the status matrix result, whether it passed or failed. Rows with a null or
    negative amount are unaffected.
    """
    override = when(expr("amount = 0"), col("chain_status").isin(*accepted))
    return df.withColumn(
        "is_status_accepted", override.otherwise(col("is_status_accepted"))
    )


def check_plant_allowed(df: DataFrame) -> DataFrame:
    """Add ``is_plant_correct``: whether the plant is in ``allowed_plants``."""
    return df.withColumn("is_plant_correct", _is_allowed("plant", "allowed_plants"))


def classify_first_match(
    df: DataFrame, rules: Mapping[str, Column], name: str
) -> DataFrame:
    """Add column ``name`` with the label of the first matching rule, or null if none matches."""
    return df.withColumn(name, first_match(rules))


def _is_allowed(value_col: str, allowed_col: str) -> Column:
    return expr(f"coalesce(array_contains({allowed_col}, {value_col}), false)")
