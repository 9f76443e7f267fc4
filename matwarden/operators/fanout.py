"""Fan-out left joins, salted by output size to mitigate skew.

Adaptive query execution (AQE) detects skew from a partition's input size, and cannot split the
right side of a left join at all. The output size per key is therefore computed from row counts
first. Each skewed key gets a salt grid: its right rows are hashed into ``shares`` buckets, and each
bucket is replicated ``copies`` times. A left row joins one replica of every bucket. Left rows
without a skewed key use a regular join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from matwarden.operators.columns import with_prefix
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize

OUTPUT_ROWS_PER_SALT = 50_000
RIGHT_ROWS_PER_SALT = 1_000
MAX_SALTS = 65_536


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    prefixes: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``right`` once per prefix, on ``scope`` and the left column ``prefix + key``.

    The prefix is also applied to the columns of ``right``. The join is null-safe. Both sides are
    scanned several times and should be materialized.
    """
    grids = materialize(_plan_salt_grids(left, right, key, prefixes, scope))
    if grids.isEmpty():
        return _join_unsalted(left, right, key, prefixes, scope)
    with_grids = _join_unsalted(left, grids, key, prefixes, scope)
    is_skewed = expr(" OR ".join(f"{prefix}shares IS NOT NULL" for prefix in prefixes))
    unskewed = with_grids.filter(~is_skewed).select(left.columns)
    skewed = _materialize_with_row_ids(
        with_grids.filter(is_skewed).select(left.columns), "pick"
    )
    return _join_unsalted(unskewed, right, key, prefixes, scope).unionByName(
        _join_salted(skewed, right, grids, key, prefixes, scope)
    )


def _join_unsalted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    prefixes: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    for prefix in prefixes:
        left = _left_join_prefixed(left, right, key, prefix, scope)
    return left


def _join_salted(
    left: DataFrame,
    right: DataFrame,
    grids: DataFrame,
    key: str,
    prefixes: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    left_keys = left.select(
        *scope, explode(array([prefix + key for prefix in prefixes])).alias(key)
    )
    right = null_safe_join(right, left_keys.distinct(), [*scope, key], "left_semi")
    salted_right = (
        _materialize_with_row_ids(_with_salt_grid(right, grids, key, "", scope), "row")
        .selectExpr("*", "explode(sequence(0, copies - 1)) AS copy")
        .withColumn("salt", expr("copy * shares + pmod(hash(row), shares)"))
        .drop("shares", "copies", "copy")
        # Force a sort-merge join: a broadcast would not redistribute the left rows or the output.
        .hint("merge")
    )
    for prefix in prefixes:
        shares_col, copies_col, row_col = (
            prefix + name for name in ("shares", "copies", "row")
        )
        salted_left = (
            _with_salt_grid(left, grids, key, prefix, scope)
            .selectExpr("*", f"explode(sequence(0, {shares_col} - 1)) AS share")
            .withColumn(
                "salt", expr(f"pmod(hash(pick), {copies_col}) * {shares_col} + share")
            )
        )
        left = (
            _left_join_prefixed(
                salted_left, salted_right, key, prefix, [*scope, "salt"]
            )
            .filter(f"{row_col} IS NOT NULL OR {shares_col} = 1")
            .withColumn("pick", xxhash64("pick", row_col))
            .drop(shares_col, copies_col, row_col, "share", "salt")
        )
    return left.drop("pick")


def _plan_salt_grids(
    left: DataFrame,
    right: DataFrame,
    key: str,
    prefixes: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Compute ``shares`` and ``copies`` for each key that contributes to too many output rows."""
    keys = [*scope, key]
    right_counts = aggregate(right, keys, size="count(*)")
    for prefix in prefixes:
        left = _left_join_prefixed(left, right_counts, key, prefix, scope).fillna(
            {f"{prefix}size": 1}
        )
    stack_args = ", ".join(f"{prefix}{key}, {prefix}size" for prefix in prefixes)
    output_rows = " * ".join(f"double({prefix}size)" for prefix in prefixes)
    salt_counts = aggregate(
        left.selectExpr(
            *scope,
            f"stack({len(prefixes)}, {stack_args}) AS ({key}, size)",
            f"{output_rows} n",
        ),
        keys,
        salts=f"least(ceil(sum(n) / {OUTPUT_ROWS_PER_SALT}), {MAX_SALTS})",
        pieces=f"ceil(max(size) / {RIGHT_ROWS_PER_SALT})",
    )
    return salt_counts.filter("salts > 1").selectExpr(
        *keys,
        "int(least(pieces, salts)) AS shares",
        "int(ceil(salts / pieces)) AS copies",
    )


def _materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add row IDs and materialize them, so that salts are deterministic across task retries."""
    return materialize(df.withColumn(name, monotonically_increasing_id()))


def _with_salt_grid(
    df: DataFrame, grids: DataFrame, key: str, prefix: str, scope: Sequence[str]
) -> DataFrame:
    return _left_join_prefixed(df, grids, key, prefix, scope).fillna(
        1, [f"{prefix}shares", f"{prefix}copies"]
    )


def _left_join_prefixed(
    left: DataFrame, right: DataFrame, key: str, prefix: str, shared: Sequence[str]
) -> DataFrame:
    return null_safe_join(
        left, with_prefix(right, prefix, keep=shared), [*shared, prefix + key], "left"
    )
