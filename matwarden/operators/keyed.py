"""Null-safe, skew-tolerant joins and aggregations by key.

Aggregations use map-side partial aggregation before the shuffle. Joins are inner, left, semi or
anti joins with the non-unique key on the left, so adaptive query execution (AQE) can split skewed
partitions. There are no broadcast hints: Spark broadcasts a side once it has measured it as small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, expr, row_number

from matwarden.functions.text import quoted

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    A null-safe join also shuffles both sides instead of reusing the partitioning of an upstream
    aggregation. AQE needs that shuffle to split a skewed key.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_expr = expr(
        " AND ".join(f"{quoted(a)} <=> {quoted(b)}" for a, b in aliases.items())
    )
    if condition is not None:
        join_expr &= condition
    return left.join(right.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def union_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the inputs by column name, keeping duplicates and filling missing columns with null."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def aggregate(
    df: DataFrame, keys: Sequence[str], **measures: Column | str
) -> DataFrame:
    """Group by ``keys`` and compute the named measures, given as Columns or SQL expressions."""
    agg_exprs = [
        (
            expr(f"{measure} AS {name}")
            if isinstance(measure, str)
            else measure.alias(name)
        )
        for name, measure in measures.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. ``order_by`` must break all ties between distinct rows."""
    return _pick_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. ``order_by`` must break all ties between distinct rows."""
    return _pick_per_key(df, keys, order_by, "max_by")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys``."""
    return df.select(*keys).distinct()


def most_frequent(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per key; ties go to the smallest."""
    counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    return aggregate(
        counts, keys, **{column: f"min_by({column}, struct(-count, {column}))"}
    )


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Count the rows for each non-null value of ``column``, in a column called ``name``."""
    return aggregate(df.filter(col(column).isNotNull()), [column], **{name: "count(*)"})


def top_rows(df: DataFrame, column: str, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` values by ``measure``, ranked in ``place``; ties go to the smallest."""
    order = [desc(measure), asc(column)]
    top = df.orderBy(order).limit(k)
    return top.select(
        row_number().over(Window.orderBy(order)).alias("place"), column, measure
    )


def top_values(
    df: DataFrame, column: str, k: int = 20, name: str = "count"
) -> DataFrame:
    """Return the ``k`` most frequent non-null values of ``column``, ranked as in `top_rows`."""
    return top_rows(value_counts(df, column, name), column, name, k)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    order = ", ".join(map(quoted, order_by))
    value_types = {quoted(name): dtype for name, dtype in df.dtypes if name not in keys}
    if len(order_by) == 1 and set(value_types.values()) <= _FIXED_WIDTH_TYPES:
        # Fixed-width types allow hash aggregation, whereas a struct forces sort-based aggregation.
        agg_exprs = [
            expr(f"{agg_func}({name}, {order}) AS {name}") for name in value_types
        ]
        return df.groupBy(*keys).agg(*agg_exprs)
    selected = aggregate(
        df, keys, _picked=f"{agg_func}(struct({', '.join(value_types)}), ({order}))"
    )
    return selected.select(*keys, "_picked.*")
