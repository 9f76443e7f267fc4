"""Sort-merge range join of keys to their matching prefixes, using only built-in SQL functions.

In byte order, the keys that share a prefix form one interval, and any two such intervals are either
nested or disjoint. Keys and interval endpoints are sorted together and processed in one sweep-line
pass: a start pushes its prefix onto a stack, an end pops it, and a key reads the stack. The sort
order is range-partitioned into slices that are swept in parallel, each initialized with the
intervals that are open at its start.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    last,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from matwarden.operators.keyed import union_rows
from matwarden.sources.scratch import materialize

# Neither byte occurs in UTF-8, so a salted key stays within the intervals of its own prefixes.
_SALT_MARK, _END_MARK = b"\xfe", b"\xff"
_SAMPLES_PER_SLICE = 32


def with_enclosing_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the values of each key's matching prefixes, shortest first.

    Args:
        points: a materialized DataFrame with a non-null string ``key`` and a numeric ``row``, which
            is used as a salt to spread skewed keys across slices.
        prefixes: a materialized DataFrame of distinct ``prefix`` strings, each with a non-null
            ``value``.
    """
    salt = xxhash64("row").cast("string").cast("binary")
    position = concat(col("key").cast("binary"), lit(_SALT_MARK), salt)
    salted = points.select(struct("*").alias("point"), position.alias("position"))
    splits = _sample_split_points(salted)
    endpoints = materialize(_build_interval_endpoints(prefixes, splits))

    window = Window.partitionBy("slice").orderBy("position")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = coalesce(F.sum("step").over(window), lit(0)).cast("int").alias("height")
    max_height = endpoints.select(height).agg(F.max("height")).first()[0] or 1
    last_pushed = [
        last(when(col("height") == level, col("pushed")), ignorenulls=True).over(window)
        for level in range(1, max_height + 1)
    ]
    events = union_rows(
        salted.withColumn("slice", _slice_index(col("position"), splits)), endpoints
    )
    swept = events.select("*", height).withColumn("levels", array(*last_pushed))
    return swept.filter("step IS NULL").selectExpr(
        "point.*", "slice(levels, 1, height) AS stack"
    )


def _sample_split_points(salted: DataFrame) -> list[bytes]:
    """Sample range boundaries that split the points into about one slice per shuffle partition."""
    num_slices = int(salted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(salted.count(), 1))
    sample = salted.select("position").sample(fraction, seed=0).collect()
    return sorted(bytes(row.position) for row in sample)[
        _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE
    ]


def _slice_index(position: Column, splits: list[bytes]) -> Column:
    """Count the split points at or before ``position`` using binary search."""
    if not splits:
        return lit(0)
    split_array = expr(
        "array(" + ", ".join(f"X'{split.hex()}'" for split in splits) + ")"
    )
    strides = lit([1 << bit for bit in reversed(range(len(splits).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(split_array, index + stride - 1) <= position
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _build_interval_endpoints(prefixes: DataFrame, splits: list[bytes]) -> DataFrame:
    """Emit a start and an end event for each prefix interval in every slice that it overlaps."""
    start = col("prefix").cast("binary")
    end = concat(start, lit(_END_MARK))
    slice_ids = sequence(_slice_index(start, splits), _slice_index(end, splits))
    intervals = prefixes.select(
        explode(slice_ids).alias("slice"),
        start.alias("low"),
        end.alias("high"),
        "value",
    )
    return intervals.selectExpr(
        "slice", "stack(2, low, 1, value, high, -1, NULL) AS (position, step, pushed)"
    )
