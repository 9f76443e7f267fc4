"""Skew-resistant window functions.

A plain window sends all rows of a key to one task. Here a skewed key is range-partitioned into
slices by its sort order. The window runs within each slice, and the result is merged with the
other slices' contribution, taken from a table with one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.matwarden.minRowsPerSlice"
DEFAULT_SLICE_ROWS = 20_000
MAX_SPLIT_POINTS = 16_383
_LARGE_SLICE_ROWS = 2_000_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the rows of a key that can be evaluated slice by slice.

    Attributes:
        value: the input expression.
        over: the window function, applied both to rows within a slice and to slices within a key.
        summarize: the aggregate, given value and sort order, that reduces a slice to a single row.
        merge: combines the result within the slice with that of the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def previous_row(*columns: str) -> WindowMeasure:
    """Build a measure for a struct of the previous row's ``columns``; null for the first row."""
    return WindowMeasure(
        struct(*columns), lambda value, window: lag(value).over(window), max_by
    )


def next_row(*columns: str) -> WindowMeasure:
    """Build a measure for a struct of the next row's ``columns``; null for the last row."""
    return WindowMeasure(
        struct(*columns), lambda value, window: lead(value).over(window), min_by
    )


def last_before(column: str) -> WindowMeasure:
    """Build a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        col(column),
        lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        lambda value, order: max_by(value, when(value.isNotNull(), order)),
    )


def max_before(column: str) -> WindowMeasure:
    """Build a measure for the maximum value in the preceding rows."""
    return WindowMeasure(
        col(column),
        lambda value, window: F.max(value).over(_preceding_rows_window(window)),
        lambda value, _: F.max(value),
        greatest,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum over the preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        lambda value, window: zeroifnull(
            F.sum(value).over(_preceding_rows_window(window))
        ),
        lambda value, _: F.sum(value),
        lambda local, carried: local + zeroifnull(carried),
    )


def sum_over_key(value: Column) -> WindowMeasure:
    """Build a measure for the sum over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        lambda value, window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        lambda value, _: F.sum(value),
        lambda local, carried: coalesce(carried, local),
    )


class KeyedOrder:
    """A sort order within partition keys, with split points for the skewed keys.

    Split points are sampled from ``like``, a table that is cheap to scan and has a distribution
    similar to the data to be processed. They affect only load balancing, never the result. The
    ``order_by`` columns must uniquely identify a row within its key.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys, self.order = list(keys), list(order_by)
        self._cuts = self._find_cuts(like)
        self._most_cuts = 0
        if self._cuts is not None:
            (self._most_cuts,) = self._cuts.selectExpr(
                "coalesce(max(size(_cuts)), 0)"
            ).first()

    @property
    def is_sliced(self) -> bool:
        """Whether any key is skewed enough to be split into slices."""
        return self._most_cuts > 0

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_crowded`` (the key is skewed) and ``_slice`` (the row's slice index)."""
        sliced_df = null_safe_join(df, broadcast(self._cuts), self.keys, "left")
        sliced_df = sliced_df.selectExpr(
            "*", "_cuts IS NOT NULL AS _crowded", "0 AS _slice"
        )
        # Unroll the binary search: a higher-order function would fall out of whole-stage codegen,
        # causing the entire array of split points to be copied into every row.
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = f"_slice + {1 << bit}"
            condition = (
                f"get(_cuts, {candidate} - 1) <= struct({', '.join(self.order)})"
            )
            sliced_df = sliced_df.withColumn(
                "_slice", expr(f"if({condition}, {candidate}, _slice)")
            )
        # The explode is an optimizer barrier that keeps the steps from being inlined.
        return sliced_df.withColumn("_slice", expr("explode(array(_slice))")).drop(
            "_cuts"
        )

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add a column per measure. Columns from `with_slices` are kept for subsequent calls."""
        if not self.is_sliced:
            row_window = Window.partitionBy(self.keys).orderBy(self.order)
            return df.withColumns(
                {name: m.over(m.value, row_window) for name, m in measures.items()}
            )

        df = df if "_slice" in df.columns else self.with_slices(df)
        # Partitioning by _crowded lets a later call's filter on it be pushed below this window.
        slice_key = [*self.keys, "_crowded", "_slice"]
        row_window = Window.partitionBy(slice_key).orderBy(self.order)
        slice_window = Window.partitionBy(self.keys).orderBy("_slice")
        carried_measures = {
            f"_carried_{name}": measure for name, measure in measures.items()
        }
        summaries_df = aggregate(
            df.filter("_crowded"),
            slice_key,
            **{
                name: m.summarize(m.value, struct(self.order))
                for name, m in carried_measures.items()
            },
        ).withColumns(
            {
                name: m.over(col(name), slice_window)
                for name, m in carried_measures.items()
            }
        )
        local_df = df.withColumns(
            {name: m.over(m.value, row_window) for name, m in measures.items()}
        )
        merged_cols = {
            name: m.merge(col(name), col(f"_carried_{name}"))
            for name, m in measures.items()
        }
        # Safe to broadcast: there are at most 2 * MAX_SPLIT_POINTS slices.
        joined_df = null_safe_join(local_df, broadcast(summaries_df), slice_key, "left")
        return joined_df.withColumns(merged_cols).drop(*carried_measures)

    def runs(self, df: DataFrame, state: Column, *columns: str) -> DataFrame:
        """Return the first row of each maximal run of consecutive rows with the same ``state``.

        Adds ``state``, ``run_length`` and ``next_run``, a struct with ``state`` and ``columns`` of
        the row that starts the key's next run; it is null for the last run.
        """
        annotated_df = self.annotate(
            df.withColumn("state", state),
            _previous=previous_row("state"),
            _place=sum_before(lit(1)),
            _rows=sum_over_key(lit(1)),
        )
        run_starts_df = annotated_df.filter(
            "_previous IS NULL OR NOT _previous.state <=> state"
        )
        return (
            self.annotate(run_starts_df, next_run=next_row("state", "_place", *columns))
            .withColumn("run_length", expr("coalesce(next_run._place, _rows) - _place"))
            .drop("_previous", "_place", "_rows", "_slice", "_crowded")
        )

    def _find_cuts(self, like: DataFrame) -> DataFrame | None:
        """Return a sorted array of split points per skewed key, or None if the table is small."""
        conf = like.sparkSession.conf
        min_slice_rows = int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        num_rows = like.count()
        if num_rows <= _SLICES_PER_PARTITION * min_slice_rows:
            return None
        num_slices = _SLICES_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        slice_rows = max(
            min_slice_rows,
            min(num_rows // num_slices, _LARGE_SLICE_ROWS),
            2 * num_rows // MAX_SPLIT_POINTS,
        )
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        columns = [*self.keys, *self.order]
        sample_df = like.filter(pmod(xxhash64(*columns), slice_rows // stride) == 0)
        rank = row_number().over(Window.partitionBy(self.keys).orderBy(self.order))
        split_points_df = sample_df.select(columns).distinct().withColumn("_rank", rank)
        split_points_df = split_points_df.filter(f"_rank % {stride} = 0").limit(
            MAX_SPLIT_POINTS
        )
        sorted_points = sort_array(collect_list(struct(self.order)))
        return materialize(aggregate(split_points_df, self.keys, _cuts=sorted_points))


def lower_medians(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``column`` per key, using the lower value for even counts."""
    counts_df = materialize(df.groupBy(*keys, column).count())
    cumulative_df = KeyedOrder(counts_df, keys, [column]).annotate(
        counts_df, below=sum_before(col("count")), total=sum_over_key(col("count"))
    )
    medians_df = cumulative_df.filter(
        "2 * below < total AND total <= 2 * (below + count)"
    )
    return medians_df.select(*keys, col(column).alias(output_col))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
