"""Flatten price records with overlapping validity periods so that each day has one price."""

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct, unix_date

from matwarden.operators.keyed import first_per_key, union_rows
from matwarden.operators.ordered import KeyedOrder, last_before

# Sentinel day number for open-ended periods, greater than any valid date.
OPEN_END_DAY = 2**31

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filter_overlapping(
    records_df: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Return the records whose validity overlaps ``first_day`` to ``last_day``, inclusive."""
    start = col("valid_from")
    end = col("valid_to")
    return records_df.filter((start <= last_day) & (end.isNull() | (end >= first_day)))


def flatten_periods(records_df: DataFrame) -> DataFrame:
    """Resolve each material's overlapping records into maximal periods with one effective record.

    ``records_df`` has ``material``, ``row_id``, ``valid_from`` and ``valid_to`` (inclusive, null if
    open-ended). Where records overlap, the latest start takes precedence, then the lowest
    ``row_id``. The result has ``period_start`` and ``period_end`` in place of the validity dates.

    A skewed material is first flattened slice by slice and deduplicated. This leaves distinct date
    ranges, whose number is bounded by the calendar rather than the material's row count.
    """
    value_cols = records_df.drop("material", "valid_from", "valid_to").columns
    spans_df = records_df.selectExpr(
        "* EXCEPT (valid_to)",
        "bigint(unix_date(valid_from)) AS start",
        f"coalesce(unix_date(valid_to) + 1L, {OPEN_END_DAY}L) AS stop",
    ).filter("material IS NOT NULL AND start < stop")
    order = KeyedOrder(records_df, ["material"], ["valid_from", "row_id"])
    if order.is_sliced:
        sliced_df = order.with_slices(spans_df)
        skewed_df = sliced_df.filter("_crowded").selectExpr(
            "*", "_slice || ' ' || material AS piece"
        )
        runs_df = _flatten_spans(skewed_df, "piece").withColumn(
            "age", -unix_date("valid_from")
        )
        deduplicated_df = first_per_key(
            runs_df, ["material", "start", "stop"], ["age", "row_id"]
        )
        spans_df = union_rows(sliced_df.filter("NOT _crowded"), deduplicated_df).select(
            spans_df.columns
        )
    return _flatten_spans(spans_df, "material").selectExpr(
        "material",
        "date_from_unix_date(int(start)) AS period_start",
        f"date_from_unix_date(int(nullif(stop, {OPEN_END_DAY}L) - 1)) AS period_end",
        *value_cols,
    )


def join_period(
    events_df: DataFrame,
    periods_df: DataFrame,
    date_col: str,
    event_id_col: str,
    like: DataFrame,
) -> DataFrame:
    """Add a ``period`` struct to each event: its material's period at ``date_col``, or null.

    This as-of join unions and sorts events and periods, so an event never matches more than one
    period. ``event_id_col`` must be unique. See `KeyedOrder` for ``like``.
    """
    value_cols = [name for name in periods_df.columns if name != "material"]
    period_starts_df = periods_df.select(
        "material",
        col("period_start").alias(date_col),
        struct(value_cols).alias("_start"),
    )
    # Period rows have a null event ID, so they sort before the events on their start date.
    order = KeyedOrder(like, ["material"], [date_col, event_id_col])
    matched_df = order.annotate(
        union_rows(events_df, period_starts_df), _last=last_before("_start")
    )
    return matched_df.filter("_start IS NULL").selectExpr(
        *events_df.columns, f"if(_last.period_end < {date_col}, NULL, _last) AS period"
    )


def _flatten_spans(spans_df: DataFrame, group: str) -> DataFrame:
    """Trim each [``start``, ``stop``) span to the parts where it has precedence in ``group``."""
    sorted_df = spans_df.repartition(group).sortWithinPartitions(
        group, "valid_from", desc("row_id")
    )
    return sorted_df.mapInArrow(
        functools.partial(_flatten_batches, group=group), spans_df.schema
    )


def _flatten_batches(
    batches: Iterator[pa.RecordBatch], group: str
) -> Iterator[pa.RecordBatch]:
    """Flatten sorted spans, buffering each group until all of its spans have been read."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_key = batch[group][-1]
        last_group_start = pc.index(batch[group], last_key).as_py()
        if last_group_start or (pending and pending[-1][group][-1] != last_key):
            yield _compute_winning_runs(
                pa.concat_batches([*pending, batch[:last_group_start]]), group
            )
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield _compute_winning_runs(pa.concat_batches(pending), group)


def _compute_winning_runs(records: pa.RecordBatch, group: str) -> pa.RecordBatch:
    """Flatten complete groups, each sorted so that later records take precedence."""
    # Offset each group into a disjoint range so that all groups can share one axis.
    offsets = (
        records[group].dictionary_encode().indices.to_numpy().astype(np.int64) << 34
    )
    starts, stops = (offsets + records[name].to_numpy() for name in ("start", "stop"))
    endpoints, endpoint_indices = np.unique(
        np.concatenate([starts, stops]), return_inverse=True
    )
    winners = _last_covering_range(*np.split(endpoint_indices, 2), len(endpoints))
    change_points = np.flatnonzero(np.diff(winners, prepend=-1))
    is_covered = winners[change_points[:-1]] >= 0
    run_starts = change_points[:-1][is_covered]
    run_stops = change_points[1:][is_covered]
    row_indices = winners[run_starts]
    runs = records.take(row_indices)
    bounds = {
        "start": endpoints[run_starts] - offsets[row_indices],
        "stop": endpoints[run_stops] - offsets[row_indices],
    }
    columns = [bounds.get(name, runs[name]) for name in runs.schema.names]
    return pa.record_batch(columns, schema=runs.schema)


def _last_covering_range(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """For each position below ``size``, return the max i with low[i] <= position < high[i], or -1.

    Works like a sparse table in reverse: each range is covered by two blocks whose length is a
    power of two. From longest to shortest, each block propagates its maximum to its two halves.
    """
    levels = np.log2(high - low).astype(np.int64)
    winners = np.full(size, -1)
    for level in range(levels.max(), -1, -1):
        block_size = 1 << level
        winners[block_size:] = np.maximum(winners[block_size:], winners[:-block_size])
        range_indices = np.flatnonzero(levels == level)
        np.maximum.at(winners, low[range_indices], range_indices)
        np.maximum.at(winners, high[range_indices] - block_size, range_indices)
    return winners
