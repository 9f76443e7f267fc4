"""Helpers for slicing and grouping a task's Arrow record batches for vectorized kernels."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int, row_cost: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``target_bytes`` of data in ``column``.

    A slice may exceed the target by at most one row. ``row_cost`` adds a fixed number of bytes per
    row, for kernels that produce a large output for each row.
    """
    for batch in batches:
        costs = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + row_cost
        )
        slice_ids = (np.cumsum(costs) - costs) // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with equal ``keys`` (numeric and non-null).

    Unlike ``applyInArrow``, per-group overhead is negligible, which matters for many small groups.
    """

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the code points of all texts, and the length of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, np.fromiter(map(len, texts), np.int64, len(texts))
