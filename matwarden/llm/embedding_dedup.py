"""Exact near-duplicate search over embeddings, using tiled comparison in PCA order.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity but
concentrates most of it in the leading dimensions. Each tile accumulates dot products starting from
those dimensions. The contribution of the remaining dimensions is bounded by the product of the two
suffix norms, so a pair is pruned as soon as it cannot reach the threshold. The same bound prunes
entire tiles: vectors in non-adjacent grid cells along the leading axes are too far apart to match.

There are no false negatives. The tradeoff is a cost quadratic in the number of distinct vectors in
adjacent cells, which is small only when the data is widely spread along the leading axes.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    zip_with,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from matwarden.llm.tiles import compare_in_tiles, merge_tile_components
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import keeps_only_result, materialize_pass
from matwarden.sources.shipping import map_batches

# Maps each embedding dimension to a matrix whose columns are the principal axes, in order.
Axes = Mapping[int, np.ndarray]

# Average block size, in vectors and in vector elements. A vector is shuffled once per block it is
# compared with, so blocks are as large as comfortably fits in a task's memory.
BLOCK_ROWS, BLOCK_NUMBERS = 1 << 14, 1 << 22
# Maximum total number of elements in the axis matrices, since they are sent to every task.
MAX_AXIS_CELLS = 1 << 25

_RESULT_COLUMNS = ("n_links", "component_id")
_GRID_AXES = 2
_PRUNING_STEPS = 4
# Tiles are processed in subtiles small enough for their similarity bounds to fit in CPU cache.
_PATCH_ROWS, _PATCH_COLUMNS = 128, 2048
# Up to this fraction of a subtile's pairs, per-pair dot products beat matrix multiplication.
_SPARSE_PAIR_FRACTION = 1 / 64
# Margin used to widen grid cells, well above the accumulated rounding error of a rotation.
_TOLERANCE = 1e-9


@keeps_only_result
def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``. Two
    rows are linked if the double-precision cosine similarity of their ``embedding`` values is at
    least ``threshold``. ``component_id`` is the smallest id in the row's connected component, and
    ``kept`` is true if it equals the row's own id.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never
    linked; neither are vectors of different dimensions. Duplicate rows are linked to each other.
    Rows with null ids are included, but ``component_id`` is null only if every id in the component
    is null. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_valid = expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        " AND exists(embedding, x -> x <> 0)"
    ).eqNullSafe(True)
    valid_df = embeddings.filter(is_valid).select("vec_id", "embedding")
    distinct = aggregate(
        valid_df, ["embedding"], first="min(vec_id)", copies="count(*)"
    )
    distinct = materialize_pass(
        distinct.withColumn("id", monotonically_increasing_id())
    )

    axes = compute_principal_axes(distinct)
    kernel = functools.partial(close_vectors, axes=axes, threshold=threshold)
    grouped = _group_by_grid_cell(distinct.drop("first"), axes, threshold, block_rows)
    results = _build_dedup_results(
        distinct, merge_tile_components(compare_in_tiles(grouped, kernel))
    )

    # A unique vector already has its vec_id in `first`, so only duplicates need an embedding join.
    unique_results = results.filter("copies = 1").selectExpr(
        "first AS vec_id", *_RESULT_COLUMNS
    )
    duplicate_vectors = (
        distinct.filter("copies > 1").select("id", "embedding").join(results, "id")
    )
    duplicate_results = null_safe_join(
        valid_df, materialize_pass(duplicate_vectors), ["embedding"]
    )
    valid_results = unique_results.union(
        duplicate_results.select("vec_id", *_RESULT_COLUMNS)
    )
    invalid_results = embeddings.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    return valid_results.union(invalid_results).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def compute_principal_axes(vectors: DataFrame) -> Axes:
    """Compute the principal axes of valid ``embedding`` vectors, for each embedding dimension.

    The data is not centered, because centering would change cosine similarities.

    Raises:
        ValueError: If the axis matrices would exceed `MAX_AXIS_CELLS` elements.
    """
    dims = vectors.select(size("embedding").cast("long").alias("length")).distinct()
    if (dims.selectExpr("sum(length * length)").first()[0] or 0) > MAX_AXIS_CELLS:
        raise ValueError(
            "the embeddings are too long, or of too many different lengths"
        )
    schema = "length long, cell long, moment double"
    moments = map_batches(vectors.select("embedding"), _compute_second_moments, schema)
    totals = (
        aggregate(moments, ["length", "cell"], moment="sum(moment)")
        .toArrow()
        .sort_by("cell")
    )
    axes = {}
    for dim in pc.unique(totals["length"]).to_pylist():
        matrix = totals.filter(pc.field("length") == dim)["moment"].to_numpy()
        axes[dim] = np.linalg.eigh(matrix.reshape(dim, dim))[1][:, ::-1].copy()
    return axes


def close_vectors(
    left: pa.Table, right: pa.Table, axes: Axes, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs in a tile whose cosine similarity is at least ``threshold``."""
    lhs = _TileVectors(_to_scaled_matrix(left["embedding"]), axes)
    rhs = _TileVectors(_to_scaled_matrix(right["embedding"]), axes, sign=-1)
    for row_start in range(0, len(left), _PATCH_ROWS):
        rows = slice(row_start, row_start + _PATCH_ROWS)
        col_starts = range(
            row_start if right is left else 0, len(right), _PATCH_COLUMNS
        )
        col_slices = (slice(start, start + _PATCH_COLUMNS) for start in col_starts)
        links = [
            _find_subtile_links(lhs, rhs, rows, columns, threshold)
            for columns in col_slices
        ]
        yield tuple(map(np.concatenate, zip(*links)))


class _TileVectors:
    """Vectors for one side of a tile, with a rotated float32 matrix for each pruning step.

    Each matrix in ``steps`` holds that step's dimensions, the suffix norm after them, and the
    suffix norm including them. The last column has opposite signs on the two sides of the tile, so
    a single dot product both adds the step's contribution to a pair's upper bound and replaces the
    previous product of suffix norms with the new one.
    """

    def __init__(self, vectors: np.ndarray, axes: Axes, sign: int = 1):
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        rotated = vectors @ axes[vectors.shape[1]] / self.norms[:, None]
        segments = np.array_split(rotated, _PRUNING_STEPS, axis=1)
        ends = np.cumsum([segment.shape[1] for segment in segments])
        self.suffix_norms = [np.linalg.norm(rotated[:, end:], axis=1) for end in ends]
        prev_norms = [np.ones(len(vectors)), *self.suffix_norms]
        self.steps = [
            np.column_stack([segment, suffix_norm, sign * prev_norm]).astype(np.float32)
            for segment, suffix_norm, prev_norm in zip(
                segments, self.suffix_norms, prev_norms
            )
        ]


def _find_subtile_links(
    left: _TileVectors,
    right: _TileVectors,
    rows: slice,
    columns: slice,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of the linked pairs in one subtile.

    Each pair's similarity upper bound starts at 1 and is tightened at every step. While many
    candidate pairs remain, a step is a dense matrix multiplication; after that, only the remaining
    candidates are evaluated.
    """
    # Exceeds the worst-case float32 rounding error across all dimensions and steps.
    tolerance = (
        4
        * (left.vectors.shape[1] + 4 * _PRUNING_STEPS)
        * float(np.finfo(np.float32).eps)
    )
    min_delta = threshold - 1 - tolerance
    steps = zip(left.steps, right.steps)
    for deltas in itertools.accumulate(
        lhs[rows] @ rhs[columns].T for lhs, rhs in steps
    ):
        is_candidate = deltas >= min_delta
        if np.count_nonzero(is_candidate) <= _SPARSE_PAIR_FRACTION * is_candidate.size:
            break
    else:
        dot_products = left.vectors[rows] @ right.vectors[columns].T
        cosines = dot_products / np.outer(left.norms[rows], right.norms[columns])
        left_idx, right_idx = np.nonzero(cosines >= threshold)
        return left_idx + rows.start, right_idx + columns.start

    flat_idx = np.flatnonzero(is_candidate)
    left_idx, right_idx = np.divmod(flat_idx, is_candidate.shape[1])
    left_idx = left_idx + rows.start
    right_idx = right_idx + columns.start
    deltas = deltas.ravel()[flat_idx]
    for lhs, rhs in steps:
        deltas += _paired_dot_products(lhs, left_idx, rhs, right_idx)
        is_candidate = deltas >= min_delta
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        deltas = deltas[is_candidate]
        if not len(left_idx):
            return left_idx, right_idx
    dot_products = _paired_dot_products(
        left.vectors, left_idx, right.vectors, right_idx
    )
    is_linked = (
        dot_products / (left.norms[left_idx] * right.norms[right_idx]) >= threshold
    )
    return left_idx[is_linked], right_idx[is_linked]


def _paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    return np.einsum(
        "ij,ij->i", left.take(left_idx, axis=0), right.take(right_idx, axis=0)
    )


def _build_dedup_results(distinct: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``id``, ``first``, ``copies``, ``n_links``, ``component_id`` per distinct vector."""
    linked = distinct.drop("embedding").join(components, "id", "left")
    linked = linked.withColumn("component", coalesce("component", "id"))
    component_ids = aggregate(linked, ["component"], component_id="min(first)")
    n_links = "coalesce(links, 0) + copies - 1 AS n_links"
    labeled = null_safe_join(linked, component_ids, ["component"])
    return materialize_pass(
        labeled.selectExpr("id", "first", "copies", n_links, "component_id")
    )


def _group_by_grid_cell(
    vectors: DataFrame, axes: Axes, threshold: float, block_rows: int
) -> DataFrame:
    """Assign each vector to a grid cell and list its non-empty neighbor cells in ``partners``."""
    # Maximum distance between unit vectors that meet the threshold, overall and along any axis.
    width = math.sqrt(2 - 2 * threshold + 2 * _TOLERANCE)
    schema = StructType(list(vectors.schema)).add("group", ArrayType(LongType()))
    bucketed = materialize_pass(
        map_batches(vectors, _assign_grid_cells, schema, axes=axes, width=width)
    )
    blocks_sql = f"greatest(count(*) / {block_rows}, sum(group[0]) / {BLOCK_NUMBERS})"
    cells = aggregate(bucketed, ["group"], blocks=f"ceil({blocks_sql})")
    neighbor_keys = [
        zip_with("group", lit([0, *offsets]), lambda coord, offset: coord + offset)
        for offsets in itertools.product((-1, 0, 1), repeat=_GRID_AXES)
    ]
    neighbor_pairs = cells.select(
        explode(array(*neighbor_keys)), struct("group", "blocks")
    )
    adjacency = aggregate(
        neighbor_pairs.toDF("group", "cell"),
        ["group"],
        blocks="max(cell.blocks) FILTER (WHERE cell.group = group)",
        partners="collect_list(cell)",
    )
    return null_safe_join(
        bucketed, materialize_pass(adjacency.filter("blocks IS NOT NULL")), ["group"]
    )


def _assign_grid_cells(
    batches: Iterable[pa.RecordBatch], axes: Axes, width: float
) -> Iterator[pa.RecordBatch]:
    """Append a ``group`` column with the vector's dimension and cell index on each leading axis."""
    for batch, unit_vectors in _group_by_dimension(batches):
        dim = unit_vectors.shape[1]
        cells = np.zeros((len(batch), 1 + _GRID_AXES), np.int64)
        cells[:, 0] = dim
        cells[:, 1 : 1 + dim] = np.floor(
            unit_vectors @ axes[dim][:, :_GRID_AXES] / width
        )
        yield batch.append_column("group", pa.array(list(cells)))


def _compute_second_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments: dict[int, np.ndarray] = {}
    for _, vectors in _group_by_dimension(batches):
        moments[vectors.shape[1]] = (
            moments.get(vectors.shape[1], 0) + vectors.T @ vectors
        )
    for dim, matrix in moments.items():
        flat_idx = np.arange(matrix.size)
        yield pa.record_batch(
            {
                "length": np.full_like(flat_idx, dim),
                "cell": flat_idx,
                "moment": matrix.ravel(),
            }
        )


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by embedding dimension, yielding the rows and their unit vector matrix."""
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims):
            rows = batch.filter(pc.equal(dims, dim))
            vectors = _to_scaled_matrix(rows["embedding"])
            yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    The scaling is exact and prevents overflow or underflow when computing squared norms.
    """
    matrix = (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
