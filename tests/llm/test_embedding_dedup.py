"""Test the tiled similarity search against the full cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from matwarden.llm import embedding_dedup
from matwarden.llm.embedding_dedup import (
    close_vectors,
    link_embeddings,
    compute_principal_axes,
)
from tests.llm.made_up_texts import connected_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side


def make_embeddings_df(spark, rows, element_type="float"):
    df = spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )
    return with_conflicting_columns(df.coalesce(3))


def make_clustered_vectors(dimensions):
    """Generate clusters near the cosine threshold, one dense cluster, and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    scales = rng.permutation(np.geomspace(1, 0.05, dimensions))
    centroids = rng.normal(size=(60, dimensions))
    loose = centroids[rng.integers(60, size=500)] + 0.35 * rng.normal(
        size=(500, dimensions)
    )
    dense = centroids[0] + 0.01 * rng.normal(size=(300, dimensions))
    return (np.vstack([loose, dense, loose[:40], 3 * loose[:20]]) * scales).astype(
        np.float32
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_rows"),
    [(32, 0.9, 4096), (32, 0.9, 40), (3, 0.999, 100)],
)
def test_finds_each_link_exactly_once(spark, dimensions, threshold, block_rows):
    vectors = make_clustered_vectors(dimensions)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_linked = unit_vectors @ unit_vectors.T >= threshold
    components = connected_components(
        range(len(vectors)), np.argwhere(is_linked).tolist()
    )
    expected = [
        (n, is_linked[n].sum() - 1, min(c), n == min(c)) for n, c in components.items()
    ]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert_same_rows(collect_rows(link_embeddings(df, threshold, block_rows)), expected)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1.0, -0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 1e-301]),
        (23, [-1.0, 0.0]),
        (24, [1.0, 0.0, 0.0]),
        (25, [2.0]),
        (26, [5.0]),
    ]
    expected = [
        *(
            (vec_id, 0, vec_id, True)
            for vec_id in [*range(len(invalid_vectors)), 23, 24]
        ),
        *((vec_id, 4, 20, vec_id == 20) for vec_id in (20, 20, None, 21, 22)),
        (25, 1, 25, True),
        (26, 1, 25, False),
    ]
    df = make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_rows], "double")
    assert_same_rows(collect_rows(link_embeddings(df)), expected)


def test_threshold_is_applied_in_double_precision(spark):
    above = math.acos(0.9 + 1e-13)
    below = -math.acos(0.9 - 1e-13)
    rows = enumerate([math.cos(angle), math.sin(angle)] for angle in (0, above, below))
    links = collect_rows(
        link_embeddings(make_embeddings_df(spark, rows, "double")), "vec_id", "n_links"
    )
    assert sorted(links) == [(0, 1), (1, 1), (2, 0)]


@pytest.mark.parametrize("dimensions", [2, 64, 1024])
def test_single_precision_bounds_keep_all_pairs_at_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    size = 2500
    planes = np.linalg.qr(rng.normal(size=(size, dimensions, 2))).Q
    angles = np.arccos(0.9 + rng.choice([-1e-12, 1e-12], size))[:, None]
    left_vectors = planes[:, :, 0]
    right_vectors = np.cos(angles) * left_vectors + np.sin(angles) * planes[:, :, 1]
    axes = {dimensions: np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q}
    tables = (
        pa.table({"embedding": list(vectors)})
        for vectors in (left_vectors, right_vectors)
    )
    match_counts = np.zeros((size, size), int)
    for indices in close_vectors(*tables, axes, 0.9):
        np.add.at(match_counts, indices, 1)
    assert (match_counts == (left_vectors @ right_vectors.T >= 0.9)).all()
    assert 0.4 < match_counts.diagonal().mean() < 0.6


def test_principal_axes_reduce_suffix_norms(spark):
    vectors = make_clustered_vectors(32).astype(float)
    axes = compute_principal_axes(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert axes[32].T @ axes[32] == pytest.approx(np.eye(32))
    rotated, unrotated = (
        embedding_dedup._TileVectors(vectors, a) for a in (axes, {32: np.eye(32)})
    )
    assert rotated.suffix_norms[0].mean() < 0.5 * unrotated.suffix_norms[0].mean()


def test_empty_input(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).isEmpty()
