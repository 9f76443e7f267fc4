"""Connected components by distributed union-find.

Each task runs union-find over an arbitrary, bounded-size partition of the edges, so high-degree
nodes do not cause skew. A node that appears in several partitions connects their local components.
These cross-partition edges form a smaller graph, which is solved recursively. Roots are chosen in
a new pseudo-random order at each level, which keeps the recursion depth logarithmic.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize_pass
from matwarden.sources.shipping import map_batches

LINKS_PER_TASK = 250_000


class DisjointSets:
    """Vectorized union-find over the integers in ``range(size)``.

    Attributes:
        roots: for each element, the smallest element in its set.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def union_find(links_df: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return each linked ``id`` with its ``component``, labeled by the id of an arbitrary member.

    ``links_df`` is a materialized edge list with two non-null id columns of the same type.
    Duplicate edges are allowed, and self-loops are ignored.
    """
    return _find_components(
        links_df.toDF("id", "other").filter("id <> other"), links_per_task, level=0
    )


def _find_components(links_df: DataFrame, links_per_task: int, level: int) -> DataFrame:
    num_partitions = max(1, math.ceil(links_df.count() / links_per_task))
    partitioned_df = links_df.repartition(num_partitions).selectExpr(
        "*",
        f"xxhash64(id, {level}) AS id_order",
        f"xxhash64(other, {level}) AS other_order",
    )
    id_type = dict(links_df.dtypes)["id"]
    local_components_df = materialize_pass(
        map_batches(
            partitioned_df, _union_partition_links, f"id {id_type}, component {id_type}"
        )
    )
    if num_partitions == 1:
        return local_components_df
    min_root_expr = f"min_by(component, (xxhash64(component, {level}), component))"
    parents_df = materialize_pass(
        aggregate(local_components_df, ["id"], parent=min_root_expr)
    )
    cross_links_df = null_safe_join(local_components_df, parents_df, ["id"]).filter(
        "component <> parent"
    )
    cross_links_df = materialize_pass(
        cross_links_df.selectExpr("component AS id", "parent AS other").distinct()
    )
    parent_components_df = _find_components(
        cross_links_df, links_per_task, level + 1
    ).toDF("parent", "component")
    return null_safe_join(
        parents_df, parent_components_df, ["parent"], "left"
    ).selectExpr("id", "coalesce(component, parent) AS component")


def _union_partition_links(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    links = pa.concat_batches(batches)
    endpoints = pc.dictionary_encode(pa.concat_arrays([links["id"], links["other"]]))
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    sort_keys = np.empty(len(nodes), np.int64)
    sort_keys[node_indices] = np.concatenate([links["id_order"], links["other_order"]])
    sorted_indices = np.argsort(sort_keys)
    disjoint_sets = DisjointSets(len(nodes))
    disjoint_sets.unite(*np.argsort(sorted_indices)[node_indices].reshape(2, -1))
    nodes = nodes.take(sorted_indices)
    yield pa.record_batch({"id": nodes, "component": nodes.take(disjoint_sets.roots)})
