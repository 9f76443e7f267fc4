"""Distributed label propagation, run until every node holds its top-ranked labels.

Labels advance one link per Spark pass, which suits graphs with short paths. If convergence is slow,
each further pass also contracts a fraction of the low-degree nodes, replacing them with shortcuts
that preserve path lengths (see Geisberger et al., "Contraction hierarchies"). A long, narrow graph
then converges in a logarithmic number of passes. Contracted nodes are labelled at the end, in
reverse order of contraction. The result is exact with or without contraction.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number

from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.sources.scratch import materialize_pass

PASSES_BEFORE_CONTRACTION = 12

_FRONTIERS_BEFORE_MERGING = 8
# A node is not contracted if its shortcuts would outnumber its own links by more than this.
_MAX_SHORTCUT_LINKS = 32


def propagate_labels(
    labels: DataFrame,
    links: DataFrame,
    keep: int,
    rank: list[Column | str],
    plain_passes: int = PASSES_BEFORE_CONTRACTION,
) -> DataFrame:
    """Return the top ``keep`` origins by ``rank`` per ``node``, with the minimum hops for each.

    Args:
        labels: the initial labels: a ``node``, an ``origin`` and the ``hops`` between them.
        links: directed edges from ``node`` to ``to``; each adds its ``length`` to the hop count.
        plain_passes: the number of passes to run before contraction starts.
    """
    store = _LabelStore(keep, rank)
    links = links.filter("node <> to")
    frontier = store.improve(labels)
    incoming_by_pass = []
    for step in count():
        if frontier.isEmpty():
            break
        if step >= plain_passes:
            links, incoming = _bypass(
                links, _select_contraction_nodes(links, frontier, seed=step)
            )
            incoming_by_pass.append(incoming)
        frontier = store.improve(_propagate_one_hop(frontier, links))
    for incoming in reversed(incoming_by_pass):
        store.improve(_propagate_one_hop(store.so_far(), incoming))
    return store.best()


class _LabelStore:
    """Accumulate labels as one DataFrame of updates per pass."""

    def __init__(self, keep: int, rank: list[Column | str]):
        self._keep, self._rank = keep, rank
        self._frontiers: list[DataFrame] = []

    def so_far(self) -> DataFrame:
        """Return all current labels, possibly including superseded ones."""
        return union_rows(*self._frontiers)

    def best(self) -> DataFrame:
        """Return the current labels, excluding superseded ones."""
        return self._winners(self.so_far())

    def improve(self, candidates: DataFrame) -> DataFrame:
        """Store and return the candidates that improve on a node's current labels."""
        if len(self._frontiers) > _FRONTIERS_BEFORE_MERGING:
            self._frontiers = [self.best()]
        existing = (
            [self.so_far().join(candidates, "node", "left_semi")]
            if self._frontiers
            else []
        )
        self._frontiers.append(self._winners(candidates, *existing))
        return self._frontiers[-1]

    def _winners(self, candidates: DataFrame, *existing: DataFrame) -> DataFrame:
        shortest = aggregate(
            union_rows(candidates.withColumn("is_new", lit(True)), *existing),
            ["node", "origin"],
            hops="min(hops)",
            is_new="NOT min(hops) <=> min(hops) FILTER (WHERE is_new IS NULL)",
        )
        row_num = row_number().over(Window.partitionBy("node").orderBy(self._rank))
        updates = shortest.withColumn("place", row_num).filter(
            f"place <= {self._keep} AND is_new"
        )
        return materialize_pass(updates.select("node", "origin", "hops"))


def _propagate_one_hop(labels: DataFrame, links: DataFrame) -> DataFrame:
    return links.join(labels, "node").selectExpr(
        "to AS node", "origin", "hops + length AS hops"
    )


def _select_contraction_nodes(
    links: DataFrame, frontier: DataFrame, seed: int
) -> DataFrame:
    """Select an independent set of nodes that need few shortcuts to contract.

    Nodes in the ``frontier`` are excluded because they still have labels to propagate.
    """
    endpoints = links.selectExpr("stack(2, node, true, to, false) AS (node, leaves)")
    costs = aggregate(
        endpoints, ["node"], added="count_if(leaves) * count_if(NOT leaves) - count(*)"
    )
    eligible = costs.filter(f"added <= {_MAX_SHORTCUT_LINKS}").join(
        frontier, "node", "left_anti"
    )
    priority_expr = f"(greatest(added, 0), xxhash64(node, {seed}), node) AS turn"
    priorities = eligible.selectExpr("node", priority_expr)
    neighbours = null_safe_join(
        null_safe_join(links, priorities, ["node"]),
        priorities.toDF("to", "other_turn"),
        ["to"],
    )
    deferred = neighbours.selectExpr(
        "greatest(turn, other_turn).node AS node"
    ).distinct()
    return materialize_pass(
        priorities.select("node").join(deferred, "node", "left_anti")
    )


def _bypass(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace ``nodes`` with shortcuts; return the updated links and the nodes' incoming links."""
    targets = nodes.toDF("to")
    incoming = null_safe_join(links, targets, ["to"], "left_semi")
    outgoing = null_safe_join(links, nodes, ["node"], "left_semi")
    outgoing = outgoing.selectExpr("node AS to", "to AS beyond", "length AS rest")
    shortcuts = null_safe_join(incoming, outgoing, ["to"])
    shortcuts = shortcuts.selectExpr("node", "beyond AS to", "length + rest AS length")
    unchanged = null_safe_join(
        null_safe_join(links, nodes, ["node"], "left_anti"),
        targets,
        ["to"],
        "left_anti",
    )
    remaining = union_rows(unchanged, shortcuts).filter("node <> to")
    return (
        materialize_pass(aggregate(remaining, ["node", "to"], length="min(length)")),
        incoming,
    )
