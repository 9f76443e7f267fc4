"""Traverse single-successor chains by pointer jumping, in O(log n) passes for length n."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize_pass


class Forest:
    """Resolve each node's root from ``pointers``, which maps a ``node`` to its single ``parent``.

    Each pass doubles the length of the unfinished walks. If both halves of a walk have the same
    minimum node, the walk has traversed a cycle and terminates at that node.

    Attributes:
        pointers: the parent pointers that the forest was built from.
        walks: one row per node with a parent, holding the ``root`` where its walk ends and an
            ``is_cyclic`` flag. For a cyclic walk, the root is the cycle's minimum node; otherwise
            it is a node without a parent, ``depth`` steps away.
    """

    def __init__(self, pointers: DataFrame):
        self.pointers = pointers
        self._passes = [materialize_pass(_init_walks(pointers))]
        # Most walks end after one step and are not part of another walk, so later passes skip them.
        is_active = "is_open OR has_child IS NOT NULL"
        walks = self._passes[0].filter(is_active)
        while not walks.filter("is_open").isEmpty():
            walks = materialize_pass(_double_walks(walks))
            self._passes.append(walks)
        walks = walks.union(self._passes[0].filter(f"NOT ({is_active})"))
        self.walks = walks.select("node", "root", "depth", "is_cyclic")

    @classmethod
    def without_cycles(cls, pointers: DataFrame) -> "Forest":
        """Build a forest, breaking each cycle by removing the pointer of its minimum node."""
        forest = cls(pointers)
        heads = forest.cycle_heads()
        return (
            forest
            if heads.isEmpty()
            else cls(pointers.join(heads, "node", "left_anti"))
        )

    def cycle_heads(self) -> DataFrame:
        """Return the minimum ``node`` of each cycle."""
        return self.walks.filter("is_cyclic AND node = root").select("node")

    def locate(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``root`` and ``depth`` for the node in ``column``; drop rows that lead to a cycle."""
        walks = self.walks.withColumnRenamed("node", column)
        joined = null_safe_join(df, walks, [column], "left").filter(
            "is_cyclic IS NOT TRUE"
        )
        return joined.selectExpr(
            *df.columns,
            f"coalesce(root, {column}) AS root",
            "coalesce(depth, 0) AS depth",
        )

    def gather(
        self, values: DataFrame, keys: Sequence[str] = (), **measures: str
    ) -> DataFrame:
        """Aggregate ``values`` over each ``node`` and its descendants, grouped by ``keys``.

        Each value reaches each ancestor exactly once, so sums are as safe as min and max.
        """
        for jumps in self._jumps():
            exploded = values.join(jumps, "node", "left").withColumn(
                "node", expr("explode(array(node, ancestor))")
            )
            values = aggregate(
                exploded.filter("node IS NOT NULL"), ["node", *keys], **measures
            )
        return values

    def hand_down(self, values: DataFrame, **measures: str) -> DataFrame:
        """Aggregate ``values`` over each ``node`` and its ancestors.

        ``values`` must be cheap to scan and cover entire trees, except for their roots.
        """
        self_loops = values.selectExpr("node", "node AS ancestor")
        for jumps in self._jumps():
            ancestor_values = values.withColumnRenamed("node", "ancestor")
            inherited = null_safe_join(
                jumps.union(self_loops), ancestor_values, ["ancestor"]
            )
            values = aggregate(inherited, ["node"], **measures)
        return values

    def _jumps(self) -> list[DataFrame]:
        """Return the jump tables: table k maps each ``node`` to its ``ancestor`` 2**k steps up."""
        return [
            walks.filter(f"depth = {1 << power} AND NOT is_cyclic").selectExpr(
                "node", "root AS ancestor"
            )
            for power, walks in enumerate(self._passes)
        ]


def _init_walks(pointers: DataFrame) -> DataFrame:
    with_parent = pointers.selectExpr("node AS parent", "true AS goes_on")
    with_child = pointers.selectExpr("parent AS node", "true AS has_child").distinct()
    steps = null_safe_join(
        pointers.join(with_child, "node", "left"), with_parent, ["parent"], "left"
    )
    return steps.selectExpr(
        "node",
        "has_child",
        "parent AS root",
        "1L AS depth",
        "parent AS lowest",
        "false AS is_cyclic",
        "goes_on IS NOT NULL AS is_open",
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the walk that starts at its current endpoint."""
    next_walks = walks.filter("has_child").selectExpr(
        "node AS root", "struct(*) AS ahead"
    )
    has_cycle = "(ahead.is_open AND lowest = ahead.lowest)"
    extended = (
        walks.filter("is_open")
        .join(next_walks, "root")
        .selectExpr(
            "node",
            "has_child",
            f"if({has_cycle}, lowest, ahead.root) AS root",
            "depth + ahead.depth AS depth",
            "least(lowest, ahead.lowest) AS lowest",
            f"{has_cycle} OR ahead.is_cyclic AS is_cyclic",
            f"ahead.is_open AND NOT {has_cycle} AS is_open",
        )
    )
    return extended.union(walks.filter("NOT is_open"))
