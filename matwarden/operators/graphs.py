"""Reachability algorithms for a directed graph of distinct ``source`` and ``target`` rows.

Most nodes in a replacement graph have one successor. `Forest` traverses those chains in logarithmic
time, so a search is only needed between forks (nodes with several successors). Forks are grouped
into families (weakly connected components), also in logarithmic time. A family with up to
``task_links`` edges is searched within a single task, regardless of path length. Larger families
use iterative Spark passes that shortcut sequences of forks. The edges are scanned repeatedly and
should be materialized.
"""

import functools
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number, xxhash64

from matwarden.operators import searches
from matwarden.operators.chains import Forest
from matwarden.operators.flooding import propagate_labels
from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.sources.scratch import materialize, materialize_pass

LINKS_PER_TASK = 200_000

_ORIGINS_PER_TASK = 2048


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its weakly connected ``component``.

    Each pass draws a new random order and merges every node into the minimum of itself and its
    neighbours. This shrinks the graph by a constant factor, so the total cost is about that of a
    few full passes (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    mappings = []
    for seed in count():
        adjacency = edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, other)"
        )
        node_key, other_key = (
            f"(xxhash64({col}, {seed}), {col} AS id)" for col in adjacency.columns
        )
        mapping = aggregate(
            adjacency, ["node"], component=f"min(least({node_key}, {other_key})).id"
        )
        mappings.append(mapping)
        cross_edges = _label_endpoints(edges, mapping, "component").filter(
            "source_component <> target_component"
        )
        edges = materialize_pass(
            cross_edges.selectExpr(
                "least(source_component, target_component) AS source",
                "greatest(source_component, target_component) AS target",
            ).distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = null_safe_join(
            mapping, final_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def cyclic_components(edges: DataFrame, task_links: int = LINKS_PER_TASK) -> DataFrame:
    """Return each ``node`` on a cycle, labelled with its strongly connected ``component``."""
    forest = Forest(_find_unique_successors(edges))
    non_tree_edges = materialize(_find_non_tree_edges(edges, forest))
    core = _trim_dangling_edges(
        non_tree_edges.selectExpr("source", "root AS target").distinct()
    )
    if not (core_size := core.count()):
        on_cycle = non_tree_edges.filter("source = root").selectExpr(
            "target", "root AS component"
        )
    else:
        # With dangling edges trimmed, most forks have one successor and can be skipped recursively.
        solver = (
            cyclic_components
            if 2 * core_size <= edges.count()
            else _find_strong_components
        )
        fork_labels = materialize(solver(core, task_links))
        labelled = _label_endpoints(
            non_tree_edges, fork_labels, "component", ("source", "root"), "left"
        )
        on_cycle = labelled.filter(
            "source = root OR source_component = root_component"
        ).selectExpr("target", "coalesce(root_component, root) AS component")
    entry_points = (
        forest.cycle_heads().selectExpr("node", "node AS component").union(on_cycle)
    )
    return forest.gather(entry_points, component="min(component)")


def find_nearest_goals(
    edges: DataFrame, goals: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Find the nearest ``goal`` of each ``source``, excluding itself, and the distance in ``hops``.

    ``goals`` must have a ``node`` column. Ties are broken by the smallest goal. Sources that cannot
    reach a goal are omitted.
    """
    # A shortest path never passes through a goal, so chains and searches stop there.
    forest = Forest(_find_unique_successors(edges).join(goals, "node", "left_anti"))
    links = forest.locate(edges, "target").selectExpr(
        "source", "root", "depth + 1 AS length"
    )
    kinds = goals.selectExpr("node", "'goal'").union(
        forest.pointers.selectExpr("node", "'chain'")
    )
    links = materialize(
        _label_endpoints(links, kinds, "kind", ("source", "root"), "left")
    )
    direct = links.filter("root_kind = 'goal'").selectExpr(
        "source AS node", "root AS origin", "length AS hops", "source_kind"
    )
    non_goal_links = links.filter("root_kind IS NULL")
    is_from_fork = "source_kind IS NULL"
    fork_goals = _find_two_nearest_origins(
        direct.filter(is_from_fork).drop("source_kind"),
        non_goal_links.filter(is_from_fork).selectExpr(
            "root AS node", "source AS to", "length"
        ),
        task_links,
    )
    indirect = null_safe_join(
        non_goal_links, fork_goals.withColumnRenamed("node", "root"), ["root"]
    ).selectExpr("source AS node", "origin", "length + hops AS hops")
    reachable = union_rows(direct, indirect).filter("node <> origin")
    nearest = aggregate(reachable, ["node"], best="min(struct(hops, origin))")
    return nearest.selectExpr("node AS source", "best.origin AS goal", "best.hops")


def count_upstream_nodes(
    edges: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Count the other nodes that reach each ``node`` (``upstream``) and their ``max_hops`` to it.

    Small or fork-dense families are counted within tasks, with the origins sharded across them.
    Long, sparse families and those too large for one task use `_count_upstream_by_trees`.
    """
    is_dense = "(links <= 1000 OR 50 * forks >= links)"
    members = _assign_families(edges).filter(f"links <= {task_links} AND {is_dense}")
    shard_counts = members.selectExpr(
        "node", "family", f"ceil(links / {_ORIGINS_PER_TASK}) AS shares"
    )
    local, remaining = _split_by_family(edges, "source", shard_counts)
    sharded = local.selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share"
    ).selectExpr(
        "(family, share) AS family",
        "source",
        "target",
        "pmod(xxhash64(source), shares) = share",
    )
    schema = f"node {edges.dtypes[0][1]}, upstream long, max_hops long"
    counts = searches.search_families(sharded, searches.count_arrivals, schema)
    totals = aggregate(
        counts, ["node"], upstream="sum(upstream)", max_hops="max(max_hops)"
    )
    remaining = materialize_pass(remaining)
    return (
        totals
        if remaining.isEmpty()
        else totals.union(_count_upstream_by_trees(remaining))
    )


def _assign_families(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``family`` and the family's ``links`` and ``forks`` counts."""
    members = materialize_pass(connected_components(edges).toDF("node", "family"))
    out_degrees = aggregate(
        edges.selectExpr("source AS node"), ["node"], successors="count(*)"
    )
    measures = {"links": "sum(successors)", "forks": "count_if(successors > 1)"}
    sizes = aggregate(members.join(out_degrees, "node"), ["family"], **measures)
    return materialize_pass(null_safe_join(members, sizes, ["family"]))


def _split_by_family(
    df: DataFrame, node_col: str, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join ``members`` on ``node_col``; return the enriched matches and the unmatched rows."""
    joined = null_safe_join(
        df, members.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.filter("family IS NOT NULL"), joined.filter("family IS NULL").select(
        df.columns
    )


def _find_two_nearest_origins(
    labels: DataFrame, links: DataFrame, task_links: int
) -> DataFrame:
    """Find each node's two nearest origins, as in `propagate_labels`.

    Two are needed because one of them may be the querying source itself.
    """
    edges = links.selectExpr("node AS source", "to AS target")
    members = _assign_families(edges).filter(f"links <= {task_links}")
    links_and_labels = union_rows(links.withColumnRenamed("length", "hops"), labels)
    local, remaining = _split_by_family(links_and_labels, "node", members)
    node_type = labels.dtypes[0][1]
    local_results = searches.search_families(
        local.select("family", "node", "to", "origin", "hops"),
        functools.partial(searches.nearest_origins, keep=2),
        f"node {node_type}, origin {node_type}, hops long",
    )
    remaining = materialize_pass(remaining)
    links = remaining.filter("to IS NOT NULL").selectExpr(
        "node", "to", "hops AS length"
    )
    labels = remaining.filter("to IS NULL").select(labels.columns)
    return local_results.union(
        propagate_labels(labels, links, keep=2, rank=["hops", "origin"])
    )


def _find_strong_components(edges: DataFrame, task_links: int) -> DataFrame:
    """Find the strongly connected components of a fork-dense graph; singletons may be omitted."""
    members = _assign_families(edges).filter(f"links <= {task_links}")
    local, remaining = _split_by_family(edges, "source", members)
    node_type = edges.dtypes[0][1]
    local_results = searches.search_families(
        local.select("family", "source", "target"),
        searches.strong_components,
        f"node {node_type}, component {node_type}",
    )
    remaining = materialize_pass(remaining)
    return (
        local_results
        if remaining.isEmpty()
        else local_results.union(_find_strong_components_by_colouring(remaining))
    )


def _count_upstream_by_trees(edges: DataFrame) -> DataFrame:
    """Compute `count_upstream_nodes` for families of any size.

    A node's upstream set is its own subtree plus the entire tree of every fork that reaches it.
    Each tree is summarized by its size and height, so only fork-node pairs are ever generated.
    """
    forest = Forest.without_cycles(_find_unique_successors(edges))
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    subtrees = materialize(
        forest.gather(
            forest.locate(nodes, "node").selectExpr(
                "*", "1L AS size", "depth AS deepest"
            ),
            ["root"],
            size="sum(size)",
            depth="min(depth)",
            deepest="max(deepest)",
        )
    )
    entry_points = materialize(
        _find_tree_entry_points(materialize(_find_non_tree_edges(edges, forest)))
    )
    reachable = forest.gather(
        entry_points, ["origin"], hops_to_root="min(hops_to_root)"
    )
    tree_stats = subtrees.filter("depth = 0").selectExpr(
        "node AS origin", "size AS mass", "deepest AS height"
    )
    node_roots = subtrees.select("node", "root")
    upstream_stats = aggregate(
        null_safe_join(
            null_safe_join(reachable, tree_stats, ["origin"]), node_roots, ["node"]
        ),
        ["node"],
        mass="sum(mass)",
        from_other_trees="max(height + hops_to_root) FILTER (WHERE origin <> root)",
        around_own_tree="max(hops_to_root) FILTER (WHERE origin = root)",
    )
    cyclic_trees = null_safe_join(
        subtrees,
        entry_points.filter("origin = root").select("root"),
        ["root"],
        "left_semi",
    )
    outside_depths = _max_depth_outside_subtree(cyclic_trees, forest)
    return (
        subtrees.join(upstream_stats, "node", "left")
        .join(outside_depths, "node", "left")
        .selectExpr(
            "node",
            "coalesce(mass, 0) + if(around_own_tree IS NULL, size, 0) - 1 AS upstream",
            "greatest(deepest, from_other_trees, outside + around_own_tree) - depth AS max_hops",
        )
    )


def _find_unique_successors(edges: DataFrame) -> DataFrame:
    successors = aggregate(
        edges, ["source"], parent="min(target)", successors="count(*)"
    )
    return materialize(
        successors.filter("successors = 1").selectExpr("source AS node", "parent")
    )


def _find_non_tree_edges(edges: DataFrame, forest: Forest) -> DataFrame:
    """Return the edges not in the forest, with the ``root`` and ``depth`` of each target."""
    tree_sources = forest.pointers.selectExpr("node AS source")
    return forest.locate(
        null_safe_join(edges, tree_sources, ["source"], "left_anti"), "target"
    )


def _label_endpoints(
    edges: DataFrame,
    labels: DataFrame,
    name: str,
    endpoints: tuple[str, str] = ("source", "target"),
    how: str = "inner",
) -> DataFrame:
    """Join (node, label) rows to both endpoints, adding an ``<endpoint>_<name>`` column each."""
    for endpoint in endpoints:
        edges = null_safe_join(
            edges, labels.toDF(endpoint, f"{endpoint}_{name}"), [endpoint], how
        )
    return edges


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, then keep only edges that have both a preceding and a following edge."""
    edges = edges.filter("source <> target")
    with_incoming = edges.selectExpr("target AS source").distinct()
    with_outgoing = edges.selectExpr("source AS target").distinct()
    edges = null_safe_join(edges, with_incoming, ["source"], "left_semi")
    return materialize_pass(
        null_safe_join(edges, with_outgoing, ["target"], "left_semi")
    )


def _find_strong_components_by_colouring(edges: DataFrame) -> DataFrame:
    """Compute `_find_strong_components` for families of any size.

    Each node is coloured with its minimum ancestor and minimum descendant under a random order. If
    the two are equal, that node identifies its component. All nodes in a component have the same
    colour, so edges between different colours can be dropped before the next iteration.
    """
    components = []
    for seed in count():
        links = edges.selectExpr(
            "stack(2, (true AS forward, source AS id), (true AS forward, target AS id),"
            " (false AS forward, target AS id), (false AS forward, source AS id)) AS (node, to)",
            "0 AS length",
        )
        nodes = links.selectExpr("explode(array(node, to)) AS node")
        min_origins = propagate_labels(
            nodes.selectExpr("node", "node.id AS origin", "0 AS hops"),
            links,
            keep=1,
            rank=[xxhash64("origin", lit(seed)), "origin"],
        )
        colours = aggregate(
            min_origins.selectExpr("node.id AS node", "node.forward", "origin"),
            ["node"],
            colour="array(min(if(forward, origin, NULL)), min(if(forward, NULL, origin)))",
        )
        resolved = colours.filter("colour[0] = colour[1]")
        components.append(resolved.selectExpr("node", "colour[0] AS component"))
        unresolved = _label_endpoints(
            edges, colours.filter("colour[0] <> colour[1]"), "colour"
        )
        edges = _trim_dangling_edges(
            materialize(
                unresolved.filter("source_colour = target_colour").select(
                    "source", "target"
                )
            )
        )
        if edges.isEmpty():
            return union_rows(*components)


def _find_tree_entry_points(non_tree_edges: DataFrame) -> DataFrame:
    """Find each ``node`` where a fork (``origin``) can enter a tree, with the hops to its root."""
    forks = non_tree_edges.selectExpr("source AS node").distinct()
    links = non_tree_edges.selectExpr(
        "source AS node", "root AS to", "depth + 1 AS length"
    )
    fork_links = materialize(
        null_safe_join(links, forks.toDF("to"), ["to"], "left_semi")
    )
    distances = _shortest_paths(forks, fork_links)
    return distances.join(non_tree_edges, expr("node = source")).selectExpr(
        "target AS node", "root", "origin", "hops + 1 + depth AS hops_to_root"
    )


def _shortest_paths(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from each ``origin`` in ``nodes`` to every reachable ``node``.

    Invariant: all shortest paths of up to ``radius`` links are known. While the frontier is small,
    as in a chain, it is extended by entire known paths, which doubles the radius. Around a hub that
    would multiply the work, so a large frontier advances one link at a time.
    """
    doubling_limit = 2 * links.count()
    paths = nodes.selectExpr("node AS origin", "node", "0L AS hops", "0L AS steps")
    radius = 0
    while frontier_size := (frontier := paths.filter(f"steps = {radius}")).count():
        if radius and frontier_size <= doubling_limit:
            extensions = paths.toDF("node", "to", "length", "stride")
            radius = 2 * radius
        else:
            extensions = links.selectExpr("*", "1 AS stride")
            radius = radius + 1
        extended = frontier.join(extensions, "node").selectExpr(
            "origin", "to", "hops + length", "steps + stride"
        )
        best = aggregate(
            paths.union(extended), ["origin", "node"], path="min(struct(hops, steps))"
        )
        paths = materialize(best.select("origin", "node", "path.*"))
    return paths


def _max_depth_outside_subtree(subtrees: DataFrame, forest: Forest) -> DataFrame:
    """For each non-root ``node``, find the maximum depth in its tree ``outside`` its subtree."""
    children = materialize(subtrees.join(forest.pointers, "node"))
    row_num = row_number().over(Window.partitionBy("parent").orderBy(desc("deepest")))
    top_two = aggregate(
        children.withColumn("place", row_num).filter("place <= 2"),
        ["parent"],
        best="max(deepest)",
        second="max(deepest) FILTER (WHERE place = 2)",
    )
    sibling_depths = null_safe_join(children, top_two, ["parent"]).selectExpr(
        "node", "greatest(depth - 1, if(deepest = best, second, best)) AS outside"
    )
    return forest.hand_down(materialize(sibling_depths), outside="max(outside)")
