"""In-memory graph searches for families (connected components) known to fit in a single task.

A distributed search needs a Spark pass for each branch point along a path. Most families are tiny,
so they are partitioned across tasks instead, and each task searches its families in a single pass.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matwarden.sources.shipping import map_batches

# Maps the rows of one family, excluding the leading family column, to result rows.
SearchFunction = Callable[[list[tuple]], Iterable[tuple]]

_BATCH_ROWS = 10_000


def search_families(
    rows: DataFrame, search: SearchFunction, schema_ddl: str
) -> DataFrame:
    """Run ``search`` on each group of rows with the same ``family``, the first column."""
    schema = StructType.fromDDL(schema_ddl)
    sorted_df = rows.repartition("family").sortWithinPartitions("family")
    return map_batches(
        sorted_df,
        _search_batches,
        schema,
        search=search,
        result=to_arrow_schema(schema),
    )


def nearest_origins(rows: list[tuple], keep: int) -> Iterator[tuple]:
    """Yield each node's ``keep`` nearest origins and hop counts, breaking ties by smaller origin.

    Uses multi-source Dijkstra. A row (node, target, origin, hops) is an edge of weight ``hops``,
    or an initial label if ``target`` is null.
    """
    adjacency = defaultdict(list)
    settled = defaultdict(set)
    for node, target, _, weight in rows:
        if target is not None:
            adjacency[node].append((target, weight))
    queue = sorted(
        (hops, origin, node) for node, target, origin, hops in rows if target is None
    )
    while queue:
        hops, origin, node = heapq.heappop(queue)
        if len(settled[node]) < keep and origin not in settled[node]:
            settled[node].add(origin)
            yield node, origin, hops
            for target, weight in adjacency[node]:
                heapq.heappush(queue, (hops + weight, origin, target))


def strong_components(edges: list[tuple]) -> Iterable[tuple]:
    """Label each node with its strongly connected component, using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        predecessors[target].append(source)
    postorder = []
    visited = set()
    dfs_stack = [(None, iter(list(successors)))]
    while dfs_stack:
        if (
            next_node := next(
                (node for node in dfs_stack[-1][1] if node not in visited), None
            )
        ) is None:
            postorder.append(dfs_stack.pop()[0])
        else:
            visited.add(next_node)
            dfs_stack.append((next_node, iter(successors[next_node])))
    labels = {}
    pending = [(node, node) for node in postorder[:-1]]
    while pending:
        node, label = pending.pop()
        if node not in labels:
            labels[node] = label
            pending += [(predecessor, label) for predecessor in predecessors[node]]
    return labels.items()


def count_arrivals(edges: list[tuple]) -> Iterator[tuple]:
    """Return each node, the number of other origins that reach it, and the hops from the farthest.

    An edge is (source, target, whether the source is an origin). A multi-source BFS tracks origins
    as bitmasks and adds each frontier to the counts, so (origin, node) pairs are never enumerated.
    """
    successors, frontier = defaultdict(list), {}
    for source, target, is_origin in edges:
        successors[source].append(target)
        if is_origin:
            frontier.setdefault(source, 1 << len(frontier))
    node_stats = {node: (0, 0) for edge in edges for node in edge[:2]}
    visited = defaultdict(int, frontier)
    hop_counter = count(1)
    while frontier:
        next_frontier, distance = defaultdict(int), next(hop_counter)
        for node, origin_mask in frontier.items():
            for target in successors[node]:
                next_frontier[target] |= origin_mask & ~visited[target]
        frontier = {
            node: origin_mask
            for node, origin_mask in next_frontier.items()
            if origin_mask
        }
        for node, origin_mask in frontier.items():
            visited[node] |= origin_mask
            node_stats[node] = node_stats[node][0] + origin_mask.bit_count(), distance
    return ((node, *stats) for node, stats in node_stats.items())


def _search_batches(
    batches: Iterable[pa.RecordBatch], search: SearchFunction, result: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    families = (
        [row[1:] for row in family_rows]
        for _, family_rows in groupby(rows, itemgetter(0))
    )
    output_rows = chain.from_iterable(map(search, families))
    while chunk := list(islice(output_rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), result)
