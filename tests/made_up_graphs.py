"""Synthetic test graphs and a reference breadth-first search."""

import itertools
import random
from collections import defaultdict


def generate_random_graphs(seed, density):
    rng = random.Random(seed)
    return {
        (f"{graph_id}.{rng.randrange(size)}", f"{graph_id}.{rng.randrange(size)}")
        for graph_id, size in enumerate(rng.choices(range(2, 14), k=80))
        for _ in range(int(size * density))
    }


def build_high_diameter_graphs():
    node_ids = iter(random.Random(0).sample(range(1000), 1000))
    path, tail, star = (
        [f"n{next(node_ids)}" for _ in range(size)] for size in (70, 20, 60)
    )
    cycles = [
        [f"n{next(node_ids)}" for _ in range(size)] for size in (1, 2, 4, 7, 16, 33)
    ]
    return {
        *itertools.pairwise(path),
        (path[50], path[10]),
        *itertools.pairwise([*tail, cycles[4][3]]),
        *((spoke, star[0]) for spoke in star[1:30]),
        *((star[0], spoke) for spoke in star[25:]),
        *(edge for cycle in cycles for edge in itertools.pairwise([*cycle, cycle[0]])),
    }


def build_branching_chain():
    """Build a chain with a side branch at every third node and a few shortcut edges."""
    return {
        *((f"c{n}", f"c{n + 1}") for n in range(40)),
        *((f"c{n}", f"side{n}") for n in range(0, 40, 3)),
        *((f"c{n}", f"c{n + 5}") for n in range(1, 35, 11)),
    }


GRAPHS = {
    "sparse": generate_random_graphs(1, 1.2) | build_high_diameter_graphs(),
    "dense": generate_random_graphs(2, 2.5),
    "forked": build_branching_chain(),
}


def compute_shortest_distances(edges):
    """Return the minimum hop count (at least one) from each node to every node reachable from it."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    distances_by_node = {node: {} for edge in edges for node in edge}
    for start, distances in distances_by_node.items():
        frontier, hops = {start}, 1
        while (
            frontier := set().union(*(successors[node] for node in frontier))
            - distances.keys()
        ):
            distances.update(dict.fromkeys(frontier, hops))
            hops += 1
    return distances_by_node
