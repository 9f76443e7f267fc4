"""Pairwise comparison of row groups in bounded-size tiles, without materializing a row per pair.

Each group, regardless of size, is hash-partitioned into blocks by id. A tile holds either a single
block or two blocks that must be compared. Every row belongs to exactly one block, so each pair is
compared at most once. For each linked row, a tile outputs only its link count and one edge of a
spanning forest.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, inline, least, pmod, xxhash64

from matwarden.llm.batches import iter_sorted_groups
from matwarden.llm.union_find import DisjointSets, union_find
from matwarden.operators.keyed import aggregate
from matwarden.sources.scratch import materialize_pass
from matwarden.sources.shipping import map_batches

# Takes the left and right sides of a tile (the same object for a single-block tile) and yields the
# left and right row indices of the linked pairs, in bounded-size batches.
Kernel = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]

_ROUTING_COLUMNS = ("group", "blocks", "partners")


def compare_in_tiles(df: DataFrame, kernel: Kernel, bundle_bytes: int = 0) -> DataFrame:
    """Return rows of ``id``, a ``root`` it is connected to, and its per-tile ``links`` count.

    Args:
        df: a unique ``id``, the number of ``copies`` it represents, its ``group``, that group's
            number of ``blocks``, and ``partners``, the distinct (``group``, ``blocks``) that may
            contain a row linked to it. All other columns are passed through to the kernel.
        kernel: finds the linked pairs in a tile.
        bundle_bytes: tiles smaller than this are bundled into one kernel call, because the call
            overhead exceeds the work in a tiny tile. Cross-tile pairs in a bundle are ignored.
    """
    payload_cols = [column for column in df.columns if column not in _ROUTING_COLUMNS]
    own_block = xxhash64("group", pmod(xxhash64("id"), col("blocks").cast("long")))
    exploded_df = df.select(*payload_cols, own_block.alias("own"), inline("partners"))
    exploded_df = exploded_df.withColumn(
        "part", expr("explode(sequence(0L, blocks - 1L))")
    )
    other_block = xxhash64("group", "part")
    keyed_df = exploded_df.select(
        least("own", other_block).alias("low"),
        greatest("own", other_block).alias("high"),
        (col("own") <= other_block).alias("is_low"),
        *payload_cols,
    )
    # An explicit partition count stops Spark from coalescing tiles that are small but expensive.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles_df = keyed_df.repartition(num_partitions, "low", "high").sortWithinPartitions(
        "low", "high"
    )
    schema = "id {0}, root {0}, links long".format(dict(df.dtypes)["id"])
    return map_batches(
        tiles_df,
        _compare_tile_batches,
        schema,
        kernel=kernel,
        bundle_bytes=bundle_bytes,
    )


def merge_tile_components(tile_links_df: DataFrame) -> DataFrame:
    """Merge `compare_in_tiles` output into total ``links`` and a ``component`` per linked ``id``."""
    tile_links_df = materialize_pass(tile_links_df)
    link_counts_df = aggregate(tile_links_df, ["id"], links="sum(links)")
    return link_counts_df.join(union_find(tile_links_df.select("id", "root")), "id")


def _compare_tile_batches(
    batches: Iterable[pa.RecordBatch], kernel: Kernel, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    bundle, buffered_bytes = [], 0
    for tile in iter_sorted_groups(batches, ["low", "high"]):
        bundle.append(tile)
        if (buffered_bytes := buffered_bytes + tile.nbytes) >= bundle_bytes:
            yield from _summarize_tile_links(
                pa.concat_tables(bundle).combine_chunks(), kernel
            ).to_batches()
            bundle, buffered_bytes = [], 0
    if bundle:
        yield from _summarize_tile_links(
            pa.concat_tables(bundle).combine_chunks(), kernel
        ).to_batches()


def _summarize_tile_links(tiles: pa.Table, kernel: Kernel) -> pa.Table:
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    disjoint_sets = DisjointSets(len(tiles))
    for left, right in _iter_linked_pairs(tiles, kernel):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        disjoint_sets.unite(left, right)
    linked_rows = np.flatnonzero(link_counts)
    ids = tiles["id"]
    return pa.table(
        {
            "id": ids.take(linked_rows),
            "root": ids.take(disjoint_sets.roots[linked_rows]),
            "links": link_counts[linked_rows],
        }
    )


def _iter_linked_pairs(
    tiles: pa.Table, kernel: Kernel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked pairs within the same tile, each pair exactly once."""
    low, high, is_low = (tiles[name].to_numpy() for name in ("low", "high", "is_low"))
    left_rows = np.flatnonzero(is_low)
    right_rows = np.flatnonzero(~is_low | (low == high))
    if not (len(left_rows) and len(right_rows)):
        return
    sides = (
        (tiles, tiles)
        if (low == high).all()
        else (tiles.take(left_rows), tiles.take(right_rows))
    )
    for left, right in kernel(*sides):
        left, right = left_rows[left], right_rows[right]
        is_same_tile = (low[left] == low[right]) & (high[left] == high[right])
        keep_mask = is_same_tile & ((left < right) | ~is_low[right])
        yield left[keep_mask], right[keep_mask]
