"""Score word sets against posting lists of any length, in tiles of bounded size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize
from matwarden.sources.shipping import ship_library

# Approximate number of items on each side of a tile; longer posting lists produce more tiles.
_BLOCK_ITEMS = 512
_WORDS_PER_CHUNK = 4096


def score_lists(
    asked: DataFrame,
    postings: DataFrame,
    keys: Sequence[str],
    queries: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Return the best ``match`` per ``id`` and tile with Jaccard ``similarity`` >= ``at_least``.

    A posting list consists of the ``length`` rows of ``postings`` that share the same ``keys``. Its
    entries and the queries that look it up (``asked``) are hashed into blocks, and each pair of a
    query block and a candidate block forms one tile. Individual pairs are never shuffled.
    """
    asked = materialize(asked.select("id", *keys, "length", "at_least"))
    height, width = (
        f"ceil({size} / {_BLOCK_ITEMS})" for size in ("count(*)", "max(length)")
    )
    grids = aggregate(asked, keys, height=height, width=width)
    tile_keys = [*keys, "height_block", "width_block"]
    # Tiles are compute-heavy relative to their size, so their partitions must not be coalesced.
    num_partitions = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(
        members: DataFrame, items: DataFrame, hash_dim: str, copy_dim: str
    ) -> GroupedData:
        with_words = null_safe_join(
            null_safe_join(members, grids, keys), items.select("id", "words"), ["id"]
        )
        tiled = with_words.selectExpr(
            "* EXCEPT (height, width)",
            f"pmod(xxhash64(id), {hash_dim}) AS {hash_dim}_block",
            f"explode(sequence(0L, {copy_dim} - 1)) AS {copy_dim}_block",
        )
        # Both sides may derive from the same table, so re-alias the columns to avoid ambiguity.
        return (
            tiled.toDF(*tiled.columns)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    query_tiles = group_by_tile(asked.drop("length"), queries, "height", "width")
    candidate_tiles = group_by_tile(
        postings.select("id", *keys), candidates, "width", "height"
    )
    schema = queries.selectExpr(
        "id", "id AS match", "0D AS similarity"
    ).schema.toNullable()
    ship_library(asked.sparkSession)
    return query_tiles.cogroup(candidate_tiles).applyInArrow(_score_tile, schema)


def _score_tile(own: pa.Table, others: pa.Table) -> pa.Table:
    if not len(own) or not len(others):
        empty = own["id"][:0]
        return pa.table(
            {"id": empty, "match": empty, "similarity": pa.array([], pa.float64())}
        )
    others = others.sort_by("id")
    query_words = own["words"].combine_chunks()
    candidate_words = others["words"].combine_chunks()
    overlap = _count_shared_words(query_words, candidate_words)
    size_sums = np.add.outer(
        query_words.value_lengths().to_numpy(),
        candidate_words.value_lengths().to_numpy(),
    )
    scores = overlap / (size_sums - overlap)
    self_idx = (
        pc.index_in(own["id"], others["id"].combine_chunks()).fill_null(-1).to_numpy()
    )
    scores[self_idx >= 0, self_idx[self_idx >= 0]] = -1
    match = others["id"].take(scores.argmax(axis=1))
    similarity = scores.max(axis=1)
    best = pa.table({"id": own["id"], "match": match, "similarity": similarity})
    return best.filter(similarity >= own["at_least"].to_numpy())


def _count_shared_words(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between every left and right word set."""
    vocabulary = pc.unique(left.flatten())
    vocabulary = vocabulary.filter(pc.is_in(vocabulary, right.flatten()))
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(vocabulary), _WORDS_PER_CHUNK):
        chunk = vocabulary.slice(start, _WORDS_PER_CHUNK)
        overlap += (
            _build_incidence_matrix(left, chunk)
            @ _build_incidence_matrix(right, chunk).T
        )
    return overlap


def _build_incidence_matrix(sets: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    columns = pc.index_in(sets.flatten(), vocabulary).fill_null(-1).to_numpy()
    matrix = np.zeros((len(sets), len(vocabulary)), np.float32)
    matrix[
        sets.value_parent_indices().to_numpy()[columns >= 0], columns[columns >= 0]
    ] = 1
    return matrix
