"""Prefix-filter signatures: two word sets that meet a Jaccard threshold always share at least one.

Words are sorted by frequency, rarest first. If a set shares n words with another, the first k of
these are within its prefix of ``size - n + k`` words. Each k-word combination from that prefix is a
signature. Any k is exact as long as it depends only on n; a larger k gives shorter posting lists.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.shipping import map_batches

# Multi-word signatures are shortened until a set has at most this many of any given length.
_MAX_COMBINATIONS = 64


def generate_signatures(word_sets_df: DataFrame, threshold: float) -> DataFrame:
    """Generate one row per ``signature`` of each ``id``'s ``words``, with the set's ``size``.

    ``room`` is the maximum possible overlap if the signature's words are the rarest shared words.
    """
    postings_df = word_sets_df.selectExpr(
        "id", "explode(transform(words, word -> xxhash64(word))) AS hash"
    )
    frequencies_df = null_safe_join(
        postings_df, aggregate(postings_df, ["hash"], uses="count(*)"), ["hash"]
    )
    sorted_sets_df = aggregate(
        frequencies_df,
        ["id"],
        size="count(*)",
        hashes="sort_array(collect_list(struct(uses, hash))).hash",
    )
    schema = sorted_sets_df.selectExpr(
        "id", "size", "0L AS signature", "0L AS room"
    ).schema
    return map_batches(sorted_sets_df, _sign, schema.toNullable(), threshold=threshold)


def _sign(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size in pc.unique(batch["size"]).to_pylist():
            word_sets = batch.filter(pc.equal(batch["size"], size))
            hashes = word_sets["hashes"].flatten().to_numpy().reshape(-1, size)
            for positions in _iter_word_combinations(size, threshold):
                num_signatures, length = positions.shape
                signatures = functools.reduce(
                    np.bitwise_xor, (hashes[:, indices] for indices in positions.T)
                )
                max_overlap = np.tile(
                    length + size - 1 - positions[:, -1], len(word_sets)
                )
                rows = word_sets.drop_columns("hashes").take(
                    np.repeat(np.arange(len(word_sets)), num_signatures)
                )
                rows = rows.append_column("signature", pa.array(signatures.ravel()))
                yield rows.append_column("room", pa.array(max_overlap))


def _iter_word_combinations(size: int, threshold: float) -> Iterator[np.ndarray]:
    """Yield an array of word positions for each signature length, with one row per signature."""
    overlaps = [
        overlap for overlap in range(size, 0, -1) if overlap / size >= threshold
    ]
    min_overlap_by_length = {
        _length(overlap, threshold): overlap for overlap in overlaps
    }
    for length, overlap in min_overlap_by_length.items():
        yield np.array(
            list(combinations(range(size - overlap + length), length)), np.int64
        )


def _length(overlap: int, threshold: float) -> int:
    max_unmatched = int(overlap / threshold) - overlap
    length = 1
    while (
        length < overlap
        and math.comb(max_unmatched + length + 1, max_unmatched) <= _MAX_COMBINATIONS
    ):
        length += 1
    return length
