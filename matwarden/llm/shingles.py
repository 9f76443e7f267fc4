"""Word and character shingling (overlapping n-grams), and Jaccard similarity of shingle sets.

Each shingle is represented by a 64-bit hash. A text shorter than the shingle width, including an
empty one, yields a single shingle, so it only matches texts with identical words or characters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matwarden.llm.batches import to_code_points, lengths_to_offsets, concat_ranges

# Odd multipliers from the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_INCIDENCE_CELLS = 1 << 22


@dataclass(frozen=True)
class Shingles:
    """Flattened shingle ``hashes`` of several texts, duplicates included, and per-text ``counts``."""

    hashes: np.ndarray
    counts: np.ndarray

    def sets(self) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text."""
        bounds = pairwise(lengths_to_offsets(self.counts).tolist())
        return [_distinct_hashes(self.hashes[start:end]) for start, end in bounds]


# Takes an array of non-null texts.
Shingler = Callable[[pa.Array], Shingles]


def character_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash every n-gram of ``width`` characters, without normalizing the text."""
    code_points, lengths = to_code_points(texts.to_pylist())
    return _hash_shingles(np.add(code_points, 1, dtype=np.uint64), lengths, width)


def word_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash every n-gram of ``width`` words, after lowercasing and splitting on whitespace."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = pc.dictionary_encode(words.flatten().cast(pa.binary()))
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    lengths = pc.list_value_length(words).to_numpy().astype(np.int64)
    return _hash_shingles(hashes[encoded.indices.to_numpy()], lengths, width)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values in place so that every output bit depends on every input bit."""
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> np.uint64(30)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_rows(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row along the last axis, using its corresponding seed."""
    hashes = np.broadcast_to(seeds, values.shape[:-1]).astype(np.uint64)
    for column in np.moveaxis(values, -1, 0):
        hashes *= _HASH_STEP
        hashes += column
    return mix_bits(hashes)


def paired_jaccard(first: Shingles, second: Shingles) -> np.ndarray:
    """Return the element-wise Jaccard similarity of the texts in ``first`` and ``second``."""

    def jaccard(a: np.ndarray, b: np.ndarray) -> float:
        merged = np.sort(np.concatenate([a, b]))
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap / (len(merged) - overlap)

    return np.fromiter(map(jaccard, first.sets(), second.sets()), float)


def similar_texts(
    left: pa.Table, right: pa.Table, shingler: Shingler, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tile kernel that yields the row pairs whose ``text`` similarity is at least ``threshold``."""
    chunks = left["text"].chunks + ([] if right is left else right["text"].chunks)
    shingle_sets = shingler(pa.concat_arrays(chunks)).sets()
    left_idx = slice(len(left))
    right_idx = slice(-len(right), None)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlap = np.zeros((len(left), len(right)))
    for incidence in _iter_incidence_blocks(np.concatenate(shingle_sets), sizes):
        overlap += incidence[left_idx] @ incidence[right_idx].T
    yield np.nonzero(
        overlap / (sizes[left_idx, None] + sizes[right_idx] - overlap) >= threshold
    )


def _iter_incidence_blocks(
    hashes: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column blocks of the set-by-hash incidence matrix, omitting hashes in only one set."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.append(False, hashes[1:] == hashes[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    block_width = max(1, _INCIDENCE_CELLS // len(sizes))
    starts = np.flatnonzero(np.diff(columns // block_width, prepend=-1))
    for start, end in pairwise([*starts, len(columns)]):
        block_columns = columns[start:end] % block_width
        matrix = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
        matrix[set_ids[start:end], block_columns] = 1
        yield matrix


def _hash_shingles(symbols: np.ndarray, lengths: np.ndarray, width: int) -> Shingles:
    """Hash each window of ``width`` symbols within a text, after padding short texts with zeros."""
    padding = np.maximum(width - lengths, 0)
    if padding.any():
        symbols = np.insert(symbols, np.repeat(np.cumsum(lengths), padding), 0)
    ends = np.cumsum(lengths + padding)
    num_windows = len(symbols) - width + 1
    hashes = symbols[:num_windows].copy()
    for shift in range(1, width):
        hashes *= _HASH_STEP
        hashes += symbols[shift : shift + num_windows]
    is_within_text = np.ones(len(symbols), bool)
    is_within_text[concat_ranges(ends - width + 1, np.full(len(ends), width - 1))] = (
        False
    )
    return Shingles(
        mix_bits(hashes[is_within_text[:num_windows]]), lengths + padding - width + 1
    )


def _distinct_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    return hashes[is_first]
