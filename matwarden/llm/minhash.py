"""One-permutation MinHash: one hash per shingle, regardless of the signature length.

Hashes are bucketed into one bin per signature position, and each bin keeps its minimum. Empty bins
are densified by copying from the first non-empty bin in a fixed, per-bin probe sequence. Two
signatures then match at each position with probability equal to the sets' Jaccard similarity
(Shrivastava, "Optimal densification for fast and accurate minwise hashing").
"""

import functools

import numpy as np

from matwarden.llm.shingles import Shingles, mix_bits

_EMPTY_BIN = np.uint32(0xFFFFFFFF)


def compute_signatures(shingles: Shingles, length: int) -> np.ndarray:
    """Return one MinHash signature per text, as a row of ``length`` unsigned integers."""
    bins = shingles.hashes >> np.uint64(32)
    bins *= np.uint64(length)
    bins >>= np.uint64(32)
    flat_idx = bins.view(np.int64)
    flat_idx += np.repeat(np.arange(len(shingles.counts)) * length, shingles.counts)
    min_hashes = np.full(len(shingles.counts) * length, _EMPTY_BIN)
    np.minimum.at(
        min_hashes, flat_idx, shingles.hashes.astype(np.uint32) >> np.uint32(1)
    )

    signatures = min_hashes.copy()
    empty_idx = np.flatnonzero(min_hashes == _EMPTY_BIN)
    positions = empty_idx % length
    for offsets in _densification_offsets(length):
        if not len(empty_idx):
            break
        signatures[empty_idx] = probed = min_hashes[empty_idx + offsets[positions]]
        still_empty = np.flatnonzero(probed == _EMPTY_BIN)
        empty_idx = empty_idx[still_empty]
        positions = positions[still_empty]
    return signatures.reshape(-1, length)


@functools.cache
def _densification_offsets(length: int) -> np.ndarray:
    """Return each bin's probe offsets, one row per attempt. Each sequence covers all bins."""
    keys = mix_bits(np.arange(1, length * length + 1, dtype=np.uint64)).reshape(
        length, length
    )
    return np.argsort(keys, axis=0) - np.arange(length)
