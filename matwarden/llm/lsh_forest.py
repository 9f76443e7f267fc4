"""A MinHash LSH forest that generates similarity join candidates at a target recall.

Each tree is a prefix trie over a separate slice of every text's signature (Bawa, Condie and
Ganesan, "LSH forest: self-tuning indexes for similarity search"). A trie is stored as its sorted
leaves, so the texts under a node are contiguous and range partitioning can split even the largest
node across partitions.

Texts are candidates if they share a prefix of a given depth in any tree. The depth starts at the
full height and is reduced, one tree at a time, until both the theoretical recall and the recall
measured on the corpus reach the target. To measure recall, each text gets a *probe*: a subset of
its shingles that barely meets the similarity threshold, and so represents a worst-case true match.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring
from pyspark.sql.types import StructType

from matwarden.llm.batches import split_batches_by_size
from matwarden.llm.minhash import compute_signatures
from matwarden.llm.shingles import Shingler, Shingles, hash_rows, mix_bits
from matwarden.sources.shipping import map_batches

# Each trie edge is labeled with the low bits of a MinHash value.
_LABEL_DTYPE = np.dtype(">u2")
_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` tries, each with ``height`` levels."""

    trees: int = 32
    height: int = 10

    def sign(self, texts: DataFrame, shingler: Shingler, threshold: float) -> DataFrame:
        """Replace ``text`` with its ``paths`` through the trees and its probe's ``found_at``.

        ``found_at`` is the number of depth reductions needed for the probe to become a candidate.
        """
        signature_fields = StructType.fromDDL("paths binary, found_at long")
        schema = StructType([*texts.drop("text").schema, *signature_fields])
        return map_batches(
            texts, self._sign, schema, shingler=shingler, threshold=threshold
        )

    def choose_depths(
        self, signatures: DataFrame, threshold: float, recall: float
    ) -> np.ndarray:
        """Return the greatest depth per tree that achieves ``recall`` for pairs at ``threshold``.

        Raises:
            ValueError: the forest has too few trees to reach ``recall``, even at depth 1.
        """
        probe_counts = dict(signatures.groupBy("found_at").count().collect())
        num_probes = sum(probe_counts.values())
        num_found = 0
        for step in range((self.height - 1) * self.trees + 1):
            num_found += probe_counts.get(step, 0)
            depths = (
                self.height
                - step // self.trees
                - (np.arange(self.trees) < step % self.trees)
            )
            expected_recall = 1 - np.prod(1 - threshold**depths)
            if expected_recall >= recall and num_found >= recall * num_probes:
                break
        if expected_recall < recall:
            raise ValueError(
                f"{self.trees} trees reach a recall of only {expected_recall:.4f}"
            )
        return depths

    def shared_nodes(self, signatures: DataFrame, depths: np.ndarray) -> DataFrame:
        """Return each ``key`` with a ``bucket`` for every node at ``depths`` it shares with others.

        ``signatures`` must be a materialized DataFrame of distinct ``key`` and ``paths``. The
        result may also include a few nodes that hold only one text.
        """
        path_bytes = self.height * _LABEL_DTYPE.itemsize
        leaves = signatures.select(
            "*", expr(f"explode(sequence(0, {self.trees - 1})) AS tree")
        )
        path = substring("paths", col("tree") * path_bytes + 1, path_bytes)
        leaves = leaves.select("tree", path.alias("path"), "key")
        sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
            "tree", "path"
        )
        return map_batches(
            sorted_leaves, self._shared_nodes, "bucket long, key long", depths=depths
        )

    def _sign(
        self, batches: Iterable[pa.RecordBatch], shingler: Shingler, threshold: float
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(
            batches, "text", _BATCH_BYTES, row_cost=4 * self.trees * self.height
        ):
            shingles = shingler(chunk["text"])
            paths = self._paths(shingles)
            prefix_lengths = _common_prefix_length(
                paths, self._paths(_sample_probes(shingles, threshold))
            )
            steps = (
                (self.height - 1 - prefix_lengths) * self.trees
                + np.arange(self.trees)
                + 1
            )
            packed = pa.array(
                [text_paths.tobytes() for text_paths in paths], pa.binary()
            )
            signatures = chunk.drop_columns("text").append_column("paths", packed)
            yield signatures.append_column(
                "found_at", pa.array(steps.min(axis=1).clip(0))
            )

    def _paths(self, shingles: Shingles) -> np.ndarray:
        labels = compute_signatures(shingles, self.trees * self.height).astype(
            _LABEL_DTYPE
        )
        return labels.reshape(-1, self.trees, self.height)

    def _shared_nodes(
        self, batches: Iterable[pa.RecordBatch], depths: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for leaves in filter(len, batches):
            tree_ids = leaves["tree"].to_numpy()
            packed = b"".join(leaves["path"].to_numpy(zero_copy_only=False))
            paths = np.frombuffer(packed, _LABEL_DTYPE).reshape(-1, self.height)
            matches_next = (
                _common_prefix_length(paths[:-1], paths[1:]) >= depths[tree_ids[:-1]]
            )
            # Always keep the first and last leaf, whose neighbors may be in another batch or task.
            is_shared = np.append(True, matches_next) | np.append(matches_next, True)
            tree_ids = tree_ids[is_shared]
            paths = paths[is_shared]
            prefixes = paths * (np.arange(self.height) < depths[tree_ids, None])
            buckets = hash_rows(prefixes, seeds=tree_ids).view(np.int64)
            yield pa.record_batch(
                {"bucket": buckets, "key": leaves["key"].filter(is_shared)}
            )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(left == right, axis=-1).sum(axis=-1)


def _sample_probes(shingles: Shingles, threshold: float) -> Shingles:
    """Sample from each set a pseudo-random subset of the smallest size that meets ``threshold``."""
    subsets = []
    for hashes in shingles.sets():
        size = max(1, math.ceil(round(threshold * len(hashes), 9)))
        subsets.append(
            hashes[np.argpartition(mix_bits(hashes + hashes.sum()), size - 1)[:size]]
        )
    return Shingles(
        np.concatenate(subsets), np.array([len(subset) for subset in subsets])
    )
