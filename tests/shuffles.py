"""Measure shuffle sizes from the shuffle index files written by a local Spark session."""

from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import numpy as np


@contextmanager
def recorded_shuffles(session):
    """Yield a list that is filled on exit with the bytes per partition of each shuffle in the block.

    ``session`` must be dedicated to the calling test, and no other test may run concurrently.
    """
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    local_dir = Path(session.sparkContext.getConf().get("spark.local.dir"))
    existing_files = set(local_dir.rglob("shuffle_*.index"))
    shuffles = []
    sizes_by_shuffle = defaultdict(int)
    yield shuffles
    for index_file in set(local_dir.rglob("shuffle_*.index")) - existing_files:
        sizes_by_shuffle[index_file.name.split("_")[1]] += np.diff(
            np.fromfile(index_file, ">i8")
        )
    assert sizes_by_shuffle
    shuffles.extend(sizes_by_shuffle.values())


def total_bytes(shuffles):
    return sum(partition_sizes.sum() for partition_sizes in shuffles)
