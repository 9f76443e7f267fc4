"""Bin-pack document pieces into as few training sequences as possible, with an optimality bound.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with
best-fit decreasing. A lower bound from dual feasible functions gives each partition its optimality
*gap*: the most sequences it could still save. A partition with zero gap is provably optimal and is
final. The others keep their full sequences, and the remaining sequences are reshuffled across
partitions and repacked. Sequences move as a whole and a new packing is accepted only if it is no
worse, so the total sequence count never increases.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

from matwarden.llm.batches import iter_sorted_groups
from matwarden.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from matwarden.operators.keyed import aggregate, union_rows
from matwarden.sources.scratch import keeps_only_result, materialize, materialize_pass
from matwarden.sources.shipping import map_batches

PIECES_PER_PARTITION = 20_000
MAX_EXCHANGES = 8

_PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, is_full boolean, gap long"
)
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "gap")


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_exchanges: int = MAX_EXCHANGES,
) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing ``sequence_id``, ``offset`` and ``gap``.

    Pieces in a sequence are contiguous from offset 0, and no sequence exceeds ``capacity``. ``gap``
    is the optimality gap of the partition that last packed the piece; 0 means that partition is
    optimal. Packing uses only the lengths, and all other columns are joined back once. Duplicate
    rows are placed separately. Pieces of equal length may swap positions if the input is
    partitioned differently. Empty input gives empty output.

    Args:
        pieces: rows with a ``length`` from 1 to ``capacity``; any other value or null fails the job.
        partition_pieces: the mean number of pieces that one task packs at a time.
        max_exchanges: the maximum number of repacking rounds for partitions with a nonzero gap.
            Repacking stops early once a round saves no sequences.
    """
    piece_struct = struct("*").alias("piece")
    indexed = materialize(
        pieces.select(piece_struct, monotonically_increasing_id().alias("row"))
    )
    length = col("piece.length").cast("long")
    length_error = raise_error(
        lit(f"the length of a piece must be from 1 to {capacity}")
    )
    lengths = indexed.select(
        "row", when(length.between(1, capacity), length).otherwise(length_error)
    )
    placements = _place(
        lengths.toDF("row", "length"), capacity, partition_pieces, max_exchanges
    )
    piece_cols = [
        col("piece")[c].alias(c)
        for c in pieces.columns
        if c.lower() not in _PLACEMENT_COLUMNS
    ]
    return indexed.join(placements, "row").select(*piece_cols, *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``length``, ``ids``, ``boundaries``.

    Each boundary holds a piece's ``offset``, ``doc_id`` and ``piece``, for building attention masks.
    """
    parts = "sort_array(collect_list(struct(offset, doc_id, piece, ids)))"
    return aggregate(
        packed, ["sequence_id"], length="sum(length)", parts=parts
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "transform(parts, part -> struct(part.offset, part.doc_id, part.piece)) AS boundaries",
    )


@keeps_only_result
def _place(
    lengths: DataFrame, capacity: int, partition_pieces: int, max_exchanges: int
) -> DataFrame:
    """Compute the placement of each ``row``, starting from one sequence per piece."""
    pending = lengths.selectExpr("*", "row AS sequence_id", "0L AS offset")
    num_pieces = num_sequences = pending.count()
    finalized = []
    for attempt in range(1 + max_exchanges):
        num_partitions = max(1, math.ceil(num_pieces / partition_pieces))
        packed = materialize_pass(_repack(pending, capacity, num_partitions, attempt))
        is_pending = expr("gap > 0 AND NOT is_full")
        finalized.append(packed.filter(~is_pending))
        pending = packed.filter(is_pending)
        count_before = num_sequences
        is_first = col("offset") == 0
        count_after, num_pieces, num_sequences = packed.agg(
            count_if(is_first), count_if(is_pending), count_if(is_first & is_pending)
        ).first()
        if (
            not num_pieces
            or num_partitions == 1
            or (attempt and count_after == count_before)
        ):
            break
    return union_rows(*finalized, pending).select("row", *_PLACEMENT_COLUMNS)


def _repack(
    pending: DataFrame, capacity: int, num_partitions: int, seed: int
) -> DataFrame:
    partition_id = pmod(xxhash64("sequence_id", lit(seed)), lit(num_partitions))
    partitioned = pending.select(
        "row", "length", "sequence_id", "offset", partition_id.alias("partition")
    )
    num_tasks = min(
        num_partitions,
        int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = partitioned.repartitionById(
        num_tasks, col("partition").cast("int") % num_tasks
    )
    sorted_df = partitioned.sortWithinPartitions("partition", "row")
    return map_batches(
        sorted_df, _pack_partitions, _PLACEMENT_SCHEMA, capacity=capacity
    )


def _pack_partitions(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    for partition in iter_sorted_groups(batches, ["partition"]):
        row_ids = partition["row"].to_numpy()
        lengths = partition["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        prev_ids, prev_bins = np.unique(
            partition["sequence_id"].to_numpy(), return_inverse=True
        )
        if bins.max() >= len(prev_ids):
            bins = prev_bins
            offsets = partition["offset"].to_numpy()
        loads = np.bincount(bins, lengths)
        # Use the first piece's row id as the sequence id, which keeps it unique across partitions.
        sequence_ids = np.empty(len(loads), np.int64)
        sequence_ids[bins[offsets == 0]] = row_ids[offsets == 0]
        yield pa.record_batch(
            {
                "row": row_ids,
                "length": lengths,
                "sequence_id": sequence_ids[bins],
                "offset": offsets,
                "is_full": loads[bins] == capacity,
                "gap": np.full(
                    len(row_ids), len(loads) - bin_count_lower_bound(lengths, capacity)
                ),
            }
        )
