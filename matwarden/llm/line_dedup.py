"""Corpus-wide removal of exact and near-duplicate lines.

Each line gets a MinHash signature of its character shingles. Lines that collide in an LSH band are
candidates, and are linked if their exact Jaccard similarity meets the threshold. Union-find groups
linked lines into connected components, and only the first occurrence in each component is kept.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from matwarden.llm.batches import split_batches_by_size, iter_sorted_groups
from matwarden.llm.bloom import BloomFilter
from matwarden.llm.expressions import text_digest, sanitize_text
from matwarden.llm.minhash import compute_signatures
from matwarden.llm.shingles import Shingler, character_shingles, hash_rows
from matwarden.llm.verification import BLOCK_ROWS, find_anchors, find_components
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import keeps_only_result, materialize, materialize_pass
from matwarden.sources.shipping import map_batches

# The hash distinguishes different texts with duplicate or null ids.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_POSITION_SQL = "struct(doc_id, text_hash, line_no)"
_ENTRIES_PER_SHARD = 1 << 19
# Small enough for the shingle arrays to fit in the CPU cache.
_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters that split a signature into ``bands`` bands of ``rows`` values each.

    Unrelated lines in the same language share many shingles, so false-positive collisions grow
    quadratically with corpus size. Long bands keep them rare, and many bands preserve recall.
    """

    bands: int = 27
    rows: int = 8

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity become candidates.

        The defaults give 0.993 at a similarity of 0.8, and 0.9998 at 0.85.
        """
        return 1 - (1 - similarity**self.rows) ** self.bands


def dedup_lines(docs: DataFrame, **settings) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines`, preserving all rows and columns.

    Adds or replaces the ``removed_lines`` column, which lists the removed line numbers. A text with
    no removed lines is unchanged, even if null. A text with all its lines removed becomes empty.
    """
    duplicates = find_repeated_lines(docs, **settings)
    rows = docs.select(struct("*").alias("document"), "doc_id", xxhash64("text"))
    joined = null_safe_join(
        rows.toDF("document", *_DOCUMENT_KEYS), duplicates, _DOCUMENT_KEYS, "left"
    )
    has_duplicates = col("line_numbers").isNotNull()
    lines = when(has_duplicates, split(sanitize_text("document.text"), "\n"))
    remaining = array_except(sequence(lit(0), size("lines") - 1), "line_numbers")
    deduplicated_text = array_join(
        transform(remaining, lambda line_no: get("lines", line_no)), "\n"
    )
    text = when(has_duplicates, deduplicated_text).otherwise(col("document.text"))
    updated_doc = col("document").withField("text", text)
    updated_doc = updated_doc.withField(
        "removed_lines", coalesce("line_numbers", array())
    )
    return (
        joined.withColumn("lines", lines)
        .select(updated_doc.alias("document"))
        .select("document.*")
    )


@keeps_only_result
def find_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_width: int = 5,
    banding: LshBanding = LshBanding(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the sorted, zero-based ``line_numbers`` to remove.

    Texts are split on line feeds. In each component, the line with the smallest ``doc_id`` and line
    number is kept, with null ids sorting first. Blank lines are always kept because they separate
    paragraphs. Rows with the same id and text count as one document. Only ``doc_id`` and ``text``
    are read. Empty input gives empty output.
    """
    shingler = functools.partial(character_shingles, width=shingle_width)
    texts = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
    )
    lines = texts.select(
        *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "text")
    )
    lines = lines.filter(col("text").rlike(r"\S")).withColumn("key", xxhash64("text"))

    occurrences = materialize(lines.withColumn("id", text_digest("text")).drop("text"))
    bucket_members = materialize_pass(
        _find_shared_buckets(lines, occurrences.count(), shingler, banding)
    )
    anchors = materialize_pass(find_anchors(bucket_members))
    occurrences = _prefilter_unique_lines(occurrences, anchors)
    distinct = aggregate(
        occurrences,
        ["key", "id"],
        first=f"min({_LINE_POSITION_SQL})",
        copies="count(*)",
    )
    distinct = distinct.join(anchors, "key", "left")
    possible_duplicates = materialize_pass(
        distinct.filter("copies > 1 OR anchor IS NOT NULL")
    )

    candidates = materialize_pass(
        _attach_line_text(possible_duplicates.filter("anchor IS NOT NULL"), texts)
    )
    components = find_components(
        bucket_members, candidates, shingler, threshold, block_rows
    )
    possible_duplicates = possible_duplicates.join(components, "id", "left").selectExpr(
        "id", "first", "coalesce(component, id) AS component"
    )
    representatives = aggregate(
        possible_duplicates, ["component"], survivor="min(first)"
    )
    representative_by_id = null_safe_join(
        possible_duplicates, representatives, ["component"]
    ).select("id", "survivor")
    duplicates = null_safe_join(occurrences, representative_by_id, ["id"]).filter(
        f"NOT {_LINE_POSITION_SQL} <=> survivor"
    )
    return aggregate(
        duplicates, _DOCUMENT_KEYS, line_numbers="sort_array(collect_set(line_no))"
    )


def _prefilter_unique_lines(occurrences: DataFrame, anchors: DataFrame) -> DataFrame:
    """Drop nearly all lines with no exact duplicate or bucket collision, before any sorting."""
    duplicate_keys = (
        occurrences.groupBy("key").count().filter("count > 1").select("key")
    )
    keys = materialize_pass(duplicate_keys).union(anchors.select("key"))
    return BloomFilter.of_values(keys, "key").split(occurrences, "key")[1]


def _attach_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each line's ``text`` from its ``first`` occurrence, splitting each document only once."""
    candidates = candidates.select("*", "first.*")
    _, texts = BloomFilter.of_values(candidates, "text_hash").split(texts, "text_hash")
    line_sql = "struct(id, key, anchor, copies, line_no)"
    candidates_by_doc = aggregate(
        candidates, _DOCUMENT_KEYS, wanted=f"collect_list({line_sql})"
    )
    # Duplicate input rows would emit their lines twice, so deduplicate after the join.
    joined = null_safe_join(texts, candidates_by_doc, _DOCUMENT_KEYS).select(
        "wanted", split("text", "\n").alias("lines")
    )
    selected_lines = expr(
        "transform(filter(wanted, line -> line.line_no < size(lines)),"
        " line -> (line, lines[line.line_no] AS text))"
    )
    return (
        joined.select(inline(selected_lines))
        .select("line.*", "text")
        .drop("line_no")
        .distinct()
    )


def _find_shared_buckets(
    lines: DataFrame, num_lines: int, shingler: Shingler, banding: LshBanding
) -> DataFrame:
    """Return ``bucket`` and ``key`` for each band in which distinct lines collide.

    Nearly all band hashes are unique, and one row for each would cost more than the rest of the
    job. They are shuffled as packed arrays instead, one per batch of lines and range of buckets.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(
        4 * num_partitions, math.ceil(num_lines * banding.bands / _ENTRIES_PER_SHARD)
    )
    packed = map_batches(
        lines.select("key", "text"),
        _pack_bands,
        "shard long, entries binary",
        shingler=shingler,
        banding=banding,
        shards=shards,
    )
    shuffled = packed.repartition("shard").sortWithinPartitions("shard")
    return map_batches(
        shuffled, _find_bucket_collisions, "bucket long, key long"
    ).distinct()


def _pack_bands(
    batches: Iterable[pa.RecordBatch],
    shingler: Shingler,
    banding: LshBanding,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's (bucket, key) pairs by shard.

    A bucket's primary shard receives one member per batch. If a batch has several members, the
    bucket is already known to be shared, and they are sent to a shard chosen with a per-batch salt.
    This prevents hot buckets from skewing any one shard.
    """
    for batch in filter(len, batches):
        keys, first_indices = np.unique(batch["key"].to_numpy(), return_index=True)
        chunks = split_batches_by_size(
            [batch.take(first_indices)],
            "text",
            _BATCH_BYTES,
            banding.bands * banding.rows,
        )
        buckets = np.concatenate(
            [_hash_bands(chunk["text"], shingler, banding) for chunk in chunks]
        )
        order = np.argsort(buckets)
        buckets = buckets[order]
        keys = keys[order // banding.bands].view(np.uint64)
        is_repeat = np.append(False, buckets[1:] == buckets[:-1])
        bucket_starts = np.flatnonzero(~is_repeat)
        shared_indices = np.flatnonzero(is_repeat | np.append(is_repeat[1:], False))
        salted_buckets = buckets[shared_indices] + keys.sum()
        target_shards = np.concatenate(
            [buckets[bucket_starts], salted_buckets]
        ) // np.uint64((1 << 64) // shards + 1)
        order = np.argsort(target_shards, kind="stable")
        entry_indices = np.concatenate([bucket_starts, shared_indices])[order]
        shard_ids, shard_starts = np.unique(target_shards[order], return_index=True)
        payloads = np.split(
            np.column_stack([buckets[entry_indices], keys[entry_indices]]),
            shard_starts[1:],
        )
        yield pa.record_batch(
            {
                "shard": shard_ids.astype(np.int64),
                "entries": [payload.tobytes() for payload in payloads],
            }
        )


def _hash_bands(texts: pa.Array, shingler: Shingler, banding: LshBanding) -> np.ndarray:
    signatures = compute_signatures(shingler(texts), banding.bands * banding.rows)
    bands = signatures.reshape(-1, banding.bands, banding.rows)
    return hash_rows(bands, seeds=np.arange(banding.bands)).ravel()


def _find_bucket_collisions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in iter_sorted_groups(batches, ["shard"]):
        entries = np.frombuffer(
            b"".join(shard["entries"].to_pylist()), np.int64
        ).reshape(-1, 2)
        order = np.argsort(entries[:, 0])
        buckets = entries[:, 0][order]
        keys = entries[:, 1][order]
        is_repeat = np.append(False, buckets[1:] == buckets[:-1])
        run_ids = np.cumsum(~is_repeat)
        has_collision = np.zeros(run_ids[-1] + 1, bool)
        has_collision[run_ids[is_repeat & (keys != np.roll(keys, 1))]] = True
        yield pa.record_batch(
            {
                "bucket": buckets[has_collision[run_ids]],
                "key": keys[has_collision[run_ids]],
            }
        )
