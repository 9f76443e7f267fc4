"""Verification of MinHash candidate buckets, producing links based on exact Jaccard similarity.

Every pair of texts sharing a bucket is covered, regardless of bucket size, but candidate pairs are
never materialized. A text's *anchor* is the smallest key in any of its buckets, so near-duplicates
usually share an anchor. Texts are grouped by anchor, and each text is shuffled only to the tiles of
groups it shares a bucket with, once no matter how many buckets they share.

Buckets are passed as a materialized DataFrame of ``bucket`` and ``key``, where the key is a 64-bit
hash of the text. Keys are only used to co-locate texts; links are between ids.
"""

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from matwarden.llm.batches import split_batches_by_size
from matwarden.llm.shingles import Shingler, paired_jaccard, similar_texts
from matwarden.llm.tiles import compare_in_tiles, merge_tile_components
from matwarden.llm.union_find import union_find
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize_pass
from matwarden.sources.shipping import map_batches

# Average size of a block of texts; a tile holds up to two blocks.
BLOCK_ROWS, BLOCK_BYTES = 512, 1 << 20
_BUNDLE_BYTES = 1 << 14


def find_anchors(members: DataFrame) -> DataFrame:
    """Return the ``anchor`` of each ``key`` that shares a bucket with another key."""
    buckets_df = aggregate(members, ["bucket"], anchor="min(key)", last="max(key)")
    shared_buckets_df = buckets_df.filter("anchor < last")
    return aggregate(
        null_safe_join(members, shared_buckets_df, ["bucket"]),
        ["key"],
        anchor="min(anchor)",
    )


def count_links(
    members: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each linked ``id``, its ``component``, and its neighbors' total copies as ``links``.

    Every link affects the count, so a text's leader is the anchor of its anchor. Most clusters then
    have a single leader, under which even members that share no bucket become candidate pairs.

    Jaccard distance is a metric, so by the triangle inequality, texts within half the maximum
    distance of their leader form a clique and are counted without being compared. The rest of a
    cluster takes time proportional to its number of pairs, distributed evenly across tiles.

    Args:
        members: the bucket assignments.
        texts: a materialized DataFrame with the unique ``id``, ``key``, ``anchor``, ``text`` and
            ``copies`` of every text that has an anchor.
    """
    anchor_leaders_df = texts.selectExpr("key AS anchor", "anchor AS leader").distinct()
    with_leader_df = materialize_pass(
        null_safe_join(texts, anchor_leaders_df, ["anchor"])
    )
    assignments_df = _group_by_leader(
        with_leader_df, shingler, closeness=(1 + threshold) / 2
    )
    members = members.unionByName(with_leader_df.selectExpr("leader AS bucket", "key"))
    tile_links_df = _compare_within_buckets(
        members, texts, assignments_df, shingler, threshold, block_rows
    )

    clique_members_df = assignments_df.filter("is_settled").select(
        "group", "id", "copies"
    )
    cliques_df = aggregate(
        clique_members_df, ["group"], root="min(id)", total="sum(copies)"
    )
    implied_links_df = null_safe_join(
        clique_members_df, cliques_df, ["group"]
    ).selectExpr("id", "root", "total - copies AS links")
    return merge_tile_components(
        tile_links_df.union(implied_links_df.filter("links > 0"))
    )


def find_components(
    members: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each linked ``id`` with its ``component``. See `count_links` for the arguments.

    Each text is first compared with its anchor. Texts that match the anchor are connected through
    it and need not be compared with each other, so a large cluster of near-duplicates costs one
    comparison per text. All other pairs that share a bucket are compared in tiles.
    """
    assignments_df = _group_by_leader(
        texts.withColumnRenamed("anchor", "leader"), shingler, threshold
    )
    tile_links_df = _compare_within_buckets(
        members, texts, assignments_df, shingler, threshold, block_rows
    )
    links_df = tile_links_df.select("id", "root").union(
        assignments_df.filter("is_settled").select("id", "root")
    )
    return union_find(materialize_pass(links_df))


def _group_by_leader(
    texts: DataFrame, shingler: Shingler, closeness: float
) -> DataFrame:
    """Compare each text with its ``leader``, whose id is ``root``, and assign it a ``group``.

    Each leader has two groups: one flagged ``is_settled``, for texts whose similarity to the leader
    is at least ``closeness``, and one for the remaining texts.
    """
    leaders_df = texts.selectExpr("key AS leader", "id AS root", "text AS root_text")
    with_size_df = texts.selectExpr(
        "leader", "id", "key", "copies", "octet_length(text) AS bytes", "text"
    )
    pairs_df = null_safe_join(
        with_size_df.filter("key <> leader"), leaders_df, ["leader"]
    )
    schema = StructType(list(pairs_df.drop("text", "root_text").schema)).add(
        "is_settled", "boolean"
    )
    scored_df = map_batches(
        pairs_df, _score_pairs, schema, shingler=shingler, closeness=closeness
    )
    assignments_df = scored_df.union(
        with_size_df.filter("key = leader").drop("text").selectExpr("*", "id", "true")
    )
    return materialize_pass(
        assignments_df.withColumn("group", xxhash64("leader", "is_settled"))
    )


def _compare_within_buckets(
    members: DataFrame,
    texts: DataFrame,
    assignments_df: DataFrame,
    shingler: Shingler,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Compare all texts that share a bucket, skipping pairs within the same ``is_settled`` group."""
    num_blocks_expr = f"greatest(count(*) / {block_rows}, sum(bytes) / {BLOCK_BYTES})"
    groups_df = aggregate(
        assignments_df, ["group"], blocks=f"least(count(*), ceil({num_blocks_expr}))"
    )
    assignments_df = null_safe_join(
        assignments_df.select("key", "group", "is_settled"), groups_df, ["group"]
    )
    member_groups_df = materialize_pass(
        null_safe_join(members, assignments_df, ["key"])
    )
    # A leader is at most the bucket's smallest key, so even a huge bucket has few distinct leaders.
    bucket_groups_df = aggregate(
        member_groups_df, ["bucket"], present="collect_set(struct(group, blocks))"
    )
    candidates_df = null_safe_join(
        member_groups_df, bucket_groups_df, ["bucket"]
    ).filter("size(present) > 1 OR NOT is_settled")
    routing_df = aggregate(
        candidates_df,
        ["key", "group", "blocks", "is_settled"],
        partners="array_distinct(flatten(collect_list(present)))",
    ).selectExpr(
        "key",
        "group",
        "blocks",
        "filter(partners, other -> other.group <> group OR NOT is_settled) AS partners",
    )
    tile_input_df = texts.select("key", "id", "copies", "text").join(routing_df, "key")
    kernel = functools.partial(similar_texts, shingler=shingler, threshold=threshold)
    return compare_in_tiles(tile_input_df.drop("key"), kernel, _BUNDLE_BYTES)


def _score_pairs(
    batches: Iterable[pa.RecordBatch], shingler: Shingler, closeness: float
) -> Iterator[pa.RecordBatch]:
    for pairs in split_batches_by_size(batches, "text", BLOCK_BYTES // 4):
        similarity = paired_jaccard(
            shingler(pairs["text"]), shingler(pairs["root_text"])
        )
        without_text = pairs.drop_columns(["text", "root_text"])
        yield without_text.append_column(
            "is_settled", pa.array(similarity >= closeness)
        )
