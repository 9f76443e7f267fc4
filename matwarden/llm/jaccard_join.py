"""Near-duplicate detection with a Jaccard similarity self-join on word n-grams.

Exact duplicates are collapsed first. An LSH forest then generates candidate pairs among the
distinct texts, and each pair is verified on the full shingle sets. Verified pairs are links, and
each connected component of linked documents forms a cluster.

Null texts are treated as empty, and empty texts are exact duplicates of each other. A text with
fewer words than a shingle only matches texts with the same words. Only ``doc_id`` and ``text`` are
read. Rows with null or duplicate ids are processed like any other. Empty input gives empty output.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct, xxhash64

from matwarden.llm.bloom import BloomFilter
from matwarden.llm.expressions import text_digest, sanitize_text
from matwarden.llm.lsh_forest import LshForest
from matwarden.llm.shingles import word_shingles
from matwarden.llm.verification import (
    BLOCK_ROWS,
    count_links,
    find_anchors,
    find_components,
)
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import keeps_only_result, materialize, materialize_pass


@dataclass(frozen=True)
class JoinSettings:
    """Matching criteria and candidate search settings for the similarity join.

    Attributes:
        threshold: minimum Jaccard similarity for two texts to be linked.
        shingle_words: number of words per shingle.
        recall: target recall for pairs exactly at the threshold; it is higher for more similar pairs.
        forest: dimensions of the LSH index.
        block_rows: number of texts on each side of a pairwise comparison tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    forest: LshForest = LshForest()
    block_rows: int = BLOCK_ROWS


@keeps_only_result
def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept`` for each input row.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``class_id`` is
    the smallest ``doc_id`` in the row's cluster, and ``kept`` is true if that is the row's own id.
    """
    rows, texts = _build_clusters(docs, settings, count_links)
    clusters = aggregate(
        texts, ["component"], class_id="min(doc_id)", class_size="sum(copies)"
    )
    clustered_texts = null_safe_join(texts, clusters, ["component"]).drop("doc_id")
    return null_safe_join(rows, clustered_texts, ["id"], "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "doc_id <=> coalesce(class_id, doc_id) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ``doc_id``, with all columns."""
    rows = docs.select(
        struct("*").alias("document"),
        "doc_id",
        text_digest(sanitize_text()).alias("id"),
    )
    representatives = _select_representatives(docs, settings)
    unique_rows, possible_duplicates = BloomFilter.of_values(
        representatives, "id"
    ).split(rows, "id")
    keep_condition = (
        "survivor IS NULL OR (id = survivor.id AND doc_id <=> survivor.doc_id)"
    )
    retained = null_safe_join(
        possible_duplicates, representatives, ["id"], "left"
    ).filter(keep_condition)
    deduplicated = aggregate(retained, ["id"], document="first(document)")
    return unique_rows.select("document.*").union(deduplicated.select("document.*"))


@keeps_only_result
def _select_representatives(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Map each text ``id`` in a multi-row cluster to the cluster's representative (``survivor``)."""
    _, texts = _build_clusters(docs, settings, find_components)
    representative_sql = "min(struct(doc_id IS NULL AS lacks_id, doc_id, id))"
    representatives = aggregate(texts, ["component"], survivor=representative_sql)
    return null_safe_join(texts, representatives, ["component"]).select(
        "id", "survivor"
    )


def _build_clusters(
    docs: DataFrame, settings: JoinSettings, verify: Callable[..., DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and text ``id``, and the texts with exact or near duplicates.

    The second DataFrame has ``id``, the smallest ``doc_id``, ``copies``, and the columns returned
    by ``verify``.
    """
    forest = settings.forest
    threshold = settings.threshold
    shingler = functools.partial(word_shingles, width=settings.shingle_words)
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "id", text_digest("text")
    )
    signatures = materialize(forest.sign(texts, shingler, threshold))
    signature_cols = ["id", "paths", "found_at"]
    distinct = aggregate(
        signatures, signature_cols, doc_id="min(doc_id)", copies="count(*)"
    )
    distinct = materialize_pass(distinct.withColumn("key", xxhash64("id")))

    depths = forest.choose_depths(distinct, threshold, settings.recall)
    bucket_members = materialize_pass(
        forest.shared_nodes(distinct.select("key", "paths"), depths)
    )
    distinct = distinct.select("id", "key", "doc_id", "copies")
    candidate_ids = materialize_pass(distinct.join(find_anchors(bucket_members), "key"))
    _, prefiltered = BloomFilter.of_values(candidate_ids, "doc_id").split(
        texts.drop("id"), "doc_id"
    )
    candidates = null_safe_join(
        prefiltered.withColumn("id", text_digest("text")),
        candidate_ids,
        ["id", "doc_id"],
    )
    candidates = materialize_pass(candidates.drop("doc_id").distinct())

    verified = verify(
        bucket_members, candidates, shingler, threshold, settings.block_rows
    )
    duplicates = distinct.join(verified, "id", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.withColumn("component", coalesce("component", "id"))
    return signatures.select("doc_id", "id"), materialize_pass(duplicates)
