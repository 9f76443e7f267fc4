"""Jaccard similarity search over sets of words.

Items have a unique ``id`` and ``words``, a sorted, non-empty list without duplicates. Catalogue
texts use a small vocabulary, so each word occurs in a fixed fraction of all items, and joining on
words would be quadratic. Items are therefore indexed by subsets of their words. With a threshold,
the keys come from `generate_signatures`, which has no false negatives. Without one, they are
MinHash samples: the first few words of each of many pseudo-random permutations. Two items share
their first k words with a probability of about their similarity to the power of k, regardless of
their length.

One member of each posting list is probed first, which resolves a large cluster of near-duplicates
with a few comparisons per item. Any item still unresolved is compared with all members of the
posting lists that could contain a match, in blocks of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.operators.list_scoring import score_lists
from matwarden.operators.signatures import generate_signatures
from matwarden.sources.scratch import materialize
from matwarden.sources.shipping import map_batches

_NUM_PERMUTATIONS = 48
_SUBSET_SIZES = (1, 2, 3, 4, 5, 6, 8, 12, 16, 24, 32)

# A subset's key is the XOR of its word hashes, with the subset size packed into the high bits.
_HASH_BITS = 48
_HASH_MASK = (1 << _HASH_BITS) - 1
# Aggregations identify a candidate by a hash of its id (the tag), packed into one integer with its
# size to avoid a sort-based aggregation. A tag collision only adds an extra pair to score.
_TAG_BITS = 40
_TAG_SQL = f"shiftrightunsigned(xxhash64(id), {64 - _TAG_BITS}) AS tag"
_MIN_SIZE_AND_TAG_SQL = f"min(shiftleft(bigint(size), {_TAG_BITS}) | tag)"
_BEST_TAG_SQL = f"(best & {(1 << _TAG_BITS) - 1}L)"


def find_near_duplicates(items: DataFrame, threshold: float) -> DataFrame:
    """Return one ``match`` and its ``similarity`` per ``id`` with a match at or above ``threshold``.

    The search is exact: there are no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = materialize(items)
    word_sets = aggregate(items, ["words"], id="min(id)", last_id="max(id)")
    word_sets = materialize(word_sets.selectExpr("*", "size(words) AS size", _TAG_SQL))
    exact_duplicates = null_safe_join(
        items,
        word_sets.filter("id <> last_id").withColumnRenamed("id", "first_id"),
        ["words"],
    ).selectExpr(
        "id", "if(id = first_id, last_id, first_id) AS match", "1D AS similarity"
    )

    signatures = materialize(
        generate_signatures(word_sets, threshold).selectExpr("*", _TAG_SQL)
    )
    postings = signatures.withColumnsRenamed(
        {"size": "match_size", "room": "match_room"}
    )
    list_key = ["signature", "match_size", "match_room"]
    list_stats = aggregate(
        postings, list_key, length="count(*)", first="min(tag)", last="max(tag)"
    )
    # The sets are distinct, so the larger of any two has at least one word that the other lacks.
    max_overlap = "least(room, match_room, greatest(size, match_size) - 1)"
    candidate_lists = materialize(
        null_safe_join(signatures, list_stats, ["signature"])
        .filter("length > 1 OR size <> match_size OR room <> match_room")
        .selectExpr("*", f"{threshold}D AS at_least")
        .filter(f"{max_overlap} / (size + match_size - {max_overlap}) >= at_least")
    )
    probe_pairs = candidate_lists.selectExpr(
        "id", "if(first = tag, last, first) AS tag"
    )
    scored = _score(probe_pairs, word_sets, word_sets, [])
    matches = materialize(_best(scored.filter(f"similarity >= {threshold}D")))
    unresolved = candidate_lists.filter("length > 1").join(matches, "id", "left_anti")
    return _best(
        union_rows(
            exact_duplicates,
            matches,
            score_lists(unresolved, postings, list_key, word_sets, word_sets),
        )
    )


def find_most_similar(
    queries: DataFrame, candidates: DataFrame, group_col: str, quality: float = 0.75
) -> DataFrame:
    """Return a ``match`` per query ``id`` that has the same ``group_col`` value and shares a word.

    Every query with such a candidate gets a match whose ``similarity`` is at least ``quality``
    times the best possible. `_search_by_rare_words` enforces this bound, and may have to scan all
    candidates for queries whose best match is poor. A ``quality`` of 0 uses sampling only and
    gives no guarantee.
    """
    if not 0 <= quality <= 1:
        raise ValueError("quality must be from 0 to 1")
    items = union_rows(
        queries.selectExpr("id", group_col, "words", "true AS is_query"),
        candidates.selectExpr("id", group_col, "words", "false AS is_query"),
    )
    items = materialize(items.selectExpr("*", "size(words) AS size", _TAG_SQL))
    queries = items.filter("is_query")
    candidates = items.filter("NOT is_query")
    matches = _best(
        _score(
            _generate_candidate_pairs(items, group_col),
            queries,
            candidates,
            [group_col],
        )
    )
    if not quality:
        return matches
    matches = materialize(matches)
    bounded_queries = queries.join(matches, "id").selectExpr(
        *queries.columns, f"similarity / {quality}D AS at_least"
    )
    return _best(
        union_rows(
            matches,
            _search_by_rare_words(bounded_queries, candidates, [group_col], quality),
        )
    )


def _explode_subsets(hashed: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` with one row per ``subset`` of ``hashes``: each word and each sample."""
    seeded_hashes = ", ".join(
        f"xxhash64(hash, {seed})" for seed in range(1, _NUM_PERMUTATIONS + 1)
    )
    with_draws = hashed.selectExpr(
        *columns,
        "hashes",
        f"transform(hashes, hash -> array({seeded_hashes})) AS draws",
    )
    schema = hashed.selectExpr(
        *columns, "hashes", "hashes AS samples"
    ).schema.toNullable()
    sampled = map_batches(with_draws, _sample_subsets, schema)
    return sampled.selectExpr(*columns, "explode(hashes || samples) AS subset")


def _sample_subsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``draws`` (one per word and permutation) with the distinct permutation prefixes."""
    for batch in batches:
        lengths = batch["hashes"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            items = batch.filter(lengths == length)
            hashes = items["hashes"].flatten().to_numpy().reshape(-1, length, 1)
            draws = (
                items["draws"]
                .flatten()
                .flatten()
                .to_numpy()
                .reshape(-1, length, _NUM_PERMUTATIONS)
            )
            permutations = np.sort(draws << _HASH_BITS | hashes & _HASH_MASK, axis=1)
            sizes = np.array(
                [size for size in _SUBSET_SIZES if 1 < size <= length], np.int64
            )
            prefixes = (
                np.bitwise_xor.accumulate(permutations, axis=1)[:, sizes - 1]
                & _HASH_MASK
            )
            subsets = np.sort(
                (sizes[:, None] << _HASH_BITS | prefixes).reshape(len(items), -1)
            )
            is_new = np.diff(subsets, prepend=-1) != 0
            offsets = np.r_[0, is_new.sum(axis=1).cumsum()].astype(np.int32)
            samples = pa.ListArray.from_arrays(offsets, subsets[is_new])
            yield items.drop_columns("draws").append_column("samples", samples)


def _generate_candidate_pairs(items: DataFrame, group_col: str) -> DataFrame:
    """Pair each query ``id`` with the ``tag`` of the smallest candidate per word and subset."""
    item_cols = ["id", "tag", "size", "is_query"]
    postings = items.selectExpr("*", "explode(words) AS word").selectExpr(
        *item_cols, f"xxhash64({group_col}, word) AS hash"
    )
    # Drop words found on only one side, such as type codes: no sample containing one could match.
    words = aggregate(postings, ["hash"], is_common="min(is_query) <> max(is_query)")
    common = postings.join(materialize(words.filter("is_common")), "hash", "left_semi")
    hashed = materialize(aggregate(common, item_cols, hashes="collect_list(hash)"))
    candidate_subsets = _explode_subsets(hashed.filter("NOT is_query"), "tag", "size")
    buckets = materialize(
        aggregate(candidate_subsets, ["subset"], best=_MIN_SIZE_AND_TAG_SQL)
    )
    # Force a sort-merge join: the planner estimates the subsets at the size of their source items
    # and might broadcast them.
    pairs = _explode_subsets(hashed.filter("is_query"), "id").join(
        buckets.hint("merge"), "subset"
    )
    return pairs.selectExpr("id", f"{_BEST_TAG_SQL} AS tag")


def _search_by_rare_words(
    queries: DataFrame, candidates: DataFrame, group_cols: Sequence[str], quality: float
) -> DataFrame:
    """Return scored pairs whose similarity can reach the query's ``at_least`` threshold.

    Candidates are grouped into posting lists by word and size. If a candidate's rarest word in
    common with the query is the query's k-th most frequent, they share at most k words. This gives
    each list an upper ``bound`` on the similarity of candidates not found through a rarer word.
    One candidate from each qualifying list is probed first. A list is then scanned in full unless
    the best match so far reaches ``quality`` times its bound, so a large cluster of near-duplicates
    is resolved by the probe and never compared pairwise.
    """
    list_key = [*group_cols, "word", "match_size"]
    postings = candidates.selectExpr(
        "id", *group_cols, "explode(words) AS word", "size AS match_size", "tag"
    )
    list_stats = aggregate(
        postings, list_key, length="count(*)", first="min(tag)", last="max(tag)"
    )
    query_words = queries.selectExpr("* EXCEPT (words)", "explode(words) AS word")
    rank = "row_number() OVER (PARTITION BY id, match_size ORDER BY length DESC, word)"
    candidate_lists = materialize(
        null_safe_join(query_words, list_stats, [*group_cols, "word"])
        .filter("first <> tag OR last <> tag")
        .filter("least(size, match_size) / greatest(size, match_size) >= at_least")
        .selectExpr("*", f"least({rank}, match_size) AS shared")
        .selectExpr("*", "shared / (size + match_size - shared) AS bound")
        .filter("bound >= at_least")
    )
    probe_pairs = candidate_lists.selectExpr(
        "id", "if(first = tag, last, first) AS tag"
    )
    probe_matches = materialize(
        _best(_score(probe_pairs, queries, candidates, group_cols))
    )
    # Rare words such as type codes produce many singleton lists, which the probe already covered.
    unscanned = candidate_lists.filter("length > 1")
    unresolved = unscanned.join(probe_matches, "id").filter(
        f"similarity < {quality}D * bound"
    )
    return union_rows(
        probe_matches, score_lists(unresolved, postings, list_key, queries, candidates)
    )


def _score(
    pairs: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return the ``match`` and exact ``similarity`` for each (query ``id``, ``tag``) pair."""
    query_words = queries.select("id", *group_cols, "words")
    candidate_words = candidates.selectExpr(
        "tag", *group_cols, "id AS match", "words AS others"
    )
    pairs = null_safe_join(pairs.select("id", "tag").distinct(), query_words, ["id"])
    similarity = (
        "size(array_intersect(words, others)) / size(array_union(words, others))"
    )
    return (
        null_safe_join(pairs, candidate_words, ["tag", *group_cols])
        .filter("id <> match")
        .selectExpr("id", "match", f"{similarity} AS similarity")
    )


def _best(pairs: DataFrame) -> DataFrame:
    best = aggregate(pairs, ["id"], best="min(struct(-similarity AS distance, match))")
    return best.selectExpr("id", "best.match", "-best.distance AS similarity")
