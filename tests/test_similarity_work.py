"""Tests for the amount of work done by text similarity search. All words are synthetic."""

from functools import reduce
from operator import xor

from matwarden.operators import similarity
from tests.support import assert_same_rows, collect_rows


def test_single_candidate_lists_are_not_rescored_in_tiles(spark, monkeypatch):
    def create_items_df(words_by_id):
        rows = [(key, sorted(words), 0) for key, words in words_by_id.items()]
        return spark.createDataFrame(
            rows, "id string, words array<string>, line int"
        ).coalesce(1)

    def spy_score_lists(lookups_df, *args):
        lengths.extend(collect_rows(lookups_df, "length"))
        return score_lists(lookups_df, *args)

    lengths, score_lists = [], similarity.score_lists
    monkeypatch.setattr(similarity, "score_lists", spy_score_lists)
    candidates = create_items_df({word: f"{word}xyz" for word in "abcd"})
    matches = similarity.find_most_similar(
        create_items_df({"query": "abcd"}), candidates, "line"
    )
    assert collect_rows(matches, "id", "similarity") == [("query", 1 / 7)]
    assert lengths == []


def test_sampled_subsets_are_prefixes_of_each_permutation(spark):
    hashed_df = spark.range(1, 40, numPartitions=1).selectExpr(
        "id", "transform(sequence(1, id % 35 + 1), n -> xxhash64(id, n)) AS hashes"
    )
    permutations_expr = "transform(sequence(1, 48), seed -> transform(hashes, hash -> xxhash64(hash, seed)))"
    expected = []
    for key, hashes, permutations in collect_rows(
        hashed_df.selectExpr("*", permutations_expr)
    ):
        subsets = set(hashes)
        for sort_keys in permutations:
            ranked = sorted(
                ((sort_key + 2**15) % 2**16, h % 2**48)
                for sort_key, h in zip(sort_keys, hashes)
            )
            sizes = [
                size for size in similarity._SUBSET_SIZES if 1 < size <= len(hashes)
            ]
            subsets |= {
                n << 48 | reduce(xor, (word_hash for _, word_hash in ranked[:n]))
                for n in sizes
            }
        expected += [(key, subset) for subset in subsets]
    assert_same_rows(
        collect_rows(similarity._explode_subsets(hashed_df, "id")), expected
    )
