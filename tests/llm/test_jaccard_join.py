"""Test the n-gram Jaccard join against brute force, and LSH forest depth selection."""

import functools
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from matwarden.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from matwarden.llm.lsh_forest import LshForest
from matwarden.llm.shingles import word_shingles
from tests.llm.made_up_texts import (
    connected_components,
    documents,
    make_near_duplicate,
    jaccard,
    make_edge_case_documents,
    generate_text,
    shingle_set,
    min_id,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side


@functools.cache
def made_up_rows():
    """Generate edit chains, a cluster near the threshold, shared boilerplate, and edge cases."""
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randrange(3, 200)) for _ in range(50)]
    for _ in range(200):
        texts.append(make_near_duplicate(rng, rng.choice(texts), rng.randrange(3)))
    cluster_base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    texts += [
        make_near_duplicate(rng, cluster_base, rng.randrange(1, 4)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(60)
    ]
    texts += ["Two  Words", "two\nwords", "two words more"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@functools.cache
def expected_classes():
    """Return each row's duplicate class (as row indices) and link count, keyed by row index."""
    shingle_sets = [
        shingle_set((text or "").lower().split(), 5) for _, text in made_up_rows()
    ]
    pairs = combinations(range(len(shingle_sets)), 2)
    candidates = [
        (a, b)
        for a, b in pairs
        if 0.8 <= len(shingle_sets[a]) / len(shingle_sets[b]) <= 1.25
    ]
    links = [
        (a, b)
        for a, b in candidates
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    return connected_components(range(len(shingle_sets)), links), Counter(
        node for link in links for node in link
    )


@pytest.mark.parametrize("block_rows", [512, 16])
def test_classes_and_links_match_brute_force(spark, block_rows):
    rows, (classes, link_counts) = made_up_rows(), expected_classes()
    expected = [
        (
            rows[index][0],
            class_id,
            len(members),
            link_counts[index],
            rows[index][0] == class_id,
        )
        for index, members in classes.items()
        for class_id in [min_id(rows[member][0] for member in members)]
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        collect_rows(jaccard_join(docs, JoinSettings(block_rows=block_rows))), expected
    )


def test_drop_near_duplicates_keeps_lowest_id_per_class(spark):
    rows, (classes, _) = made_up_rows(), expected_classes()
    expected = [
        min(
            (rows[member] for member in members),
            key=lambda row: (row[0] is None, row[0] or 0),
        )
        for members in set(classes.values())
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = drop_near_duplicates(docs, JoinSettings(block_rows=16))
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(collect_rows(deduped, "doc_id", "text"), expected)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    text = generate_text(random.Random(1), 100)
    docs = spark.range(5000).selectExpr("id AS doc_id", f"'{text} ' || id AS text")
    # With one document per block, pairwise comparison would require 12 million tiles.
    result = jaccard_join(docs, JoinSettings(block_rows=1))
    assert set(collect_rows(result, "class_id", "class_size", "n_links")) == {
        (0, 5000, 4999)
    }


def test_prefixes_are_shortened_only_until_target_recall_is_met(spark):
    forest = LshForest()
    easy_probes = spark.range(100).selectExpr("0L AS found_at")

    def compute_recall(depths):
        return 1 - np.prod(1 - 0.8**depths)

    for target in (0.99, 0.9999):
        depths = forest.choose_depths(easy_probes, 0.8, target)
        longer_depths = depths + (np.arange(forest.trees) == 0)
        assert compute_recall(longer_depths) < target <= compute_recall(depths)
    hard_probes = spark.range(100).selectExpr(
        f"if(id < 5, {6 * forest.trees}L, 0L) AS found_at"
    )
    assert (
        forest.choose_depths(hard_probes, 0.8, 0.99).tolist()
        == [forest.height - 6] * forest.trees
    )
    with pytest.raises(ValueError, match="recall of only"):
        LshForest(trees=2).choose_depths(easy_probes, 0.8, 0.99)


def test_probe_recall_matches_theoretical_recall(spark):
    rng, forest = random.Random(0), LshForest(trees=4)
    docs = documents(
        spark, [(doc_id, generate_text(rng, 104)) for doc_id in range(2000)]
    )
    signatures = forest.sign(docs, functools.partial(word_shingles, width=5), 0.8)
    steps = np.array(collect_rows(signatures, "found_at"))
    for depth in (10, 7, 4):
        recall = np.mean(steps <= (forest.height - depth) * forest.trees)
        assert recall == pytest.approx(1 - (1 - 0.8**depth) ** forest.trees, abs=0.04)


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
