"""Test similarity search against all-pairs comparison, and the models on held-out materials."""

import inspect
import math
import random
import re
from collections import defaultdict
from itertools import product
from statistics import median

import numpy as np
import pytest

from matwarden.operators import similarity as similarity_module
from matwarden.operators.similarity import find_most_similar, find_near_duplicates
from matwarden.plans.descriptions.learning import (
    estimate_missing_prices,
    predict_product_line,
)
from matwarden.plans.descriptions.matching import (
    duplicate_material_candidates,
    suggest_replacements,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    create_in_memory_source,
    query_spec_rows,
)

pytestmark = pytest.mark.side_by_side


def jaccard(a, b):
    return len(a & b) / len(a | b)


def load_material_tokens(folder):
    texts = {
        row["material"]: row["description"] or ""
        for row in query_spec_rows(folder, "first_prices")
    }
    token_sets = {
        key: set(re.findall(rb"[^ \t\r\n]+", texts[key].encode().lower()))
        for key in texts
    }
    return {
        material: tokens
        for material, tokens in token_sets.items()
        if material is not None and tokens
    }


def load_majority_product_lines(folder):
    return {
        row["material"]: row["product_line"]
        for row in query_spec_rows(folder, "material_consensus")
    }


def generate_similar_token_sets(seed):
    """Generate token sets of varying size, in clusters whose members differ by a few tokens."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    bases = [
        rng.sample(vocabulary, rng.choice([*range(1, 20), 25, 40])) for _ in range(150)
    ]
    variants = [
        {
            *base[: max(1, len(base) - rng.randrange(4))],
            *rng.sample(vocabulary, rng.randrange(4)),
        }
        for base in bases * 4
    ]
    return {f"i{i}": tokens for i, tokens in enumerate(variants)}


def get_product_line(key):
    return int(key[1:]) % 3


def items(spark, token_sets):
    rows = [
        (key, sorted(tokens), get_product_line(key))
        for key, tokens in token_sets.items()
    ]
    return spark.createDataFrame(
        rows, "id string, words array<string>, line int"
    ).coalesce(2)


def assert_all_duplicates_found(rows, token_sets, threshold):
    expected = [
        a
        for a in token_sets
        if any(
            a != b and jaccard(token_sets[a], token_sets[b]) >= threshold
            for b in token_sets
        )
    ]
    assert expected and sorted(row[0] for row in rows) == sorted(expected)
    for key, match, similarity in rows:
        assert key != match and threshold <= similarity == jaccard(
            token_sets[key], token_sets[match]
        )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_near_duplicates_has_full_recall_for_any_set_size(spark, threshold):
    token_sets = generate_similar_token_sets(seed=1)
    rows = collect_rows(find_near_duplicates(items(spark, token_sets), threshold))
    assert_all_duplicates_found(rows, token_sets, threshold)


def test_near_duplicates_has_full_recall_in_dense_cluster(spark):
    cluster = [
        set(tokens)
        for tokens in product(*([f"{a}{n}" for n in range(3)] for a in "abcdefg"))
    ]
    duplicates = [
        tokens | {f"x{n}"}
        for n, tokens in enumerate(random.Random(0).sample(cluster, 300))
    ]
    token_sets = {f"i{i}": tokens for i, tokens in enumerate(cluster + duplicates)}
    assert_all_duplicates_found(
        collect_rows(find_near_duplicates(items(spark, token_sets), 0.8)),
        token_sets,
        0.8,
    )


@pytest.mark.parametrize(
    ("size", "vocabulary", "threshold"), [(45, 68, 0.72), (10, 32, 0.6)]
)
def test_near_duplicates_fully_scans_long_posting_lists(
    spark, size, vocabulary, threshold
):
    rng = random.Random(size)
    token_sets = {
        f"i{n}": {f"w{w}" for w in rng.sample(range(vocabulary), size)}
        for n in range(900)
    }
    rows = collect_rows(find_near_duplicates(items(spark, token_sets), threshold))
    assert_all_duplicates_found(rows, token_sets, threshold)


@pytest.mark.parametrize("quality", [0.75, 1.0])
def test_most_similar_meets_quality_guarantee_for_any_set_size(spark, quality):
    token_sets = generate_similar_token_sets(seed=2)
    queries = dict(random.Random(0).sample(sorted(token_sets.items()), 350))
    candidates = {
        key: tokens for key, tokens in token_sets.items() if key not in queries
    }
    best_scores = {
        key: max(
            jaccard(tokens, token_sets[c])
            for c in candidates
            if get_product_line(c) == get_product_line(key)
        )
        for key, tokens in queries.items()
    }
    rows = collect_rows(
        find_most_similar(
            items(spark, queries), items(spark, candidates), "line", quality
        )
    )
    assert sorted(row[0] for row in rows) == sorted(
        key for key in best_scores if best_scores[key]
    )
    for key, match, similarity in rows:
        assert match in candidates and get_product_line(match) == get_product_line(key)
        assert (
            jaccard(token_sets[key], token_sets[match])
            == similarity
            >= quality * best_scores[key]
        )


@pytest.mark.parametrize("data", ["awkward", "small"])
def test_duplicate_materials(spark, folders, data):
    folder = folders[data]
    rows = collect_rows(duplicate_material_candidates(spark, folder))
    assert_all_duplicates_found(rows, load_material_tokens(folder), 0.8)


@pytest.mark.parametrize("data", ["awkward", "medium"])
@pytest.mark.parametrize("quality", [0.75, 0.0], ids=["guaranteed", "sampled"])
def test_suggested_replacements(spark, folders, data, quality):
    folder = folders[data]
    token_sets = load_material_tokens(folder)
    lines = load_majority_product_lines(folder)
    on_sale = defaultdict(set)
    for row in query_spec_rows(folder, "status_audit"):
        if row["chain_status"] == 51 and row["material"] in token_sets:
            on_sale[lines[row["material"]]].add(row["material"])
    on_sale[None] = set()

    rows = collect_rows(suggest_replacements(spark, folder, quality))
    close_to_best = []
    blocked = [
        row["material"]
        for row in query_spec_rows(folder, "blocked_without_replacement")
    ]
    assert_same_rows([row[:2] for row in rows], [(key, lines[key]) for key in blocked])
    for material, line, suggestion, similarity in rows:
        tokens = token_sets.get(material, set())
        scores = {
            candidate: jaccard(tokens, token_sets[candidate])
            for candidate in on_sale[line]
        }
        if best_score := max(scores.values(), default=0):
            assert scores[suggestion] == similarity >= quality * best_score
            close_to_best.append(similarity >= 0.75 * best_score)
        else:
            assert suggestion is None and similarity is None
    assert sum(close_to_best) >= 0.97 * len(close_to_best)


def generate_unrelated_token_sets(count, seed):
    rng = random.Random(seed)
    return {
        f"i{seed}{n}": {f"w{w}" for w in rng.sample(range(300), 20)}
        for n in range(count)
    }


def test_finds_low_similarity_matches_with_linear_candidate_pair_growth(spark):
    queries = generate_unrelated_token_sets(300, seed=1)
    candidates = generate_unrelated_token_sets(3000, seed=2)
    rows = collect_rows(
        find_most_similar(items(spark, queries), items(spark, candidates), "line")
    )
    close_to_best = [
        similarity
        >= 0.75 * max(jaccard(queries[key], candidates[c]) for c in line_candidates)
        for key, _, similarity in rows
        for line_candidates in [
            [c for c in candidates if get_product_line(c) == get_product_line(key)]
        ]
    ]
    assert len(close_to_best) == 300 and sum(close_to_best) >= 270

    def count_candidate_pairs(count):
        items_df = items(
            spark, generate_unrelated_token_sets(count, seed=3)
        ).selectExpr(
            "*", "hash(id) > 0 AS is_query", "20 AS size", similarity_module._TAG_SQL
        )
        return (
            similarity_module._generate_candidate_pairs(items_df, "line")
            .distinct()
            .count()
        )

    assert count_candidate_pairs(8000) < 2.5 * count_candidate_pairs(4000)


def test_default_quality_holds_for_low_similarity_matches_in_large_product_line(spark):
    def create_single_line_df(token_sets):
        return items(spark, token_sets).selectExpr("id", "words", "0 AS line")

    def encode_multi_hot(token_sets):
        vocabulary = [f"w{i}" for i in range(300)]
        return np.array(
            [
                [token in tokens for token in vocabulary]
                for tokens in token_sets.values()
            ],
            float,
        )

    queries = generate_unrelated_token_sets(600, seed=1)
    candidates = generate_unrelated_token_sets(20_000, seed=2)
    max_overlap = (encode_multi_hot(queries) @ encode_multi_hot(candidates).T).max(
        axis=1
    )
    best_scores = dict(zip(queries, max_overlap / (40 - max_overlap)))
    rows = collect_rows(
        find_most_similar(
            create_single_line_df(queries), create_single_line_df(candidates), "line"
        )
    )
    assert all(
        similarity == jaccard(queries[key], candidates[match])
        for key, match, similarity in rows
    )
    assert (
        sum(similarity >= 0.75 * best_scores[key] for key, _, similarity in rows)
        == len(rows)
        == 600
    )


def test_suggest_replacements_guarantees_quality_by_default():
    assert inspect.signature(suggest_replacements).parameters["quality"].default == 0.75


@pytest.mark.parametrize("lines", [3000, 5000])
def test_classifier_learns_thousands_of_product_lines(spark, lines):
    materials = [(f"M{line}-{i}", line) for line in range(lines) for i in range(3)]
    prices = [
        (row_id, name, f"valve kind{line} part{row_id}")
        for row_id, (name, line) in enumerate(materials)
    ]
    listings = [(name, "p1", f"L{line}") for name, line in materials]
    result_df = predict_product_line(
        spark, create_in_memory_source(spark, prices=prices, statuses=listings)
    )
    held_out = collect_rows(
        result_df.filter("split = 'test'"), "known_line", "predicted_line"
    )
    assert len(held_out) == lines and all(
        actual == predicted for actual, predicted in held_out
    )


def assign_split(material, label):
    return (
        "unlabelled"
        if label is None
        else "test" if material.endswith(("0", "5")) else "train"
    )


def load_described_materials(folder, *columns):
    required_columns = ["material", "description", *columns]
    return [
        r
        for r in query_spec_rows(folder, "first_prices")
        if all(r[c] is not None for c in required_columns)
    ]


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_product_line_predictions(spark, folders, data):
    folder = folders[data]
    rows = collect_rows(predict_product_line(spark, folder))
    lines = load_majority_product_lines(folder)
    texts = {
        row["material"]: row["description"] for row in load_described_materials(folder)
    }
    expected = [
        (key, assign_split(key, lines.get(key)), lines.get(key)) for key in texts
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    train_labels = {actual for _, split, actual, *_ in rows if split == "train"}
    assert all(
        predicted in train_labels and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )
    assert len({(texts[row[0]], *row[3:]) for row in rows}) == len(set(texts.values()))
    if data == "medium":
        is_correct = [
            actual == predicted
            for _, split, actual, predicted, _ in rows
            if split == "test"
        ]
        assert sum(is_correct) / len(is_correct) >= 0.5


@pytest.mark.parametrize("data", ["awkward", "medium"])
def test_price_estimates(spark, folders, data):
    folder = folders[data]
    rows = collect_rows(estimate_missing_prices(spark, folder))
    expected = [
        (
            row["material"],
            row["currency"],
            assign_split(row["material"], actual),
            actual,
        )
        for row in load_described_materials(folder, "currency")
        for actual in [row["amount"] if 0 < (row["amount"] or 0) < math.inf else None]
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 < row[4] < math.inf for row in rows)
    if data == "medium":
        train_amounts = defaultdict(list)
        for _, currency, split, actual, _ in rows:
            train_amounts[currency] += [actual] * (split == "train")
        held_out = [row for row in rows if row[2] == "test"]
        model_error = median(
            abs(math.log(predicted / actual)) for *_, actual, predicted in held_out
        )
        baseline_error = median(
            abs(math.log(median(train_amounts[row[1]]) / row[3])) for row in held_out
        )
        assert model_error <= 0.6 * baseline_error


def test_models_handle_one_or_zero_training_rows(spark):
    prices = [(1, "M1", "pump", 4.0, "EUR"), (2, "M5", "seal", 900.0, "USD")]
    listings = [("M1", "p1", "L1"), ("M5", "p1", "L2")]
    for start, line, amount in [(0, "L1", pytest.approx(4.0)), (1, None, None)]:
        source = create_in_memory_source(
            spark, prices=prices[start:], statuses=listings
        )
        assert set(
            collect_rows(predict_product_line(spark, source), "predicted_line")
        ) == {(line,)}
        estimates = collect_rows(
            estimate_missing_prices(spark, source), "predicted_amount"
        )
        assert estimates == [(amount,)] * (2 - start)
