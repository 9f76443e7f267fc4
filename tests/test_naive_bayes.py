"""Test naive Bayes scoring against a reference calculation, using synthetic terms and labels."""

import math
import random
from collections import Counter

import pytest

from matwarden.operators import naive_bayes
from tests.support import collect_rows


def test_scores_match_reference_when_vocabulary_exceeds_matrix_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(naive_bayes, "_MATRIX_CELLS", 10 * 64)
    monkeypatch.setattr(naive_bayes, "_SCORES_AT_ONCE", 100)
    rng = random.Random(0)
    documents = [
        [f"w{w}" for w in rng.sample(range(60), rng.randrange(6))] for _ in range(200)
    ]
    examples = [(terms, f"L{rng.randrange(9)}") for terms in documents[:50]]
    label_counts = Counter(label for _, label in examples)
    term_totals = Counter(label for terms, label in examples for _ in terms)
    term_counts = Counter((term, label) for terms, label in examples for term in terms)
    vocabulary = {term for term, _ in term_counts}

    def compute_unnormalized_posterior(known_terms, label):
        total = term_totals[label] + 0.01 * len(vocabulary)
        return label_counts[label] * math.prod(
            (term_counts[term, label] + 0.01) / total for term in known_terms
        )

    result_df = naive_bayes.classify_terms(
        spark.createDataFrame(
            [(terms,) for terms in documents], "terms array<string>"
        ).coalesce(2),
        spark.createDataFrame(examples, "terms array<string>, label string").coalesce(
            2
        ),
    )
    predictions = collect_rows(result_df)
    assert sorted(terms for terms, *_ in predictions) == sorted(documents)
    for terms, label, confidence in predictions:
        known_terms = vocabulary.intersection(terms)
        candidates = [
            c for c in label_counts if any(term_counts[term, c] for term in known_terms)
        ] or label_counts
        scores = {c: compute_unnormalized_posterior(known_terms, c) for c in candidates}
        assert label == min(
            candidates, key=lambda c: (-round(math.log(scores[c]), 9), c)
        )
        assert confidence == pytest.approx(scores[label] / sum(scores.values()))
