"""Test shingling, exact Jaccard similarity and MinHash signatures without Spark."""

import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matwarden.llm import shingles
from matwarden.llm.line_dedup import LshBanding
from matwarden.llm.minhash import compute_signatures
from matwarden.llm.shingles import (
    Shingles,
    character_shingles,
    paired_jaccard,
    similar_texts,
    word_shingles,
)
from tests.llm.made_up_texts import (
    make_near_duplicate,
    jaccard,
    generate_text,
    shingle_set,
)

short_texts = st.text("abA \n\0😀", max_size=14)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(short_texts, short_texts), min_size=1), st.integers(1, 5))
def test_paired_jaccard_matches_set_based_reference(pairs, width):
    tokenizers = {
        character_shingles: list,
        word_shingles: lambda text: text.lower().split(),
    }
    for shingler, tokenize in tokenizers.items():
        sides = [shingler(pa.array(side), width) for side in zip(*pairs)]
        expected = [
            jaccard(*(shingle_set(tokenize(text), width) for text in pair))
            for pair in pairs
        ]
        assert paired_jaccard(*sides).tolist() == expected


def test_tile_spanning_multiple_incidence_matrix_slices(monkeypatch):
    monkeypatch.setattr(shingles, "_INCIDENCE_CELLS", 200)
    rng = random.Random(0)
    base = generate_text(rng, 150)
    texts = [make_near_duplicate(rng, base, rng.randrange(5)) for _ in range(30)]
    shingle_sets = [shingle_set(text.split(), 5) for text in texts]
    tables = pa.table({"text": texts[:12]}), pa.table({"text": texts[12:]})
    (matches,) = similar_texts(*tables, functools.partial(word_shingles, width=5), 0.8)
    expected = [
        (i, j)
        for i, j in np.ndindex(12, 18)
        if jaccard(shingle_sets[i], shingle_sets[12 + j]) >= 0.8
    ]
    assert list(zip(*matches)) == expected


@pytest.mark.parametrize("size", [10, 100, 1000])
def test_banding_meets_theoretical_recall_at_threshold(size):
    n_pairs, banding = 3000, LshBanding()
    signature_length = banding.bands * banding.rows
    elements = np.random.default_rng(size).integers(
        1 << 64, size=(n_pairs, size), dtype=np.uint64
    )
    left, right = (
        compute_signatures(
            Shingles(subset.ravel(), np.full(n_pairs, subset.shape[1])),
            signature_length,
        )
        for subset in (elements[:, : -size // 10], elements[:, size // 10 :])
    )
    hash_matches = (left == right).reshape(n_pairs, banding.bands, banding.rows)
    assert hash_matches.mean() == pytest.approx(0.8, abs=0.01)
    assert hash_matches.all(axis=2).any(axis=1).mean() >= banding.recall(0.8) - 0.01
