"""Test Poisson resampling: its distribution, source weights and determinism."""

import math
from collections import Counter
from statistics import correlation

import numpy as np
import pytest

from matwarden.llm.mixing import mix_sources, poisson_steps, compute_sampling_rates
from tests.llm.made_up_texts import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side


def make_corpus_df(spark):
    """Build four sources: large with short texts, small with long texts, null, and spam."""
    source_expr = """CASE WHEN id < 18000 THEN 'web' WHEN id < 19000 THEN 'books'
                     WHEN id < 20000 THEN 'spam' END"""
    df = spark.range(24_000, numPartitions=3).selectExpr(
        "id AS doc_id", f"{source_expr} AS source"
    )
    return df.selectExpr("*", "repeat('x', if(source <=> 'books', 40, 10)) AS text")


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1.0, 17.5, 900.0, 2e6])
def test_steps_match_poisson_distribution(mean):
    min_count, cdf = poisson_steps(mean)
    pmf = np.diff([0, *cdf, 1])
    counts = range(min_count, min_count + len(pmf))
    expected = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts
    ]
    assert pmf == pytest.approx(expected, rel=1e-6, abs=1e-12)


def test_mix_matches_weights_with_poisson_copy_counts(spark):
    docs = make_corpus_df(spark)
    weights = {"web": 2, "books": 5, None: 3, "absent": 7}
    rates = compute_sampling_rates(docs, weights, epochs=2)
    expected = [
        ("web", 180_000, 0.2, 0.6),
        ("books", 40_000, 0.5, 6.75),
        ("spam", 10_000, 0, 0),
    ]
    assert_same_rows(collect_rows(rates), [*expected, (None, 40_000, 0.3, 4.05)])

    rows = collect_rows(mix_sources(docs, rates))
    sizes = Counter()
    for _, source, text, *_ in rows:
        sizes[source] += len(text)
    assert sizes == pytest.approx(
        {"web": 108_000, "books": 270_000, None: 162_000}, rel=0.04
    )
    copies = Counter(doc_id for doc_id, *_ in rows)
    histogram = Counter(copies[doc_id] for doc_id in range(18_000))
    for count in range(3):
        probability = math.exp(-0.6) * 0.6**count / math.factorial(count)
        assert histogram[count] / 18_000 == pytest.approx(probability, abs=0.015)
    assert {(row[0], row[3]) for row in rows} == {
        (d, n) for d in copies for n in range(copies[d])
    }
    assert abs(correlation(range(len(rows)), [doc_id for doc_id, *_ in rows])) < 0.03


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus_df(spark).filter("doc_id % 20 = 0")
    rates = compute_sampling_rates(docs)
    baseline = set(collect_rows(mix_sources(docs, rates)))
    assert set(collect_rows(mix_sources(docs.repartition(5), rates))) == baseline
    assert {row[0] for row in collect_rows(mix_sources(docs, rates, seed=1))} != {
        r[0] for r in baseline
    }


def test_temperature_flattens_source_shares(spark):
    docs = documents(
        spark, [(1, "x" * 900, None, "large"), (2, "é" * 50, None, "small")]
    )
    shares = collect_rows(compute_sampling_rates(docs), "source", "share")
    assert_same_rows(shares, [("large", 0.75), ("small", 0.25)])


def test_tiny_source_can_be_upsampled_thousands_of_times(spark):
    docs = documents(spark, [(1, "x" * 9999, None, "large"), (2, "x", None, "tiny")])
    copy_indices = collect_rows(
        mix_sources(docs, compute_sampling_rates(docs, {"tiny": 1})), "copy"
    )
    assert sorted(copy_indices) == list(zip(range(len(copy_indices))))
    assert len(copy_indices) == pytest.approx(10_000, abs=400)


def test_edge_case_rows(spark):
    rows = [*make_edge_case_documents(), (1, None, None, "no text")]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'extra' AS Copy"
    )
    rates = compute_sampling_rates(docs, epochs=12)
    mixed = mix_sources(docs, rates, numbered=False)
    assert mixed.dtypes == docs.dtypes
    assert set(collect_rows(mixed, "doc_id", "text")) == set(make_edge_case_documents())
    assert mix_sources(docs, rates).columns == [
        *docs.columns[:-1],
        "copy",
        "shuffle_key",
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, compute_sampling_rates(docs)).isEmpty()


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(documents(spark, []), {"web": -1})
