"""Test exact deduplication and its Bloom filter."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from matwarden.llm.bloom import MAX_WORDS, BloomFilter
from matwarden.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from matwarden.sources.scratch import materialize
from tests.llm.made_up_texts import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side


def make_sample_rows():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab😀 \t\n\x0b\xa0", k=rng.randrange(9)))
        for _ in range(600)
    ]
    return [*enumerate(texts), *make_edge_case_documents()]


def rank_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        normalized = re.sub(r"[ \t-\r]", "", row[1] or "")
        groups[hashlib.sha256(normalized.encode()).hexdigest()].append(row)
    return groups


@pytest.mark.parametrize(
    "filter_words", [MAX_WORDS, 1], ids=["roomy filter", "saturated filter"]
)
def test_duplicate_groups_match_reference(spark, filter_words):
    rows = make_sample_rows()
    expected = [
        (doc_id, group[0][0], len(group), rank == 0, sha)
        for sha, group in rank_duplicate_groups(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(collect_rows(find_exact_duplicates(docs, filter_words)), expected)


def test_ignores_exactly_the_six_ascii_whitespace_characters(spark):
    rows = [(code, f"a{chr(code)}b") for code in [*range(0x100), 0x2003, 0x3000]]
    duplicates = find_exact_duplicates(documents(spark, [*rows, (-1, "ab")])).filter(
        "group_size > 1"
    )
    assert sorted(collect_rows(duplicates, "doc_id", "keep_id")) == [
        (n, 9) for n in (-1, *range(9, 14), 32)
    ]


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    rows = make_sample_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = drop_exact_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduped, "doc_id", "text"),
        [g[0] for g in rank_duplicate_groups(rows).values()],
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    values = spark.range(20_000).selectExpr(
        "explode(array_repeat(id, if(id < 900, int(2 + id % 9), 1))) AS value"
    )
    values = materialize(values)
    unique, candidates = BloomFilter.of_repeats(values, "value").split(values, "value")
    counts = Counter(value for (value,) in collect_rows(candidates))
    assert all(counts[value] == 2 + value % 9 for value in range(900))
    assert len(counts) < 900 + 0.1 * 20_000
    assert unique.count() == 20_000 - len(counts)


def test_bloom_filter_contains_inserted_values_with_few_false_positives(spark):
    _, candidates = BloomFilter.of_values(spark.range(5000), "id").split(
        spark.range(50_000), "id"
    )
    matches = {value for (value,) in collect_rows(candidates)}
    assert matches >= set(range(5000)) and len(matches) < 5000 + 0.03 * 45_000


def test_unique_rows_are_not_shuffled(spark):
    values = materialize(spark.range(100))
    unique, _ = BloomFilter.of_repeats(values, "id").split(values, "id")
    assert (
        "hashpartitioning" not in unique._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
