"""Test fuzzy line deduplication against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from matwarden.llm.line_dedup import LshBanding, dedup_lines
from tests.llm.made_up_texts import (
    connected_components,
    documents,
    make_near_duplicate,
    jaccard,
    make_edge_case_documents,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side

# The false negative rate at the threshold is about 1e-10, at the cost of many false positives.
EXHAUSTIVE_BANDING = LshBanding(bands=32, rows=3)


def make_near_duplicate_chains(seed):
    """Generate documents whose lines form edit chains, so connected components aren't cliques."""
    rng = random.Random(seed)
    lines = [generate_text(rng, rng.randrange(1, 40)) for _ in range(60)]
    for _ in range(500):
        lines.append(make_near_duplicate(rng, rng.choice(lines), rng.randrange(2)))
    cluster_base = generate_text(rng, 20)
    lines += [
        make_near_duplicate(rng, cluster_base, rng.randrange(1, 4)) for _ in range(200)
    ] + ["", " "] * 20
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]


def reference_deduplicate(rows):
    lines = {line for _, text in rows for line in (text or "").split("\n")}
    shingle_sets = {
        line: shingle_set(line, 5) for line in lines if line.encode().strip()
    }
    links = [
        pair
        for pair in combinations(shingle_sets, 2)
        if jaccard(*map(shingle_sets.get, pair)) >= 0.8
    ]
    components = connected_components(shingle_sets, links)
    first_seen = {}
    result = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        kept_lines, removed_lines = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            location = doc_id, text, line_number
            if (
                line in shingle_sets
                and first_seen.setdefault(components[line], location) != location
            ):
                removed_lines.append(line_number)
            else:
                kept_lines.append(line)
        result.append(
            (doc_id, "\n".join(kept_lines) if removed_lines else text, removed_lines)
        )
    return result


@pytest.mark.parametrize("block_rows", [512, 16])
def test_keeps_one_line_per_component(spark, block_rows):
    rows = make_near_duplicate_chains(block_rows)
    result = dedup_lines(
        documents(spark, rows), banding=EXHAUSTIVE_BANDING, block_rows=block_rows
    )
    assert_same_rows(
        collect_rows(result, "doc_id", "text", "removed_lines"),
        reference_deduplicate(rows),
    )


def test_default_banding_has_high_recall_and_no_false_positives(spark):
    rows = make_near_duplicate_chains(0)
    result = collect_rows(
        dedup_lines(documents(spark, rows)), "doc_id", "text", "removed_lines"
    )
    actual, expected = (
        {
            (doc_id, line_number)
            for doc_id, _, removed_lines in output
            for line_number in removed_lines
        }
        for output in (result, reference_deduplicate(rows))
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "a\n\na\nb\n"),
        (2, "b"),
        (3, "abcd\nabcde"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS removed_lines"
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        collect_rows(result, "doc_id", "text", "removed_lines"),
        reference_deduplicate(rows),
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
