"""Test that sketches and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest

from matwarden.plans.audit.findings import audit_review_sample
from matwarden.plans.catalogue.profiling import approx_distinct_materials
from matwarden.plans.prices.levels import approx_price_quantiles
from matwarden.plans.prices.records import frequent_price_materials
from matwarden.policy import FULL_PROFILE
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    query,
    collect_rows,
    query_spec_rows,
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("data", ["awkward", "large"])
def test_approx_distinct_materials(spark, folders, data):
    folder = folders[data]
    exact_rows = query(
        folder,
        """SELECT ['line_plant', 'line', 'plant', 'total'][grouping(product_line, plant) + 1],
                  product_line, plant, count(*), count(DISTINCT material)
           FROM statuses GROUP BY CUBE (product_line, plant)""",
    )
    expected = {row[:4]: row[4] for row in exact_rows}
    rows = collect_rows(approx_distinct_materials(spark, folder))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        abs(row[4] - expected[row[:4]]) <= max(2, 0.05 * expected[row[:4]])
        for row in rows
    )


@pytest.mark.parametrize("data", ["awkward", "large"])
def test_approx_price_quantiles(spark, folders, data):
    folder = folders[data]
    exact_rows = query(
        folder,
        """SELECT product_line, currency, count(*), list(amount ORDER BY amount)
           FROM prices JOIN (SELECT DISTINCT material, product_line FROM statuses) USING (material)
           WHERE amount > 0 AND isfinite(amount) AND currency IS NOT NULL
             AND product_line IS NOT NULL
           GROUP BY ALL""",
    )
    amounts_by_group = {row[:3]: row[3] for row in exact_rows}
    rows = collect_rows(approx_price_quantiles(spark, folder))
    assert_same_rows([row[:3] for row in rows], amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row[:3]]
        tolerance = 0.01 * row[2] + 1
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_finds_frequent_materials_among_many_rare_ones(spark, folders):
    folder = folders["large"]
    assert_matches_spec(
        frequent_price_materials(spark, folder), folder, "frequent_price_materials"
    )


@pytest.mark.parametrize("data", ["awkward", "large"])
def test_review_sample_has_exact_sizes_and_no_bias(spark, folders, data):
    folder = folders[data]
    populations = defaultdict(set)
    for row in query_spec_rows(folder, "status_audit"):
        if row["material"] is not None and not all(
            row[flag] for flag in FULL_PROFILE.flags
        ):
            populations[row["product_line"]].add(row["material"])
    sorted_populations = {
        line: sorted(members) for line, members in populations.items()
    }
    rows = collect_rows(audit_review_sample(spark, folder))
    expected_draws = [
        (line, draw_no + 1, len(members))
        for line, members in sorted_populations.items()
        for draw_no in range(min(25, len(members)))
    ]
    assert_same_rows(
        [(line, draw_no, size) for line, draw_no, _, size in rows], expected_draws
    )
    assert len({(line, material) for line, _, material, _ in rows}) == len(rows)
    ranks = [
        (sorted_populations[line].index(material) + 0.5) / size
        for line, _, material, size in rows
    ]
    assert mean(ranks) == pytest.approx(0.5, abs=0.03)


def test_review_sample_depends_on_seed_not_row_order(spark, small):
    table_names = ["statuses", "prices", "plant_matrix", "status_matrix"]
    tables = {
        name: spark.read.parquet(f"{small}/{name}.parquet") for name in table_names
    }
    shuffled = {name: df.repartition(5) for name, df in tables.items()}
    sample = set(collect_rows(audit_review_sample(spark, small, size=2)))
    assert sample == set(collect_rows(audit_review_sample(spark, shuffled, size=2)))
    assert sample != set(
        collect_rows(audit_review_sample(spark, small, size=2, seed=1))
    )
