"""Test every job with an exact result against its SQL spec or brute-force implementation."""

import pytest

from matwarden.jobs import discover_jobs
from matwarden.operators.ordered import SLICE_ROWS_SETTING
from matwarden.sql_specs import sql_spec_files
from tests import brute_force
from tests.support import assert_matches_reference, create_isolated_session

# The CSV export audit reads no tables, so it is tested with the other sheet input formats.
JOBS = {
    name: job for name, job in discover_jobs().items() if name != "audit_csv_sheets"
}
EXACT_RESULT_JOBS = [
    name for name in JOBS if name in sql_spec_files() or hasattr(brute_force, name)
]
# These jobs have no single correct result, so other tests check their invariants instead.
NON_EXACT_RESULT_JOBS = {
    "approx_distinct_materials",
    "approx_price_quantiles",
    "audit_review_sample",
    "duplicate_material_candidates",
    "estimate_missing_prices",
    "predict_product_line",
    "propose_status_corrections",
    "repair_replacement_rules",
    "suggest_replacements",
}
ORDER_SENSITIVE_JOBS = [
    "effective_price_timeline",
    "price_at_status_change",
    "price_outliers",
    "price_validity_faults",
    "status_history",
    "status_transitions",
    "violation_episodes",
    "workbook_version_diff",
]
END_TO_END_JOBS = [name for name in JOBS if not name.startswith("step_")]

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("name", ORDER_SENSITIVE_JOBS)
def test_edge_case_data_with_small_slice_size(spark, awkward, name):
    session = create_isolated_session(spark, {SLICE_ROWS_SETTING: "4"})
    assert_matches_reference(JOBS[name](session, awkward), awkward, name)


@pytest.mark.parametrize(
    "name", [name for name in END_TO_END_JOBS if name in EXACT_RESULT_JOBS]
)
def test_sample_data(spark, small, name):
    assert_matches_reference(JOBS[name](spark, small), small, name)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_empty_input(spark, folders, name):
    result_df = JOBS[name](spark, folders["empty"])
    if name in NON_EXACT_RESULT_JOBS:
        assert result_df.isEmpty()
    else:
        assert_matches_reference(result_df, folders["empty"], name)
