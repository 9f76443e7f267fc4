"""Test the audits on a small synthetic catalogue with hand-computed expected reports."""

import pytest

from matwarden.operators.columns import InputError
from matwarden.plans.audit.findings import audit_violations
from matwarden.plans.audit.materials import top_audit_materials
from matwarden.plans.audit.publishing import publish_audit_reports
from matwarden.plans.audit.replacement import replacement_audit, replacement_decisions
from matwarden.plans.audit.status import status_audit, status_audit_basic
from matwarden.policy import ReplacementPolicy
from matwarden.sources.store import Store
from tests.support import assert_same_rows, collect_rows, create_in_memory_source

pytestmark = pytest.mark.side_by_side

LISTINGS = [
    ("sound", "p1", "L1", 51, 51, 51),
    ("sound", "p.3", "L1", 51, 51, 51),
    ("twice", "p1", "L1", 51, 51, 57),
    ("twice", "p2", "L1", 51, 75, 75),
    ("misplaced", "p1", "L2", 57, 57, 57),
    ("misplaced, unpriced", "p1", "L2", 51, 51, 51),
    ("free, blocked", "p.3", "L2", 51, 75, 75),
    ("free, open", "p.3", "L2", 51, 57, 57),
    ("unpriced", "p.3", "L2", 51, 51, 51),
    ("uncoded", "p1", "L1", None, None, None),
    ("free, unruled", "p1", "L3", 78, 78, 78),
    ("free, misplaced", "p2", "L2", 75, 75, 75),
    ("blank first", "p1", "L1", 57, 78, 78),
    (None, "p1", "L1", 51, 51, 51),
]
PRICES = [
    (1, "sound", "Valve B", 0.0),
    (0, "sound", "Valve", 10.0),
    (2, "twice", "Pump", -20.0),
    (3, "misplaced", "Seal", 5.0),
    (4, "free, blocked", "Coil", 0.0),
    (5, "free, open", "Fan", 0.0),
    (6, "uncoded", "Hose", 8.0),
    (7, "free, unruled", "Clip", 0.0),
    (8, "unlisted", "Gauge", 7.0),
    (9, "free, unlisted", "Cap", 0.0),
    (10, "free, misplaced", "Belt", 0.0),
    (11, "blank first", "Ring", float("nan")),
    (12, "blank first", "Ring B", 9.0),
    (13, None, "Unkeyed", 3.0),
]
RULE_CASES = {
    ("free, blocked", "sound"): [(75, 51, "OK")],
    ("sound", "unpriced"): [(51, 51, "OK")],
    ("misplaced, unpriced", "sound"): [(None, 51, "cancel replacement")],
    ("misplaced", "unheard of"): [(57, None, "cancel replacement")],
    ("sound", "free, unruled"): [(51, None, "cancel replacement")],
    ("free, open", "sound"): [(57, 51, "review old product status")],
    ("blank first", "free, blocked"): [(78, 75, "review old product status")],
    ("sound", "blank first"): [(51, 78, "review replacement")],
    ("sound", "unlisted"): [(51, 0, None)],
    (None, None): [(51, 51, "OK")],
    ("twice", "twice"): [
        (57, 57, "review old product status"),
        (57, 75, "review old product status"),
        (75, 57, "review replacement"),
        (75, 75, "review replacement"),
    ],
}


@pytest.fixture(scope="module")
def source(spark):
    return create_in_memory_source(
        spark,
        statuses=LISTINGS,
        prices=PRICES,
        plant_matrix=[("L1", "x", "x"), ("L2", None, None, "no"), ("L3",)],
        status_matrix=[
            (51, "x", "x"),
            (57, "x", None, "x", "x"),
            (75, None, None, "0"),
            (78,),
        ],
        replacements=list(RULE_CASES),
    )


def parse_flags(*values):
    *fields, flags = values
    return (*fields, *(flag == "y" for flag in flags))


def test_full_profile_produces_expected_report(spark, source, tmp_path):
    expected = [
        ("sound", "p1", "L1", 51, 51, 51, "Valve", 10.0, "57,51", "p2,p1", "yyyy"),
        ("twice", "p1", "L1", 51, 51, 57, "Pump", -20.0, "57,51", "p2,p1", "nnyy"),
        ("twice", "p2", "L1", 51, 75, 75, "Pump", -20.0, "57,51", "p2,p1", "ynny"),
        ("misplaced", "p1", "L2", 57, 57, 57, "Seal", 5.0, "57,75,78", "p.3", "yyyn"),
        ("free, blocked", "p.3", "L2", 51, 75, 75, "Coil", 0.0, "57,51", "p.3", "ynyy"),
        ("free, open", "p.3", "L2", 51, 57, 57, "Fan", 0.0, "57,51", "p.3", "ynny"),
        ("unpriced", "p.3", "L2", 51, 51, 51, None, None, "57,51", "p.3", "yyyy"),
        ("uncoded", "p1", "L1", 0, 0, 0, "Hose", 8.0, "", "p2,p1", "yyny"),
        ("unlisted", None, None, 0, 0, 0, "Gauge", 7.0, "", "", "yynn"),
        ("free, misplaced", "p2", "L2", 75, 75, 75, "Belt", 0.0, "75", "p.3", "yyyn"),
        (
            "blank first",
            "p1",
            "L1",
            57,
            78,
            78,
            "Ring",
            None,
            "57,75,78",
            "p2,p1",
            "ynyy",
        ),
        (None, "p1", "L1", 51, 51, 51, "Unkeyed", 3.0, "57,51", "p2,p1", "yyyy"),
    ]
    report_df = status_audit(spark, source, tmp_path)
    assert_same_rows(collect_rows(report_df), [parse_flags(*row) for row in expected])
    stored_df = Store(spark, tmp_path).read("Statuses").filter("material = 'sound'")
    assert collect_rows(stored_df, "allowed_statuses", "allowed_plants") == [
        ([57, 51], ["p2", "p1"])
    ]


def test_basic_profile_runs_without_plant_status_and_differs_for_zero_prices(
    spark, source, tmp_path
):
    basic_source = {**source, "statuses": source["statuses"].drop("plant_status")}
    report_df = status_audit_basic(spark, basic_source, tmp_path)
    assert dict(
        collect_rows(report_df.filter("amount = 0"), "material", "is_status_accepted")
    ) == {
        "free, blocked": False,
        "free, open": True,
        "free, misplaced": False,
        "free, unruled": True,
        "free, unlisted": False,
    }
    assert Store(spark, tmp_path).read("Total").count() == 14


def test_top_materials_break_ties_by_material(spark, source):
    expected = [(1, "twice", 2), (2, "blank first", 1), (3, "free, blocked", 1)]
    assert sorted(collect_rows(top_audit_materials(spark, source, k=3))) == expected


def test_first_matching_action_takes_precedence(spark, source):
    columns = [
        "old_material",
        "new_material",
        "old_chain_status",
        "new_chain_status",
        "action",
    ]
    expected = [(*rule, *row) for rule, rows in RULE_CASES.items() for row in rows]
    assert_same_rows(collect_rows(replacement_audit(spark, source), *columns), expected)


def test_custom_policy_changes_actions(spark, source):
    lenient_policy = ReplacementPolicy(
        review_old=(), review_new=(75,), approve_new=(57, 75)
    )
    audit_df = replacement_audit(spark, source, policy=lenient_policy).filter(
        "old_material = 'twice'"
    )
    assert (
        sorted(collect_rows(audit_df, "action"))
        == [("OK",)] * 2 + [("review replacement",)] * 2
    )
    decision_df = replacement_decisions(spark, source, lenient_policy).filter(
        "old_material = 'twice'"
    )
    assert collect_rows(
        decision_df, "review_new_rows", "ok_rows", "no_action_rows"
    ) == [(2, 2, 0)]


def test_violations_are_partitioned_by_check_name(spark, source, tmp_path):
    audit_violations(spark, source, tmp_path)
    assert len(list(tmp_path.glob("Violations/check_name=is_*"))) == 4


def test_missing_inputs_are_reported_before_writing_output(spark, source, tmp_path):
    output_dir = tmp_path / "reports"
    with pytest.raises(
        InputError, match="statuses lacks the columns: plant, chain_status"
    ):
        invalid_source = {
            **source,
            "statuses": source["statuses"].drop("plant", "chain_status"),
        }
        publish_audit_reports(spark, invalid_source, output_dir)
    with pytest.raises(
        InputError, match="plant_matrix lacks the columns: product_line"
    ):
        invalid_source = {
            **source,
            "plant_matrix": source["plant_matrix"].drop("product_line"),
        }
        publish_audit_reports(spark, invalid_source, output_dir)
    with pytest.raises(InputError, match="table replacements is missing"):
        publish_audit_reports(spark, tmp_path, output_dir)
    assert not output_dir.exists()
