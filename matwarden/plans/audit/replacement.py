"""Replacement audit: decide whether each old-to-new material replacement rule should stay active."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from matwarden.functions.conditions import first_match
from matwarden.operators.checks import classify_first_match
from matwarden.operators.fanout import skew_join
from matwarden.operators.keyed import aggregate
from matwarden.plans.audit.materials import count_audit_rows_per_material
from matwarden.plans.audit.status import read_audit, read_catalogue
from matwarden.plans.inputs import RULE_COLUMNS, join_old_and_new_attributes
from matwarden.policy import (
    APPROVE,
    CANCEL,
    DEFAULT_POLICY,
    REPLACEMENT_REPORT,
    REVIEW_NEW,
    REVIEW_OLD,
    ReplacementPolicy,
)
from matwarden.sources.scratch import materialize
from matwarden.sources.store import Output, publish
from matwarden.sources.tables import Source, read_table

_MATERIAL_REPORT_COLUMNS = [
    "product_line",
    "cross_status",
    "chain_status",
    "description",
]
_ACTION_COUNT_COLUMNS = {
    CANCEL: "cancel_rows",
    REVIEW_OLD: "review_old_rows",
    REVIEW_NEW: "review_new_rows",
    APPROVE: "ok_rows",
    None: "no_action_rows",
}


def read_audited_materials(spark: SparkSession, source: Source) -> DataFrame:
    """Materialize the status audit with only the columns that the replacement audit reports."""
    return materialize(
        read_audit(spark, source).selectExpr("material", *_MATERIAL_REPORT_COLUMNS)
    )


def join_materials(
    rules: DataFrame,
    audit: DataFrame,
    prefixes: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each rule to the status audit rows for its ``prefixes``: "old_", "new_" or both."""
    materials = audit.selectExpr(*scope, "material", *_MATERIAL_REPORT_COLUMNS)
    return skew_join(rules, materials, "material", prefixes, scope)


def audit_replacements(
    rules: DataFrame,
    audit: DataFrame,
    policy: ReplacementPolicy = DEFAULT_POLICY,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per combination of rule, old-material audit row and new-material audit row.

    A material excluded from the status audit is treated as missing, which cancels the rule.
    ``audit`` is scanned several times and should be materialized.
    """
    rows = join_materials(rules, audit, ["old_", "new_"], scope)
    old_status = col("old_chain_status")
    new_status = col("new_chain_status")
    actions = {
        CANCEL: old_status.isNull() | new_status.isNull(),
        REVIEW_OLD: old_status.isin(*policy.review_old),
        REVIEW_NEW: new_status.isin(*policy.review_new),
        APPROVE: new_status.isin(*policy.approve_new),
    }
    return classify_first_match(rows, actions, "action")


def replacement_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    policy: ReplacementPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Mark each replacement rule to keep, review or cancel, and publish as ``Autoreplacement``."""
    rules = read_table(spark, source, "replacements")
    report = audit_replacements(rules, read_audited_materials(spark, source), policy)
    return publish(report, REPLACEMENT_REPORT, output)


def replacement_decisions(
    spark: SparkSession, source: Source, policy: ReplacementPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Assign each distinct rule its most severe action, and flag rules with mixed actions.

    The counts match the replacement audit's row counts. They are computed as products of
    per-material counts, which avoids joining the listings pairwise.
    """
    rules = aggregate(
        read_table(spark, source, "replacements"), RULE_COLUMNS, rule_rows="count(*)"
    )
    status = col("chain_status")
    needs_review_as_new = status.isin(*policy.review_new)
    materials = materialize(
        count_audit_rows_per_material(
            read_catalogue(spark, source).without_descriptions(),
            doubtful_as_old=status.isin(*policy.review_old),
            doubtful_as_new=needs_review_as_new,
            approved=status.isin(*policy.approve_new) & ~needs_review_as_new,
        ).withColumnRenamed("audit_rows", "total")
    )
    rules = join_old_and_new_attributes(rules, materials)
    remaining_rows = "rule_rows * (old_total - old_doubtful_as_old)"
    counts = rules.fillna(0).selectExpr(
        *RULE_COLUMNS,
        "rule_rows",
        "if(old_total = 0 OR new_total = 0, rule_rows * greatest(old_total, new_total, 1), 0)"
        " AS cancel_rows",
        "rule_rows * old_doubtful_as_old * new_total AS review_old_rows",
        f"{remaining_rows} * new_doubtful_as_new AS review_new_rows",
        f"{remaining_rows} * new_approved AS ok_rows",
        f"{remaining_rows} * (new_total - new_doubtful_as_new - new_approved) AS no_action_rows",
    )
    has_action = {
        action: f"{count_col} > 0"
        for action, count_col in _ACTION_COUNT_COLUMNS.items()
    }
    num_actions = " + ".join(f"int({predicate})" for predicate in has_action.values())
    return counts.withColumns(
        {"action": first_match(has_action), "is_mixed": expr(f"{num_actions} > 1")}
    )
