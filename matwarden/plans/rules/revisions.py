"""Impact analysis of draft rule matrices before they are adopted."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from matwarden.functions.conditions import first_match
from matwarden.operators.keyed import aggregate, union_rows
from matwarden.plans.audit.status import Catalogue, audit_statuses, read_catalogue
from matwarden.plans.inputs import (
    RULE_COLUMNS,
    join_old_and_new_attributes,
    read_plant_rules,
    read_status_rules,
)
from matwarden.policy import (
    APPROVE,
    CANCEL,
    DEFAULT_POLICY,
    FULL_PROFILE,
    REVIEW_NEW,
    REVIEW_OLD,
    ReplacementPolicy,
)
from matwarden.sources.scratch import materialize
from matwarden.sources.sizing import bounded_tasks
from matwarden.sources.tables import Source, read_table

_SCENARIOS = ("plant", "status", "both")
# A material's bitmask has one bit per failed check and one per replacement policy flag.
_REPLACEMENT_FLAGS = ("doubtful_as_old", "doubtful_as_new", "approved")
_FLAG_BITS = {
    name: 1 << index
    for index, name in enumerate([*FULL_PROFILE.flags, *_REPLACEMENT_FLAGS])
}


def rule_change_impact(
    spark: SparkSession, source: Source, policy: ReplacementPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the materials and replacement rules whose verdict the revised matrices would change.

    Each ``scenario`` applies ``revised_plant_matrix``, ``revised_status_matrix`` or both. A
    material's verdict is 'absent', 'pass' or the names of its failed checks; a rule's verdict is
    its most severe action, or 'none'. Nothing is published.
    """
    baseline = read_catalogue(spark, source).without_descriptions()
    with bounded_tasks(baseline.prices):
        baseline = baseline.with_first_prices_stored()
    revised_plant_rules = read_plant_rules(spark, source, "revised_plant_matrix")
    revised_status_rules = read_status_rules(spark, source, "revised_status_matrix")
    catalogues = {
        "now": baseline,
        "plant": replace(baseline, plant_rules=revised_plant_rules),
        "status": replace(baseline, status_rules=revised_status_rules),
        "both": replace(
            baseline, plant_rules=revised_plant_rules, status_rules=revised_status_rules
        ),
    }
    bitmask_dfs = [
        _encode_audit_bitmask(catalogues[name], policy).toDF("material", name)
        for name in catalogues
    ]
    bitmask_aggs = {name: f"bit_or(`{name}`)" for name in catalogues}
    with bounded_tasks(baseline.listings, baseline.prices):
        materials = materialize(
            aggregate(union_rows(*bitmask_dfs), ["material"], **bitmask_aggs)
        )

    material_verdicts = materials.filter("material IS NOT NULL").select(
        lit("material").alias("kind"), "material", *map(_scenario_verdict, catalogues)
    )
    replacements = read_table(spark, source, "replacements")
    rules = join_old_and_new_attributes(replacements.distinct(), materials)
    rule_verdicts = rules.select(
        lit("rule").alias("kind"), *RULE_COLUMNS, *map(_scenario_action, catalogues)
    )
    verdicts = union_rows(material_verdicts, rule_verdicts)
    id_columns = ["kind", "material", *RULE_COLUMNS]
    unpivoted = verdicts.unpivot(
        [*id_columns, "now"], _SCENARIOS, "scenario", "verdict_after"
    )
    with bounded_tasks(materials, replacements):
        changed = materialize(unpivoted.filter("now <> verdict_after"))
    return changed.selectExpr(
        "scenario", *id_columns, "now AS verdict_before", "verdict_after"
    )


def _encode_audit_bitmask(catalogue: Catalogue, policy: ReplacementPolicy) -> DataFrame:
    """Return each audit row's material and bitmask. Unlike strings, these aggregate without a sort."""
    status = col("chain_status")
    replacement_flags = {
        "doubtful_as_old": status.isin(*policy.review_old),
        "doubtful_as_new": status.isin(*policy.review_new),
        "approved": status.isin(*policy.approve_new),
    }
    failure_flags = {flag: ~col(flag) for flag in FULL_PROFILE.flags}
    bitmask = sum(
        when(condition, _FLAG_BITS[name]).otherwise(0)
        for name, condition in (replacement_flags | failure_flags).items()
    )
    return audit_statuses(catalogue).select("material", bitmask)


def _has_flag(bitmask_column: str, flag: str) -> str:
    return f"(`{bitmask_column}` & {_FLAG_BITS[flag]}) > 0"


def _scenario_verdict(scenario: str) -> Column:
    failed_checks = concat_ws(
        ",",
        *(when(expr(_has_flag(scenario, flag)), flag) for flag in FULL_PROFILE.flags),
    )
    verdict = when(col(scenario).isNull(), "absent").when(failed_checks == "", "pass")
    return verdict.otherwise(failed_checks).alias(scenario)


def _scenario_action(scenario: str) -> Column:
    old_column = f"old_{scenario}"
    new_column = f"new_{scenario}"
    actions = {
        CANCEL: f"{old_column} IS NULL OR {new_column} IS NULL",
        REVIEW_OLD: _has_flag(old_column, "doubtful_as_old"),
        REVIEW_NEW: _has_flag(new_column, "doubtful_as_new"),
        APPROVE: _has_flag(new_column, "approved"),
    }
    return first_match(actions, otherwise="none").alias(scenario)
