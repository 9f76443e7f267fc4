"""Repair of the replacement rules, leaving at most one target per material and no cycles."""

from pyspark.sql import DataFrame, SparkSession

from matwarden.functions.conditions import first_match
from matwarden.operators import graphs
from matwarden.operators.keyed import (
    aggregate,
    first_per_key,
    null_safe_join,
    union_rows,
)
from matwarden.plans.audit.materials import read_availability
from matwarden.plans.inputs import RULE_COLUMNS, join_old_and_new_attributes
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source, read_table


def repair_replacement_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Select the largest set of valid rules that has no conflicting targets and no cycles.

    Returns each distinct rule with ``decision`` 'keep' or 'drop'. A dropped rule has a ``reason``:

    * 'incomplete', 'self_rule' or 'unknown_material' if the rule is invalid; the last means that
      one of its materials is not in the status audit, so the replacement audit would cancel it;
    * 'competing_target' if another rule is kept for its old material. Targets on sale rank first
      and blocked ones last; ties are broken by the most frequent rule, then the smallest target;
    * 'breaks_cycle' if its old material must be left without a rule. This applies to exactly one
      material, preferably one on sale, in each cycle with no outgoing rule. No conflict-free,
      acyclic rule set can therefore keep more valid rules.
    """
    rules = aggregate(
        read_table(spark, source, "replacements"), RULE_COLUMNS, rule_rows="count(*)"
    )
    availability_ranks = materialize(
        read_availability(spark, source, described=False).selectExpr(
            "material", "int(is_blocked) - int(is_on_sale) AS rank"
        )
    )
    invalid_reason = first_match(
        {
            "incomplete": "old_material IS NULL OR new_material IS NULL",
            "self_rule": "old_material = new_material",
            "unknown_material": "old_rank IS NULL OR new_rank IS NULL",
        }
    )
    rules = materialize(
        join_old_and_new_attributes(rules, availability_ranks).withColumn(
            "defect", invalid_reason
        )
    )
    candidates = _get_acyclic_candidates(rules.filter("defect IS NULL"))
    chosen_targets = aggregate(
        candidates,
        ["old_material"],
        chosen="min_by(new_material, struct(new_rank, -rule_rows, new_material))",
    )
    conflict_reason = (
        "CASE WHEN chosen IS NULL THEN 'breaks_cycle'"
        " WHEN chosen <> new_material THEN 'competing_target' END"
    )
    return (
        null_safe_join(rules, chosen_targets, ["old_material"], "left")
        .selectExpr(
            *RULE_COLUMNS, "rule_rows", f"coalesce(defect, {conflict_reason}) AS reason"
        )
        .selectExpr(
            *RULE_COLUMNS,
            "rule_rows",
            "if(reason IS NULL, 'keep', 'drop') AS decision",
            "reason",
        )
    )


def _get_acyclic_candidates(rules: DataFrame) -> DataFrame:
    """Return the rules that are not on a cycle, or that reduce the distance to an exit node."""
    cycles = graphs.cyclic_components(
        rules.select(RULE_COLUMNS).toDF("source", "target")
    )
    rules = materialize(
        join_old_and_new_attributes(
            rules, materialize(cycles).toDF("material", "cycle")
        ).selectExpr("*", "coalesce(old_cycle = new_cycle, false) AS is_on_cycle")
    )
    members = aggregate(
        rules.filter("old_cycle IS NOT NULL"),
        ["old_cycle", "old_material", "old_rank"],
        is_trapped="bool_and(is_on_cycle)",
    )
    # Members with an edge out of the component sort first, so the first member has is_trapped set
    # only if the component has no exit. In that case it becomes the terminal node.
    first_members = first_per_key(
        members, ["old_cycle"], ["is_trapped", "old_rank", "old_material"]
    )
    exit_nodes = union_rows(
        first_members.filter("is_trapped"), members.filter("NOT is_trapped")
    )
    exit_nodes = materialize(exit_nodes.selectExpr("old_material AS node"))
    cycle_edges = (
        rules.filter("is_on_cycle").select(RULE_COLUMNS).toDF("source", "target")
    )
    cycle_edges = materialize(
        null_safe_join(cycle_edges, exit_nodes.toDF("source"), ["source"], "left_anti")
    )
    distances = graphs.find_nearest_goals(cycle_edges, exit_nodes).selectExpr(
        "source AS material", "hops"
    )
    return join_old_and_new_attributes(rules, materialize(distances)).filter(
        "NOT is_on_cycle OR coalesce(new_hops, 0) < old_hops"
    )
