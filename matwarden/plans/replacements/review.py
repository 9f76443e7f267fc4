"""Validation checks for individual replacement rules and the materials they reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr

from matwarden.functions.conditions import any_of, first_match
from matwarden.functions.numbers import is_valid_price
from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.operators.matrices import flag_allowed
from matwarden.operators.typos import count_one_edit_neighbours
from matwarden.plans.audit.materials import read_availability
from matwarden.plans.inputs import (
    RULE_COLUMNS,
    join_old_and_new_attributes,
    read_allowed_plants,
    read_complete_rules,
    read_first_prices,
)
from matwarden.policy import ON_SALE_STATUSES
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source, read_table


def replacement_rule_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag incomplete, self-referencing, duplicate, ambiguous, chained or reversed rules."""
    rules = aggregate(
        read_table(spark, source, "replacements"), RULE_COLUMNS, copies="count(*)"
    )
    # Only a rule and its reverse share the same sorted pair of materials.
    rules = rules.selectExpr(
        "*",
        "coalesce(old_material <> new_material, false) AS is_proper",
        "count(*) OVER (PARTITION BY sort_array(array(old_material, new_material))) AS directions",
    )
    target_counts = aggregate(
        rules.filter("is_proper").selectExpr("old_material AS material"),
        ["material"],
        targets="count(*)",
    )
    rules = join_old_and_new_attributes(rules, target_counts)
    flags = {
        "is_incomplete": "old_material IS NULL OR new_material IS NULL",
        "is_self": "coalesce(old_material = new_material, false)",
        "is_repeated": "copies > 1",
        "is_ambiguous": "is_proper AND old_targets > 1",
        "is_chained": "is_proper AND new_targets IS NOT NULL",
        "is_reversed": "is_proper AND directions > 1",
    }
    flagged = rules.selectExpr(
        *RULE_COLUMNS, *(f"{condition} AS {flag}" for flag, condition in flags.items())
    )
    return flagged.filter(any_of(flags))


def find_stranded_materials(availability: DataFrame, rules: DataFrame) -> DataFrame:
    """Return blocked materials with no replacement on sale. ``rules`` must be deduplicated."""
    on_sale = availability.filter("is_on_sale").selectExpr(
        "material AS new_material", "is_on_sale"
    )
    targets = null_safe_join(rules, on_sale, ["new_material"], "left")
    target_counts = aggregate(
        targets.withColumnRenamed("old_material", "material"),
        ["material"],
        targets="count(*)",
        targets_on_sale="count(is_on_sale)",
    )
    return (
        availability.filter("is_blocked")
        .join(target_counts, "material", "left")
        .filter("coalesce(targets_on_sale, 0) = 0")
        .selectExpr(*availability.columns, "coalesce(targets, 0) AS targets")
        .drop("is_on_sale", "is_blocked")
    )


def blocked_without_replacement(spark: SparkSession, source: Source) -> DataFrame:
    """List blocked materials that have no direct replacement on sale."""
    rules = read_complete_rules(spark, source)
    return find_stranded_materials(materialize(read_availability(spark, source)), rules)


def replacement_price_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the prices of the old and new material in each replacement rule."""
    rules = read_complete_rules(spark, source)
    prices = read_first_prices(spark, source, "amount", "currency")
    rules = join_old_and_new_attributes(rules, prices)
    verdict = first_match(
        {
            "unpriced": ~(is_valid_price("old_amount") & is_valid_price("new_amount")),
            "other_currency": "(old_currency = new_currency) IS NOT TRUE",
            "dearer": "new_amount > old_amount",
            "cheaper": "new_amount < old_amount",
        },
        otherwise="same",
    )
    ratio = expr(
        "if(verdict IN ('unpriced', 'other_currency'), NULL, new_amount / old_amount)"
    )
    return rules.withColumn("verdict", verdict).withColumn("price_ratio", ratio)


def replacement_plant_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the allowed plants that list a rule's old material but can't supply the new one.

    The replacement audit checks materials regardless of plant, so it passes such rules. ``gap``
    is 'not_listed' if the plant doesn't list the new material, and 'not_on_sale' otherwise.
    """
    rules = read_complete_rules(spark, source).filter("old_material <> new_material")
    allowed_plants = read_allowed_plants(spark, source)
    listings = read_table(
        spark, source, "statuses", ["material", "chain_status", *allowed_plants.columns]
    )
    plant_availability = aggregate(
        flag_allowed(
            listings.dropna(subset=["material", "plant"]), allowed_plants, "is_allowed"
        ),
        ["material", "plant"],
        is_allowed="bool_or(is_allowed)",
        is_on_sale=bool_or(col("chain_status").isin(*ON_SALE_STATUSES)).eqNullSafe(
            True
        ),
    )
    # Join fan-out is bounded: a material has at most one allowed plant per matrix column.
    old_listings = plant_availability.filter("is_allowed").selectExpr(
        "material AS old_material", "plant"
    )
    new_listings = plant_availability.selectExpr(
        "material AS new_material", "plant", "is_on_sale"
    )
    rules_by_plant = null_safe_join(rules, old_listings, ["old_material"])
    return (
        null_safe_join(rules_by_plant, new_listings, ["new_material", "plant"], "left")
        .filter("is_on_sale IS NOT TRUE")
        .selectExpr(
            *RULE_COLUMNS,
            "plant",
            "if(is_on_sale IS NULL, 'not_listed', 'not_on_sale') AS gap",
        )
    )


def mistyped_rule_materials(spark: SparkSession, source: Source) -> DataFrame:
    """For materials that appear only in rules, find known material numbers at edit distance 1."""
    rule_materials = read_table(spark, source, "replacements").selectExpr(
        "explode(array_distinct(array(old_material, new_material))) AS material",
        "true AS in_rule",
    )
    known_material_dfs = [
        read_table(spark, source, table, ["material"])
        for table in ("statuses", "prices")
    ]
    materials = materialize(
        aggregate(
            union_rows(rule_materials, *known_material_dfs).filter(
                "material IS NOT NULL"
            ),
            ["material"],
            rule_rows="count(in_rule)",
            is_known="count(in_rule) < count(*)",
        )
    )
    unknown_materials = materials.filter("NOT is_known")
    neighbours = count_one_edit_neighbours(
        unknown_materials, materials.filter("is_known"), "material"
    )
    return unknown_materials.join(neighbours, "material", "left").selectExpr(
        "material",
        "rule_rows",
        "coalesce(neighbours, 0) AS candidates",
        "lowest AS suggestion",
    )
