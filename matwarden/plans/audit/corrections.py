"""Minimal corrections that make a failing material pass the status audit.

A listing passes when its three codes all equal the same accepted code. A code is accepted if the
status matrix allows it for itself or, at a price of zero, if it is a blocked code. A material with
no allowed plant needs only one listing moved, because the audit then ignores the others.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.plans.audit.status import Catalogue, audit_statuses, read_catalogue
from matwarden.policy import FULL_PROFILE
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source

_LISTING_COLUMNS = ["plant", "product_line", *FULL_PROFILE.codes]


def propose_status_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Propose the fewest edits to codes, plants or prices that make each failing material pass.

    Returns one row per edit: the listing as it appears in the audit, the ``field`` to change, its
    ``current_value`` and ``proposed_value``, and the material's total ``material_edits``. Duplicate
    listings are edited together and count once. An edit to ``amount`` replaces a zero price for
    the whole material; it proposes the first positive price on record, or null if there is none
    yet. In that case the material gets a second ``plan`` besides 'cheapest': 'same_price', the
    fewest edits that leave the price unchanged. Setting a price to zero, or hiding a listing by
    moving it to a disallowed plant, is never proposed.

    A material that these edits cannot fix gets one row with an ``obstacle``: 'not_listed',
    'no_plant_rule' or 'no_status_rule'. Listings with a null material are excluded.
    """
    catalogue = (
        read_catalogue(spark, source).without_null_material().without_descriptions()
    )
    listings = catalogue.listings.selectExpr("*", "true AS is_listed")
    options = materialize(_build_listing_options(replace(catalogue, listings=listings)))
    prices = catalogue.prices.filter("amount > 0")
    new_prices = aggregate(prices, ["material"], new_price="min_by(amount, row_id)")
    plans = materialize(_choose_correction_plans(options, new_prices))
    feasible = plans.filter("obstacle IS NULL")
    price_edits = _select_price_corrections(feasible.filter("reprices"))
    infeasible = plans.filter("obstacle IS NOT NULL").select(
        "material", "plan", "obstacle"
    )
    return union_rows(_build_listing_edits(options, feasible), price_edits, infeasible)


def _find_self_allowing_codes(status_rules: DataFrame) -> list[int]:
    """Return the codes allowed by all of their own matrix rows; each has a column in the matrix."""
    allows_itself = "bool_and(array_contains(allowed_statuses, cross_status))"
    codes = aggregate(status_rules, ["cross_status"], fits=allows_itself)
    return sorted(row.cross_status for row in codes.filter("fits").collect())


def _nearest_code_sql(codes: Sequence[int]) -> str:
    """Build SQL for the ``code`` needing the fewest ``edits``; ties prefer the chain status."""
    edits = " + ".join(f"int({column} <> code)" for column in FULL_PROFILE.codes)
    choices = f"CAST(array({', '.join(map(str, codes))}) AS array<bigint>)"
    option = f"named_struct('edits', {edits}, 'alters_chain', chain_status <> code, 'code', code)"
    return f"array_min(transform({choices}, code -> {option}))"


def _build_listing_options(catalogue: Catalogue) -> DataFrame:
    """Compute each audited listing's ``target`` code; at zero price, with and without repricing."""
    rows = audit_statuses(catalogue).selectExpr(
        "*", f"{' AND '.join(FULL_PROFILE.flags)} AS passes"
    )
    # A passing listing needs an edit only if its material gets a new price.
    listings = aggregate(
        rows.filter("NOT passes OR amount = 0"),
        ["material", *_LISTING_COLUMNS, "amount", "is_listed", "is_plant_correct"],
        allowed_plant="min(get(allowed_plants, 0)) FILTER (WHERE is_listed)",
        passes="bool_and(passes)",
    )
    zero_price_target = _nearest_code_sql(FULL_PROFILE.zero_price_codes)
    default_target = _nearest_code_sql(
        _find_self_allowing_codes(catalogue.status_rules)
    )
    return listings.selectExpr(
        "*", "explode(if(amount = 0, array(false, true), array(false))) AS reprices"
    ).selectExpr(
        "*",
        f"struct({', '.join(_LISTING_COLUMNS)}) AS listing",
        f"if(amount = 0 AND NOT reprices, {zero_price_target}, {default_target}) AS target",
    )


def _choose_correction_plans(options: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Return ``reprices``, the ``moved`` listing and any ``obstacle`` per material and ``plan``."""
    plans = aggregate(
        options,
        ["material", "is_listed", "is_plant_correct", "reprices"],
        passes="bool_and(passes)",
        in_place="sum(target.edits)",
        move="min(struct(target.edits, listing)) FILTER (WHERE allowed_plant IS NOT NULL)",
    )
    plan_costs = plans.filter("NOT passes").selectExpr(
        "*",
        "if(is_plant_correct, in_place, move.edits + 1) + int(reprices) AS material_edits",
        "if(is_plant_correct, NULL, move.listing) AS moved",
        """CASE WHEN is_listed IS NULL THEN 'not_listed'
                WHEN move IS NULL THEN 'no_plant_rule'
                WHEN in_place IS NULL THEN 'no_status_rule' END AS obstacle""",
    )
    cheapest = "min(struct(obstacle, material_edits, reprices, moved))"
    same_price = f"{cheapest} FILTER (WHERE NOT reprices AND obstacle IS NULL)"
    best_plans = aggregate(
        plan_costs, ["material"], cheapest=cheapest, same_price=same_price
    )
    fallback = "if(cheapest.reprices AND new_price IS NULL, same_price, NULL)"
    unpivoted = best_plans.join(new_prices, "material", "left").selectExpr(
        "*",
        f"stack(2, 'cheapest', cheapest, 'same_price', {fallback}) AS (plan, steps)",
    )
    return unpivoted.filter("steps IS NOT NULL").select(
        "material", "plan", "new_price", "steps.*"
    )


def _build_listing_edits(options: DataFrame, plans: DataFrame) -> DataFrame:
    chosen = null_safe_join(options, plans, ["material", "reprices"])
    fields = [
        f"'{code}', string({code}), string(target.code)" for code in FULL_PROFILE.codes
    ]
    fields.append("'plant', plant, if(is_plant_correct, plant, allowed_plant)")
    return (
        chosen.filter("is_plant_correct OR listing = moved")
        .selectExpr(
            "material",
            *_LISTING_COLUMNS,
            f"stack({len(fields)}, {', '.join(fields)}) AS (field, current_value, proposed_value)",
            "material_edits",
            "plan",
        )
        .filter("NOT current_value <=> proposed_value")
    )


def _select_price_corrections(plans: DataFrame) -> DataFrame:
    return plans.selectExpr(
        "material",
        "'amount' AS field",
        "'0' AS current_value",
        "string(new_price) AS proposed_value",
        "material_edits",
        "plan",
    )
