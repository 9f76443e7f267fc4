"""Per-material aggregates of the status audit, computed without building the full audit.

The audit includes one of three sets of a material's rows, depending on its plants and its price.
Counting all three in one pass and choosing afterwards takes one shuffle, of one row per material.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from matwarden.operators.checks import check_plant_allowed
from matwarden.operators.keyed import aggregate, top_rows, union_rows
from matwarden.plans.audit.status import (
    FIRST_PRICE_EXPR,
    HAS_RULES,
    Catalogue,
    read_catalogue,
)
from matwarden.policy import (
    BASIC_PROFILE,
    BLOCKED_STATUSES,
    FULL_PROFILE,
    ON_SALE_STATUSES,
    AuditProfile,
)
from matwarden.sources.tables import Source

_ROW_SET_FILTERS = {"correct": "is_plant_correct", "ruled": HAS_RULES, "every": "true"}


def count_audit_rows_per_material(
    catalogue: Catalogue, profile: AuditProfile = FULL_PROFILE, **conditions: Column
) -> DataFrame:
    """Return each audited material with its first price and its ``audit_rows`` count.

    Each listing predicate in ``conditions`` adds a column counting the audit rows that satisfy it.
    The catalogue must have no scope.
    """
    conditions = {"audit_rows": lit(True), **conditions}
    counts = _count_by_row_set(conditions)

    def flag_listings(listings: DataFrame) -> DataFrame:
        rows = check_plant_allowed(catalogue.with_rules(listings, profile)).withColumns(
            conditions
        )
        row_sets = [
            f"{predicate} AS {name}" for name, predicate in _ROW_SET_FILTERS.items()
        ]
        return rows.selectExpr("material", *row_sets, *conditions)

    prices_and_flags = union_rows(
        catalogue.ranked_prices(), flag_listings(catalogue.listings)
    )
    materials = aggregate(
        prices_and_flags, ["material"], price=FIRST_PRICE_EXPR, tally=counts
    )

    # A material with a price but no listing is audited as if it had one all-null listing.
    unlisted_counts = (
        flag_listings(_create_null_row(catalogue.listings)).agg(counts).scalar()
    )
    counts = when(expr("tally.every.audit_rows = 0"), unlisted_counts).otherwise(
        col("tally")
    )
    zero_price_row_set = "ruled" if profile.drops_unruled_zero_prices else "every"
    selected_counts = f"""CASE WHEN tally.correct.audit_rows > 0 THEN tally.correct
                     WHEN price.amount = 0 THEN tally.{zero_price_row_set}
                     WHEN price.amount IS NOT NULL THEN tally.every END"""
    return (
        materials.withColumn("tally", counts)
        .selectExpr("material", "price.*", f"inline(array({selected_counts}))")
        .filter("audit_rows > 0")
    )


def read_availability(
    spark: SparkSession, source: Source, described: bool = True
) -> DataFrame:
    """Flag each audited non-null material as on sale if any row is, and blocked if all rows are."""
    catalogue = read_catalogue(spark, source).without_null_material()
    status = col("chain_status")
    materials = count_audit_rows_per_material(
        catalogue if described else catalogue.without_descriptions(),
        on_sale=status.isin(*ON_SALE_STATUSES),
        blocked=status.isin(*BLOCKED_STATUSES),
    )
    return materials.selectExpr(
        "* EXCEPT (on_sale, blocked)",
        "on_sale > 0 AS is_on_sale",
        "blocked = audit_rows AS is_blocked",
    )


def top_audit_materials(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` materials by basic audit row count, to expose duplicate listings."""
    catalogue = read_catalogue(spark, source, BASIC_PROFILE).without_null_material()
    counts = count_audit_rows_per_material(
        catalogue.without_descriptions(), BASIC_PROFILE
    )
    return top_rows(counts, "material", "audit_rows", k)


def _count_by_row_set(conditions: Collection[str]) -> Column:
    """Build a struct aggregate with one field per row set, each holding a count per condition."""

    def count_conditions(row_set: str) -> Column:
        fields = [
            expr(f"count_if({row_set} AND {name}) AS {name}") for name in conditions
        ]
        return struct(fields).alias(row_set)

    return struct([count_conditions(row_set) for row_set in _ROW_SET_FILTERS])


def _create_null_row(template: DataFrame) -> DataFrame:
    nulls = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in template.dtypes]
    return template.sparkSession.range(1, numPartitions=1).selectExpr(nulls)
