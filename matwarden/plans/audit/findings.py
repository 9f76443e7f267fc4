"""Row-level views of the status audit for data stewards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number, when, xxhash64

from matwarden.functions.conditions import all_of, first_match
from matwarden.operators.columns import lists_as_text
from matwarden.operators.keyed import aggregate, distinct_keys, null_safe_join
from matwarden.plans.audit.status import (
    HAS_RULES,
    RULE_LIST_COLUMNS,
    audit_statuses,
    check_listings,
    read_audit,
    read_audit_flags,
    read_catalogue,
)
from matwarden.policy import BASIC_PROFILE, FULL_PROFILE
from matwarden.sources.scratch import materialize
from matwarden.sources.store import Output, publish
from matwarden.sources.tables import Source


def audit_violations(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish a worklist with one row per failed check, partitioned by check name."""
    zero_price_codes = ",".join(map(str, FULL_PROFILE.zero_price_codes))
    found_and_expected = {
        "is_local_status_equal": ("plant_status", "chain_status"),
        "is_cross_status_equal": ("chain_status", "cross_status"),
        "is_status_accepted": (
            "chain_status",
            f"if(amount = 0, '{zero_price_codes}', allowed_statuses)",
        ),
        "is_plant_correct": ("plant", "allowed_plants"),
    }
    stack_args = ", ".join(
        f"{flag}, '{flag}', string({found}), string({expected})"
        for flag, (found, expected) in found_and_expected.items()
    )
    failing = lists_as_text(
        read_audit_flags(spark, source).filter(~all_of(FULL_PROFILE.flags))
    )
    check_results = failing.selectExpr(
        "material",
        "plant",
        "product_line",
        f"stack({len(found_and_expected)}, {stack_args})"
        " AS (passed, check_name, found_value, expected_value)",
    )
    violations = check_results.filter("NOT passed").drop("passed")
    return publish(violations, "Violations", output, partition_by=["check_name"])


def audit_dropped_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the listings and prices excluded from the status audit, each with its drop reason."""
    reason = first_match(
        {
            "has_correct_plant": "has_correct_plant",
            "no_price": "amount IS NULL",
            "zero_price_no_rules": f"amount = 0 AND NOT {HAS_RULES}",
        }
    )
    return (
        check_listings(read_catalogue(spark, source).without_descriptions())
        .filter("NOT is_plant_correct")
        .select(
            *FULL_PROFILE.listing_columns,
            "amount",
            *RULE_LIST_COLUMNS,
            reason.alias("drop_reason"),
        )
        .filter("drop_reason IS NOT NULL")
        .transform(lists_as_text)
    )


def price_status_quadrants(spark: SparkSession, source: Source) -> DataFrame:
    """Classify basic audit rows at allowed plants into quadrants by price and status acceptance."""
    price_label = "if(amount <> 0, 'active', 'inactive')"
    status_label = "if(is_status_accepted, 'ok', 'wrong')"
    return (
        read_audit(spark, source, BASIC_PROFILE)
        .filter("is_plant_correct")
        .selectExpr(
            *BASIC_PROFILE.listing_columns,
            "description",
            "amount",
            f"concat({price_label}, '_', {status_label}) AS quadrant",
        )
    )


def profile_differences(spark: SparkSession, source: Source) -> DataFrame:
    """List the basic audit's rows that the full profile would drop or flag differently.

    The profiles differ only at a price of zero, so one audit is enough to compare them.
    """
    accepted_full = when(
        expr(HAS_RULES), col("chain_status").isin(*FULL_PROFILE.zero_price_codes)
    )
    difference = first_match(
        {
            "only_basic": "accepted_full IS NULL",
            "flag_differs": "accepted_full <> accepted_basic",
        }
    )
    return (
        read_audit_flags(spark, source, BASIC_PROFILE)
        .filter("amount = 0")
        .select(
            *BASIC_PROFILE.listing_columns,
            col("is_status_accepted").alias("accepted_basic"),
            accepted_full.alias("accepted_full"),
        )
        .withColumn("difference", difference)
        .filter("difference IS NOT NULL")
    )


def audit_review_sample(
    spark: SparkSession, source: Source, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample ``size`` failing materials from each product line for manual review.

    Materials are ranked by a seeded hash, so the sample is uniform and reproducible regardless of
    input order. Each task shuffles only its local top ``size`` rows per product line.
    """
    catalogue = (
        read_catalogue(spark, source).without_null_material().without_descriptions()
    )
    failing = audit_statuses(catalogue).filter(~all_of(FULL_PROFILE.flags))
    materials = materialize(distinct_keys(failing, ["product_line", "material"]))
    sample_hash = xxhash64(lit(seed), "product_line", "material")
    window = Window.partitionBy("product_line").orderBy(sample_hash, "material")
    sampled = materials.select(
        "product_line", row_number().over(window).alias("draw_no"), "material"
    ).filter(col("draw_no") <= size)
    populations = aggregate(materials, ["product_line"], population="count(*)")
    return null_safe_join(sampled, populations, ["product_line"])
