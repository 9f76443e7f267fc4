"""Rule matrix usage: which allowed pairs are used, and which pairs in use are not allowed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matwarden.functions.conditions import first_match
from matwarden.operators.columns import fill_missing_codes
from matwarden.operators.keyed import (
    aggregate,
    distinct_keys,
    null_safe_join,
    union_rows,
)
from matwarden.operators.matrices import (
    allowed_plant_pairs,
    allowed_status_pairs,
    flag_allowed,
)
from matwarden.plans.inputs import read_plant_rules, read_status_rules
from matwarden.sources.tables import Source, read_table


def status_rule_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the status matrix with the pairs in use to find unused rules and common violations."""
    pair_columns = ["cross_status", "chain_status"]
    listings = fill_missing_codes(
        read_table(spark, source, "statuses", ["material", *pair_columns]), pair_columns
    )
    rules = read_status_rules(spark, source)
    usage = _summarize_rule_usage(
        listings, allowed_status_pairs(rules), distinct_keys(rules, ["cross_status"])
    )
    share_expr = "try_divide(listings, sum(listings) OVER (PARTITION BY cross_status))"
    return usage.selectExpr(
        *pair_columns,
        "listings",
        "materials",
        "verdict",
        f"{share_expr} AS listing_share",
    )


def plant_rule_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the plant matrix with each product line's listings to find entries to add or remove."""
    pair_columns = ["product_line", "plant"]
    listings = read_table(spark, source, "statuses", ["material", *pair_columns])
    rules = read_plant_rules(spark, source)
    usage = _summarize_rule_usage(
        listings, allowed_plant_pairs(rules), distinct_keys(rules, ["product_line"])
    )
    totals = aggregate(listings, ["product_line"], total="count(DISTINCT material)")
    return null_safe_join(usage, totals, ["product_line"], "left").selectExpr(
        *pair_columns,
        "materials",
        "verdict",
        "try_divide(materials, total) AS line_share",
    )


def _summarize_rule_usage(
    listings: DataFrame, allowed_pairs: DataFrame, rule_keys: DataFrame
) -> DataFrame:
    """Return usage counts and a verdict for every pair of values that is listed or allowed."""
    pair_counts = aggregate(
        union_rows(listings, allowed_pairs.withColumn("is_mark", lit(True))),
        allowed_pairs.columns,
        listings="count_if(is_mark IS NULL)",
        materials="count(DISTINCT material)",
        is_marked="bool_or(is_mark)",
    )
    verdict = first_match(
        {
            "allowed": "is_marked AND listings > 0",
            "unused": "is_marked",
            "not_allowed": "has_rule",
        },
        otherwise="no_rule",
    )
    return flag_allowed(pair_counts, rule_keys, "has_rule").withColumn(
        "verdict", verdict
    )
