"""Consistency checks for duplicate and conflicting listings."""

from pyspark.sql import DataFrame, SparkSession

from matwarden.operators.columns import fill_missing_codes
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize
from matwarden.policy import FULL_PROFILE
from matwarden.sources.tables import Source, read_table


def conflicting_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate (material, plant) keys and the columns in which their rows differ."""
    value_columns = ["product_line", *FULL_PROFILE.codes]
    listings = read_table(spark, source, "statuses").dropna(
        subset=["material", "plant"]
    )
    versions = (
        fill_missing_codes(listings, FULL_PROFILE.codes)
        .groupBy(FULL_PROFILE.listing_columns)
        .count()
    )
    diff_exprs = ", ".join(
        f"if(min({column}) < max({column}) OR count({column}) NOT IN (0, count(*)), '{column}', NULL)"
        for column in value_columns
    )
    return aggregate(
        versions,
        ["material", "plant"],
        row_count="sum(count)",
        versions="count(*)",
        differing_columns=f"concat_ws(',', {diff_exprs})",
    ).filter("row_count > 1")


def material_consensus(spark: SparkSession, source: Source) -> DataFrame:
    """Build a master record per material from its most frequent product line and cross status.

    Ties are broken by the smallest value. Rows are pre-aggregated by plant, line and status, so
    later steps process one row per combination, regardless of the number of duplicates.
    """
    columns = ["material", "plant", "product_line", "cross_status"]
    listings = read_table(spark, source, "statuses", columns).filter(
        "material IS NOT NULL"
    )
    listing_counts = with_modes = materialize(listings.groupBy(columns).count())
    for column in ("product_line", "cross_status"):
        value_counts = aggregate(
            listing_counts.dropna(subset=column),
            ["material", column],
            votes="sum(count)",
        )
        mode_agg = {f"chosen_{column}": f"min_by({column}, struct(-votes, {column}))"}
        with_modes = null_safe_join(
            with_modes,
            aggregate(value_counts, ["material"], **mode_agg),
            ["material"],
            "left",
        )
    is_mismatch = (
        "product_line <> chosen_product_line OR cross_status <> chosen_cross_status"
    )
    return aggregate(
        with_modes.selectExpr("*", f"if({is_mismatch}, count, 0) AS dissent"),
        ["material"],
        product_line="min(chosen_product_line)",
        cross_status="min(chosen_cross_status)",
        listings="sum(count)",
        plants="count(DISTINCT plant)",
        dissenting_rows="sum(dissent)",
    )
