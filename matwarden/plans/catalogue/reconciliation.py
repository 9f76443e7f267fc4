"""Reconciliation of the catalogue against the price list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matwarden.functions.conditions import first_match
from matwarden.functions.text import normalize_material_key
from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source, read_table


def catalogue_price_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each material is listed, priced or both, and classify its first price."""
    presence = first_match(
        {"status_only": "price_records = 0", "price_only": "listings = 0"},
        otherwise="both",
    )
    price_state = first_match(
        {
            "none": "price_records = 0",
            "blank": "first_amount IS NULL",
            "zero": "first_amount = 0",
            "negative": "first_amount < 0",
        },
        otherwise="positive",
    )
    materials = _summarize_listings_and_prices(spark, source)
    return materials.withColumns(
        {"presence": presence, "price_state": price_state}
    ).drop("first_amount")


def key_format_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find listed materials that match a price record only after normalizing the join key.

    Normalization removes differences in case, whitespace and leading zeros.
    """
    materials = (
        _summarize_listings_and_prices(spark, source)
        .filter("material IS NOT NULL")
        .drop("first_amount")
    )
    clean_key = normalize_material_key(col("material"))
    normalized = materialize(materials.withColumn("clean_key", clean_key))
    priced = aggregate(
        normalized.filter("price_records > 0"),
        ["clean_key"],
        price_material="min_by(material, struct(-price_records, material))",
        candidates="count(*)",
    )
    unpriced = normalized.filter("price_records = 0 AND clean_key <> ''")
    return null_safe_join(unpriced, priced, ["clean_key"]).select(
        "material", "clean_key", "price_material", "candidates", "listings"
    )


def _summarize_listings_and_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listing count, price record count and first amount for each material."""
    listings = read_table(spark, source, "statuses", ["material"])
    prices = read_table(spark, source, "prices", ["material", "row_id", "amount"])
    return aggregate(
        union_rows(listings, prices),
        ["material"],
        listings="count_if(row_id IS NULL)",
        price_records="count(row_id)",
        first_amount="min_by(amount, row_id)",
    )
