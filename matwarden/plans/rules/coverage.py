"""Coverage of materials by their allowed plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, when

from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.operators.matrices import (
    allowed_plant_pairs,
    get_matrix_plants,
    plant_rules,
)
from matwarden.plans.inputs import (
    join_old_and_new_attributes,
    read_allowed_plants,
    read_first_prices,
)
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source, read_matrix, read_table


def missing_plant_listings(spark: SparkSession, source: Source) -> DataFrame:
    """List the allowed plants at which a material with a positive price is not yet listed."""
    matrix = read_matrix(spark, source, "plant_matrix")
    plants_by_line = aggregate(
        allowed_plant_pairs(plant_rules(matrix)),
        ["product_line"],
        allowed="collect_list(plant)",
    )
    listings = read_table(
        spark, source, "statuses", ["material", "plant", "product_line"]
    )
    listings_with_rules = null_safe_join(
        listings.filter("material IS NOT NULL"),
        plants_by_line,
        ["product_line"],
        "left",
    )
    # Both sets collect only values present in the matrix, which bounds their size.
    materials = aggregate(
        listings_with_rules,
        ["material"],
        listed_at=collect_set(
            when(col("plant").isin(get_matrix_plants(matrix)), col("plant"))
        ),
        lines="collect_set(struct(product_line)) FILTER (WHERE allowed IS NOT NULL)",
        has_correct_plant="bool_or(array_contains(allowed, plant)) IS TRUE",
    )
    positive_prices = read_first_prices(spark, source, "amount").filter("amount > 0")
    material_lines = materials.join(
        positive_prices, "material", "left_semi"
    ).selectExpr("material", "inline(lines)", "listed_at", "has_correct_plant")
    return null_safe_join(material_lines, plants_by_line, ["product_line"]).selectExpr(
        "material",
        "product_line",
        "explode(array_except(allowed, listed_at)) AS plant",
        "has_correct_plant",
    )


def plant_closure_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count per plant the materials and replacement rules that have no other allowed source."""
    rules = read_table(spark, source, "replacements").distinct()
    plants = get_matrix_plants(read_matrix(spark, source, "plant_matrix"))
    source_plants = materialize(_read_allowed_source_plants(spark, source))
    single_sourced = source_plants.filter("size(plants) = 1").selectExpr(
        "material", "plants[0] AS plant"
    )
    impacts = union_rows(
        spark.range(1).select(
            explode(lit(plants).cast("array<string>")).alias("plant")
        ),
        source_plants.selectExpr(
            "explode(plants) AS plant", "size(plants) = 1 AS is_stranded", "is_unpriced"
        ),
        join_old_and_new_attributes(rules, single_sourced).selectExpr(
            "explode(array_distinct(array(old_plant, new_plant))) AS plant",
            "true AS is_rule",
        ),
    )
    return aggregate(
        impacts.filter("plant IS NOT NULL"),
        ["plant"],
        materials_served="count(is_stranded)",
        materials_stranded="count_if(is_stranded)",
        stranded_unpriced="count_if(is_stranded AND is_unpriced)",
        rules_affected="count(is_rule)",
    )


def _read_allowed_source_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the allowed ``plants`` that list each material; the audit keeps all such listings."""
    allowed_plants = read_allowed_plants(spark, source)
    listings = read_table(
        spark, source, "statuses", ["material", *allowed_plants.columns]
    )
    allowed_listings = null_safe_join(
        listings.filter("material IS NOT NULL"),
        allowed_plants,
        allowed_plants.columns,
        "left_semi",
    )
    # These plants are columns of the matrix, so the collected set is small.
    source_plants = aggregate(
        allowed_listings, ["material"], plants="collect_set(plant)"
    )
    with_prices = source_plants.join(
        read_first_prices(spark, source, "amount"), "material", "left"
    )
    return with_prices.selectExpr("material", "plants", "amount IS NULL AS is_unpriced")
