"""Material matching by the Jaccard similarity of the words in their descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matwarden.functions.text import word_set
from matwarden.operators.similarity import find_most_similar, find_near_duplicates
from matwarden.plans.audit.materials import read_availability
from matwarden.plans.inputs import (
    read_complete_rules,
    read_first_prices,
    read_majority_lines,
)
from matwarden.plans.replacements.review import find_stranded_materials
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source


def duplicate_material_candidates(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Find likely duplicate materials, each paired with one of its near-duplicates.

    A near-duplicate has a similarity of at least ``threshold``, computed exactly.
    """
    matches = find_near_duplicates(
        _tokenize_descriptions(read_first_prices(spark, source, "description")),
        threshold,
    )
    return matches.toDF("material", "match_material", "similarity")


def suggest_replacements(
    spark: SparkSession, source: Source, quality: float = 0.75
) -> DataFrame:
    """Suggest a similar material on sale for each blocked material with no usable replacement.

    Suggestions come from the same product line and have at least ``quality`` times the best
    possible similarity. Guaranteeing this bound is slow for long descriptions with poor matches.
    """
    rules = read_complete_rules(spark, source)
    product_lines = read_majority_lines(spark, source)
    on_sale_or_blocked = read_availability(spark, source).filter(
        "is_on_sale OR is_blocked"
    )
    materials = materialize(on_sale_or_blocked.join(product_lines, "material", "left"))
    stranded = materialize(find_stranded_materials(materials, rules))
    matches = find_most_similar(
        _tokenize_descriptions(
            stranded.filter("product_line IS NOT NULL"), "product_line"
        ),
        _tokenize_descriptions(
            materials.filter("is_on_sale AND product_line IS NOT NULL"), "product_line"
        ),
        "product_line",
        quality,
    )
    suggestions = matches.toDF("material", "suggestion", "similarity")
    return stranded.select("material", "product_line").join(
        suggestions, "material", "left"
    )


def _tokenize_descriptions(materials: DataFrame, *columns: str) -> DataFrame:
    non_blank = materials.filter(col("description").rlike(r"[^ \t\r\n]"))
    words = word_set(col("description"))
    return non_blank.select(col("material").alias("id"), words.alias("words"), *columns)
