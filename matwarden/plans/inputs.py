"""Views of the input tables shared across jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from matwarden.operators import matrices
from matwarden.operators.columns import with_prefix
from matwarden.operators.keyed import first_per_key, null_safe_join, most_frequent
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source, read_matrix, read_table

RULE_COLUMNS = ["old_material", "new_material"]


def read_first_prices(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read ``columns`` from the first price record of each non-null material."""
    prices = read_table(spark, source, "prices", ["material", "row_id", *columns])
    first_prices = first_per_key(
        prices.filter("material IS NOT NULL"), ["material"], ["row_id"]
    )
    return first_prices.drop("row_id")


def read_majority_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the most frequent ``product_line`` of each non-null material that has one."""
    listings = read_table(spark, source, "statuses", ["material", "product_line"])
    return most_frequent(
        listings.filter("material IS NOT NULL"), ["material"], "product_line"
    )


def read_plant_rules(
    spark: SparkSession, source: Source, table: str = "plant_matrix"
) -> DataFrame:
    """Read the central plant matrix as lists of allowed plants."""
    return _with_size_estimate(
        matrices.plant_rules(read_matrix(spark, source, table)), source
    )


def read_status_rules(
    spark: SparkSession, source: Source, table: str = "status_matrix"
) -> DataFrame:
    """Read the central status matrix as lists of allowed chain statuses."""
    return _with_size_estimate(
        matrices.status_rules(read_matrix(spark, source, table)), source
    )


def read_allowed_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Read the (``product_line``, ``plant``) pairs allowed by the central plant matrix."""
    return matrices.allowed_plant_pairs(read_plant_rules(spark, source))


def read_allowed_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Read the (``cross_status``, ``chain_status``) pairs allowed by the central status matrix."""
    return matrices.allowed_status_pairs(read_status_rules(spark, source))


def read_complete_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Read the deduplicated replacement rules in which both materials are non-null."""
    return read_table(spark, source, "replacements").dropna().distinct()


def join_old_and_new_attributes(rules: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join ``attributes``, one row per ``material``, to rules as ``old_*`` and ``new_*``."""
    for prefix in ("old_", "new_"):
        rules = null_safe_join(
            rules, with_prefix(attributes, prefix), [f"{prefix}material"], "left"
        )
    return rules


def _with_size_estimate(rules: DataFrame, source: Source) -> DataFrame:
    """Materialize rules from in-memory sources so Spark has a size estimate for them.

    Spark only broadcasts tables it knows are small. File sources already provide an estimate.
    """
    return materialize(rules) if isinstance(source, Mapping) else rules
