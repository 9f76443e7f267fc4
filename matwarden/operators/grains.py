"""Aggregate by product line, by plant, by both and overall in one pass, using grouping sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping_id

from matwarden.functions.conditions import first_match


def aggregate_by_line_and_plant(df: DataFrame, **measures: Column) -> DataFrame:
    """Compute the measures at four grains; ``grain`` distinguishes rollup nulls from null data."""
    grouping_sets = [["product_line", "plant"], ["product_line"], ["plant"], []]
    summary = df.groupingSets(grouping_sets, "product_line", "plant").agg(
        grouping_id().alias("level"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    grain = first_match(
        {"line_plant": "level = 0", "line": "level = 1", "plant": "level = 2"},
        otherwise="total",
    )
    return summary.select(grain.alias("grain"), "product_line", "plant", *measures)
