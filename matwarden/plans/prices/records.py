"""Per-material summaries of the price list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from matwarden.operators.keyed import aggregate
from matwarden.sources.tables import Source, read_table


def first_price_per_material(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first price record of each material, which is the one the audit uses.

    If its amount is null or zero, ``hidden_amount`` holds the first positive amount, if any.
    """
    record_columns = ["row_id", "description", "amount", "currency"]
    materials = aggregate(
        read_table(spark, source, "prices", ["material", *record_columns]),
        ["material"],
        record=f"min_by(struct({', '.join(record_columns)}), row_id)",
        record_count="count(*)",
        first_positive="min_by(amount, row_id) FILTER (WHERE amount > 0)",
    )
    return materials.selectExpr(
        "material",
        "record.*",
        "record_count",
        "if(record.amount <> 0, NULL, first_positive) AS hidden_amount",
    )


def frequent_price_materials(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find the materials that account for at least ``min_share`` of the price records.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives.
    Only the candidates are counted individually, which avoids shuffling all other materials.
    """
    records = read_table(spark, source, "prices", ["material"]).dropna()
    sketch = records.stat.freqItems(["material"], min_share / 2)
    candidates = sketch.selectExpr("explode(material_freqItems) AS suspect")
    tagged = records.join(broadcast(candidates), expr("material = suspect"), "left")
    return (
        aggregate(tagged, ["suspect"], approx_records="count(*)")
        .selectExpr(
            "suspect AS material",
            "approx_records",
            "sum(approx_records) OVER () AS total_records",
        )
        .filter("material IS NOT NULL")
        .filter(expr("approx_records / total_records") >= min_share)
    )
