"""Price statistics per product line and currency. Currencies are never converted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from matwarden.functions.numbers import is_valid_price
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.operators.ordered import lower_medians
from matwarden.plans.inputs import read_first_prices, read_majority_lines
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source, read_table

_PEER_GROUP_COLUMNS = ["product_line", "currency"]


def price_outliers(
    spark: SparkSession, source: Source, factor: float = 10.0
) -> DataFrame:
    """Flag first prices more than ``factor`` times above or below their product line's median."""
    first_prices = read_first_prices(spark, source, "amount", "currency")
    valid_prices = first_prices.filter(is_valid_price("amount")).filter(
        "currency IS NOT NULL"
    )
    priced = materialize(
        valid_prices.join(read_majority_lines(spark, source), "material")
    )
    medians = materialize(
        lower_medians(priced, _PEER_GROUP_COLUMNS, "amount", "median_amount")
    )
    ratios = null_safe_join(priced, medians, _PEER_GROUP_COLUMNS).selectExpr(
        "material",
        *_PEER_GROUP_COLUMNS,
        "amount",
        "median_amount",
        "amount / median_amount AS ratio"
    )
    return ratios.filter(~col("ratio").between(1 / factor, factor))


def approx_price_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of all prices per product line and currency.

    A record is counted once for each product line in which its material is listed. The rank error
    of an estimate is at most the group size divided by ``accuracy``.
    """
    prices = read_table(spark, source, "prices", ["material", "amount", "currency"])
    product_lines = (
        read_table(spark, source, "statuses", ["material", "product_line"])
        .dropna()
        .distinct()
    )
    quantiles = aggregate(
        null_safe_join(
            prices.dropna().filter(is_valid_price("amount")),
            product_lines,
            ["material"],
        ),
        _PEER_GROUP_COLUMNS,
        records="count(*)",
        band=percentile_approx("amount", [0.05, 0.5, 0.95], accuracy),
    )
    return quantiles.selectExpr(
        "* EXCEPT (band)", "band[0] AS p05", "band[1] AS p50", "band[2] AS p95"
    )
