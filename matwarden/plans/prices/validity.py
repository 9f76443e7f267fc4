"""Validity periods of price records. Both bounds are inclusive, and a null end is open-ended."""

import dataclasses
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    least,
    lit,
    zeroifnull,
)

from matwarden.functions.conditions import first_match
from matwarden.functions.numbers import is_valid_price
from matwarden.operators.columns import lists_as_text
from matwarden.operators.keyed import aggregate, union_rows
from matwarden.operators.ordered import KeyedOrder, max_before
from matwarden.operators.periods import (
    OPEN_END_DAY,
    flatten_periods,
    filter_overlapping,
)
from matwarden.plans.audit.materials import read_availability
from matwarden.plans.audit.status import PRICE_COLUMNS, audit_statuses, read_catalogue
from matwarden.sources.tables import Source, read_table

DEFAULT_KEY_DATE = datetime.date(2025, 1, 1)
_DATED_RECORD_COLUMNS = ["row_id", "material", "valid_from", "valid_to"]
TIMELINE_INPUT_COLUMNS = [*_DATED_RECORD_COLUMNS, "amount", "currency"]
_IS_VALID_PERIOD = "(valid_from <= coalesce(valid_to, valid_from))"


def status_audit_as_of(
    spark: SparkSession, source: Source, key_date: datetime.date = DEFAULT_KEY_DATE
) -> DataFrame:
    """Run the status audit with the prices valid on ``key_date`` instead of the first prices.

    If several records are valid, the one with the latest ``valid_from`` is used.
    """
    as_of_date = lit(key_date)
    prices = read_table(
        spark, source, "prices", [*PRICE_COLUMNS, "valid_from", "valid_to"]
    )
    valid_prices = prices.filter(
        as_of_date.between(col("valid_from"), coalesce("valid_to", as_of_date))
    ).selectExpr(
        *PRICE_COLUMNS, "-unix_date(valid_from) AS age", "row_id AS price_row_id"
    )
    catalogue = dataclasses.replace(
        read_catalogue(spark, source),
        prices=valid_prices,
        price_order=("age", "row_id"),
    )
    return lists_as_text(audit_statuses(catalogue))


def price_validity_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Find price records with a null start, an inverted period, an overlap or a preceding gap."""
    records = read_table(spark, source, "prices", _DATED_RECORD_COLUMNS).filter(
        "material IS NOT NULL"
    )
    malformed = records.filter(f"{_IS_VALID_PERIOD} IS NOT TRUE").withColumn(
        "fault", first_match({"no_start": "valid_from IS NULL"}, otherwise="inverted")
    )
    periods = records.filter(_IS_VALID_PERIOD).withColumn(
        "last_day", expr(f"coalesce(unix_date(valid_to), {OPEN_END_DAY}L)")
    )
    gaps_and_overlaps = (
        KeyedOrder(records, ["material"], ["valid_from", "row_id"])
        .annotate(periods, covered_until=max_before("last_day"))
        .withColumn("idle_days", expr("unix_date(valid_from) - covered_until - 1"))
        .filter("idle_days <> 0")
        .selectExpr(
            *_DATED_RECORD_COLUMNS,
            "if(idle_days > 0, 'gap', 'overlap') AS fault",
            "int(if(idle_days > 0, idle_days, NULL)) AS gap_days",
        )
    )
    return union_rows(gaps_and_overlaps, malformed)


def effective_price_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten overlapping price records into periods with one price per material and day.

    The record with the latest start takes precedence. When it expires, an older record that is
    still valid applies again.
    """
    return flatten_periods(read_table(spark, source, "prices", TIMELINE_INPUT_COLUMNS))


def upcoming_price_gaps(
    spark: SparkSession,
    source: Source,
    key_date: datetime.date = DEFAULT_KEY_DATE,
    days: int = 90,
) -> DataFrame:
    """Find materials on sale with a gap in positive prices within ``days`` days of ``key_date``.

    The window starts on ``key_date``. The status audit only checks the first price record, so it
    does not detect expiring prices.
    """
    first_day = lit(key_date)
    last_day = lit(key_date + datetime.timedelta(days - 1))
    prices = read_table(spark, source, "prices", [*_DATED_RECORD_COLUMNS, "amount"])
    periods = flatten_periods(filter_overlapping(prices, first_day, last_day))
    overlap_days = (
        datediff(least("period_end", last_day), greatest("period_start", first_day)) + 1
    )
    price_coverage = aggregate(
        periods.filter(is_valid_price("amount") & (overlap_days > 0)),
        ["material"],
        days=F.sum(overlap_days),
    )
    on_sale = read_availability(spark, source).filter("is_on_sale")
    return (
        on_sale.join(price_coverage, "material", "left")
        .select(
            "material",
            "description",
            (days - zeroifnull("days")).alias("unpriced_days"),
        )
        .filter("unpriced_days > 0")
    )
