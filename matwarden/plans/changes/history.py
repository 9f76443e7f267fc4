"""Listing history, built by collapsing consecutive changes with the same state into runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from matwarden.operators.columns import fill_missing_codes
from matwarden.operators.keyed import aggregate
from matwarden.operators.ordered import KeyedOrder
from matwarden.operators.periods import flatten_periods, join_period, filter_overlapping
from matwarden.plans.changes.log import (
    CHANGE_COLUMNS,
    CHANGE_ORDER_COLUMNS,
    FULL_CHANGE_COLUMNS,
    IS_DELETE,
    LISTING_KEY,
    LISTING_VALUE_COLUMNS,
    STATUS_COLUMNS,
    flag_violations,
)
from matwarden.plans.inputs import read_allowed_statuses
from matwarden.plans.prices.validity import TIMELINE_INPUT_COLUMNS
from matwarden.policy import BLOCKED_STATUSES
from matwarden.sources.store import Output, publish
from matwarden.sources.tables import Source, read_table

_SECONDS_PER_DAY = 86_400


def status_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish ``StatusHistory``, an SCD Type 2 table of listing versions and validity periods.

    A no-op update does not create a version, and a delete only closes the current one.
    """
    changes = read_table(spark, source, "status_changes", FULL_CHANGE_COLUMNS)
    tracked_values = when(~expr(IS_DELETE), struct(LISTING_VALUE_COLUMNS))
    runs = KeyedOrder(changes, LISTING_KEY, CHANGE_ORDER_COLUMNS).runs(
        changes.distinct(), tracked_values, "changed_at"
    )
    versions = runs.filter(f"NOT {IS_DELETE}").selectExpr(
        "change_id",
        *LISTING_KEY,
        *LISTING_VALUE_COLUMNS,
        "changed_at AS valid_from",
        "next_run.changed_at AS valid_to",
    )
    return publish(versions, "StatusHistory", output)


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between chain statuses, with the mean days spent in the prior status."""
    changes = read_table(
        spark, source, "status_changes", [*CHANGE_COLUMNS, "chain_status"]
    )
    status_runs = KeyedOrder(changes, LISTING_KEY, CHANGE_ORDER_COLUMNS).runs(
        fill_missing_codes(changes, ["chain_status"]).distinct(),
        expr(f"if({IS_DELETE}, NULL, chain_status)"),
        "changed_at",
    )
    transitions = status_runs.selectExpr(
        "state AS from_status",
        "next_run.state AS to_status",
        "CAST(next_run.changed_at - changed_at AS decimal(18, 6)) AS seconds",
    ).dropna()
    return aggregate(
        transitions,
        ["from_status", "to_status"],
        transitions="count(*)",
        mean_days=f"double(sum(seconds)) / count(*) / {_SECONDS_PER_DAY}",
    ).withColumn(
        "from_share",
        expr("transitions / sum(transitions) OVER (PARTITION BY from_status)"),
    )


def violation_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find each period in which changes left a listing in a disallowed status, and how it ended."""
    changes = read_table(
        spark, source, "status_changes", [*CHANGE_COLUMNS, *STATUS_COLUMNS]
    )
    flagged = flag_violations(changes, read_allowed_statuses(spark, source)).drop(
        *STATUS_COLUMNS
    )
    runs = KeyedOrder(changes, LISTING_KEY, CHANGE_ORDER_COLUMNS).runs(
        flagged.distinct(), col("violates"), "changed_at", "op"
    )
    return runs.filter("violates").selectExpr(
        "change_id",
        *LISTING_KEY,
        "changed_at AS started_at",
        "next_run.changed_at AS ended_at",
        "run_length AS changes",
        "CASE WHEN next_run IS NULL THEN 'open' WHEN next_run.op = 'D' THEN 'deleted'"
        " ELSE 'fixed' END AS ending",
    )


def daily_violation_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count the violation episodes opened, closed and still open per plant and day."""
    events = violation_episodes(spark, source).selectExpr(
        "plant",
        "stack(2, date(started_at), true, date(ended_at), false) AS (backlog_date, opens)",
    )
    daily_counts = aggregate(
        events.filter("backlog_date IS NOT NULL"),
        ["plant", "backlog_date"],
        opened="count_if(opens)",
        closed="count_if(NOT opens)",
    )
    return daily_counts.selectExpr(
        "*",
        "sum(opened - closed) OVER (PARTITION BY plant ORDER BY backlog_date) AS still_open",
    )


def price_at_status_change(spark: SparkSession, source: Source) -> DataFrame:
    """Join each insert or update to its as-of price, and flag unblocked listings priced at zero."""
    output_columns = ["change_id", *LISTING_KEY, "changed_at", "chain_status"]
    changes = read_table(
        spark, source, "status_changes", [*output_columns, "op"]
    ).withColumn("day", expr("date(changed_at)"))
    upserts = fill_missing_codes(
        changes.filter(f"NOT {IS_DELETE}"), ["chain_status"]
    ).drop("op")
    first_day, last_day = map(lit, changes.selectExpr("min(day)", "max(day)").first())
    prices = read_table(spark, source, "prices", TIMELINE_INPUT_COLUMNS)
    timeline = flatten_periods(filter_overlapping(prices, first_day, last_day))
    priced = join_period(upserts.distinct(), timeline, "day", "change_id", like=changes)
    is_unblocked = ~col("chain_status").isin(*BLOCKED_STATUSES)
    return priced.selectExpr(
        *output_columns,
        "period.row_id AS price_row_id",
        "period.amount",
        "period.currency",
    ).withColumn("is_unblocked_at_zero", expr("amount <=> 0") & is_unblocked)
