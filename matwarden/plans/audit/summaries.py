"""Summaries of the status audit that show where failures are concentrated."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, try_divide

from matwarden.functions.conditions import all_of
from matwarden.operators.grains import aggregate_by_line_and_plant
from matwarden.operators.keyed import aggregate
from matwarden.plans.audit.status import read_audit_flags
from matwarden.policy import FULL_PROFILE
from matwarden.sources.scratch import materialize
from matwarden.sources.sizing import bounded_tasks
from matwarden.sources.tables import Source, read_table

_PATTERN_COLUMNS = ["product_line", "plant", "cross_status", "chain_status"]


def audit_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count audit rows, materials and failures by product line, by plant, by both and overall."""
    scorecard = aggregate_by_line_and_plant(
        read_audit_flags(spark, source),
        audit_rows=count("*"),
        materials=count_distinct("material"),
        local_failures=expr("count_if(NOT is_local_status_equal)"),
        cross_failures=expr("count_if(NOT is_cross_status_equal)"),
        status_failures=expr("count_if(NOT is_status_accepted)"),
        plant_failures=expr("count_if(NOT is_plant_correct)"),
        pass_rate=count_if(all_of(FULL_PROFILE.flags)) / count("*"),
    )
    inputs = [
        read_table(spark, source, table, ["material"])
        for table in ("statuses", "prices")
    ]
    # Limit task size: each task sorts its partition of the listings, then holds each material in
    # memory once per group.
    with bounded_tasks(*inputs):
        return materialize(scorecard)


def violation_patterns(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.005,
    min_failure_rate: float = 0.5,
) -> DataFrame:
    """Find combinations of up to three line, plant and code values with a high status failure rate.

    A pattern must cover at least ``min_support`` of all status failures. ``lift`` is its failure
    rate divided by the overall rate. The audit is pre-aggregated to one row per combination of all
    four columns, and only those rows are expanded into grouping sets.
    """
    counts = materialize(
        aggregate(
            read_audit_flags(spark, source),
            _PATTERN_COLUMNS,
            total="count(*)",
            failing="count_if(NOT is_status_accepted)",
        )
    )
    grouping_sets = [
        list(cols)
        for size in (1, 2, 3)
        for cols in combinations(_PATTERN_COLUMNS, size)
    ]
    has_no_null_keys = all_of(
        f"grouping({name}) = 1 OR {name} IS NOT NULL" for name in _PATTERN_COLUMNS
    )
    patterns = counts.groupingSets(grouping_sets, *_PATTERN_COLUMNS).agg(
        F.sum("total").alias("audit_rows"),
        F.sum("failing").alias("failing_rows"),
        has_no_null_keys.alias("is_pattern"),
    )
    total_failures = counts.selectExpr("sum(failing)").scalar()
    overall_rate = counts.selectExpr("sum(failing) / sum(total)").scalar()
    return (
        patterns.filter("is_pattern AND failing_rows > 0")
        .drop("is_pattern")
        .withColumn("failure_rate", expr("failing_rows / audit_rows"))
        .filter(col("failure_rate") >= min_failure_rate)
        .filter(try_divide("failing_rows", total_failures) >= min_support)
        .withColumn("lift", try_divide("failure_rate", overall_rate))
    )
