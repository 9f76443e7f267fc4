"""Jobs that run the full audit and publish its reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from matwarden.functions.conditions import all_of
from matwarden.operators.keyed import aggregate, union_rows
from matwarden.plans.audit.replacement import audit_replacements
from matwarden.plans.audit.status import read_audit
from matwarden.policy import FULL_PROFILE, REPLACEMENT_REPORT
from matwarden.sources.scratch import scratch_scope
from matwarden.sources.store import Output, Store, publish
from matwarden.sources.tables import Source, read_table


def publish_audit_reports(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish ``Statuses`` and ``Autoreplacement`` together, and count their rows by outcome.

    Both reports are derived from the same status audit and replace the previous pair in a single
    commit. If the job is interrupted, the next run produces two complete reports again.
    """
    rules = read_table(spark, source, "replacements")
    audit = read_audit(spark, source)
    store = Store(spark, output)
    with store.commit(), scratch_scope(spark):
        audit = store.replace(FULL_PROFILE.report, audit, file_format=file_format)
        store.replace(
            REPLACEMENT_REPORT,
            audit_replacements(rules, audit),
            file_format=file_format,
        )
    audit = store.read(FULL_PROFILE.report)
    replacements = store.read(REPLACEMENT_REPORT)
    outcomes = union_rows(
        _select_outcomes(
            audit,
            FULL_PROFILE.report,
            when(all_of(FULL_PROFILE.flags), "pass").otherwise("fail"),
        ),
        _select_outcomes(
            replacements, REPLACEMENT_REPORT, expr("coalesce(action, 'none')")
        ),
    )
    return aggregate(outcomes, ["report", "outcome"], row_count="count(*)")


def export_audit_csv(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the status audit as CSV for spreadsheet users, and return the data as read back."""
    return publish(
        read_audit(spark, source),
        f"{FULL_PROFILE.report}Csv",
        output,
        file_format="csv",
    )


def _select_outcomes(df: DataFrame, report: str, outcome: Column) -> DataFrame:
    return df.select(lit(report).alias("report"), outcome.alias("outcome"))
