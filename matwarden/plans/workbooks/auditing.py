"""Audit jobs for a folder of workbooks.

All workbooks are processed in one query plan with ``path`` added to every key, so a large workbook
is distributed across tasks like any other data and no workbook affects another's rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from matwarden.layout import DEFAULT_LAYOUT, WorkbookLayout
from matwarden.operators.columns import lists_as_text
from matwarden.operators.keyed import aggregate
from matwarden.plans.audit.replacement import audit_replacements
from matwarden.plans.audit.status import audit_statuses
from matwarden.plans.workbooks.intake import REJECTED_TABLE, WorkbookIntake
from matwarden.policy import (
    BASIC_PROFILE,
    FULL_PROFILE,
    REPLACEMENT_REPORT,
    AuditProfile,
)
from matwarden.sources.scratch import scratch_scope
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source
from matwarden.sources.workbooks import read_workbooks

TOP_MATERIALS_TABLE = "TopMaterials"


def workbook_status_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Audit each valid workbook against its own rules; publish ``Statuses`` and ``Rejected``."""
    store = Store(spark, output)
    with store.commit(), scratch_scope(spark):
        _audit_workbooks(read_workbooks(spark, source), layout, FULL_PROFILE, store)
    return lists_as_text(store.read(FULL_PROFILE.report))


def workbook_replacement_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run both audits on each valid workbook; publish ``Autoreplacement`` with ``Statuses``."""
    store = Store(spark, output)
    with store.commit(), scratch_scope(spark):
        intake = _audit_workbooks(
            read_workbooks(spark, source), layout, FULL_PROFILE, store
        )
        report = audit_replacements(
            intake.replacement_rules(), store.read(FULL_PROFILE.report), scope=["path"]
        )
        store.replace(REPLACEMENT_REPORT, report)
    return store.read(REPLACEMENT_REPORT)


def workbook_basic_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
    k: int = 20,
) -> DataFrame:
    """Run the basic profile, which needs only four sheets; publish ``Total`` and ``Rejected``.

    The ``TopMaterials`` table ranks each workbook's top ``k`` materials by audit row count.
    """
    store = Store(spark, output)
    with store.commit(), scratch_scope(spark):
        _audit_workbooks(
            read_workbooks(spark, source),
            layout.for_status_audit(BASIC_PROFILE),
            BASIC_PROFILE,
            store,
        )
        store.replace(
            TOP_MATERIALS_TABLE, _get_top_materials(store.read(BASIC_PROFILE.report), k)
        )
    return lists_as_text(store.read(BASIC_PROFILE.report))


def _audit_workbooks(
    workbooks: DataFrame, layout: WorkbookLayout, profile: AuditProfile, store: Store
) -> WorkbookIntake:
    intake = WorkbookIntake(
        workbooks, layout, lambda errors: store.replace(REJECTED_TABLE, errors)
    )
    store.replace(profile.report, audit_statuses(intake.catalogue(), profile))
    return intake


def _get_top_materials(audit: DataFrame, k: int) -> DataFrame:
    material_rows = audit.filter("material IS NOT NULL")
    counts = aggregate(material_rows, ["path", "material"], audit_rows="count(*)")
    rank_window = Window.partitionBy("path").orderBy(desc("audit_rows"), "material")
    ranked = counts.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= k).select(
        "path", "place", "material", "audit_rows"
    )
