"""Ingest, compare and summarize successive workbook versions from each sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct

from matwarden.functions.conditions import all_of, first_match
from matwarden.layout import DEFAULT_LAYOUT, WorkbookLayout
from matwarden.operators.batching import split_by_arrival_time
from matwarden.operators.columns import lists_as_text
from matwarden.operators.keyed import aggregate, null_safe_join, last_per_key
from matwarden.operators.ordered import KeyedOrder, previous_row
from matwarden.plans.audit.status import audit_statuses
from matwarden.plans.workbooks.intake import REJECTED_TABLE, WorkbookIntake
from matwarden.policy import FULL_PROFILE
from matwarden.sources.scratch import materialize, scratch_scope
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source
from matwarden.sources.workbooks import read_workbooks

PROCESSED_TABLE = "Processed"
CURRENT_WORKBOOKS_TABLE = "CurrentWorkbooks"
_VERSION_ORDER = ["received_at", "path"]


def latest_workbook_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
    batches: int = 2,
) -> DataFrame:
    """Upsert the audit of each sender's latest valid workbook into ``Statuses``.

    Workbooks not yet in the ``Processed`` table are ingested in ``batches`` batches, each
    committed separately. Workbooks may arrive out of order.
    """
    store = Store.resume(spark, output)
    pending = read_workbooks(spark, source)
    if PROCESSED_TABLE in store:
        # Anti-join on paths alone to avoid shuffling the content of already processed workbooks.
        new_paths = pending.select("path").join(
            store.read(PROCESSED_TABLE), "path", "left_anti"
        )
        pending = pending.join(materialize(new_paths), "path", "left_semi")
    for batch in split_by_arrival_time(pending, batches):
        _ingest_workbooks(batch, layout, store)
    if PROCESSED_TABLE not in store:
        _ingest_workbooks(pending, layout, store)
    return lists_as_text(store.read(FULL_PROFILE.report))


def workbook_version_diff(
    spark: SparkSession, source: Source, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Diff each valid workbook against the previous valid version from the same sender.

    The result holds the listings that were added, were removed or changed chain status.
    """
    workbooks = read_workbooks(spark, source)
    intake = WorkbookIntake(workbooks, layout)
    file_metadata = workbooks.drop("content")
    version_pairs = (
        KeyedOrder(file_metadata, ["sender"], _VERSION_ORDER)
        .annotate(intake.sound(file_metadata), previous=previous_row("path"))
        .filter("previous IS NOT NULL")
        .selectExpr("sender", "path", "previous.path AS previous_path")
    )
    exploded_pairs = version_pairs.selectExpr(
        "*", "explode(array(previous_path, path)) AS version"
    )
    listings = intake.table(layout.listings).dropna(subset=["material", "plant"])
    # collect_set is safe here because each set is bounded by the size of one workbook.
    statuses_sql = "nullif(sort_array(collect_set(chain_status) FILTER (WHERE version = {})), array())"
    listing_statuses = aggregate(
        listings.withColumnRenamed("path", "version").join(exploded_pairs, "version"),
        [*version_pairs.columns, "material", "plant"],
        statuses_before=statuses_sql.format("previous_path"),
        statuses_after=statuses_sql.format("path"),
    )
    change_type = first_match(
        {"added": "statuses_before IS NULL", "removed": "statuses_after IS NULL"},
        "changed",
    )
    changed = listing_statuses.filter("NOT statuses_before <=> statuses_after")
    return lists_as_text(changed).withColumn("difference", change_type)


def sender_scorecard(
    spark: SparkSession, source: Source, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Report each sender's rejected workbook count and the audit pass rate of its valid workbooks.

    This distinguishes offices with export problems from those with data quality problems.
    """
    workbooks = read_workbooks(spark, source)
    intake = WorkbookIntake(workbooks, layout)
    audit_counts = aggregate(
        audit_statuses(intake.catalogue().without_descriptions()),
        ["path"],
        audit_rows="count(*)",
        passing_rows=count_if(all_of(FULL_PROFILE.flags)),
    )
    return aggregate(
        intake.with_outcome(workbooks.select("path", "sender")).join(
            audit_counts, "path", "left"
        ),
        ["sender"],
        workbooks="count(*)",
        rejected="count_if(outcome = 'rejected')",
        audit_rows="coalesce(sum(audit_rows), 0)",
        pass_rate="sum(passing_rows) / sum(audit_rows)",
    )


def _ingest_workbooks(
    workbooks: DataFrame, layout: WorkbookLayout, store: Store
) -> None:
    with store.commit(), scratch_scope(store.spark):
        intake = WorkbookIntake(
            workbooks, layout, lambda errors: store.append(REJECTED_TABLE, errors)
        )
        file_metadata = workbooks.drop("content")
        latest = last_per_key(intake.sound(file_metadata), ["sender"], _VERSION_ORDER)
        if CURRENT_WORKBOOKS_TABLE in store:
            version = struct(_VERSION_ORDER)
            existing = store.read(
                CURRENT_WORKBOOKS_TABLE, file_metadata.select("sender")
            )
            existing = existing.select("sender", version.alias("held"))
            latest = null_safe_join(
                latest, existing, ["sender"], "left_anti", col("held") > version
            )
        latest = materialize(latest)
        audit = audit_statuses(intake.catalogue(latest)).join(latest, "path")
        report_rows = audit.select("sender", "path", *FULL_PROFILE.report_columns)
        store.upsert(FULL_PROFILE.report, report_rows, ["sender"], clear=latest)
        store.upsert(CURRENT_WORKBOOKS_TABLE, latest, ["sender"])
        store.append(PROCESSED_TABLE, intake.with_outcome(file_metadata))
