"""Incremental audit of incoming workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matwarden.functions.conditions import all_of
from matwarden.layout import DEFAULT_LAYOUT, WorkbookLayout
from matwarden.operators.keyed import aggregate, union_rows
from matwarden.plans.audit.replacement import audit_replacements
from matwarden.plans.audit.status import audit_statuses
from matwarden.plans.workbooks.intake import REJECTED_TABLE, WorkbookIntake
from matwarden.policy import CANCEL, FULL_PROFILE, REPLACEMENT_REPORT
from matwarden.sources.scratch import materialize, scratch_scope
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source, stream_table
from matwarden.sources.workbooks import has_workbook_table, read_workbooks
from matwarden.streaming.runner import process_stream, poll

WORKBOOK_LOG_TABLE = "WorkbookLog"


def stream_workbook_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    every: str | None = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Audit each incoming workbook once and log its outcome in ``WorkbookLog``.

    Audit rows are appended to ``Statuses`` and ``Autoreplacement``, and validation errors to
    ``Rejected``. A folder source is listed on each trigger and compared with the log, so a file
    should only appear under its final name once it is fully written.
    """
    store = Store.resume(spark, output)

    def process_batch(workbooks: DataFrame) -> None:
        intake = WorkbookIntake(
            workbooks, layout, lambda errors: store.append(REJECTED_TABLE, errors)
        )
        statuses = store.append(FULL_PROFILE.report, audit_statuses(intake.catalogue()))
        replacements = store.append(
            REPLACEMENT_REPORT,
            audit_replacements(intake.replacement_rules(), statuses, scope=["path"]),
        )
        files = intake.with_outcome(workbooks.select("path", "sender"))
        log_entries = files.join(
            _counts(statuses, replacements), "path", "left"
        ).fillna(0)
        store.append(WORKBOOK_LOG_TABLE, log_entries)

    def process_new_files() -> None:
        with scratch_scope(spark):
            files = read_workbooks(spark, source)
            if WORKBOOK_LOG_TABLE in store:
                new_paths = files.select("path").join(
                    store.read(WORKBOOK_LOG_TABLE), "path", "left_anti"
                )
                new_paths = materialize(new_paths)
                if new_paths.isEmpty():
                    return
                files = files.join(new_paths, "path", "left_semi")
            with store.commit():
                process_batch(files)

    if has_workbook_table(spark, source):
        return process_stream(
            stream_table(spark, source, "workbooks"),
            store,
            WORKBOOK_LOG_TABLE,
            process_batch,
            every,
        )
    poll(spark, process_new_files, every)
    return store.read(WORKBOOK_LOG_TABLE)


def _counts(statuses: DataFrame, replacements: DataFrame) -> DataFrame:
    row_flags = union_rows(
        statuses.select("path", (~all_of(FULL_PROFILE.flags)).alias("fails")),
        replacements.select("path", col("action").eqNullSafe(CANCEL).alias("cancels")),
    )
    return aggregate(
        row_flags,
        ["path"],
        audit_rows="count(fails)",
        failing_rows="count_if(fails)",
        replacement_rows="count(cancels)",
        cancel_rows="count_if(cancels)",
    )
