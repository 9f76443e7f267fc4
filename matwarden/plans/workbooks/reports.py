"""Reports for the sending offices: audit workbooks and a summary of defined and used status codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, concat, explode, expr, lit

from matwarden.functions.numbers import parse_code
from matwarden.layout import DEFAULT_LAYOUT, DEFINITIONS, WorkbookLayout
from matwarden.operators.columns import lists_as_text
from matwarden.operators.keyed import aggregate, union_rows
from matwarden.operators.sheets import unpivot_cells
from matwarden.plans.audit.replacement import audit_replacements
from matwarden.plans.audit.status import audit_statuses
from matwarden.plans.workbooks.intake import REJECTED_TABLE, WorkbookIntake
from matwarden.policy import FULL_PROFILE, REPLACEMENT_REPORT
from matwarden.sources.files import Folder
from matwarden.sources.listing import file_content
from matwarden.sources.scratch import materialize, scratch_scope
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source
from matwarden.sources.workbooks import decode_workbooks, read_workbooks
from matwarden.sources.xlsx_writer import write_workbooks

REPORTS = "Reports"
REPORT_INDEX = "ReportIndex"
CODE_DEFINITIONS = "CodeDefinitions"


def export_report_workbooks(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write an XLSX report of both audits for each valid workbook to the ``Reports`` folder.

    Status rows with an incorrect plant sort first, and replacement rows keep the order of their
    rules. ``ReportIndex`` maps each workbook to its report, and ``Rejected`` holds the validation
    errors of the rest. The reports are read back, and the result holds value counts per column.
    """
    store = Store(spark, output)
    with store.commit(), scratch_scope(spark):
        workbooks = read_workbooks(spark, source)
        intake = WorkbookIntake(
            workbooks, layout, lambda errors: store.replace(REJECTED_TABLE, errors)
        )
        audit = materialize(audit_statuses(intake.catalogue()))
        rules = intake.table(layout.replacements).withColumnRenamed("row_no", "place")
        sheets = {
            FULL_PROFILE.report: lists_as_text(audit).withColumn(
                "place", expr("int(is_plant_correct)")
            ),
            REPLACEMENT_REPORT: audit_replacements(rules, audit, scope=["path"]),
        }
        valid_paths = intake.sound(workbooks.select("path"))
        store.replace(
            REPORT_INDEX,
            write_workbooks(valid_paths, sheets, store.replace_files(REPORTS)),
        )

    folder = Folder(spark, f"{store.path}/{REPORTS}").qualified_path
    content = file_content(spark, concat(lit(f"{folder}/"), "file"))
    cells = unpivot_cells(
        decode_workbooks(store.read(REPORT_INDEX).withColumn("content", content))
    )
    group_keys = ["path", "sheet", "column_no", "column_name", "cell_value"]
    return aggregate(cells, group_keys, cell_count="count(*)")


def workbook_code_definitions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Publish the status codes that each valid workbook defines or uses to ``CodeDefinitions``.

    ``short_text`` and ``owner_team`` come from the first row that defines the code. ``listings``
    counts the rows that use it in any status column. If a workbook has no definitions sheet, all
    of its codes are undefined.
    """
    store = Store(spark, output)
    with store.commit(), scratch_scope(spark):
        intake = WorkbookIntake(
            read_workbooks(spark, source),
            layout,
            lambda errors: store.replace(REJECTED_TABLE, errors),
            optional=[DEFINITIONS.name],
        )
        defined_codes = intake.cells(DEFINITIONS).withColumn(
            "code", parse_code(col("code"))
        )
        codes = array_distinct(
            array([parse_code(col(c)) for c in layout.listings.codes])
        )
        used_codes = intake.cells(layout.listings).select(
            "path", explode(codes).alias("code")
        )
        summary = aggregate(
            union_rows(defined_codes, used_codes).filter("code IS NOT NULL"),
            ["path", "code"],
            is_defined="count(row_no) > 0",
            short_text="min_by(short_text, row_no)",
            owner_team="min_by(owner_team, row_no)",
            listings="count_if(row_no IS NULL)",
        )
        store.replace(CODE_DEFINITIONS, summary)
    return store.read(CODE_DEFINITIONS)
