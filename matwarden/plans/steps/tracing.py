"""Individual audit steps, for debugging where a row was introduced or dropped.

Each job runs on the full tables and stops after the step it is named for.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matwarden.layout import DEFAULT_LAYOUT
from matwarden.operators import checks, columns, keyed, matrices, selection, sheets
from matwarden.operators.columns import lists_as_text
from matwarden.plans.audit import status
from matwarden.plans.audit.replacement import (
    audit_replacements,
    join_materials,
    read_audited_materials,
)
from matwarden.plans.audit.status import (
    PRICE_COLUMNS,
    RULE_LIST_COLUMNS,
    read_audit,
    read_catalogue,
)
from matwarden.plans.inputs import RULE_COLUMNS
from matwarden.policy import BASIC_PROFILE, FULL_PROFILE
from matwarden.sources.scratch import materialize
from matwarden.sources.store import Output, publish_reports
from matwarden.sources.tables import Source, read_table

_LISTING_KEY = ["material", "plant"]


def step_select_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select the listing columns that the audit reads."""
    return read_table(spark, source, "statuses", FULL_PROFILE.listing_columns)


def step_cast_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw status cells of all listing sheets alongside their values cast to integers.

    Rows that fail type validation have a ``reject_reason`` instead.
    """
    rows = sheets.validate_rows(
        read_table(spark, source, "sheet_rows"), DEFAULT_LAYOUT.listings
    )
    code_exprs = {
        code: f"if(reject_reason IS NULL, {code}, NULL)" for code in FULL_PROFILE.codes
    }
    cells = rows.selectExpr(
        "path",
        "row_no",
        *(f"{expr} AS {code}_cell" for code, expr in code_exprs.items()),
        *(f"{expr} AS {code}" for code, expr in code_exprs.items()),
        "reject_reason",
    )
    return columns.cast_codes(cells, FULL_PROFILE.codes)


def step_drop_unmarked_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Keep each file's plant matrix rows that allow at least one plant; only these are rules."""
    sheet_rows = read_table(spark, source, "sheet_rows")
    matrix_rows = sheets.with_headers(
        sheet_rows.filter(col("sheet") == DEFAULT_LAYOUT.plant_matrix)
    )
    matrix = sheets.extract_marked_headers(matrix_rows).selectExpr(
        "path", "rule_key AS product_line", "nullif(marked, array()) AS allowed_plants"
    )
    return lists_as_text(matrices.drop_unmarked_rows(matrix, "path", "product_line"))


def step_first_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate prices, keeping the first record for each material."""
    prices = read_table(spark, source, "prices", PRICE_COLUMNS)
    return keyed.first_per_key(prices, ["material"], ["row_id"])


def step_join_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Full outer join the listings with each material's first price."""
    return status.join_prices(read_catalogue(spark, source)).drop("has_correct_plant")


def step_fill_missing_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Fill null codes in the joined rows with 0, including for priced materials with no listing."""
    return columns.fill_missing_codes(
        step_join_prices(spark, source), FULL_PROFILE.codes
    )


def step_join_status_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Join the filled rows with each matching rule's allowed statuses, null if no rule matches."""
    rules = read_catalogue(spark, source).status_rules
    return lists_as_text(
        checks.join_status_rules(step_fill_missing_codes(spark, source), rules)
    )


def step_join_plant_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Join the filled rows with each matching rule's allowed plants, null if no rule matches."""
    rules = read_catalogue(spark, source).plant_rules
    return lists_as_text(
        checks.join_plant_rules(step_fill_missing_codes(spark, source), rules)
    )


def step_default_empty_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the filled rows with both rule lists, defaulting to empty if no rule matches."""
    return lists_as_text(_read_listings_with_rules(spark, source)).drop(
        "has_correct_plant"
    )


def step_check_local_status(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each row's plant status equals its chain status."""
    rows = checks.check_local_status(step_fill_missing_codes(spark, source))
    return rows.select(
        *_LISTING_KEY, "plant_status", "chain_status", "is_local_status_equal"
    )


def step_check_cross_status(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each row's cross status equals its chain status."""
    rows = checks.check_cross_status(step_fill_missing_codes(spark, source))
    return rows.select(
        *_LISTING_KEY, "cross_status", "chain_status", "is_cross_status_equal"
    )


def step_check_status_allowed(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the status matrix allows each row's chain status, regardless of price."""
    rows = checks.check_status_allowed(_read_listings_with_rules(spark, source))
    return rows.select(
        *_LISTING_KEY, "cross_status", "chain_status", "amount", "is_status_accepted"
    )


def step_override_zero_price(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each row's chain status is accepted after the zero-price override."""
    rows = step_check_status_allowed(spark, source)
    return checks.override_zero_price(rows, FULL_PROFILE.zero_price_codes)


def step_check_plant_allowed(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the plant matrix allows each row's plant."""
    rows = checks.check_plant_allowed(_read_listings_with_rules(spark, source))
    return rows.select(*_LISTING_KEY, "product_line", "amount", "is_plant_correct")


def step_split_by_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that fail the plant check."""
    _, failing = _split_by_plant_validity(spark, source)
    return failing


def step_distinct_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct materials that have a row at an allowed plant."""
    passing, _ = _split_by_plant_validity(spark, source)
    return keyed.distinct_keys(passing, ["material"])


def step_exclude_covered(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows failing the plant check whose material has no row at an allowed plant."""
    passing, failing = _split_by_plant_validity(spark, source)
    return selection.exclude_covered(failing, passing, ["material"])


def step_keep_priced(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the remaining failing rows that have a price, including a price of zero."""
    return selection.keep_priced(step_exclude_covered(spark, source))


def step_union_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Union the remaining priced failing rows with all rows that pass the plant check."""
    passing, _ = _split_by_plant_validity(spark, source)
    return keyed.union_rows(step_keep_priced(spark, source), passing)


def step_prefer_passing_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fully checked rows after selection by plant and before the final filter."""
    return lists_as_text(_select_preferred_rows(spark, source))


def step_keep_any_populated(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the selected rows that have a zero price and no rule, producing the status audit."""
    audit = selection.keep_any_populated(
        _select_preferred_rows(spark, source), ["amount", *RULE_LIST_COLUMNS]
    )
    return lists_as_text(audit)


def step_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows per material in the basic audit."""
    return keyed.value_counts(
        read_audit(spark, source, BASIC_PROFILE), "material", "audit_rows"
    )


def step_top_values(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` materials by row count, computed directly from the basic audit."""
    return keyed.top_values(
        read_audit(spark, source, BASIC_PROFILE), "material", k, "audit_rows"
    )


def step_join_old_material(spark: SparkSession, source: Source) -> DataFrame:
    """Join each replacement rule with the audit rows of its old material."""
    rules = read_table(spark, source, "replacements")
    return join_materials(rules, read_audited_materials(spark, source), ["old_"])


def step_join_new_material(spark: SparkSession, source: Source) -> DataFrame:
    """Join each replacement rule with the audit rows of its new material."""
    rules = read_table(spark, source, "replacements")
    return join_materials(rules, read_audited_materials(spark, source), ["new_"])


def step_classify_first_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return the action for each of a rule's combinations of old and new chain status."""
    rules = read_table(spark, source, "replacements")
    rows = audit_replacements(rules, read_audited_materials(spark, source))
    return rows.select(*RULE_COLUMNS, "old_chain_status", "new_chain_status", "action")


def step_publish_reports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the reports of both profiles and return the row count of each."""
    audits = {
        profile.report: read_audit(spark, source, profile)
        for profile in (FULL_PROFILE, BASIC_PROFILE)
    }
    row_counts = [
        report.selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name, report in publish_reports(spark, audits, output).items()
    ]
    return keyed.union_rows(*row_counts)


def _read_listings_with_rules(spark: SparkSession, source: Source) -> DataFrame:
    catalogue = read_catalogue(spark, source)
    return catalogue.with_rules(status.join_prices(catalogue), FULL_PROFILE)


def _split_by_plant_validity(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    return selection.split_by_flag(
        step_check_plant_allowed(spark, source), "is_plant_correct"
    )


def _select_preferred_rows(spark: SparkSession, source: Source) -> DataFrame:
    checked = status.check_listings(read_catalogue(spark, source)).select(
        FULL_PROFILE.report_columns
    )
    return selection.prefer_passing_rows(
        materialize(checked), ["material"], "is_plant_correct"
    )
