"""Jobs that parse and compare the rule matrices embedded in each file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from matwarden.layout import DEFAULT_LAYOUT, WorkbookLayout
from matwarden.operators.columns import default_empty_list
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.operators.sheets import SHEET_KEYS, extract_marked_headers, with_headers
from matwarden.plans.inputs import read_allowed_plants
from matwarden.sources.tables import Source, read_table


def matrix_to_lists(
    spark: SparkSession, source: Source, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Convert each row of each file's two matrices to a list of allowed plants or statuses."""
    sheet_rows = read_table(spark, source, "sheet_rows")
    matrix_rows = sheet_rows.filter(
        col("sheet").isin(layout.plant_matrix, layout.status_matrix)
    )
    is_status_rule = col("sheet") == layout.status_matrix
    status_codes = F.filter("marked", lambda header: header.rlike(r"\A[0-9]+\z"))
    return (
        extract_marked_headers(with_headers(matrix_rows))
        .withColumn(
            "marked", when(is_status_rule, status_codes).otherwise(col("marked"))
        )
        .selectExpr(
            *SHEET_KEYS,
            "row_no",
            "rule_key",
            "array_join(marked, ',') AS allowed",
            "size(marked) AS allowed_count",
        )
        .filter(is_status_rule | expr("allowed_count > 0"))
    )


def plant_rule_drift(
    spark: SparkSession, source: Source, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find plants allowed for a product line by either a file or the central matrix, but not both."""
    central_rules = aggregate(
        read_allowed_plants(spark, source),
        ["product_line"],
        central="collect_list(plant)",
    )
    matrix_rows = read_table(spark, source, "sheet_rows").filter(
        col("sheet") == layout.plant_matrix
    )
    file_rules = extract_marked_headers(with_headers(matrix_rows)).withColumnRenamed(
        "rule_key", "product_line"
    )
    joined = null_safe_join(
        file_rules.filter("product_line IS NOT NULL"),
        central_rules,
        ["product_line"],
        "left",
    )
    exploded = default_empty_list(joined, ["central"]).selectExpr(
        "*", "explode(array_union(marked, central)) AS plant"
    )
    plant_flags = aggregate(
        exploded,
        ["path", "product_line", "plant"],
        by_file="bool_or(array_contains(marked, plant))",
        by_centre="bool_or(array_contains(central, plant))",
    )
    return plant_flags.filter("by_file <> by_centre").selectExpr(
        "path", "product_line", "plant", "if(by_file, 'file', 'central') AS allowed_by"
    )
