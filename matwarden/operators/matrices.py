"""Rule matrices: wide tables where a non-null cell means its header is allowed for the row key."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from matwarden.functions.text import quoted, text_literal
from matwarden.operators.columns import cast_codes
from matwarden.operators.keyed import null_safe_join

# A status header is a numeric code with an optional "s" prefix; other columns are ignored as notes.
_STATUS_HEADER_PATTERN = re.compile(r"s?([0-9]{1,18})")


def drop_unmarked_rows(matrix_df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows in which all non-key columns are null or NaN."""
    return matrix_df.dropna(
        "all", subset=[quoted(name) for name in matrix_df.columns if name not in keys]
    )


def matrix_to_lists(
    matrix_df: DataFrame,
    key: str,
    value_map: Mapping[str, str | int],
    output_col: str,
    value_type: str,
) -> DataFrame:
    """Convert each matrix row to its key and an ``output_col`` array of the marked values.

    ``value_map`` maps each column to the value it represents, in column order. Any cell that isn't
    null or NaN counts as marked, regardless of content. Rows with the same key are not merged.
    """
    # Headers come from the data and may contain any text, so the SQL uses positional aliases.
    aliases = {
        column: f"cell{position}" for position, column in enumerate(matrix_df.columns)
    }
    float_cols = {
        column for column, dtype in matrix_df.dtypes if dtype in ("float", "double")
    }

    def build_value_sql(column: str) -> str:
        cell_sql = (
            f"nanvl({aliases[column]}, NULL)"
            if column in float_cols
            else aliases[column]
        )
        return f"if({cell_sql} IS NULL, NULL, {_to_sql_literal(value_map[column])})"

    array_sql = f"CAST(array({', '.join(map(build_value_sql, value_map))}) AS array<{value_type}>)"
    lists_df = matrix_df.toDF(*aliases.values()).selectExpr(
        aliases[key], f"array_compact({array_sql})"
    )
    return lists_df.toDF(key, output_col)


def get_matrix_plants(plant_matrix: DataFrame) -> list[str]:
    """Return the names of the matrix's plant columns."""
    return [name for name in plant_matrix.columns if name != "product_line"]


def plant_rules(plant_matrix: DataFrame) -> DataFrame:
    """Return ``product_line`` and ``allowed_plants`` for each matrix row with a marked cell."""
    marked_df = drop_unmarked_rows(plant_matrix, "product_line")
    plant_by_column = {plant: plant for plant in get_matrix_plants(plant_matrix)}
    rules_df = matrix_to_lists(
        marked_df, "product_line", plant_by_column, "allowed_plants", "string"
    )
    return rules_df.withColumn("product_line", expr("string(product_line)"))


def status_rules(status_matrix: DataFrame) -> DataFrame:
    """Return ``cross_status`` and ``allowed_statuses`` for each matrix row with a non-null key."""
    header_matches = {
        name: _STATUS_HEADER_PATTERN.fullmatch(name) for name in status_matrix.columns
    }
    code_by_column = {
        name: int(match[1]) for name, match in header_matches.items() if match
    }
    typed_df = cast_codes(status_matrix, ["cross_status"])
    rules_df = matrix_to_lists(
        typed_df, "cross_status", code_by_column, "allowed_statuses", "bigint"
    )
    return rules_df.filter("cross_status IS NOT NULL")


def allowed_plant_pairs(rules_df: DataFrame) -> DataFrame:
    """Return the distinct (``product_line``, ``plant``) pairs allowed by the plant rules."""
    return rules_df.selectExpr(
        "product_line", "explode(allowed_plants) AS plant"
    ).distinct()


def allowed_status_pairs(rules_df: DataFrame) -> DataFrame:
    """Return the distinct (``cross_status``, ``chain_status``) pairs allowed by status rules."""
    return rules_df.selectExpr(
        "cross_status", "explode(allowed_statuses) AS chain_status"
    ).distinct()


def flag_allowed(df: DataFrame, allowed: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` for rows with a match in ``allowed``, which must be deduplicated."""
    joined_df = null_safe_join(
        df, allowed.withColumn(flag, lit(True)), allowed.columns, "left"
    )
    return joined_df.withColumn(flag, expr(f"{flag} IS NOT NULL"))


def _to_sql_literal(value: str | int) -> str:
    return f"{value}L" if isinstance(value, int) else text_literal(value)
