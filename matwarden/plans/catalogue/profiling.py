"""Data profiling of the input tables: null counts, cardinalities and most frequent values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from matwarden.operators.grains import aggregate_by_line_and_plant
from matwarden.operators.keyed import aggregate, union_rows
from matwarden.plans.inputs import RULE_COLUMNS
from matwarden.policy import FULL_PROFILE
from matwarden.sources.scratch import materialize
from matwarden.sources.sizing import bounded_tasks
from matwarden.sources.tables import Source, read_table

_PROFILED_COLUMNS = {
    "statuses": FULL_PROFILE.listing_columns,
    "prices": ["material", "description"],
    "replacements": RULE_COLUMNS,
}
# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def input_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the null count, distinct count and most frequent value of each audited column.

    Each table is scanned once, regardless of its number of columns.
    """
    group_keys = ["table_name", "column_name"]
    tables = {
        table: read_table(spark, source, table, _PROFILED_COLUMNS[table])
        for table in _PROFILED_COLUMNS
    }
    frequencies = [
        tables[table]
        .selectExpr([f"string({column}) AS {column}" for column in columns])
        .unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .withColumn("table_name", lit(table))
        for table, columns in _PROFILED_COLUMNS.items()
    ]
    # Add a zero-count row per column so that empty tables still appear in the result.
    zero_count_rows = ", ".join(
        f"('{table}', '{column}', 0L)"
        for table, columns in _PROFILED_COLUMNS.items()
        for column in columns
    )
    baseline = spark.sql(
        f"VALUES {zero_count_rows} AS baseline (table_name, column_name, count)"
    )
    profile = aggregate(
        union_rows(*frequencies, baseline),
        group_keys,
        row_count="sum(count)",
        null_count="sum(if(value IS NULL, count, 0))",
        distinct_count="count(value)",
        top_value="min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL)",
        top_count="max(if(value IS NULL, 0, count))",
    )
    # Limit the task size, because each task keeps all the distinct values it counts in memory.
    with bounded_tasks(*tables.values()):
        return materialize(profile)


def approx_distinct_materials(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct material counts by product line, by plant, by both and overall.

    Only HyperLogLog sketches are shuffled, and the coarser grains are rolled up from the finest.
    """
    listings = read_table(
        spark, source, "statuses", ["material", "plant", "product_line"]
    )
    # Hash the material first, because the sketch ignores empty strings.
    material_hash = expr("if(material IS NULL, NULL, xxhash64(material))")
    sketches = aggregate(
        listings,
        ["product_line", "plant"],
        listings="count(*)",
        sketch=hll_sketch_agg(material_hash, _SKETCH_BITS),
    )
    return aggregate_by_line_and_plant(
        sketches,
        listings=F.sum("listings"),
        approx_materials=hll_sketch_estimate(hll_union_agg("sketch")),
    )
