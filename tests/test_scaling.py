"""Query plans stay efficient, and a hot key with a third of all rows is spread across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from matwarden.layout import DEFAULT_LAYOUT
from matwarden.operators import fanout
from matwarden.operators.ordered import SLICE_ROWS_SETTING, KeyedOrder, lower_medians
from matwarden.operators.selection import prefer_passing_rows
from matwarden.plans.audit.status import read_audit, read_audit_flags
from matwarden.plans.prices.validity import effective_price_timeline
from matwarden.plans.workbooks.intake import WorkbookIntake
from matwarden.sources.scratch import materialize
from matwarden.sources.workbooks import read_workbooks
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    collect_rows,
    create_isolated_session,
)

# Low thresholds make Spark plan thousands of rows the way it would plan billions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    counts = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


def test_status_audit_plan(spark, small, capsys):
    plan = get_final_plan(read_audit(spark, small), capsys)
    for expensive_op in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "Window",
        "FullOuter",
        "SinglePartition",
    ):
        assert expensive_op not in plan
    for unused_column in ("material_type", "created_on", "currency", "valid_from"):
        assert unused_column not in plan
    assert "partial_min_by" in plan
    assert plan.count("FileScan parquet [row_id") == 1
    assert plan.count("FileScan parquet [material") == 2


def test_prefer_passing_rows_scans_input_twice(spark, capsys):
    df = spark.range(99).selectExpr(
        "id div 3 AS key", "id % 7 = 0 AS ok", "1 AS amount"
    )
    plan = get_final_plan(prefer_passing_rows(materialize(df), ["key"], "ok"), capsys)
    assert plan.count("FileScan") == 2 and "Window" not in plan


def test_reading_decoded_sheet_uses_partition_pruning(spark, awkward, capsys):
    prices = WorkbookIntake(read_workbooks(spark, awkward)).table(DEFAULT_LAYOUT.prices)
    assert re.search(r"PartitionFilters: \[[^]]*= ZP02", get_final_plan(prices, capsys))


def test_summaries_do_not_read_descriptions(spark, small, capsys):
    plan = get_final_plan(read_audit_flags(spark, small), capsys)
    assert not any(
        "description" in line for line in plan.splitlines() if "FileScan" in line
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("crowded", ["NULL", "'M0'"])
def test_status_audit_splits_skewed_material_key(spark, small, crowded):
    session = create_isolated_session(spark, LARGE_SCALE_CONF)
    skewed_df = session.range(240_000, numPartitions=12).withColumn(
        "material", expr(f"if(id % 3 = 0, {crowded}, 'M' || id div 40)")
    )
    source = {
        "statuses": skewed_df.selectExpr(
            "material",
            "md5(string(id)) AS plant",
            "'PL10' AS product_line",
            *(f"51L AS {prefix}_status" for prefix in ("cross", "plant", "chain")),
        ),
        "prices": skewed_df.selectExpr(
            "id AS row_id", "material", "'' AS description", "1D AS amount"
        ),
        "plant_matrix": session.read.parquet(f"{small}/plant_matrix.parquet"),
        "status_matrix": session.read.parquet(f"{small}/status_matrix.parquet"),
    }
    materialized = {name: materialize(table) for name, table in source.items()}
    assert get_max_partition_fraction(read_audit(session, materialized)) < 0.1


@pytest.fixture
def small_salts(monkeypatch):
    monkeypatch.setattr(fanout, "OUTPUT_ROWS_PER_SALT", 200)
    monkeypatch.setattr(fanout, "RIGHT_ROWS_PER_SALT", 20)


@pytest.mark.parametrize(
    "crowded_rules",
    [
        [(None, None)],
        [(None, "few")] * 10,
        [("few", None)] * 10,
        [("one", "few")] * 5000,
    ],
    ids=["both ends", "old end", "new end", "many rules"],
)
@pytest.mark.usefixtures("small_salts")
def test_skew_join_output_is_complete_and_balanced(spark, crowded_rules):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    values_by_key = {None: [1, 2, 2] * 100, "few": list(range(10)), "one": [7]}
    rules = [
        *crowded_rules,
        ("one", "one"),
        ("absent", None),
        (None, "absent"),
        ("absent", ""),
    ]
    right_rows = [
        (key, value) for key, values in values_by_key.items() for value in values
    ]
    joined_df = fanout.skew_join(
        materialize(session.createDataFrame(rules, "old_key string, new_key string")),
        materialize(session.createDataFrame(right_rows, "key string, value int")),
        "key",
        ["old_", "new_"],
    )
    expected = [
        (old_key, new_key, old_value, new_value)
        for old_key, new_key in rules
        for old_value in values_by_key.get(old_key, [None])
        for new_value in values_by_key.get(new_key, [None])
    ]
    assert_same_rows(collect_rows(joined_df), expected)
    assert get_max_partition_fraction(joined_df) < 0.25


@pytest.mark.side_by_side
def test_only_hot_keys_are_sliced_even_with_tied_rows(spark):
    session = create_isolated_session(spark, {SLICE_ROWS_SETTING: "100"})
    df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id div 50) key", "0 at", "id"
    )
    sliced_df = KeyedOrder(df, ["key"], ["at", "id"]).with_slices(df)
    slice_sizes = collect_rows(sliced_df.groupBy("key", "_slice").count())
    assert max(count for *_, count in slice_sizes) < 6000
    assert {key for key, slice_id, _ in slice_sizes if slice_id} == {None}


@pytest.mark.side_by_side
def test_runs_are_merged_across_thousands_of_slices(spark):
    conf = {
        SLICE_ROWS_SETTING: "4",
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
    }
    session = create_isolated_session(spark, conf)
    df = session.range(30_000).selectExpr("'one' AS key", "id")
    order = KeyedOrder(df, ["key"], ["id"])
    assert order.with_slices(df).agg(F.max("_slice")).first()[0] > 4096
    runs = order.runs(df, expr("id div 1000"), "id")
    expected = [
        (n, 1000, n + 1000 if n < 29_000 else None) for n in range(0, 30_000, 1000)
    ]
    assert_same_rows(collect_rows(runs, "id", "run_length", "next_run.id"), expected)


@pytest.mark.side_by_side
def test_median_of_sliced_key_is_exact(spark):
    session = create_isolated_session(spark, {SLICE_ROWS_SETTING: "100"})
    df = session.range(10_002).selectExpr(
        "id < 10000 AS key", "id div 2 + id div 10001 AS value"
    )
    medians = lower_medians(df, ["key"], "value", "median")
    assert sorted(collect_rows(medians)) == [(False, 5000), (True, 2499)]


@pytest.mark.side_by_side
def test_price_timeline_can_span_arrow_batches(spark, awkward):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    )
    timeline = effective_price_timeline(session, awkward)
    assert_matches_spec(timeline, awkward, "effective_price_timeline")
