"""Test the incremental audit refresh: change log scan count and edge-case change events."""

from datetime import datetime

from matwarden.plans.changes.merging import APPLIED, refresh_status_audit
from matwarden.sources.store import Store
from tests.support import assert_matches_reference, assert_same_rows, collect_rows

LISTING_SCHEMA = (
    "material string, plant string, product_line string,"
    " cross_status long, plant_status long, chain_status long"
)
CHANGE_SCHEMA = (
    "change_id long, changed_at timestamp_ntz, received_at timestamp_ntz, op string"
)


def read_tables(spark, folder):
    return {
        path.stem: spark.read.parquet(str(path)) for path in folder.glob("*.parquet")
    }


def make_change(change_id, changed_day, received_day, op, material, chain_status):
    timestamps = datetime(2024, 1, changed_day), datetime(2024, 2, received_day)
    return change_id, *timestamps, op, material, "p", "L", 51, 51, chain_status


def test_change_log_is_scanned_once_for_batching_and_twice_per_batch(spark, awkward):
    source = read_tables(spark, awkward)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    changes_df = source["status_changes"]
    source["status_changes"] = changes_df.mapInArrow(count_rows, changes_df.schema)
    assert_matches_reference(
        refresh_status_audit(spark, source), awkward, "refresh_status_audit"
    )
    assert 0 < rows_read.value <= 5 * changes_df.count()


def test_handles_null_keys_duplicates_and_stale_only_batch(spark, awkward, tmp_path):
    listings = [
        (material, "p", "L", 51, 51, 51)
        for material in (None, "gone", "twice", "twice")
    ]
    prices = [(0, None, None, 1.0), (1, "gone", "", 2.0), (2, "twice", None, 3.0)]
    changes = [
        *[make_change(1, 9, 1, "U", None, 57), make_change(2, 9, 1, "D", "gone", None)]
        * 2,
        make_change(3, 5, 2, "U", None, 75),
        make_change(4, 5, 2, "U", "gone", 75),
    ]
    source = read_tables(spark, awkward) | {
        "statuses": spark.createDataFrame(listings, LISTING_SCHEMA),
        "prices": spark.createDataFrame(
            prices, ["row_id", "material", "description", "amount"]
        ),
        "status_changes": spark.createDataFrame(
            changes, f"{CHANGE_SCHEMA}, {LISTING_SCHEMA}"
        ),
    }
    audit_df = refresh_status_audit(spark, source, tmp_path)
    expected = [
        (None, "p", 57, 1.0),
        ("gone", None, 0, 2.0),
        *[("twice", "p", 51, 3.0)] * 2,
    ]
    assert_same_rows(
        collect_rows(audit_df, "material", "plant", "chain_status", "amount"), expected
    )
    assert sorted(collect_rows(Store(spark, tmp_path).read(APPLIED))) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
