"""Incrementally maintained tables with the latest state of listings and prices."""

from pyspark.sql import DataFrame, SparkSession

from matwarden.functions.conditions import first_match
from matwarden.operators.keyed import (
    aggregate,
    distinct_keys,
    null_safe_join,
    union_rows,
)
from matwarden.plans.audit.status import PRICE_COLUMNS
from matwarden.plans.changes.log import (
    CHANGE_COLUMNS,
    FULL_CHANGE_COLUMNS,
    IS_DELETE,
    LISTING_KEY,
    LISTING_VALUE_COLUMNS,
    get_latest_changes,
)
from matwarden.plans.inputs import read_allowed_plants
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source, read_table, stream_table
from matwarden.streaming.runner import process_stream, upsert_stream


def stream_current_listings(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Upsert each changed listing's latest state into ``CurrentListings``, in any arrival order."""
    changes = stream_table(spark, source, "status_changes", FULL_CHANGE_COLUMNS)
    listings = get_latest_changes(changes).selectExpr(
        *LISTING_KEY,
        "change_id",
        "changed_at",
        f"{IS_DELETE} AS is_deleted",
        *(
            f"if({IS_DELETE}, NULL, {column}) AS {column}"
            for column in LISTING_VALUE_COLUMNS
        ),
    )
    return upsert_stream(
        listings, Store.resume(spark, output), "CurrentListings", LISTING_KEY, every
    )


def stream_price_list(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Maintain ``PriceList``: the record the audit uses (lowest ``row_id``), even if it is late."""
    materials = aggregate(
        stream_table(spark, source, "prices", PRICE_COLUMNS),
        ["material"],
        record="min_by(struct(row_id, description, amount), row_id)",
        record_count="count(*)",
        zero_records="count_if(amount = 0)",
    ).select("material", "record.*", "record_count", "zero_records")
    return upsert_stream(
        materials, Store.resume(spark, output), "PriceList", ["material"], every
    )


def stream_plant_coverage(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Maintain ``PlantCoverage``: whether each changed material still has an allowed plant."""
    snapshot = read_table(spark, source, "statuses", [*LISTING_KEY, "product_line"])
    changes = stream_table(
        spark, source, "status_changes", [*CHANGE_COLUMNS, "product_line"]
    )
    allowed_plants = read_allowed_plants(spark, source)
    store = Store.resume(spark, output)

    def filter_to_allowed_plants(listings: DataFrame) -> DataFrame:
        return null_safe_join(
            listings, allowed_plants, allowed_plants.columns, "left_semi"
        ).select(LISTING_KEY)

    def process_batch(latest_changes: DataFrame) -> None:
        valid_listings = filter_to_allowed_plants(
            latest_changes.filter(f"NOT {IS_DELETE}")
        )
        store.upsert(
            "CorrectListings", valid_listings, LISTING_KEY, clear=latest_changes
        )
        coverage = _compute_plant_coverage(
            store, distinct_keys(latest_changes, ["material"])
        )
        store.upsert("PlantCoverage", coverage, ["material"])

    if "CorrectListings" not in store:
        with store.commit():
            valid_listings = filter_to_allowed_plants(
                snapshot.filter("material IS NOT NULL")
            ).distinct()
            store.replace("CorrectListings", valid_listings, LISTING_KEY)
            counts = aggregate(
                store.read("CorrectListings"), ["material"], before="count(*)"
            )
            store.replace("InitialCoverage", counts, lookup="material")
    return process_stream(
        get_latest_changes(changes), store, "PlantCoverage", process_batch, every
    )


def _compute_plant_coverage(store: Store, materials: DataFrame) -> DataFrame:
    stored_dfs = [
        store.read(table, materials) for table in ("InitialCoverage", "CorrectListings")
    ]
    counts = aggregate(
        union_rows(materials, *stored_dfs),
        ["material"],
        plants_before="coalesce(max(before), 0)",
        plants_now="count(plant)",
    )
    coverage = first_match(
        {
            "kept": "plants_before > 0 AND plants_now > 0",
            "lost": "plants_before > 0",
            "gained": "plants_now > 0",
        },
        otherwise="none",
    )
    return counts.withColumn("coverage", coverage)
