"""Incremental updates of the stored catalogue and its audit from the change log."""

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from matwarden.functions.conditions import all_of, first_match
from matwarden.operators.batching import split_by_arrival_time
from matwarden.operators.columns import lists_as_text
from matwarden.operators.keyed import (
    aggregate,
    distinct_keys,
    first_per_key,
    null_safe_join,
    union_rows,
)
from matwarden.plans.audit.status import Catalogue, audit_statuses, read_catalogue
from matwarden.plans.changes.log import (
    CHANGE_ORDER_COLUMNS,
    FULL_CHANGE_COLUMNS,
    IS_DELETE,
    LISTING_KEY,
    apply_changes,
    get_latest_changes,
)
from matwarden.policy import FULL_PROFILE
from matwarden.sources.scratch import materialize, scratch_scope
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source, read_table

LISTINGS = "Listings"
FIRST_PRICES = "FirstPrices"
APPLIED = "AppliedChanges"


def seed_listings(store: Store, listings: DataFrame) -> None:
    """Initialize the stored listings from a snapshot, with null change metadata."""
    snapshot = listings.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "CAST(NULL AS string) AS op",
    )
    store.replace(LISTINGS, snapshot, LISTING_KEY)


def merge_into_listings(store: Store, changes: DataFrame) -> DataFrame:
    """Upsert each listing's latest change, unless the stored row is at least as recent.

    Deletes are stored as tombstones, so a late-arriving update cannot restore a deleted listing.
    Returns the latest changes, including stale ones, as a scratch table.
    """
    latest_changes = materialize(get_latest_changes(changes))
    change_order = struct(CHANGE_ORDER_COLUMNS)
    applied = store.read(LISTINGS, latest_changes.select(LISTING_KEY)).filter(
        "change_id IS NOT NULL"
    )
    applied = applied.select(*LISTING_KEY, change_order.alias("applied"))
    is_stale = col("applied") >= change_order
    new_changes = null_safe_join(
        latest_changes, applied, LISTING_KEY, "left_anti", is_stale
    )
    store.upsert(LISTINGS, new_changes, LISTING_KEY)
    return latest_changes


def read_current_listings(
    store: Store, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read the stored listings, excluding tombstones, with their last applied ``change_id``."""
    listings = store.read(LISTINGS, lookup_keys).filter(f"{IS_DELETE} IS NOT TRUE")
    return listings.select(*FULL_PROFILE.listing_columns, "change_id")


def merge_status_changes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored table ``Listings``, and return it.

    The first run seeds the table from ``statuses``. Late and duplicate changes are supported.
    """
    listings = read_table(spark, source, "statuses")
    changes = read_table(spark, source, "status_changes", FULL_CHANGE_COLUMNS)
    store = Store(spark, output)
    if LISTINGS not in store:
        with store.commit():
            seed_listings(store, listings)
    with store.commit(), scratch_scope(spark):
        merge_into_listings(store, changes)
    return read_current_listings(store)


def refresh_status_audit(
    spark: SparkSession, source: Source, output: Output = None, batches: int = 2
) -> DataFrame:
    """Incrementally refresh the published ``Statuses``, re-auditing only the changed materials.

    The first run publishes a full audit and stores the listings and first prices it used. Changes
    not yet recorded in ``AppliedChanges`` are then processed in ``batches`` batches, each committed
    together with its change IDs. A change may therefore arrive at any time, with any timestamp.
    """
    catalogue = read_catalogue(spark, source)
    changes = read_table(
        spark, source, "status_changes", [*FULL_CHANGE_COLUMNS, "received_at"]
    )
    store = Store.resume(spark, output)
    if FIRST_PRICES not in store:
        with store.commit():
            seed_listings(store, catalogue.listings)
            first_prices = first_per_key(
                catalogue.prices, ["material"], catalogue.price_order
            )
            first_prices = store.replace(FIRST_PRICES, first_prices, lookup="material")
            audit = audit_statuses(dataclasses.replace(catalogue, prices=first_prices))
            store.replace(FULL_PROFILE.report, audit, ["material"], bucketed=False)
    if APPLIED in store:
        changes = materialize(
            changes.join(store.read(APPLIED), "change_id", "left_anti")
        )
    for batch in split_by_arrival_time(changes, batches):
        with store.commit(), scratch_scope(spark):
            latest_changes = merge_into_listings(store, batch.drop("received_at"))
            changed_materials = distinct_keys(latest_changes, ["material"])
            subset = _build_current_catalogue_subset(
                store, catalogue, changed_materials
            )
            store.upsert(
                FULL_PROFILE.report,
                audit_statuses(subset),
                ["material"],
                clear=changed_materials,
            )
            store.append(APPLIED, distinct_keys(batch, ["change_id"]))
    return lists_as_text(store.read(FULL_PROFILE.report))


def audit_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Report materials whose audit state (pass, fail or absent) differs after the changes.

    Only materials with a change can differ, so only those are audited.
    """
    changes = read_table(spark, source, "status_changes", FULL_CHANGE_COLUMNS)
    changes = materialize(get_latest_changes(changes))
    changed_materials = distinct_keys(changes, ["material"])
    catalogue = read_catalogue(spark, source).without_descriptions()
    listings = null_safe_join(
        catalogue.listings, changed_materials, ["material"], "left_semi"
    )
    before = _build_catalogue_subset(catalogue, changed_materials, listings)
    after = dataclasses.replace(
        before, listings=apply_changes(before.listings, changes)
    )
    is_failing = ~all_of(FULL_PROFILE.flags)
    materials = aggregate(
        union_rows(
            audit_statuses(before).select("material", is_failing.alias("before")),
            audit_statuses(after).select("material", is_failing.alias("after")),
        ),
        ["material"],
        state_before=_aggregate_audit_state("before"),
        state_after=_aggregate_audit_state("after"),
        failing_before="count_if(before)",
        failing_after="count_if(after)",
    )
    return materials.filter("state_before <> state_after")


def _build_current_catalogue_subset(
    store: Store, catalogue: Catalogue, materials: DataFrame
) -> Catalogue:
    """Build a catalogue for ``materials`` from their stored listings and first prices.

    Both lookups are materialized in one scratch table so they share the work on ``materials``.
    """
    listings = read_current_listings(store, materials).drop("change_id")
    prices = store.read(FIRST_PRICES, materials)
    combined = materialize(
        union_rows(listings, prices.withColumn("is_price", lit(True)))
    )
    return dataclasses.replace(
        catalogue,
        listings=combined.filter("is_price IS NULL").select(listings.columns),
        prices=combined.filter("is_price").select(prices.columns),
    )


def _build_catalogue_subset(
    catalogue: Catalogue, materials: DataFrame, listings: DataFrame
) -> Catalogue:
    """Materialize a small catalogue for ``materials``, with their ``listings`` and first prices."""
    prices = null_safe_join(catalogue.prices, materials, ["material"], "left_semi")
    subset = dataclasses.replace(
        catalogue, listings=materialize(listings), prices=prices
    )
    return subset.with_first_prices_stored()


def _aggregate_audit_state(failure_column: str) -> Column:
    return first_match(
        {
            "absent": f"count({failure_column}) = 0",
            "fail": f"bool_or({failure_column})",
        },
        "pass",
    )
