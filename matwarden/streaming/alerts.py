"""Streaming alerts triggered by individual change events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, when

from matwarden.functions.conditions import all_of
from matwarden.operators import checks
from matwarden.operators.columns import fill_missing_codes
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.operators.matrices import flag_allowed
from matwarden.plans.changes.log import FULL_CHANGE_COLUMNS, IS_DELETE, LISTING_KEY
from matwarden.plans.inputs import (
    RULE_COLUMNS,
    read_allowed_plants,
    read_allowed_statuses,
    read_complete_rules,
    read_first_prices,
)
from matwarden.policy import (
    DEFAULT_POLICY,
    FULL_PROFILE,
    REVIEW_NEW,
    REVIEW_OLD,
    ReplacementPolicy,
)
from matwarden.sources.files import TemporaryFolder
from matwarden.sources.scratch import get_shared_folder
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source, stream_table
from matwarden.streaming.runner import process_unique_changes, merge_totals


def stream_change_alerts(
    spark: SparkSession, source: Source, output: Output = None, every: str | None = None
) -> DataFrame:
    """Run the four audit checks on each non-delete change; append failures to ``ChangeAlerts``."""
    allowed_plants = read_allowed_plants(spark, source)
    allowed_statuses = read_allowed_statuses(spark, source)
    # Only zero prices affect the checks, so filter the price list once instead of per batch.
    lookup_zero_prices = _build_material_lookup(
        read_first_prices(spark, source, "amount").filter("amount = 0")
    )
    store = Store.resume(spark, output)

    def process_batch(batch: DataFrame) -> None:
        alerts = (
            batch.join(lookup_zero_prices(batch), "material", "left")
            .transform(fill_missing_codes, FULL_PROFILE.codes)
            .transform(checks.check_local_status)
            .transform(checks.check_cross_status)
            .transform(flag_allowed, allowed_statuses, "is_status_accepted")
            .transform(checks.override_zero_price, FULL_PROFILE.zero_price_codes)
            .transform(flag_allowed, allowed_plants, "is_plant_correct")
            .filter(~all_of(FULL_PROFILE.flags))
            .select(
                "change_id",
                "changed_at",
                *LISTING_KEY,
                "chain_status",
                *FULL_PROFILE.flags,
            )
        )
        store.append("ChangeAlerts", alerts)

    changes = stream_table(
        spark, source, "status_changes", [*FULL_CHANGE_COLUMNS, "received_at"]
    )
    upserts = changes.filter(f"NOT {IS_DELETE}")
    return process_unique_changes(upserts, store, "ChangeAlerts", process_batch, every)


def stream_replacement_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    every: str | None = None,
    policy: ReplacementPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain ``ReplacementAlerts``: rules whose materials were changed to a critical status.

    Changes are pre-aggregated per material before the join with the rules, which avoids a
    many-to-many row explosion for materials with many changes and many rules.
    """
    lookup_rules = _build_material_lookup(
        read_complete_rules(spark, source).selectExpr(
            *RULE_COLUMNS,
            f"stack(2, old_material, '{REVIEW_OLD}', new_material, '{REVIEW_NEW}')"
            " AS (material, action)",
        )
    )
    status = col("chain_status")
    actions = array(
        when(status.isin(*policy.review_old), REVIEW_OLD),
        when(status.isin(*policy.review_new), REVIEW_NEW),
    )
    store = Store.resume(spark, output)

    def process_batch(batch: DataFrame) -> None:
        triggers = aggregate(
            batch.withColumn("action", explode(array_compact(actions))),
            ["material", "action"],
            trigger_count="count(*)",
            first_at="min(changed_at)",
            last_at="max(changed_at)",
        )
        merge_totals(
            store,
            "ReplacementAlerts",
            null_safe_join(lookup_rules(batch), triggers, ["material", "action"]).drop(
                "material"
            ),
            trigger_count="sum",
            first_at="min",
            last_at="max",
        )

    columns = [
        "change_id",
        "changed_at",
        "received_at",
        "op",
        "material",
        "chain_status",
    ]
    upserts = stream_table(spark, source, "status_changes", columns).filter(
        f"NOT {IS_DELETE}"
    )
    critical_changes = upserts.filter(
        status.isin(*policy.review_old, *policy.review_new)
    )
    return process_unique_changes(
        critical_changes, store, "ReplacementAlerts", process_batch, every
    )


def _build_material_lookup(df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Index ``df`` by material for this run; return a function that reads a batch's materials."""
    spark = df.sparkSession
    index = Store(spark, TemporaryFolder(spark, get_shared_folder(spark)).path)
    index.replace("Rows", df, lookup="material")
    return lambda batch: index.read("Rows", batch.select("material"))
