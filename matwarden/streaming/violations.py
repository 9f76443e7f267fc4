"""Track status violations over time: daily counts and overdue, unresolved violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matwarden.functions.times import minutes_interval_sql, time_bucket
from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.plans.changes.log import (
    CHANGE_COLUMNS,
    LISTING_KEY,
    STATUS_COLUMNS,
    flag_violations,
)
from matwarden.plans.inputs import read_allowed_statuses
from matwarden.sources.scratch import materialize
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source, stream_table
from matwarden.streaming.runner import (
    process_unique_changes,
    process_stream,
    merge_totals,
)

_DAILY_KEY = ["change_date", "product_line"]
_DAILY_COUNTS = {
    "changes": "count_if(NOT is_late)",
    "violations": "count_if(violates AND NOT is_late)",
    "late_changes": "count_if(is_late)",
}
_VIOLATION_COLUMNS = [
    "change_id",
    *LISTING_KEY,
    *STATUS_COLUMNS,
    "changed_at",
    "due_at",
]
# Maps each table of unresolved violations to the operator comparing due_at with the max event time.
_DUE_OPERATOR_BY_TABLE = {"Escalations": "<", "PendingViolations": ">="}


def stream_daily_violations(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    every: str | None = None,
    late_hours: int = 168,
) -> DataFrame:
    """Maintain ``DailyViolations``: change and violation counts per day and product line.

    Changes received more than ``late_hours`` after their event time are counted separately and
    appended to ``LateChanges``. Lateness depends only on the row, so replays give the same counts.
    """
    allowed_statuses = read_allowed_statuses(spark, source)
    is_late = expr(
        f"received_at - changed_at > {minutes_interval_sql(60 * late_hours)}"
    )
    store = Store.resume(spark, output)
    store.pin(late_hours=late_hours)

    def process_batch(batch: DataFrame) -> None:
        flagged = flag_violations(batch, allowed_statuses).withColumns(
            {"change_date": expr("date(changed_at)"), "is_late": is_late}
        )
        counts = aggregate(flagged, _DAILY_KEY, **_DAILY_COUNTS)
        merge_totals(
            store, "DailyViolations", counts, **dict.fromkeys(_DAILY_COUNTS, "sum")
        )
        store.append("LateChanges", batch.filter(is_late))

    changes = stream_table(spark, source, "status_changes")
    return process_unique_changes(
        changes, store, "DailyViolations", process_batch, every
    )


def stream_overdue_violations(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    every: str | None = None,
    grace_hours: int = 168,
) -> DataFrame:
    """Maintain ``Escalations``: status violations not corrected within ``grace_hours``.

    Due times are compared with the max event time seen. A violation stays in ``PendingViolations``
    until it is overdue, and a late-arriving correction retracts its escalation. Every step is
    idempotent, so redelivered changes need no deduplication state.
    """
    allowed_statuses = read_allowed_statuses(spark, source)
    grace_period = minutes_interval_sql(60 * grace_hours)
    store = Store.resume(spark, output)
    store.pin(grace_hours=grace_hours)

    def process_batch(batch: DataFrame) -> None:
        max_event_time = _advance_max_event_time(store, batch)
        flagged = flag_violations(batch, allowed_statuses)
        corrections = materialize(
            _summarize_corrections(flagged.filter("NOT violates"), grace_period)
        )
        store.append("Corrections", corrections, lookup="material")

        candidates = flagged.filter("violates").withColumn(
            "due_at", expr(f"changed_at + {grace_period}")
        )
        if "Escalations" in store:
            affected_dfs = [
                store.read(table, corrections.select(LISTING_KEY))
                for table in _DUE_OPERATOR_BY_TABLE
            ]
            newly_overdue = store.read("PendingViolations").filter(
                f"due_at < {max_event_time}"
            )
            candidates = union_rows(candidates, *affected_dfs, newly_overdue)
        evaluated = materialize(
            _flag_resolved(
                candidates.select(_VIOLATION_COLUMNS).distinct(), store, grace_period
            )
        )
        unresolved = evaluated.filter("NOT is_resolved").select(_VIOLATION_COLUMNS)
        for table, operator in _DUE_OPERATOR_BY_TABLE.items():
            updates = unresolved.filter(f"due_at {operator} {max_event_time}")
            store.upsert(table, updates, [*LISTING_KEY, "change_id"], clear=evaluated)

    changes = stream_table(
        spark, source, "status_changes", [*CHANGE_COLUMNS, *STATUS_COLUMNS]
    )
    return process_stream(changes, store, "Escalations", process_batch, every)


def _advance_max_event_time(store: Store, changes: DataFrame) -> str:
    """Record the max ``changed_at`` seen so far and return it as a SQL timestamp literal."""
    (batch_max,) = changes.selectExpr("max(changed_at)").first()
    max_event_time = store.progress.get("changed_until", "0001-01-01")
    if batch_max:
        max_event_time = max(max_event_time, batch_max.isoformat())
    store.progress["changed_until"] = max_event_time
    return f"TIMESTAMP_NTZ '{max_event_time}'"


def _summarize_corrections(corrections: DataFrame, grace_period: str) -> DataFrame:
    """Return, per listing and ``slot``, its ``last`` correction and the first in the next slot.

    Slots are time buckets as long as the grace period, so these two corrections are enough to
    determine whether any violation in the slot was resolved.
    """
    slot_corrections = corrections.withColumn(
        "own_slot", time_bucket("changed_at", grace_period)
    ).selectExpr(
        *LISTING_KEY,
        "stack(2, own_slot, struct(changed_at, change_id), NULL, own_slot - 1, NULL, changed_at)"
        " AS (slot, last, next_at)",
    )
    return _aggregate_by_slot(slot_corrections)


def _aggregate_by_slot(corrections: DataFrame) -> DataFrame:
    return aggregate(
        corrections, [*LISTING_KEY, "slot"], last="max(last)", next_at="min(next_at)"
    )


def _flag_resolved(violations: DataFrame, store: Store, grace_period: str) -> DataFrame:
    """Add ``is_resolved``: whether a correction follows the violation at or before ``due_at``."""
    join_key = [*LISTING_KEY, "slot"]
    bucketed = materialize(
        violations.withColumn("slot", time_bucket("changed_at", grace_period))
    )
    corrections = _aggregate_by_slot(
        store.read("Corrections", bucketed.select(join_key))
    )
    return null_safe_join(bucketed, corrections, join_key, "left").selectExpr(
        *_VIOLATION_COLUMNS,
        "(last > struct(changed_at, change_id) OR next_at <= due_at) IS TRUE AS is_resolved",
    )
