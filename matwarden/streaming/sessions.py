"""Sessionize edits, so that a burst of status violations can be traced to one bulk change.

Event time is bucketed into slots as long as the session gap, so all of a user's edits in one slot
belong to the same session. Sessions are built from slots rather than individual edits to limit
skew: a batch account with a third of all edits still has only 48 half-hour slots a day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence

from matwarden.functions.times import minutes_interval_sql, time_bucket
from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.plans.changes.log import STATUS_COLUMNS, flag_violations
from matwarden.plans.inputs import read_allowed_statuses
from matwarden.sources.scratch import materialize
from matwarden.sources.store import Output, Store
from matwarden.sources.tables import Source, stream_table
from matwarden.streaming.runner import process_unique_changes

_SESSION_KEY = ["changed_by", "started_at"]


def stream_edit_sessions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    every: str | None = None,
    pause_minutes: int = 30,
) -> DataFrame:
    """Maintain ``EditSessions``: each user's edits, split at gaps longer than ``pause_minutes``.

    A batch recomputes only the sessions it starts, extends or merges, using the ``Edits`` table.
    """
    allowed_statuses = read_allowed_statuses(spark, source)
    session_gap = minutes_interval_sql(pause_minutes)
    store = Store.resume(spark, output)
    store.pin(pause_minutes=pause_minutes)

    def process_batch(batch: DataFrame) -> None:
        batch = batch.withColumn("slot", time_bucket("changed_at", session_gap))
        flagged = flag_violations(batch, allowed_statuses)
        edits = flagged.select("changed_by", "slot", "material", "violates")
        store.append("Edits", edits, lookup="slot")
        spans = aggregate(
            batch,
            ["changed_by", "slot"],
            started_at="min(changed_at)",
            ended_at="max(changed_at)",
        )
        if "EditSessions" in store:
            existing_sessions = store.read("EditSessions", batch.select("changed_by"))
            spans = union_rows(
                spans, existing_sessions.select(*_SESSION_KEY, "ended_at")
            )
        session_spans = materialize(_sessionize_spans(spans, session_gap))
        sessions = _count_session_edits(session_spans, store, session_gap)
        store.upsert(
            "EditSessions",
            sessions,
            _SESSION_KEY,
            clear=session_spans.filter("slot IS NULL"),
        )

    columns = ["change_id", "changed_at", "received_at", "changed_by", "op", "material"]
    changes = stream_table(spark, source, "status_changes", [*columns, *STATUS_COLUMNS])
    user_changes = changes.filter("changed_by IS NOT NULL")
    return process_unique_changes(
        user_changes, store, "EditSessions", process_batch, every
    )


def _sessionize_spans(spans: DataFrame, session_gap: str) -> DataFrame:
    """Number each user's sessions as ``chain``; keep those with a new span (non-null ``slot``)."""
    window_spec = "PARTITION BY changed_by ORDER BY started_at, ended_at"
    prev_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*", f"started_at - {prev_max_end} > {session_gap} AS follows_pause"
        )
        .selectExpr("*", f"count_if(follows_pause) OVER ({window_spec}) AS chain")
        .selectExpr(
            "*", "count(slot) OVER (PARTITION BY changed_by, chain) AS new_spans"
        )
        .filter("new_spans > 0")
    )


def _count_session_edits(
    session_spans: DataFrame, store: Store, session_gap: str
) -> DataFrame:
    """Aggregate ``session_spans`` to one row per session, with edit counts across its slots."""
    sessions = aggregate(
        session_spans,
        ["changed_by", "chain"],
        started_at="min(started_at)",
        ended_at="max(ended_at)",
    )
    first_slot = time_bucket("started_at", session_gap)
    last_slot = time_bucket("ended_at", session_gap)
    slots = sessions.withColumn("slot", explode(sequence(first_slot, last_slot)))
    edits = store.read("Edits", slots.select("slot"))
    return aggregate(
        null_safe_join(edits, slots, ["changed_by", "slot"]),
        [*_SESSION_KEY, "ended_at"],
        changes="count(*)",
        materials="count(DISTINCT material)",
        violations="count_if(violates)",
    )
