"""Write streams to a `Store` with exactly-once semantics per micro-batch.

The stream's checkpoint is located inside the store, and each commit records its batch ID. A batch
that Spark replays after a restart is detected by that ID and not applied again. There are no
watermarks, because master data changes must be processed however late they arrive; state is
therefore kept in RocksDB rather than on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from matwarden.operators.keyed import aggregate
from matwarden.sources.files import TemporaryFolder
from matwarden.sources.scratch import materialize, scratch_scope, get_shared_folder
from matwarden.sources.store import Store

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_stream(
    updates: DataFrame, store: Store, table: str, key: Sequence[str], every: str | None
) -> DataFrame:
    """Upsert a streaming aggregation into ``table``, writing only the keys that change."""
    return _run_stream(
        updates, store, table, lambda batch: store.upsert(table, batch, key), every
    )


def process_stream(
    stream: DataFrame,
    store: Store,
    table: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch to write ``table`` and any others in one commit.

    The batch is materialized as a scratch table in the caller's session, so it can be read several
    times and its joins use adaptive query execution, which Spark disables in stateful streams.
    """
    return _run_stream(
        stream,
        store,
        table,
        lambda batch: process_batch(materialize(batch, store.spark)),
        every,
    )


def process_unique_changes(
    changes: DataFrame,
    store: Store,
    table: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> DataFrame:
    """Like `process_stream`, but deduplicate the change log within and across micro-batches.

    Without a watermark, ``dropDuplicates`` would keep every ID in state indefinitely, and it
    shuffles all duplicates of a change to one task. Seen IDs are stored in a table instead. A
    duplicate has the same ``received_at`` as its original, so each batch reads only the part of
    that table within its own ``received_at`` range.
    """
    seen_table = f"{table}Seen"

    def deduplicate_and_process(batch: DataFrame) -> None:
        batch = materialize(batch.distinct(), store.spark)
        if seen_table in store:
            time_bounds = (
                batch.selectExpr(f"{agg}(received_at)").scalar()
                for agg in ("min", "max")
            )
            seen_ids = store.read(seen_table, batch.select("change_id"))
            seen_in_range = seen_ids.filter(col("received_at").between(*time_bounds))
            batch = materialize(batch.join(seen_in_range, "change_id", "left_anti"))
        store.append(
            seen_table, batch.select("change_id", "received_at"), lookup="change_id"
        )
        process_batch(batch)

    return _run_stream(changes, store, table, deduplicate_and_process, every)


def poll(spark: SparkSession, callback: Callable[[], None], every: str | None) -> None:
    """Call ``callback`` once, or at the interval ``every`` using a rate stream as the timer."""
    if not every:
        callback()
        return
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.foreachBatch(lambda *_: callback()).trigger(
        processingTime=every
    )
    _await_termination(
        writer.start(
            checkpointLocation=TemporaryFolder(spark, get_shared_folder(spark)).path
        )
    )


def merge_totals(
    store: Store, table: str, totals: DataFrame, **agg_functions: str
) -> None:
    """Merge a batch's ``totals`` into ``table``, combining each measure per ``agg_functions``."""
    key = [column for column in totals.columns if column not in agg_functions]
    if table in store:
        totals = materialize(totals)
        measures = {
            column: f"{function}({column})"
            for column, function in agg_functions.items()
        }
        existing_totals = store.read(table, totals.select(key))
        totals = aggregate(totals.unionByName(existing_totals), key, **measures)
    store.upsert(table, totals, key)


def _run_stream(
    stream: DataFrame,
    store: Store,
    table: str,
    write_batch: Callable[[DataFrame], None],
    every: str | None,
) -> DataFrame:
    """Process all available data and return ``table``, or keep triggering at interval ``every``."""
    progress_key = f"{table}_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if progress_key in store.progress and batch_id <= store.progress[progress_key]:
            # Already committed, but the streaming state only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit(**{progress_key: batch_id}), scratch_scope(store.spark):
            write_batch(batch)

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.path}/_streams/{table}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _apply_default_settings(store.spark, _STATE_STORE_SETTINGS):
        query = writer.start()
    _await_termination(query)
    if progress_key not in store.progress:
        commit_batch(store.spark.createDataFrame([], stream.schema), -1)
    return store.read(table)


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session; a stream copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
