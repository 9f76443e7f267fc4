"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the planner accurate size statistics for choosing broadcast joins.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from matwarden.sources.files import TemporaryFolder

_MIN_TASK_BYTES = 512 * 1024
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), which is optional only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="matwarden-"))
    return context.getCheckpointDir()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back in ``spark``, or in its own session by default.

    The ``partition_by`` column moves to the end of the schema, and filters on it prune partitions.
    """
    spark = spark or df.sparkSession
    folder, name = _write(df, spark, partition_by)
    return spark.read.schema(df.schema).parquet(f"{folder.path}/{name}")


def materialize_pass(df: DataFrame) -> DataFrame:
    """Materialize one iteration of a loop and coalesce the result according to its size.

    Spark assigns a task to even the smallest file, so the file count would otherwise grow with
    every iteration.
    """
    folder, name = _write(df, df.sparkSession)
    table = df.sparkSession.read.schema(df.schema).parquet(f"{folder.path}/{name}")
    return table.coalesce(1 + folder.size(name) // _MIN_TASK_BYTES)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Tables created outside a scope last until the application ends, since lazy results may read them.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and delete its other scratch tables."""

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(df.sparkSession):
            return outer_context.run(materialize, step(df, *args, **kwargs))

    return wrapper


def _write(
    df: DataFrame, spark: SparkSession, partition_by: str | None = None
) -> tuple[TemporaryFolder, str]:
    folder = _scoped_folder.get() or _get_session_folder(
        spark, get_shared_folder(spark)
    )
    name = uuid.uuid4().hex
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.parquet(f"{folder.path}/{name}", partitionBy=partition_by)
    return folder, name


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session configures it explicitly.

    A write's shuffle files are unused once the table exists, but would otherwise remain until
    garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


@functools.lru_cache(maxsize=1)
def _get_session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
