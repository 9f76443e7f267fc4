"""Bound the task size of sorts and aggregations regardless of input size.

Spark sizes tasks by compressed bytes and uses a fixed number of shuffle partitions. Keys and codes
compress so well that a task can hold millions of rows, and that number grows with the tables.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.matwarden.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BYTES_PER_ROW = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32,
    "spark.sql.files.maxPartitionBytes": 64,
}
_active_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
_lock = Lock()


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Scale the number of tasks in this context with the size of ``inputs`` to bound task size.

    Unlike ``repartition``, this preserves partial aggregation and skew handling. Settings that
    already give smaller tasks are kept. The session's original settings are restored when its last
    active context exits.
    """
    spark = inputs[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_partitions = math.ceil(sum(df.count() for df in inputs) / rows_per_task)
    with _lock:
        current_settings = {
            name: spark.conf.get(name, None)
            for name in (_SHUFFLE_PARTITIONS_SETTING, *_BYTES_PER_ROW)
        }
        _original_settings.setdefault(spark, current_settings)
        _active_scope_counts[spark] += 1
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            max(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))),
        )
        for name, bytes_per_row in _BYTES_PER_ROW.items():
            spark.conf.set(
                name,
                min(
                    rows_per_task * bytes_per_row,
                    _parse_byte_size(spark.conf.get(name)),
                ),
            )
    try:
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _restore(spark, _original_settings.pop(spark))


def _restore(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
