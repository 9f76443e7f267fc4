"""Distribute this package to executors that don't have it installed."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matwarden.sources.files import TemporaryFolder
from matwarden.sources.scratch import get_shared_folder

_ARCHIVE_NAME = "matwarden-tasks.zip"
_shipped_contexts: set[SparkContext] = set()
_lock = Lock()


def map_batches(
    df: DataFrame,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
    **kwargs,
) -> DataFrame:
    """Ship this package and apply ``function`` with ``mapInArrow``, forwarding ``kwargs`` to it."""
    ship_library(df.sparkSession)
    return df.mapInArrow(functools.partial(function, **kwargs), schema)


def ship_library(spark: SparkSession) -> None:
    """Zip this package and send it to the executors via the shared folder, once per application."""
    package_dir = Path(__file__).parents[1]
    with _lock:
        # A package imported from an archive was already submitted with the application.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        folder.create(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.qualified_path}/{_ARCHIVE_NAME}")
        _shipped_contexts.add(spark.sparkContext)
