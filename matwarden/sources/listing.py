"""List folders and open individual files on the executors.

Spark's built-in file sources hold the file listing on the driver, and silently skip empty files and
names that begin with ``_`` or ``.``. Neither is acceptable for an inbox folder. Tasks use Arrow file
systems instead, which support shared local folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import functools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from matwarden.operators.keyed import union_rows
from matwarden.sources.files import Folder
from matwarden.sources.scratch import materialize
from matwarden.sources.shipping import map_batches, ship_library

_ENTRY_SCHEMA = pa.schema(
    {"uri": pa.string(), "is_folder": pa.bool_(), "modified": pa.timestamp("us")}
)
_ENTRY_DDL = "uri string, is_folder boolean, modified timestamp_ntz"
_URI_PATTERN = re.compile(r"([\w+.-]+):(//[^/]*)?(.*)", re.DOTALL)
# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Recursively list the files under ``source``, or only ``source`` itself if it is a file.

    The columns are ``uri``, ``path`` (relative to the folder) and ``modified`` (a UTC timestamp).
    """
    root = lit(Folder(spark, source).qualified_path).alias("uri")
    folders = spark.range(1, numPartitions=1).select(root)
    files_by_depth = []
    while not folders.isEmpty():
        entries = materialize(map_batches(folders, _list_entries, _ENTRY_DDL))
        files_by_depth.append(entries.filter("NOT is_folder"))
        folders = entries.filter("is_folder").repartition(
            spark.sparkContext.defaultParallelism
        )
    prefix_length = len(Folder.around(spark, source).qualified_path) + 1
    return union_rows(*files_by_depth).selectExpr(
        "uri", f"substr(uri, {prefix_length + 1}) AS path", "modified"
    )


def file_content(spark: SparkSession, uri: Column | str) -> Column:
    """Return a binary column of file contents, read lazily only for the rows and plans that use it."""

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for uri in (uri for batch in batches for uri in batch.to_pylist()):
            with open_file(uri) as file:
                yield pa.array([file.read()], pa.binary())

    ship_library(spark)
    return arrow_udf(read, "binary")(uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading from within a task."""
    filesystem, path = locate(uri)
    return filesystem.open_input_stream(path, compression=None)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to an Arrow file system and path."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    filesystem, root = _get_file_system(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
    )
    return filesystem, root.rstrip("/") + path


@functools.cache
def _get_file_system(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)


def _list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        filesystem, path = locate(uri)
        entries = {uri: filesystem.get_file_info(path)}
        if not entries[uri].is_file:
            children = filesystem.get_file_info(fs.FileSelector(path))
            entries = {f"{uri}/{child.base_name}": child for child in children}
        is_folder = [entry.type == fs.FileType.Directory for entry in entries.values()]
        mtimes_us = [(entry.mtime_ns or 0) // 1000 for entry in entries.values()]
        yield pa.record_batch([list(entries), is_folder, mtimes_us], _ENTRY_SCHEMA)
