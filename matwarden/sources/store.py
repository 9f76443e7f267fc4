"""A table store with atomic multi-table commits.

Each write is staged in a new folder under ``<store>/_parts`` and is committed once a manifest in
``<store>/_commits`` references it. The commit then moves reports and logs to ``<store>/<table>``,
where any Parquet or CSV reader sees only their current rows. If a job is interrupted, previously
committed tables stay readable and the next run completes any pending moves. Nothing is deleted.

Upserts are merge-on-read: each writes only its own rows, and the latest part takes precedence.
Keyed tables therefore stay under ``_parts`` and must be read through `Store.read`.
"""

import copy
import json
import math
import os
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from matwarden.operators.keyed import aggregate, null_safe_join, union_rows
from matwarden.operators.screening import split_by_bloom_filter
from matwarden.sources import csv_files
from matwarden.sources.files import Folder, escape_glob
from matwarden.sources.scratch import get_shared_folder

# A job's output path; None creates a new folder under spark.checkpoint.dir.
Output = str | os.PathLike | None

MAX_PARTS = 16
# Target bucket size for tables that are looked up by key.
BUCKET_BYTES_SETTING = "spark.matwarden.bytesPerBucket"
DEFAULT_BUCKET_BYTES = 64 * 1024**2
MAX_BUCKETS = 1 << 14
# Once data reaches this fraction of the bucket size, apply a Bloom filter before the join shuffle.
_PREFILTER_FRACTION = 0.25

_COMMITS, _PARTS = "_commits", "_parts"


class Store:
    """Manage the tables in one output folder, with a single writer and any number of readers.

    Attributes:
        progress: metadata saved with the last commit, such as the last ingested batch.
    """

    def __init__(self, spark: SparkSession, output: Output = None):
        self.spark = spark
        if output is None:
            output = f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
        self._folder = Folder(spark, os.fspath(output))
        self.path = self._folder.path
        self._restore()

    @classmethod
    def resume(cls, spark: SparkSession, output: Output) -> "Store":
        """Open a store and complete its last commit, for jobs that may have no new data to add."""
        store = cls(spark, output)
        store._finish_moves()
        return store

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @contextmanager
    def commit(self, **progress) -> Iterator[None]:
        """Atomically commit the block's writes and ``progress`` if it exits without an error.

        Inside the block, `read` includes uncommitted writes. Committing moves files, so tables
        must be read again for use after the block.
        """
        self._finish_moves()
        previous_tables = copy.deepcopy(self._tables)
        try:
            yield
            self.progress.update(progress)
            self._moves = [
                m
                for n in self._tables
                for m in self._moves_for(n, previous_tables.get(n))
            ]
            manifest = {
                "progress": self.progress,
                "tables": self._tables,
                "moves": self._moves,
            }
            self._folder.create(
                _manifest_path(self._version + 1), json.dumps(manifest).encode()
            )
            self._version += 1
        except BaseException:
            self._restore()
            raise
        self._finish_moves()

    def pin(self, **settings) -> None:
        """Record settings that the stored data depends on, and raise if they have changed."""
        for name, value in settings.items():
            if self.progress.setdefault(name, value) != value:
                raise ValueError(
                    f"{self.path} was built with {name}={self.progress[name]}"
                )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        lookup: str | None = None,
        bucketed: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows.

        A ``key`` is required for later upserts. ``lookup`` is the column that `read` uses for
        bucket pruning on large tables, and defaults to the first key column. Bucketing costs a
        shuffle and a second write, so disable ``bucketed`` for tables that are only read in full.
        """
        if file_format == "csv":
            rows = csv_files.encode_arrays_as_json(rows)
        lookup = lookup or next(iter(key), None)
        self._declare(name, "private" if lookup else "report", rows.schema, file_format)
        self._tables[name].update(key=list(key), partition_by=list(partition_by))
        self._tables[name]["lookup"] = lookup if bucketed else None
        self._add(name, rows.withColumn("_removed", lit(False)) if key else rows)
        return self.read(name)

    def replace_files(self, name: str) -> str:
        """Replace the table with an empty folder for arbitrary files and return its path."""
        self._declare(name, "report", StructType(), "binaryFile")
        folder = self._new_part()
        self._tables[name]["parts"].append({"folder": folder})
        self._folder.make_folder(_staging_path(name, folder))
        return f"{self._folder.qualified_path}/{_staging_path(name, folder)}"

    def append(
        self, name: str, rows: DataFrame, lookup: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to an unkeyed table and return the newly stored rows."""
        if name not in self:
            self._declare(name, "private" if lookup else "log", rows.schema, "parquet")
            self._tables[name]["lookup"] = lookup
        self._require_shape(name, rows, [])
        self._add(name, rows)
        return self._scan(name, self._tables[name]["parts"][-1:])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same ``key``.

        Keys need not be unique. Stored rows for the keys in ``clear`` are deleted even if ``rows``
        has no replacement for them.
        """
        if name not in self:
            self.replace(name, rows, key)
            return
        self._require_shape(name, rows, key)
        changes = rows.withColumn("_removed", lit(False))
        if clear is not None:
            tombstones = clear.select(*key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(name, changes)

    def read(self, name: str, filter_keys: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, optionally only those matching ``filter_keys``.

        ``filter_keys`` contains some or all of the key columns and should be cheap to scan. If it
        includes the table's lookup column, only the matching buckets are read.
        """
        if name not in self:
            raise KeyError(f"{self.path} holds no table {name}")
        table = self._tables[name]
        rows = self._resolve(name, table["parts"], filter_keys)
        return (
            rows.filter("NOT _removed").drop("_removed", "_write")
            if table["key"]
            else rows
        )

    def locations(self) -> dict[str, list[str]]:
        """Return the current data folders of each table."""
        return {
            name: self._paths(name, table["parts"])
            for name, table in self._tables.items()
        }

    def superseded(self) -> list[str]:
        """List folders from replaced or incomplete writes, which a retention policy may delete."""
        staged_paths = {
            f"{self.path}/{_staging_path(name, folder)}"
            for name in self._tables
            for folder in self._folder.names(f"{_PARTS}/{name}")
        }
        return sorted(staged_paths.difference(*self.locations().values()))

    def _declare(
        self, name: str, kind: str, schema: StructType, file_format: str
    ) -> None:
        owns_public_folder = name in self and self._tables[name]["kind"] != "private"
        if kind != "private" and not owns_public_folder and self._folder.exists(name):
            raise FileExistsError(
                f"{self.path}/{name} exists, and no job has published it"
            )
        self._tables[name] = {
            "id": uuid.uuid4().hex[:12],
            "kind": kind,
            "schema": schema.json(),
            "format": file_format,
            "key": [],
            "lookup": None,
            "partition_by": [],
            "writes": 0,
            "parts": [],
        }

    def _require_shape(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        table = self._tables[name]
        columns = {*self._schema(name).names}
        if (
            table["kind"] == "report"
            or table["key"] != list(key)
            or columns != {*rows.columns}
        ):
            raise ValueError(
                f"table {name} in {self.path} was written by a different kind of job"
            )

    def _restore(self) -> None:
        def is_manifest_missing(version: int) -> bool:
            return not self._folder.exists(_manifest_path(version))

        # Streams add one manifest per batch, so binary search for the latest instead of listing.
        upper_bound = 1
        while not is_manifest_missing(upper_bound):
            upper_bound *= 2
        self._version = bisect_left(
            range(1, upper_bound), True, key=is_manifest_missing
        )
        self.progress, self._tables, self._moves = {}, {}, []
        if self._version:
            manifest = json.loads(self._folder.read_text(_manifest_path(self._version)))
            self.progress, self._tables = manifest["progress"], manifest["tables"]
            self._moves = manifest["moves"]

    def _moves_for(self, name: str, earlier: dict | None) -> list[tuple[str, str]]:
        """Return the moves that replace stale files in a table's public folder with new ones."""
        table, moves = self._tables[name], []
        old_paths, new_paths = (
            _published_paths(name, version) if version else {}
            for version in (earlier, table)
        )
        if old_paths and earlier["id"] != table["id"]:
            old_paths, moves = {}, [
                (name, _staging_path(name, f"replaced-{earlier['id']}"))
            ]
        moves += [
            (path, _staging_path(name, part))
            for part, path in old_paths.items()
            if part not in new_paths
        ]
        return moves + [
            (_staging_path(name, part), new_paths[part])
            for part in new_paths
            if part not in old_paths
        ]

    def _finish_moves(self) -> None:
        """Apply the last commit's file moves unless its completion marker exists."""
        marker_path = _manifest_path(self._version).replace(".json", ".published")
        if self._moves and not self._folder.exists(marker_path):
            for source, target in self._moves:
                if not self._folder.exists(target):
                    self._folder.move(source, target)
            self._folder.make_folder(marker_path)
        self._moves = []

    def _add(self, name: str, rows: DataFrame) -> None:
        table = self._tables[name]
        table["writes"] += 1
        if table["key"]:
            rows = rows.withColumn("_write", lit(table["writes"]).cast("long"))
        if len(table["parts"]) >= MAX_PARTS:
            self._compact(name)
        table["parts"].append(self._write(name, rows))

    def _compact(self, name: str) -> None:
        """Compact the newest parts, including an older one only if it fits their combined size."""
        parts = self._tables[name]["parts"]
        start = len(parts) - 2
        while start and parts[start - 1]["bytes"] <= sum(
            part["bytes"] for part in parts[start:]
        ):
            start -= 1
        rows = self._resolve(name, parts[start:])
        if start == 0 and self._tables[name]["key"]:
            rows = rows.filter("NOT _removed")
        parts[start:] = [self._write(name, rows)]

    def _write(self, name: str, rows: DataFrame, buckets: int = 1) -> dict:
        """Write a part, then rewrite it in buckets if it is large and has a lookup column."""
        table = self._tables[name]
        folder = self._new_part()
        options = csv_files.WRITE_OPTIONS if table["format"] == "csv" else {}
        partition_by = table["partition_by"] or None
        if buckets > 1:
            rows = rows.withColumn("_bucket", _bucket(table["lookup"], buckets))
            rows = rows.hint("rebalance", "_bucket")
            partition_by = "_bucket"
        path = f"{self.path}/{_staging_path(name, folder)}"
        rows.write.save(path, table["format"], partitionBy=partition_by, **options)
        size = self._folder.size(_staging_path(name, folder))
        required_buckets = self._in_buckets(size)
        part = {"folder": folder, "bytes": size, "buckets": buckets}
        if table["lookup"] and buckets == 1 < required_buckets:
            buckets = min(MAX_BUCKETS, 1 << math.ceil(math.log2(required_buckets)))
            return self._write(name, self._scan(name, [part]), buckets)
        return part

    def _in_buckets(self, size: int) -> float:
        return size / int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )

    def _resolve(
        self, name: str, parts: list[dict], filter_keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``parts``, keeping only the rows from the latest write of each key."""
        key = self._tables[name]["key"]
        lookup = self._tables[name]["lookup"]
        max_buckets, bucket_ids = max(part["buckets"] for part in parts), None
        if (
            filter_keys is not None
            and lookup in filter_keys.columns
            and max_buckets > 1
        ):
            bucket_ids = [
                row[0]
                for row in filter_keys.select(_bucket(lookup, max_buckets))
                .distinct()
                .collect()
            ]
        is_large = (
            self._in_buckets(sum(part["bytes"] for part in parts))
            >= _PREFILTER_FRACTION
        )

        def scan(selected_parts: list[dict]) -> DataFrame:
            rows = self._scan(name, selected_parts, bucket_ids)
            if filter_keys is None:
                return rows
            if is_large:
                rows, _ = split_by_bloom_filter(rows, filter_keys, filter_keys.columns)
            return null_safe_join(
                rows, filter_keys.distinct(), filter_keys.columns, "left_semi"
            )

        if not key or len(parts) == 1:
            return scan(parts)
        latest_writes = aggregate(scan(parts[1:]), key, _latest="max(_write)")
        is_outdated = expr("_write < _latest")
        if filter_keys is not None or not is_large:
            return null_safe_join(
                scan(parts), latest_writes, key, "left_anti", is_outdated
            )
        maybe_outdated, unchanged = split_by_bloom_filter(
            scan(parts[:-1]), scan(parts[1:]), key
        )
        still_current = null_safe_join(
            maybe_outdated, latest_writes, key, "left_anti", is_outdated
        )
        return union_rows(unchanged, still_current, scan(parts[-1:]))

    def _scan(
        self, name: str, parts: list[dict], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        table = self._tables[name]
        schema = self._schema(name)
        if table["key"]:
            schema.add("_removed", "boolean").add("_write", "long")
        options = csv_files.get_read_options() if table["format"] == "csv" else {}

        def load(part_group: list[dict]) -> DataFrame:
            paths = [escape_glob(path) for path in self._paths(name, part_group)]
            rows = self.spark.read.load(paths, table["format"], schema, **options)
            if bucket_ids is not None and (buckets := part_group[0]["buckets"]) > 1:
                bucket_list = ", ".join(str(bucket % buckets) for bucket in bucket_ids)
                rows = rows.filter(f"_bucket IN ({bucket_list or -1})")
            return rows if rows.columns == schema.names else rows.select(schema.names)

        unbucketed_parts = [part for part in parts if part["buckets"] == 1]
        groups = [unbucketed_parts, *([part] for part in parts if part["buckets"] > 1)]
        return union_rows(*map(load, filter(None, groups)))

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self._tables[name]["schema"]))

    def _new_part(self) -> str:
        return f"v{self._version + 1}-{uuid.uuid4().hex[:12]}"

    def _paths(self, name: str, parts: list[dict]) -> list[str]:
        published_paths = _published_paths(name, self._tables[name])

        def resolve_path(folder: str) -> str:
            is_published = folder in published_paths and not self._folder.exists(
                _staging_path(name, folder)
            )
            return (
                published_paths[folder] if is_published else _staging_path(name, folder)
            )

        return [f"{self.path}/{resolve_path(part['folder'])}" for part in parts]


def publish_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output: Output, **layout
) -> dict[str, DataFrame]:
    """Overwrite tables in one commit and read them back. ``layout`` goes to `Store.replace`."""
    store = Store(spark, output)
    with store.commit():
        for name, rows in reports.items():
            store.replace(name, rows, **layout)
    return {name: store.read(name) for name in reports}


def publish(rows: DataFrame, name: str, output: Output, **layout) -> DataFrame:
    """Publish a single table with `publish_reports`."""
    return publish_reports(rows.sparkSession, {name: rows}, output, **layout)[name]


def _manifest_path(version: int) -> str:
    return f"{_COMMITS}/{version:010}.json"


def _staging_path(name: str, folder: str) -> str:
    return f"{_PARTS}/{name}/{folder}"


def _published_paths(name: str, table: dict) -> dict[str, str]:
    """Map each part of a table to its published path."""
    folders = [part["folder"] for part in table["parts"] if table["kind"] != "private"]
    is_log = table["kind"] == "log"
    return {folder: f"{name}/part={folder}" if is_log else name for folder in folders}


def _bucket(column: str, buckets: int) -> Column:
    return pmod(xxhash64(column), lit(buckets))
