"""Read sheets exported as CSV into the grid format used for decoded workbooks.

Spark's CSV source provides no record numbers, uses one header for all files, and rewrites line
breaks inside quotes. This reader keeps a header per file and splits files at line boundaries.
A quoted field may contain line breaks, so each split's records are first counted for both initial
parser states: inside and outside quotes. Accumulating those counts in order resolves each split to
a "run" of records, with a start offset and a first record number within both its file and its sheet.
"""

import codecs
import csv
import io
import math
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from matwarden.operators.columns import InputError
from matwarden.operators.keyed import union_rows
from matwarden.sources.files import Folder
from matwarden.sources.listing import list_files, locate
from matwarden.sources.scratch import materialize
from matwarden.sources.shipping import map_batches
from matwarden.sources.xlsx import GRID_SCHEMA, MISSING_TEXTS, normalize_headers

SPLIT_BYTES = 1 << 23

_HEADER_FIELDS = [GRID_SCHEMA.field("cells"), GRID_SCHEMA.field("headers")]
_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("row_no", pa.int64()),
        *_HEADER_FIELDS,
        ("position", pa.int64()),
    ]
)
_FILE_FIELDS = {"uri": pa.string(), "path": pa.string(), "sheet": pa.string()}
_SPLIT_SCHEMA = pa.schema({**_FILE_FIELDS, "start": pa.int64(), "end": pa.int64()})
_EXTENT_FIELDS = dict.fromkeys(
    ["offset", "skipped", "first_row_no", "records"], pa.int64()
)
_RUN_SCHEMA = pa.schema(
    [*_FILE_FIELDS.items(), *_HEADER_FIELDS, *_EXTENT_FIELDS.items()]
)
_SPLIT_COUNT_TYPE = pa.struct(
    {"offset": pa.int64(), "records": pa.int64(), "ends_quoted": pa.bool_()}
)
_COUNTED_SPLIT_SCHEMA = pa.schema(
    [
        *_SPLIT_SCHEMA,
        *_HEADER_FIELDS,
        ("outside", _SPLIT_COUNT_TYPE),
        ("inside", _SPLIT_COUNT_TYPE),
    ]
)
_SPLITS_PER_TASK = 4
_BATCH_ROWS = 10_000

_QUOTED_PATTERN = r'"[^"]*(?:""[^"]*)*'
_ENDS_IN_QUOTES_PATTERN = re.compile(
    rf'(?:(?:{_QUOTED_PATTERN}"(?!")[^,]*|[^",][^,]*)?,)*{_QUOTED_PATTERN}'
)


def read_csv_sheets(
    spark: SparkSession,
    folder: str,
    sheets: Sequence[str],
    header_rows: Mapping[str, int],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return ``path``, ``sheet``, ``row_no``, ``cells`` and ``headers`` per record; the header is row 0.

    A sheet is read from ``<sheet>.csv``, numbered files such as ``<sheet>-001.csv``, or the CSV files
    in a ``<sheet>`` folder. Files must be UTF-8. Empty fields and markers such as ``N/A`` become null.
    ``position`` is the zero-based index of a data record across the sheet's files, ordered by name.

    Records are parsed again on every action, but a filter on ``sheet`` prunes the files of all other
    sheets, and filtering on ``row_no = 0`` opens no CSV files.

    Raises:
        InputError: the folder does not exist, or a sheet has no matching file.
    """
    if not Folder(spark, folder).exists():
        raise InputError(f"{folder} does not exist")
    names_pattern = "|".join(map(re.escape, sheets))
    sheet = regexp_extract(
        "path", rf"(?s)\A({names_pattern})(?:(?:\.csv)?/[^/]*|[-_. ]\d+)?\.csv\z", 1
    )
    files = (
        list_files(spark, folder)
        .where(sheet != "")
        .select("uri", "path", sheet.alias("sheet"))
    )
    splits = materialize(
        map_batches(
            files,
            _split_files,
            from_arrow_schema(_SPLIT_SCHEMA),
            split_bytes=split_bytes,
        )
    )
    split_counts = dict(splits.groupBy("sheet").count().collect())
    if missing := [name for name in sheets if name not in split_counts]:
        raise InputError(f"{folder} lacks the sheets: {', '.join(missing)}")
    runs = materialize(
        _find_runs(_repartition_splits(splits, sum(split_counts.values())), header_rows)
    )
    headers = runs.where("offset = 0").selectExpr(
        "path", "sheet", "0L row_no", "cells", "headers"
    )
    return union_rows(
        headers, *(_read_data_records(runs, *item) for item in split_counts.items())
    )


def _repartition_splits(splits: DataFrame, num_splits: int) -> DataFrame:
    """Spread splits over the shuffle partitions, adding more to stay within ``_SPLITS_PER_TASK``."""
    shuffle_partitions = int(
        splits.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(
        min(num_splits, shuffle_partitions), math.ceil(num_splits / _SPLITS_PER_TASK)
    )
    return splits.repartition(num_tasks) if num_splits > 1 else splits


def _find_runs(splits: DataFrame, header_rows: Mapping[str, int]) -> DataFrame:
    """Return the runs of all files, each with the ``position`` of its first data record."""
    schema = from_arrow_schema(_COUNTED_SPLIT_SCHEMA)
    by_file = map_batches(
        splits, _count_split_records, schema, header_rows=header_rows
    ).groupBy("uri")
    runs = by_file.applyInArrow(
        lambda group: _resolve_split_runs(group, header_rows),
        from_arrow_schema(_RUN_SCHEMA),
    )
    running_total = F.sum("records").over(
        Window.partitionBy("sheet").orderBy("path", "offset")
    )
    return runs.withColumn("position", running_total - col("records"))


def _read_data_records(runs: DataFrame, sheet: str, num_splits: int) -> DataFrame:
    sheet_runs = _repartition_splits(runs.where(col("sheet") == sheet), num_splits)
    records = map_batches(sheet_runs, _parse_runs, from_arrow_schema(_RECORD_SCHEMA))
    # The parser is opaque to the optimizer, so add a literal and a filter that let it prune this branch.
    return records.withColumn("sheet", lit(sheet)).where("row_no > 0")


def _split_files(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        filesystem, path = locate(file["uri"])
        starts = range(0, max(1, filesystem.get_file_info(path).size), split_bytes)
        splits = [
            {**file, "start": start, "end": start + split_bytes} for start in starts
        ]
        yield pa.RecordBatch.from_pylist(splits, _SPLIT_SCHEMA)


def _count_split_records(
    batches: Iterable[pa.RecordBatch], header_rows: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """Count the records that start in each split and find the offset of the first one.

    Both are computed for each initial parser state: inside and outside quotes. The first split of
    a file also gets the file's header.
    """
    for split in (split for batch in batches for split in batch.to_pylist()):
        if not split["start"]:
            header_index = header_rows.get(split["sheet"], 0)
            cells = next(islice(_iter_records(split["uri"], 0), header_index, None), [])
            split.update(cells=cells, headers=normalize_headers(cells))
        states = {
            name: {"offset": None, "records": 0, "ends_quoted": name == "inside"}
            for name in ("outside", "inside")
        }
        for offset, line in _iter_lines(split["uri"], split["start"], split["end"]):
            for state in states.values():
                if not state["ends_quoted"]:
                    state["offset"] = state["offset"] if state["records"] else offset
                    state["records"] += 1
                if '"' in line:
                    prefixed_line = '"' + line if state["ends_quoted"] else line
                    state["ends_quoted"] = bool(
                        _ENDS_IN_QUOTES_PATTERN.fullmatch(prefixed_line)
                    )
        yield pa.RecordBatch.from_pylist([split | states], _COUNTED_SPLIT_SCHEMA)


def _iter_lines(uri: str, start: int, end: int) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that begins in the byte range ``[start, end)``.

    Lines are decoded as Latin-1 so that each character corresponds to one byte.
    """
    offset = max(0, start - 1)
    with _open_text_at(uri, offset, "latin-1") as stream:
        if start:
            offset += len(stream.readline(end - offset))
        while offset < end and (line := stream.readline()):
            yield offset, (
                line if offset else line.removeprefix(codecs.BOM_UTF8.decode("latin-1"))
            )
            offset += len(line)


def _resolve_split_runs(splits: pa.Table, header_rows: Mapping[str, int]) -> pa.Table:
    """Resolve one file's splits into runs. Even an empty file gets one run, which holds its header.

    Starting at ``offset``, a run has ``skipped`` title or header rows, then ``records`` data rows.
    """
    sorted_splits = splits.sort_by("start").to_pylist()
    first_split = sorted_splits[0]
    runs = []
    row_no = -header_rows.get(first_split["sheet"], 0)
    is_quoted = False
    for split in sorted_splits:
        state = split["inside" if is_quoted else "outside"]
        if state["records"] or not runs:
            skipped = min(state["records"], max(0, 1 - row_no))
            extent = {
                "offset": state["offset"] or 0,
                "skipped": skipped,
                "first_row_no": row_no + skipped,
                "records": state["records"] - skipped,
            }
            runs.append(first_split | extent)
        row_no = row_no + state["records"]
        is_quoted = state["ends_quoted"]
    return pa.Table.from_pylist(runs, _RUN_SCHEMA)


def _parse_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (run for batch in batches for run in batch.to_pylist()):
        rows = _iter_run_rows(run)
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), _RECORD_SCHEMA)


def _iter_run_rows(run: Mapping) -> Iterator[tuple]:
    records = islice(_iter_records(run["uri"], run["offset"]), run["skipped"], None)
    for index, cells in enumerate(islice(records, run["records"])):
        yield run["path"], run["first_row_no"] + index, cells, run["headers"], run[
            "position"
        ] + index


def _iter_records(uri: str, offset: int) -> Iterator[list[str | None]]:
    csv.field_size_limit(sys.maxsize)
    with _open_text_at(uri, offset, "utf-8" if offset else "utf-8-sig") as stream:
        for record in csv.reader(stream):
            yield [None if field in MISSING_TEXTS else field for field in record]


def _open_text_at(uri: str, offset: int, encoding: str) -> io.TextIOWrapper:
    filesystem, path = locate(uri)
    file = filesystem.open_input_file(path)
    file.seek(offset)
    return io.TextIOWrapper(file, encoding, newline="")
