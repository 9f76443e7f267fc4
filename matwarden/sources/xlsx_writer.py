"""Write many small XLSX files in parallel on the executors."""

import io
import math
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import IO
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, struct

from matwarden.operators.keyed import union_rows
from matwarden.sources.listing import locate
from matwarden.sources.scratch import materialize
from matwarden.sources.shipping import map_batches
from matwarden.sources.xlsx import MAX_ROWS

REPORT_SUFFIX = ".report.xlsx"

# Namespaces and content types of the Office Open XML format.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_SPREADSHEET_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml"
)
_RELS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"


def write_workbooks(
    paths: DataFrame,
    sheets: Mapping[str, DataFrame],
    folder: str,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Write one workbook per ``path`` to ``folder`` and return each path with its output ``file``.

    Each DataFrame in ``sheets`` has a ``path`` column identifying the workbook and a numeric sort
    key, ``place``. The remaining columns are written as cells below a header row. Sheets exceeding
    ``max_rows`` overflow into additional tabs. Rows are streamed, so no file is held in memory.
    """
    columns = {name: df.drop("path", "place").columns for name, df in sheets.items()}
    sheet_markers = paths.select(
        "path", explode(lit(list(range(len(sheets))))).alias("tab")
    )
    sheet_dfs = [
        df.select(
            "path", lit(tab).alias("tab"), "place", struct(columns[name]).alias(name)
        )
        for tab, (name, df) in enumerate(sheets.items())
    ]
    partitioned_df = union_rows(sheet_markers, *sheet_dfs).repartition("path")
    written_files = map_batches(
        partitioned_df.sortWithinPartitions("path", "tab", "place"),
        _write_files,
        "path string, file string",
        columns=columns,
        folder=folder,
        max_rows=max_rows,
    )
    return materialize(written_files)


def build_report_filename(path: str) -> str:
    """Map a source path to a unique relative file name, escaped to prevent path traversal."""
    segments = path.replace("%", "%25").split("/")
    return (
        "/".join(
            segment if segment.strip(".") else f"%{segment}" for segment in segments
        )
        + REPORT_SUFFIX
    )


def _write_files(
    batches: Iterable[pa.RecordBatch],
    columns: Mapping[str, list[str]],
    folder: str,
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(_iter_records(batch, columns) for batch in batches)
    for path, file_records in groupby(records, itemgetter(0)):
        filesystem, target = locate(f"{folder}/{build_report_filename(path)}")
        filesystem.create_dir(posixpath.dirname(target))
        # Tasks may fail or run twice, so write to a temporary file and rename it when complete.
        temp_path = f"{target}.{uuid.uuid4().hex[:8]}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            _write_archive(stream, _iter_worksheets(file_records, columns, max_rows))
        filesystem.move(temp_path, target)
        yield pa.record_batch({"path": [path], "file": [build_report_filename(path)]})


def _iter_records(batch: pa.RecordBatch, sheets: Iterable[str]) -> Iterator[tuple]:
    """Yield the path, tab index and encoded cells of each row. Sheet marker rows have no cells."""
    paths = batch["path"].to_pylist()
    tabs = batch["tab"].to_pylist()
    for path, tab, *rows in zip(
        paths, tabs, *(_iter_encoded_rows(batch[name]) for name in sheets)
    ):
        yield path, tab, rows[tab]


def _iter_encoded_rows(sheet: pa.StructArray) -> Iterator[Sequence[str]]:
    rows = zip(
        *(_map_distinct_values(_cell, column) for column in sheet.drop_null().flatten())
    )
    return (
        next(rows, ()) if is_valid else () for is_valid in sheet.is_valid().to_pylist()
    )


def _map_distinct_values(func: Callable, column: pa.Array) -> list:
    """Map ``func`` over a column, evaluating it once per distinct value for non-nested types."""
    if pa.types.is_nested(column.type):
        return list(map(func, column.to_pylist()))
    encoded = column.dictionary_encode(null_encoding="encode")
    results = list(map(func, encoded.dictionary.to_pylist()))
    return [results[index] for index in encoded.indices.to_numpy().tolist()]


def _iter_worksheets(
    records: Iterable[tuple], columns: Mapping[str, list[str]], max_rows: int
) -> Iterator[tuple[str, Iterable[Sequence[str]]]]:
    for (name, column_names), (_, sheet_records) in zip(
        columns.items(), groupby(records, itemgetter(1))
    ):
        header = list(map(_cell, column_names))
        rows = (cells for _, _, cells in sheet_records if cells)
        yield name, chain([header], islice(rows, max_rows - 1))
        for page, first_row in zip(count(2), rows):
            yield f"{name} ({page})", chain(
                [header, first_row], islice(rows, max_rows - 2)
            )


def _write_archive(
    stream: IO[bytes], tabs: Iterable[tuple[str, Iterable[Sequence[str]]]]
) -> None:
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
        parts, sheet_elements = [], []
        for number, (name, rows) in enumerate(tabs, 1):
            parts.append(f"/xl/worksheets/sheet{number}.xml")
            sheet_elements.append(
                f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
            )
            part = archive.open(parts[-1].lstrip("/"), "w")
            with io.TextIOWrapper(part, "utf-8", newline="") as writer:
                writer.writelines(_render_worksheet(rows))
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
            f"<sheets>{''.join(sheet_elements)}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _render_relationships("worksheet", parts)
        )
        archive.writestr(
            "_rels/.rels", _render_relationships("officeDocument", ["/xl/workbook.xml"])
        )
        archive.writestr("[Content_Types].xml", _render_content_types(parts))


def _render_worksheet(rows: Iterable[Sequence[str]]) -> Iterator[str]:
    """Yield the worksheet XML for equal-length rows of encoded cells."""
    yield f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'
    cell_prefixes = []
    for number, row in zip(map(str, count(1)), rows):
        cell_prefixes = cell_prefixes or [
            f'<c r="{_letters(index)}' for index in range(len(row))
        ]
        cells = [
            f'{prefix}{number}"{cell}'
            for prefix, cell in zip(cell_prefixes, row)
            if cell
        ]
        yield f'<row r="{number}">{"".join(cells)}</row>'
    yield "</sheetData></worksheet>"


def _cell(value: str | float | bool | None) -> str:
    """Encode a value as the part of a cell's XML that follows its address attribute.

    Text is always stored as an inline string to preserve leading zeros and prevent it from being
    evaluated as a formula.
    """
    if value is None:
        return ""
    if isinstance(value, bool):
        return f' t="b"><v>{value:d}</v></c>'
    if isinstance(value, int | float) and math.isfinite(value):
        return f"><v>{value!r}</v></c>"
    text = escape(str(value), {"\r": "&#13;"})
    return f' t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _letters(column_index: int) -> str:
    quotient, remainder = divmod(column_index, 26)
    return (_letters(quotient - 1) if quotient else "") + chr(ord("A") + remainder)


def _render_relationships(kind: str, targets: Sequence[str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{_DOCUMENT_RELS_NS}/{kind}" Target="{target}"/>'
        for number, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _render_content_types(worksheets: Sequence[str]) -> str:
    part_types = {
        "/xl/workbook.xml": "sheet.main",
        **dict.fromkeys(worksheets, "worksheet"),
    }
    overrides = "".join(
        f'<Override PartName="{part}" ContentType="{_SPREADSHEET_CONTENT_TYPE}.{part_type}+xml"/>'
        for part, part_type in part_types.items()
    )
    rels_default = f'<Default Extension="rels" ContentType="{_RELS_CONTENT_TYPE}"/>'
    return (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">{rels_default}{overrides}</Types>'
    )
