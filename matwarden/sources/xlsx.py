"""Parse cell values from XLSX bytes. This is the only step of a workbook job run in Python."""

import functools
import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from decimal import Decimal
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa

# Cell values that are treated as null.
MISSING_TEXTS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}
GRID_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet_index": pa.int32(),
        "sheet": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "headers": pa.list_(pa.string()),
        "tabs": pa.list_(pa.string()),
        "error": pa.string(),
    }
)

# Selects sheets by name or by position in tab order.
SheetSelector = Collection[str] | slice
ALL_SHEETS = slice(None)
LAST_SHEET = slice(-1, None)
# Header row index for each sheet whose header is not in row 0; None disables headers.
HeaderRows = Mapping[str, int] | None
DEFAULT_HEADER_ROWS: HeaderRows = {}

# Worksheet size limits of the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
BUFFERED_ROWS = 100_000
_BATCH_ROWS = 10_000
# Python treats four separator control characters as whitespace, but Unicode does not.
_WORD_PATTERN = re.compile(r"[\S\x1c-\x1f]+")
# Errors raised by a corrupt archive or malformed XML. MemoryError does not imply a corrupt file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def decode_batches(
    batches: Iterable[pa.RecordBatch], sheets: SheetSelector, header_rows: HeaderRows
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``path`` and ``content`` into batches with `GRID_SCHEMA`."""
    rows = chain.from_iterable(
        decode_file(path.as_py(), content.as_py(), sheets, header_rows)
        for batch in batches
        for path, content in zip(batch["path"], batch["content"])
    )
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=GRID_SCHEMA)


def decode_file(
    path: str,
    content: bytes,
    sheets: SheetSelector = ALL_SHEETS,
    header_rows: HeaderRows = DEFAULT_HEADER_ROWS,
) -> Iterable[tuple]:
    """Return a metadata row listing the file's sheets, followed by the selected sheets' rows.

    A corrupt file returns only a metadata row with the error. Corruption may not be detected until
    the end of a file, so files too large to buffer are parsed twice.
    """
    try:
        rows = _iter_file_rows(path, content, sheets, header_rows)
        buffered = list(islice(rows, BUFFERED_ROWS))
        has_more = bool(deque(rows, maxlen=1))
    except _CORRUPT_FILE_ERRORS as error:
        return [(path, *[None] * 6, f"{type(error).__name__}: {error}")]
    return _iter_file_rows(path, content, sheets, header_rows) if has_more else buffered


def normalize_headers(cells: Iterable[str | None]) -> list[str | None]:
    """Trim each header and replace runs of internal whitespace with ``_``."""
    return [text and "_".join(_WORD_PATTERN.findall(text)) for text in cells]


def _iter_file_rows(
    path: str, content: bytes, sheets: SheetSelector, header_rows: HeaderRows
) -> Iterator[tuple]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    sheet_elements = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )
    namespace = sheet_elements[0].tag.removesuffix("sheet")
    sheet_names = [sheet.attrib["name"] for sheet in sheet_elements]
    selected_sheets = sheet_names[sheets] if isinstance(sheets, slice) else sheets
    string_items = (
        _iter_child_elements(archive, parts["sharedStrings"], "*")
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = [_read_rich_text(item, namespace) for item in string_items]

    yield path, *[None] * 5, sheet_names, None
    for index, (name, sheet) in enumerate(zip(sheet_names, sheet_elements)):
        (part,) = (parts[value] for key, value in sheet.items() if key.endswith("}id"))
        rows = _iter_child_elements(archive, part, f"*/{namespace}sheetData")
        if name not in selected_sheets:
            deque(rows, maxlen=0)
            continue
        rows = _iter_sheet_rows(rows, shared_strings, namespace)
        if header_offset := (header_rows or {}).get(name):
            rows = (
                (row_no - header_offset, cells)
                for row_no, cells in islice(rows, header_offset, None)
            )
        first_row = next(rows, (None, []))
        headers = None if header_rows is None else normalize_headers(first_row[1])
        for row_no, cells in chain([first_row], rows):
            yield path, index, name, row_no, cells, headers, None, None


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that ``part`` references, keyed by relationship ID and by type."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in relationships
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, parent: str
) -> Iterator[ElementTree.Element]:
    """Yield the children of the element at ``parent``, parsing in chunks to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(1 << 20):
            parser.feed(chunk)
            for element in document.findall(parent):
                yield from element[:-1]
                del element[:-1]
    parser.close()
    yield from document.findall(f"{parent}/*")


def _iter_sheet_rows(
    rows: Iterable[ElementTree.Element], shared_strings: list[str], namespace: str
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield every row through the last non-empty one, omitting trailing empty cells."""
    read_cell = _make_cell_reader(shared_strings, namespace)
    row_no, next_row_no = -1, 0
    for row in rows:
        previous_row_no = row_no
        row_no = int(row.get("r", row_no + 2)) - 1
        if not previous_row_no < row_no < MAX_ROWS:
            raise ValueError(f"row {row_no + 1} is out of place")
        cells, column = [], -1
        for cell in row:
            address = cell.get("r")
            column = (
                _parse_column_index(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            if (text := read_cell(cell)) in MISSING_TEXTS:
                continue
            if column == len(cells):
                cells.append(text)
            else:
                cells += [None] * (column + 1 - len(cells))
                cells[column] = text
        if cells:
            for blank_row_no in range(next_row_no, row_no):
                yield blank_row_no, []
            yield row_no, cells
            next_row_no = row_no + 1


def _make_cell_reader(
    shared_strings: list[str], namespace: str
) -> Callable[[ElementTree.Element], str]:
    """Return a function that reads a cell as text using the workbook's ``shared_strings``."""
    value_tag, inline_tag, text_tag = (namespace + name for name in ("v", "is", "t"))

    def read_cell(cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            has_single_node = len(cell) == 1 and len(child := cell[0]) == 1
            if has_single_node and child.tag == inline_tag and child[0].tag == text_tag:
                return child[0].text or ""
            return "".join(
                [_read_rich_text(item, namespace) for item in cell.findall(inline_tag)]
            )
        value = cell.findtext(value_tag)
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type == "n":
            return _format_number(value)
        return str(value in ("1", "true")) if cell_type == "b" else value

    return read_cell


@functools.lru_cache(maxsize=1024)
def _format_number(value: str) -> str:
    number = float(value)
    return (
        str(int(number)) if number.is_integer() else format(Decimal(repr(number)), "f")
    )


def _read_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate a string item's plain text and rich text runs, ignoring phonetic hints."""
    elements = (item, *item.findall(namespace + "r"))
    return "".join([element.findtext(namespace + "t", "") for element in elements])


@functools.lru_cache(maxsize=MAX_COLUMNS)
def _parse_column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"there is no column {letters!r}")
    return number - 1
