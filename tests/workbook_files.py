"""Helpers for building small XLSX files in tests."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawXml(str):
    """XML inserted verbatim: a cell's attributes and content, or all rows of a sheet."""


def build_workbook(sheets, shared=True, namespace=SPREADSHEET_NS):
    """Return XLSX bytes for ``sheets``, a mapping of sheet names to rows; None leaves a cell empty."""
    shared_strings = [] if shared else None
    # Number the parts in reverse tab order, since readers must not rely on part numbering.
    sheet_ids = range(len(sheets), 0, -1)
    parts = {
        f"xl/worksheets/sheet{sheet_id}.xml": (
            f'<worksheet xmlns="{namespace}">'
            f"<sheetData>{_rows(rows, shared_strings)}</sheetData></worksheet>"
        )
        for sheet_id, rows in zip(sheet_ids, sheets.values())
    }
    relationships = [
        (f"r{sheet_id}", "worksheet", f"worksheets/sheet{sheet_id}.xml")
        for sheet_id in sheet_ids
    ]
    if shared:
        strings_xml = "".join(f"<si>{_text(text)}</si>" for text in shared_strings)
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{namespace}">{strings_xml}</sst>'
        relationships.append(("s", "sharedStrings", "/xl/sharedStrings.xml"))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        for sheet_id, name in zip(sheet_ids, sheets)
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{namespace}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("w", "officeDocument", "xl/workbook.xml")]
    )
    return build_zip(parts)


def build_zip(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _build_relationships_xml(relationships):
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'


def _rows(rows, shared_strings):
    if isinstance(rows, RawXml):
        return rows
    return "".join(
        f'<row r="{row_number}">{_build_cells_xml(row, row_number, shared_strings)}</row>'
        for row_number, row in enumerate(rows, 1)
        if row
    )


def _build_cells_xml(row, row_number, shared_strings):
    return "".join(
        f'<c r="{chr(ord("A") + column_index)}{row_number}"{_content(value, shared_strings)}</c>'
        for column_index, value in enumerate(row)
        if value is not None
    )


def _content(value, shared_strings):
    if isinstance(value, RawXml):
        return value
    if isinstance(value, bool):
        return f' t="b"><v>{value:d}</v>'
    if not isinstance(value, str):
        return f"><v>{value!r}</v>"
    if shared_strings is None:
        return f' t="inlineStr"><is>{_text(value)}</is>'
    shared_strings.append(value)
    return f' t="s"><v>{len(shared_strings) - 1}</v>'


def _text(value):
    return f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
