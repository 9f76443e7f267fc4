"""Tests for reading workbooks from a folder and for the side outputs of workbook jobs."""

import json
import os
from collections import Counter
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matwarden.operators.columns import InputError
from matwarden.plans.workbooks.auditing import (
    workbook_basic_audit,
    workbook_replacement_audit,
)
from matwarden.plans.workbooks.scanning import workbook_scan
from matwarden.sources.store import Store
from matwarden.sources.workbooks import read_workbooks
from matwarden.streaming.inbox import stream_workbook_audit
from matwarden.streaming.runner import poll
from tests import brute_force
from tests.made_up_data import build_valid_sheets
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    query,
    collect_rows,
)
from tests.workbook_files import build_workbook

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def books(awkward):
    return brute_force.load_workbooks(awkward)


@pytest.fixture(scope="module")
def inbox(awkward, tmp_path_factory):
    folder = tmp_path_factory.mktemp("files") / "in box [50%]"
    for row in pq.read_table(awkward / "workbooks.parquet").to_pylist():
        path = folder / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
        os.utime(path, (0, row["received_at"].replace(tzinfo=timezone.utc).timestamp()))
    (folder / "readme.txt").write_text("not a workbook")
    return folder


def test_folder_source_matches_table_source(spark, inbox, awkward):
    assert_same_rows(
        collect_rows(read_workbooks(spark, inbox)), query(awkward, "FROM workbooks")
    )


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(InputError, match="nowhere"):
        read_workbooks(spark, tmp_path / "nowhere")


def test_full_job_publishes_both_reports_and_rejections(
    spark, inbox, awkward, books, tmp_path
):
    report = workbook_replacement_audit(spark, inbox, tmp_path)
    assert_matches_reference(report, awkward, "workbook_replacement_audit")
    store = Store(spark, tmp_path)
    assert store.read("Statuses").count() == len(
        brute_force.workbook_status_audit(books)
    )
    assert_matches_reference(
        store.read("Rejected").drop("detail"), awkward, "workbook_validation"
    )
    rejections = collect_rows(
        store.read("Rejected").filter("problem = 'missing_sheet'"), "path", "detail"
    )
    sheets_by_path = {book.path: list(book.tabs or ()) for book in books}
    assert rejections and all(
        json.loads(detail) == sheets_by_path[path] for path, detail in rejections
    )


def test_basic_job_ranks_materials_per_workbook(spark, inbox, books, tmp_path):
    workbook_basic_audit(spark, inbox, tmp_path, k=2)
    counts = Counter(
        row[:2] for row in brute_force.workbook_basic_audit(books) if row[1]
    )
    ranked = sorted(counts, key=lambda key: (-counts[key], key))
    expected = [
        (book.path, rank, key[1], counts[key])
        for book in books
        for rank, key in enumerate(
            [key for key in ranked if key[0] == book.path][:2], 1
        )
    ]
    assert_same_rows(
        collect_rows(Store(spark, tmp_path).read("TopMaterials")), expected
    )


def test_scan_reads_named_sheets_and_reports_unreadable_files(
    spark, inbox, books, tmp_path
):
    expected = [row for row in brute_force.workbook_scan(books) if row[2] == "ZP02"]
    assert_same_rows(
        collect_rows(workbook_scan(spark, inbox, tmp_path, sheets=["ZP02"])), expected
    )
    unreadable = [(book.path,) for book in books if book.tabs is None]
    assert_same_rows(
        collect_rows(Store(spark, tmp_path).read("Unreadable"), "path"), unreadable
    )


def test_streaming_audit_reads_from_folder(spark, inbox, books, tmp_path):
    log = stream_workbook_audit(spark, inbox, tmp_path)
    assert_same_rows(collect_rows(log), brute_force.stream_workbook_audit(books))


def test_hidden_and_empty_files_are_ingested_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    valid_workbook = build_workbook(build_valid_sheets())
    (inbox / ".office").mkdir(parents=True)
    batches = [
        {},
        {"_b.xlsx": valid_workbook, "empty.xlsx": b""},
        {".office/a:1.XLSX": valid_workbook},
        {},
    ]
    expected = []
    for files in batches:
        for name, content in files.items():
            (inbox / name).write_bytes(content)
            expected.append((name, "audited" if content else "rejected"))
        log = stream_workbook_audit(spark, inbox, tmp_path / "live")
        assert_same_rows(collect_rows(log, "path", "outcome"), expected)
    assert len(pq.read_table(tmp_path / "live" / "WorkbookLog")) == 3

    scanned = collect_rows(workbook_scan(spark, inbox, tmp_path / "scan"), "path")
    assert set(scanned) == {("_b.xlsx",), (".office/a:1.XLSX",)}
    assert collect_rows(Store(spark, tmp_path / "scan").read("Unreadable"), "path") == [
        ("empty.xlsx",)
    ]


def test_poll_invokes_callback_repeatedly(spark):
    call_counter = iter(range(2))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        poll(spark, lambda: 1 / (1 - next(call_counter)), every="10 milliseconds")
