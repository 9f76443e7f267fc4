"""Test incremental jobs with out-of-order input and failures just before or after a commit."""

import random
import threading

import pyarrow.parquet as pq
import pytest

from matwarden.jobs import discover_jobs
from matwarden.sources.files import Folder
from matwarden.sources.store import Store
from matwarden.sources.tables import BATCH_BYTES_SETTING
from tests import brute_force
from tests.made_up_data import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    query,
    collect_rows,
    create_isolated_session,
)

pytestmark = pytest.mark.side_by_side

JOBS = discover_jobs()
INCREMENTAL_INPUT_TABLES = {
    **{name: "status_changes" for name in JOBS if name.startswith("stream_")},
    "stream_price_list": "prices",
    "stream_workbook_audit": "workbooks",
    "merge_status_changes": "status_changes",
    "refresh_status_audit": "status_changes",
    "latest_workbook_upsert": "workbooks",
}


class CommitFailureInjector:
    """Make the next commit in an output folder fail just before or just after it takes effect."""

    def __init__(self, original_create):
        self._create = original_create
        self._planned = {}
        self._lock = threading.Lock()

    def interrupt(self, failure_point, job, spark, source, output):
        with self._lock:
            self._planned[str(output)] = failure_point
        with pytest.raises(Exception, match="stopped on purpose"):
            job(spark, source, output)

    def create(self, folder, name, text):
        with self._lock:
            failure_point = self._planned.pop(folder.path, None)
        if failure_point != "before":
            self._create(folder, name, text)
        if failure_point:
            raise RuntimeError("stopped on purpose")


@pytest.fixture(scope="module")
def stops():
    injector = CommitFailureInjector(Folder.create)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create", lambda *args: injector.create(*args))
        yield injector


def split_into_batches(seed, table):
    """Randomly split the rows of a table into three batches."""
    assignments = random.Random(seed).choices(range(3), k=len(table))
    return [
        table.filter([assigned_id == batch_id for assigned_id in assignments])
        for batch_id in range(3)
    ]


def assert_side_tables_match(job_name, store, folder):
    workbooks = brute_force.load_workbooks(folder)
    if INCREMENTAL_INPUT_TABLES[job_name] == "workbooks":
        rejected = collect_rows(store.read("Rejected").drop("detail"))
        assert_same_rows(rejected, brute_force.workbook_validation(workbooks))
    if job_name == "latest_workbook_upsert":
        outcomes = [
            (workbook.path, "rejected" if workbook.problems() else "audited")
            for workbook in workbooks
        ]
        assert_same_rows(
            collect_rows(store.read("Processed"), "path", "outcome"), outcomes
        )
    if job_name == "stream_workbook_audit":
        assert store.read("Statuses").count() == len(
            brute_force.workbook_status_audit(workbooks)
        )
        assert_matches_reference(
            store.read("Autoreplacement"), folder, "workbook_replacement_audit"
        )
    if job_name == "stream_daily_violations":
        late_sql = """SELECT DISTINCT * FROM status_changes
                  WHERE received_at - changed_at > INTERVAL 7 DAY"""
        assert_same_rows(
            collect_rows(store.read("LateChanges")), query(folder, late_sql)
        )


@pytest.mark.parametrize("name", INCREMENTAL_INPUT_TABLES)
def test_resumes_without_data_loss_or_duplicates(spark, stops, tmp_path, name):
    tables = generate_edge_case_tables(seed=2)
    full_source = write_tables(tmp_path / "whole", tables)
    static_tables = {
        table: rows
        for table, rows in tables.items()
        if table != INCREMENTAL_INPUT_TABLES[name]
    }
    source = write_tables(tmp_path / "source", static_tables)
    output = tmp_path / "output"
    input_dir = source / f"{INCREMENTAL_INPUT_TABLES[name]}.parquet"
    input_dir.mkdir()
    first_batch, second_batch, third_batch = split_into_batches(
        name, tables[INCREMENTAL_INPUT_TABLES[name]]
    )

    pq.write_table(first_batch, input_dir / "1.parquet")
    initial_rows = collect_rows(result_df := JOBS[name](spark, source, output))
    committed_locations = Store(spark, output).locations()
    pq.write_table(second_batch, input_dir / "2.parquet")
    stops.interrupt("before", JOBS[name], spark, source, output)
    assert Store(spark, output).locations() == committed_locations
    assert_same_rows(collect_rows(result_df), initial_rows)
    stops.interrupt("after", JOBS[name], spark, source, output)
    pq.write_table(third_batch, input_dir / "3.parquet")
    assert_matches_reference(JOBS[name](spark, source, output), full_source, name)
    assert_matches_reference(JOBS[name](spark, source, output), full_source, name)
    assert_side_tables_match(name, Store(spark, output), full_source)


def test_both_reports_are_replaced_atomically(spark, stops, awkward, small, tmp_path):
    publish = JOBS["publish_audit_reports"]
    publish(spark, awkward, tmp_path)
    stops.interrupt("before", publish, spark, small, tmp_path)
    assert_matches_reference(
        Store(spark, tmp_path).read("Autoreplacement"), awkward, "replacement_audit"
    )
    assert_matches_reference(
        publish(spark, small, tmp_path), small, "publish_audit_reports"
    )
    assert_matches_reference(
        Store(spark, tmp_path).read("Autoreplacement"), small, "replacement_audit"
    )


def test_backlog_is_processed_in_multiple_batches(spark, awkward, tmp_path):
    session = create_isolated_session(spark, {BATCH_BYTES_SETTING: "1"})
    input_dir = tmp_path / "prices.parquet"
    input_dir.mkdir()
    job = JOBS["stream_price_list"]
    output = tmp_path / "output"
    assert job(session, tmp_path, output).isEmpty()
    for i, batch in enumerate(
        split_into_batches("prices", pq.read_table(awkward / "prices.parquet"))
    ):
        pq.write_table(batch, input_dir / f"{i}.parquet")
    assert_matches_reference(
        job(session, tmp_path, output), awkward, "stream_price_list"
    )
    assert Store(spark, output).progress == {"PriceList_batch": 2}
