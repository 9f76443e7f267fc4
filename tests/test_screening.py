"""Incremental updates to large tables shuffle only the rows that a change may affect."""

from matwarden.plans.changes.merging import refresh_status_audit
from matwarden.sources.store import BUCKET_BYTES_SETTING, Store
from tests.support import assert_matches_reference, create_isolated_session


def test_large_audit_refresh_does_not_rewrite_table(spark, awkward, tmp_path):
    session = create_isolated_session(spark, {BUCKET_BYTES_SETTING: "4000"})
    audit = refresh_status_audit(session, awkward, tmp_path)
    assert_matches_reference(audit, awkward, "refresh_status_audit")
    assert not [
        part for part in Store(session, tmp_path).superseded() if "/Statuses/" in part
    ]
