-- uses: merge_status_changes AS statuses, status_audit
SELECT * FROM status_audit
