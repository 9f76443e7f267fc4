-- uses: status_audit, status_audit_basic
SELECT 'Statuses' AS report, count(*) AS row_count FROM status_audit
UNION ALL
SELECT 'Total', count(*) FROM status_audit_basic
