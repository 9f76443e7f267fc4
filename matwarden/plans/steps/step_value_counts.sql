-- uses: status_audit_basic
SELECT material, count(*) AS audit_rows
FROM status_audit_basic
WHERE material IS NOT NULL
GROUP BY material
