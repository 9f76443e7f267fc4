-- uses: status_draft AS status_matrix, audit_verdicts
SELECT 'status' AS scenario, * FROM audit_verdicts
