-- uses: plant_draft AS plant_matrix, status_draft AS status_matrix, audit_verdicts
SELECT 'both' AS scenario, * FROM audit_verdicts
