-- uses: plant_draft AS plant_matrix, audit_verdicts
SELECT 'plant' AS scenario, * FROM audit_verdicts
