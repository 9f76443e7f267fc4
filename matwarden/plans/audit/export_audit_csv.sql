-- uses: status_audit
SELECT * REPLACE (
    '[' || allowed_statuses || ']' AS allowed_statuses,
    if(allowed_plants = '', '[]', '["' || replace(allowed_plants, ',', '","') || '"]')
        AS allowed_plants)
FROM status_audit
