-- uses: status_audit, complete_rules
SELECT material, description, amount, count(*) AS audit_rows,
       (SELECT count(*) FROM complete_rules WHERE old_material = material) AS targets
FROM status_audit
WHERE material IS NOT NULL AND material NOT IN (
    SELECT old_material FROM complete_rules JOIN status_audit ON material = new_material
    WHERE chain_status = 51)
GROUP BY material, description, amount
HAVING bool_and(chain_status IN (75, 78))
