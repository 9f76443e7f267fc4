-- uses: complete_rules, rule_distances, status_audit
WITH nearest AS (
    SELECT old_material, new_material AS successor, hops FROM rule_distances
    WHERE old_material <> new_material
      AND new_material IN (SELECT material FROM status_audit WHERE chain_status = 51)
    QUALIFY row_number() OVER (PARTITION BY old_material ORDER BY hops, new_material) = 1
)
SELECT *
FROM (SELECT DISTINCT old_material FROM complete_rules) LEFT JOIN nearest USING (old_material)
