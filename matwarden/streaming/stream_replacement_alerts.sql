-- uses: change_log, complete_rules
WITH triggers AS (
    SELECT old_material, new_material, 'review old product status' AS action, changed_at
    FROM complete_rules JOIN change_log ON material = old_material
    WHERE op <> 'D' AND chain_status IN (57, 78)
    UNION ALL
    SELECT old_material, new_material, 'review replacement', changed_at
    FROM complete_rules JOIN change_log ON material = new_material
    WHERE op <> 'D' AND chain_status IN (57, 75, 78)
)
SELECT old_material, new_material, action, count(*) AS trigger_count,
       min(changed_at) AS first_at, max(changed_at) AS last_at
FROM triggers
GROUP BY ALL
