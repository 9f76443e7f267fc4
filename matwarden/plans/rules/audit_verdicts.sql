-- The verdict on each audited material and on each distinct replacement rule.
-- uses: status_audit, replacement_decisions
SELECT 'material' AS kind, material, NULL::VARCHAR AS old_material, NULL::VARCHAR AS new_material,
       coalesce(nullif(concat_ws(',',
           if(bool_and(is_local_status_equal), NULL, 'is_local_status_equal'),
           if(bool_and(is_cross_status_equal), NULL, 'is_cross_status_equal'),
           if(bool_and(is_status_accepted), NULL, 'is_status_accepted'),
           if(bool_and(is_plant_correct), NULL, 'is_plant_correct')), ''), 'pass') AS verdict
FROM status_audit
WHERE material IS NOT NULL
GROUP BY material
UNION ALL
SELECT 'rule', NULL, old_material, new_material, coalesce(action, 'none') FROM replacement_decisions
