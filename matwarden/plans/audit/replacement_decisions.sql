-- uses: replacement_audit
WITH rules AS (
    SELECT old_material, new_material, count(*) AS rule_rows FROM replacements GROUP BY ALL
)
SELECT r.old_material, r.new_material, r.rule_rows,
       count(*) FILTER (a.action = 'cancel replacement') AS cancel_rows,
       count(*) FILTER (a.action = 'review old product status') AS review_old_rows,
       count(*) FILTER (a.action = 'review replacement') AS review_new_rows,
       count(*) FILTER (a.action = 'OK') AS ok_rows,
       count(*) FILTER (a.action IS NULL) AS no_action_rows,
       CASE WHEN cancel_rows > 0 THEN 'cancel replacement'
            WHEN review_old_rows > 0 THEN 'review old product status'
            WHEN review_new_rows > 0 THEN 'review replacement'
            WHEN ok_rows > 0 THEN 'OK' END AS action,
       count(DISTINCT coalesce(a.action, '')) > 1 AS is_mixed
FROM rules r
JOIN replacement_audit a
  ON r.old_material IS NOT DISTINCT FROM a.old_material
 AND r.new_material IS NOT DISTINCT FROM a.new_material
GROUP BY r.old_material, r.new_material, r.rule_rows
