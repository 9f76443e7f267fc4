-- uses: rule_distances
SELECT new_material AS material, count(*) FILTER (hops = 1) AS direct_dependents,
       count(*) AS all_dependents, max(hops) AS max_hops
FROM rule_distances
WHERE old_material <> new_material
GROUP BY new_material
