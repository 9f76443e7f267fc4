-- uses: two_way_rules AS complete_rules, rule_distances
SELECT old_material AS material, min(new_material) AS family_id, count(*) AS family_size,
       count(*) FILTER (new_material NOT IN (
           SELECT old_material FROM replacements WHERE old_material <> new_material
       )) AS end_materials
FROM rule_distances
GROUP BY old_material
