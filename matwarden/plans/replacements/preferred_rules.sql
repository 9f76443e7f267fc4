SELECT old_material, min(new_material) AS new_material FROM replacements
WHERE old_material <> new_material
GROUP BY old_material
