SELECT DISTINCT unnest([old_material, new_material]) AS old_material,
                unnest([new_material, old_material]) AS new_material
FROM replacements r
WHERE r.old_material IS NOT NULL AND r.new_material IS NOT NULL
