SELECT DISTINCT old_material, new_material FROM replacements
WHERE old_material IS NOT NULL AND new_material IS NOT NULL
