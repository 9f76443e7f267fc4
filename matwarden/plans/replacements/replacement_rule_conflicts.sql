WITH pairs AS (
    SELECT old_material, new_material, count(*) AS copies FROM replacements GROUP BY ALL
), proper AS (
    SELECT old_material AS a, new_material AS b FROM pairs WHERE old_material <> new_material
), flagged AS (
    SELECT old_material, new_material,
           old_material IS NULL OR new_material IS NULL AS is_incomplete,
           coalesce(old_material = new_material, false) AS is_self,
           copies > 1 AS is_repeated,
           NOT (is_incomplete OR is_self)
               AND EXISTS (FROM proper WHERE a = old_material AND b <> new_material)
               AS is_ambiguous,
           NOT (is_incomplete OR is_self)
               AND EXISTS (FROM proper WHERE a = new_material) AS is_chained,
           EXISTS (FROM proper WHERE a = new_material AND b = old_material) AS is_reversed
    FROM pairs
)
SELECT * FROM flagged
WHERE is_incomplete OR is_self OR is_repeated OR is_ambiguous OR is_chained OR is_reversed
