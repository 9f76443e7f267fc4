-- uses: status_audit
WITH served AS (
    SELECT DISTINCT material, plant, amount FROM status_audit
    WHERE is_plant_correct AND material IS NOT NULL
), stranded AS (
    SELECT * FROM served QUALIFY count(*) OVER (PARTITION BY material) = 1
), affected AS (
    SELECT plant, old_material, new_material
    FROM replacements JOIN stranded ON material = old_material
    UNION
    SELECT plant, old_material, new_material
    FROM replacements JOIN stranded ON material = new_material
)
SELECT column_name AS plant,
       (SELECT count(*) FROM served WHERE served.plant = column_name) AS materials_served,
       (SELECT count(*) FROM stranded WHERE stranded.plant = column_name) AS materials_stranded,
       (SELECT count(*) FROM stranded WHERE stranded.plant = column_name AND amount IS NULL)
           AS stranded_unpriced,
       (SELECT count(*) FROM affected WHERE affected.plant = column_name) AS rules_affected
FROM (DESCRIBE SELECT * EXCLUDE (product_line) FROM plant_matrix)
