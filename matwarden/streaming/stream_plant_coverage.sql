-- uses: allowed_plants, merge_status_changes
WITH correct AS (
    SELECT l.material, l.plant, l.is_now
    FROM (SELECT material, plant, product_line, false AS is_now FROM statuses
          UNION ALL
          SELECT material, plant, product_line, true FROM merge_status_changes) l
    JOIN allowed_plants a
      ON a.plant = l.plant AND a.product_line IS NOT DISTINCT FROM l.product_line
)
SELECT material, count(DISTINCT plant) FILTER (NOT is_now) AS plants_before,
       count(DISTINCT plant) FILTER (is_now) AS plants_now,
       if(plants_before > 0, if(plants_now > 0, 'kept', 'lost'),
          if(plants_now > 0, 'gained', 'none')) AS coverage
FROM (SELECT DISTINCT material FROM status_changes) LEFT JOIN correct USING (material)
GROUP BY material
