-- uses: last_changes
SELECT material, plant, product_line, cross_status, plant_status, chain_status, change_id
FROM last_changes WHERE op <> 'D'
UNION ALL
SELECT material, plant, product_line, cross_status, plant_status, chain_status, NULL
FROM statuses ANTI JOIN last_changes USING (material, plant)
