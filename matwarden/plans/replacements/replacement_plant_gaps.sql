-- uses: complete_rules, allowed_plants
SELECT old_material, new_material, o.plant,
       if(count(n.material) = 0, 'not_listed', 'not_on_sale') AS gap
FROM complete_rules
JOIN statuses o ON o.material = old_material
JOIN allowed_plants a ON a.plant = o.plant AND a.product_line IS NOT DISTINCT FROM o.product_line
LEFT JOIN statuses n ON n.material = new_material AND n.plant = o.plant
WHERE old_material <> new_material
GROUP BY 1, 2, 3
HAVING count(*) FILTER (n.chain_status = 51) = 0
