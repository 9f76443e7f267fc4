-- uses: step_fill_missing_codes, plant_rules
SELECT f.*, array_to_string(plants, ',') AS allowed_plants
FROM step_fill_missing_codes f
LEFT JOIN plant_rules r ON f.product_line IS NOT DISTINCT FROM r.product_line
