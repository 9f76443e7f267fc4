-- uses: plant_rules
SELECT DISTINCT product_line, unnest(plants) AS plant FROM plant_rules
