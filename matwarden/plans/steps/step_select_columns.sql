SELECT material, plant, product_line, cross_status, plant_status, chain_status FROM statuses
