-- uses: checked_listings
SELECT material, plant, product_line, cross_status, plant_status, chain_status, description,
       amount, allowed_statuses, allowed_plants
FROM checked_listings
