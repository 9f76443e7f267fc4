-- uses: checked_listings
SELECT material, plant, product_line, cross_status, chain_status, description, amount,
       allowed_statuses, allowed_plants, is_cross_status_equal,
       accepted_basic AS is_status_accepted, is_plant_correct
FROM checked_listings
WHERE in_basic
