-- uses: prices_on_key_date AS first_prices, checked_listings
SELECT material, plant, product_line, cross_status, plant_status, chain_status, description,
       amount, allowed_statuses, allowed_plants, is_local_status_equal, is_cross_status_equal,
       is_status_accepted, is_plant_correct, price_row_id
FROM checked_listings
WHERE in_full
