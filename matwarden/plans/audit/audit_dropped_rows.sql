-- uses: checked_listings
SELECT material, plant, product_line, cross_status, plant_status, chain_status, amount,
       allowed_statuses, allowed_plants,
       CASE WHEN has_correct_plant THEN 'has_correct_plant'
            WHEN amount IS NULL THEN 'no_price'
            ELSE 'zero_price_no_rules' END AS drop_reason
FROM checked_listings
WHERE NOT in_full
