-- uses: first_prices
SELECT coalesce(s.material, p.material) AS material, plant, product_line, cross_status,
       plant_status, chain_status, description, amount
FROM statuses s FULL JOIN first_prices p ON s.material IS NOT DISTINCT FROM p.material
