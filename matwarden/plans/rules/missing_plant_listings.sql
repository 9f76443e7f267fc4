-- uses: allowed_plants, first_prices
WITH wanted AS (
    SELECT DISTINCT s.material, s.product_line, a.plant,
           bool_or(a.plant IS NOT DISTINCT FROM s.plant) OVER (PARTITION BY s.material)
               AS has_correct_plant
    FROM statuses s
    JOIN first_prices p ON p.material = s.material AND p.amount > 0
    JOIN allowed_plants a ON a.product_line IS NOT DISTINCT FROM s.product_line
)
SELECT * FROM wanted ANTI JOIN statuses USING (material, plant)
