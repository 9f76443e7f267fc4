-- uses: change_log, first_prices, allowed_plants
WITH checked AS (
    SELECT c.change_id, c.changed_at, c.material, c.plant,
           coalesce(c.chain_status, 0) AS status,
           coalesce(c.plant_status, 0) = status AS is_local_status_equal,
           coalesce(c.cross_status, 0) = status AS is_cross_status_equal,
           if(p.amount = 0, status IN (75, 78), NOT c.violates) AS is_status_accepted,
           a.plant IS NOT NULL AS is_plant_correct
    FROM change_log c
    LEFT JOIN first_prices p ON p.material = c.material
    LEFT JOIN allowed_plants a
      ON a.plant = c.plant AND a.product_line IS NOT DISTINCT FROM c.product_line
    WHERE c.op <> 'D'
)
SELECT * RENAME (status AS chain_status) FROM checked
WHERE NOT (is_local_status_equal AND is_cross_status_equal AND is_status_accepted
           AND is_plant_correct)
